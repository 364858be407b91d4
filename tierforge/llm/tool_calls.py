"""Tool calls in conversations: linked to their results, ordered, validated and written as canonical JSON.

Logs of conversations hold calls and results as separate messages, which may
arrive late or out of order. This job

* joins each call with its result by conversation and call id,
* puts the entries of a conversation in an order where a call follows every call
  whose result its arguments name as ``{"$ref": "<call id>"}``,
* checks the arguments against the tool's JSON schema,
* writes each entry as JSON with sorted keys, no spaces and plain characters, so
  that equal entries are equal strings.

The order is that of the log wherever it can be. A call logged before one that it
refers to moves behind it, and calls that refer to that call move along. Only moved
calls take part in this, so most logs need a single round, whatever their length.
Rows are numbered by sorting all of them, never by gathering a conversation.

Defined cases: of calls with the same id the first counts, as does the first
result, and later ones are dropped; a call without a result has ``result`` null;
a result without a call is kept as a message of its own with the error
"no such call"; a call without an id is kept without a result, with the error
"no id"; a reference to an unknown call is an error of the call and does not
affect the order; calls that refer to each other in a circle stay in log order
with the error "circular reference". Messages with neither text nor calls
are kept with null content. A NULL conversation is a conversation like any other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.config import checkpoint_dir
from tierforge.operators.ordering import sequence_key

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float),
          "null": type(None)}
_CHECKED = {"type", "enum", "minimum", "maximum", "properties", "required", "additionalProperties", "items"}
_DESCRIBING = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly"}
REFERENCE = r'"\$ref"\s*:\s*"([^"]*)"'


def canonical(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def require_supported(schema: Any, at: str) -> None:
    """Raises ValueError if a JSON schema demands something that ``violation`` does not check."""
    if not isinstance(schema, dict):
        raise ValueError(f"{at}: only objects are supported as schemas")
    if unknown := sorted(set(schema) - _CHECKED - _DESCRIBING):
        raise ValueError(f"{at}: unsupported schema keywords {', '.join(unknown)}")
    if "type" in schema and not (isinstance(schema["type"], str) and schema["type"] in _TYPES):
        raise ValueError(f"{at}: unsupported type {schema['type']}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{at}: additionalProperties must be true or false")
    for name, inner in schema.get("properties", {}).items():
        require_supported(inner, f"{at}.{name}")
    if "items" in schema:
        require_supported(schema["items"], f"{at}[]")


def violation(value: Any, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema, or None.

    Knows type, enum, minimum, maximum, properties, required,
    additionalProperties (true or false) and items. A reference fits any type.
    """
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return None
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind != "boolean"):
        return f"{at} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (violation(x, schema["items"], f"{at}[{k}]") for k, x in enumerate(value))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if found := violation(value[name], known[name], f"{at}.{name}"):
                    return found
            elif not schema.get("additionalProperties", True):
                return f"{at}.{name} is unknown"
    return None


def _ordered(calls: DataFrame) -> DataFrame:
    """Adds ``key``, the place of each call: the turn and index it stands behind, and how many calls behind."""
    spark = calls.sparkSession
    checkpoint_dir(spark)
    own = F.struct("turn", "index", F.lit(0).cast("long").alias("behind"))
    uses = calls.select("conv", "call_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))))
                        .alias("used")).checkpoint()
    placed = calls.withColumns({"key": own, "circular": F.lit(False)}).checkpoint()
    while True:
        after = (uses.join(placed.select("conv", F.col("call_id").alias("used"), F.col("key").alias("of")), ["conv", "used"])
                 .groupBy("conv", "call_id")
                 .agg(F.max(F.struct("of.turn", "of.index", (F.col("of.behind") + 1).alias("behind"))).alias("after")))
        moved = placed.where("key.behind > 0").groupBy("conv").agg(F.count("*").alias("moved"))
        joined = placed.join(after, ["conv", "call_id"], "left").join(moved, "conv", "left")
        # Without a circle, a call has at most all the other moved calls before it.
        circular = F.col("circular") | (F.col("key.behind") > F.coalesce("moved", F.lit(0)))
        later = F.coalesce(F.col("after") > F.col("key"), F.lit(False))
        joined = joined.select(*calls.columns, circular.alias("circular"),
                               F.when(circular, own).when(later, F.col("after")).otherwise(F.col("key")).alias("key"),
                               (~F.col("circular") & (circular | later)).alias("changed")).checkpoint()
        placed = joined.drop("changed")
        if joined.where("changed").isEmpty():
            return placed


def format_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """The entries of every conversation in order.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of id, name and arguments as JSON) and ``tool_call_id`` for results,
    which have the role "tool". ``schemas`` holds the JSON schema of each tool's
    arguments; one with keywords that are not checked raises ValueError. Returns ``conv_id``, ``position`` (from 0), ``turn``, ``call_id``,
    ``entry`` (canonical JSON) and ``error``.
    """
    for tool, schema in schemas.items():
        require_supported(schema, tool)
    conv = F.to_json(F.struct("conv_id")).alias("conv")  # equal for NULL conversations too
    messages = messages.select(conv, "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                               "role", "text", "tool_calls", "tool_call_id")
    # A call without an id goes by its place and content, behind a quote that no reference can hold; its copies are counted.
    stand_in = F.concat(F.lit('"'), F.to_json(F.struct("turn", "index", "call")))
    calls = (messages.select("conv", "conv_id", "turn", F.posexplode("tool_calls").alias("index", "call")).where("call IS NOT NULL")
             .select("conv", "conv_id", "turn", F.col("index").cast("long").alias("index"),
                     F.coalesce("call.id", stand_in).alias("call_id"), F.col("call.id").isNull().alias("no_id"),
                     F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments")))
    first = F.min_by(F.struct("conv_id", "turn", "index", "name", "arguments", "no_id"), F.struct("turn", "index", "name", "arguments"))
    calls = calls.groupBy("conv", "call_id").agg(first.alias("call"), F.count("*").alias("n")).select(
        "conv", "call_id", "call.*", F.when(F.col("call.no_id"), F.col("n")).otherwise(1).cast("int").alias("copies"))
    results = (messages.where("role = 'tool' AND tool_call_id IS NOT NULL").groupBy("conv", F.col("tool_call_id").alias("call_id"))
               .agg(F.min_by(F.struct("conv_id", F.col("turn").alias("result_turn"), "text"), F.struct("turn", "text")).alias("result"))
               .select("conv", "call_id", F.col("result.conv_id").alias("of"), "result.result_turn", F.col("result.text").alias("result")))
    named = calls.select("conv", F.col("call_id").alias("used"))
    unknown = (calls.select("conv", "call_id", F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias("used"))
               .join(named, ["conv", "used"], "left_anti").groupBy("conv", "call_id").agg(F.min("used").alias("unknown")))
    linked = (_ordered(calls).join(results, ["conv", "call_id"], "full").join(unknown, ["conv", "call_id"], "left")
              .select("conv", F.coalesce("conv_id", "of").alias("conv_id"), F.coalesce("turn", "result_turn").alias("turn"),
                      F.coalesce(F.col("key"), F.struct(F.col("result_turn").alias("turn"), F.lit(0).cast("long").alias("index"),
                                                        F.lit(0).cast("long").alias("behind"))).alias("key"),
                      F.coalesce("index", F.lit(0)).alias("index"),
                      F.when(~F.coalesce("no_id", F.lit(False)), F.col("call_id")).alias("call_id"), F.lit("tool").alias("role"), "name", "arguments", "result",
                      F.when(F.col("key").isNull(), "no such call").when(F.col("no_id"), "no id").when(F.col("circular"), "circular reference")
                      .when(F.col("unknown").isNotNull(), F.concat(F.lit("unknown reference "), "unknown")).alias("error"),
                      F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))).alias("copy")).drop("copy"))
    plain = messages.where("role IS NULL OR role <> 'tool' OR tool_call_id IS NULL").select(
        "conv", "conv_id", "turn", F.struct("turn", F.lit(-1).cast("long").alias("index"), F.lit(0).cast("long").alias("behind")).alias("key"),
        F.lit(-1).cast("long").alias("index"), F.lit(None).cast("string").alias("call_id"), "role",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"), F.col("text").alias("result"),
        F.lit(None).cast("string").alias("error"))

    placed = ["conv", "at_turn", "at_index", "behind", "turn", "index", "call_id"]

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_entry(*row, schemas) for row in
                    frame[["call_id", "role", "name", "arguments", "result", "error"]].astype(object).itertuples(index=False)]
            frame["entry"], frame["error"] = [row[0] for row in rows], [row[1] for row in rows]
            yield frame[["conv_id", *placed, "entry", "error"]]

    entries = linked.unionByName(plain).withColumns(
        {"at_turn": F.col("key.turn"), "at_index": F.col("key.index"), "behind": F.col("key.behind")}).drop("key")
    schema = entries.withColumn("entry", F.lit("")).select("conv_id", *placed, "entry", "error").schema
    numbered = sequence_key(entries.mapInPandas(write, schema), [F.col(c) for c in (*placed, "entry")], "place")
    starts = numbered.groupBy("conv").agg(F.min("place").alias("start"))
    return numbered.join(starts, "conv").select(
        "conv_id", (F.col("place") - F.col("start")).alias("position"), "turn", "call_id", "entry", "error")


def _entry(call_id, role, name, arguments, result, error, schemas: dict[str, dict]) -> tuple[str, str | None]:
    """An entry as canonical JSON, and what is wrong with it."""
    call_id, role, name, arguments, result, error = (None if pd.isna(x) else x for x in
                                                     (call_id, role, name, arguments, result, error))
    if call_id is None and error != "no id" or error == "no such call":
        entry = {"role": role, "content": result}
        return canonical(entry if call_id is None else entry | {"tool_call_id": call_id}), error
    try:
        values = json.loads(arguments or "{}", parse_constant=lambda x: x)
    except ValueError:
        values, error = arguments, error or "arguments are not JSON"
    else:
        error = error or (violation(values, schemas[name]) if name in schemas else "unknown tool")
    return canonical({"role": role, "tool_call_id": call_id, "name": name, "arguments": values, "result": result}), error
