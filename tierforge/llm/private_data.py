"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

====================  ==========================================================
email, ip             pattern; the parts of an address are at most 255
card                  12 to 19 digits that pass the Luhn check
phone                 a plus sign and 9 to 15 digits
iban                  an account number as long as its country's are, whose
                      remainder by 97 is 1
local_phone           ten digits grouped 3-3-4 without country code
====================  ==========================================================

Within a kind, spans are the leftmost matches that do not overlap; a match that
fails its check is dropped and not tried again in another length. Account numbers
have one length each, and are tried wherever one could start. Every span
starts with the score of its kind, and a word such as "card" or "call" shortly
before it adds to that. Spans at or above ``threshold`` count: the first five
kinds always do, a local number only next to such a word. Local numbers and
accounts inside another span are dropped.

Everything is built-in SQL functions. Positions are code points, with the end
exclusive. The patterns neither step back nor start again inside a run of
characters, and no step for a match looks at the whole text or copies all spans before, so
texts of many megabytes, and with very many matches, take about linear time. A NULL text has no
spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
GROUP = 64  # numbers that are added up one by one
CONTEXT_MATCHES = CONTEXT_CHARS // 2  # matches take at least two characters
CHUNK = 1000  # characters of a text that are looked at to cut a piece out


@dataclass(frozen=True)
class Kind:
    name: str
    needs: str  # cheap test that a text with such a span passes
    pattern: str
    check: str  # SQL condition on the match {m}
    score: float
    context: str  # words that raise the score, as a pattern
    # The pattern's own length if it captures the match in a lookahead, so that the next may start inside.
    step: int | None = None


_DIGITS = "regexp_replace({m}, '[^0-9]', '')"
_LUHN = (f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> int(d) * (1 + i % 2)),"
         " 0L, (sum, d) -> sum + d div 10 + d % 10) % 10 = 0")
# The first four characters move to the end and letters count from 10.
_MOD_97 = ("aggregate(split(substr(replace({m}, ' ', ''), 5) || substr({m}, 1, 4), ''), 0, (r, c) ->"
           " CASE WHEN c <= '9' THEN (r * 10 + int(c)) % 97 ELSE (r * 100 + ascii(c) - 55) % 97 END) = 1")
# Characters of an account number by country, spaces not counted.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, countries in _IBAN_COUNTRIES.items())
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"

BASE_KINDS = (
    Kind("email", "contains(text, '@')",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9, "e-?mail|contact|write"),
    Kind("ip", "text RLIKE '[0-9][.][0-9]'", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         rf"{{m}} RLIKE r'^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$'", 0.6, "ip|address|host|server"),
    Kind("card", "text RLIKE '[0-9][ -]?[0-9]'", r"[0-9](?:[ -]?+[0-9])++",
         f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_LUHN}", 0.7, "card|visa|master|credit|debit|pay"),
    Kind("phone", "contains(text, '+')", r"\+[0-9][ ().0-9-]+[0-9]",
         f"length({_DIGITS}) BETWEEN 9 AND 15", 0.6, "phone|tel|call|mobile|fax"),
)
ADDED_KINDS = (
    Kind("iban", "text RLIKE '[A-Z]{2}[0-9]{2}'",
         rf"(?<![A-Za-z0-9])(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}",
         _MOD_97, 0.8, "iban|account|bank", step=2),
    Kind("local_phone", "text RLIKE '[0-9]{3}[ .-][0-9]{4}'",
         r"(?<![0-9.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
         "true", 0.3, "phone|tel|call|mobile|fax"),
)


KINDS = BASE_KINDS + ADDED_KINDS
_SPAN = "struct<start: int, order: int, kind: string, end: int, value: string, score: double>"


def _let(name: str, value: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for ``value``, evaluated once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _running(numbers: str, first: str, combine: str) -> str:
    """SQL for the array of what the numbers before each number come to.

    ``combine`` takes the result so far, a, and the next number, b. Spark copies the result at every step
    of an aggregation, so numbers are combined in groups, and the groups' results likewise.
    """
    group, groups = f"slice(numbers, g * {GROUP} + 1, {GROUP})", f"sequence(0, size(numbers) div {GROUP})"
    onwards = f"(found, b) -> concat(found, transform(array(found[size(found) - 1]), a -> {combine}))"
    totals = f"transform({groups}, g -> aggregate({group}, {first}, (a, b) -> {combine}))"
    return _let("numbers", numbers, _let("starts", f"aggregate({totals}, array({first}), {onwards})", f"""flatten(transform({groups},
        g -> slice(aggregate({group}, array(starts[g]), {onwards}), 1, size({group}))))"""))


def _proposed(kind: Kind) -> str:
    """SQL for the spans of one kind in ``text`` that pass its check.

    Splitting by the pattern gives what lies between the matches, so adding up
    lengths gives the positions.
    """
    pattern = f"r'{kind.pattern}'"
    group, passed = (0, "x.value") if kind.step is None else (1, f"left(x.value, {kind.step})")
    matches = (f"zip_with(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, {group}),"
               " (gap, m) -> struct(gap AS gap, m AS value))")
    lengths = f"transform(matches, x -> length(x.gap) + coalesce(length({passed}), 0))"
    placed = "transform(matches, (x, i) -> struct(before[i] + length(x.gap) AS start, i AS i, x.value AS value))"
    context = f"""array_join(transform(slice(matches, greatest(m.i - {CONTEXT_MATCHES}, 0) + 1, least(m.i, {CONTEXT_MATCHES})),
        x -> right(x.gap, {CONTEXT_CHARS}) || {passed}), '') || right(matches[m.i].gap, {CONTEXT_CHARS})"""
    spans = f"""transform(filter({placed}, x -> x.value IS NOT NULL AND {kind.check.format(m="x.value")}), m -> struct(
        m.start AS start, {KINDS.index(kind)} AS order, '{kind.name}' AS kind, m.start + length(m.value) AS end, m.value AS value,
        {kind.score}D + CASE WHEN right({context}, {CONTEXT_CHARS}) RLIKE '(?i)(?:{kind.context})'
                             THEN {CONTEXT_SCORE}D ELSE 0D END AS score))"""
    found = _let("matches", matches, _let("before", _running(lengths, "0", "a + b"), spans))
    return f"CASE WHEN {kind.needs} THEN {found} ELSE CAST(array() AS array<{_SPAN}>) END"


def _without_overlaps(spans: str) -> str:
    """SQL for sorted spans without the added kinds' that overlap one of a base kind.

    Such a base span starts before and ends behind the added one's start, or starts before its end.
    """
    base, far = f"x.order < {len(BASE_KINDS)}", str((1 << 31) - 1)
    reach = _running(f"transform(spans, x -> CASE WHEN {base} THEN x.end ELSE 0 END)", "0", "greatest(a, b)")
    following = _running(f"reverse(transform(spans, x -> CASE WHEN {base} THEN x.start ELSE {far} END))", far, "least(a, b)")
    return _let("spans", spans, _let("reach", reach, _let("following", f"reverse({following})", f"""filter(spans,
        (x, i) -> {base} OR (x.start >= reach[i] AND x.end <= following[i]))""")))


def find_spans(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the column ``spans``: start, order, kind, end, value and score of each span, by start.

    A column ``spans`` of the input is replaced.
    """
    base = ", ".join(_proposed(kind) for kind in BASE_KINDS)
    added = ", ".join(_proposed(kind) for kind in ADDED_KINDS)
    both = f"sort_array(concat(spans, filter(__added, a -> a.score >= {threshold}D)))"
    return (docs.withColumns({"spans": F.expr(f"concat({base})"), "__added": F.expr(f"concat({added})")})
            .withColumn("spans", F.expr(f"CASE WHEN size(__added) > 0 THEN {_without_overlaps(both)} ELSE sort_array(spans) END"))
            .drop("__added"))


def redact(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets.

    What lies between spans is cut out of short chunks of the text.
    """
    end = "struct(length(text) AS start, 0 AS order, '' AS kind, length(text) + 1 AS end, '' AS value, 0D AS score)"
    first, last = f"done[i] div {CHUNK}", f"greatest(x.start - 1, done[i]) div {CHUNK}"
    between = (f"substring(array_join(slice(chunks, int({first}) + 1, int({last} - {first}) + 1), ''),"
               f" done[i] % {CHUNK} + 1, greatest(x.start - done[i], 0))")
    pieces = f"""transform(hidden, (x, i) -> CASE WHEN x.end <= done[i] THEN ''
        ELSE {between} || CASE WHEN x.kind = '' THEN '' ELSE '[' || upper(x.kind) || ']' END END)"""
    text = _let("hidden", f"concat(spans, array({end}))", _let(
        "done", _running("transform(hidden, x -> x.end)", "0", "greatest(a, b)"), _let(
            "chunks", f"regexp_extract_all(text, '(?s).{{1,{CHUNK}}}', 0)", f"array_join({pieces}, '')")))
    return (find_spans(docs, threshold).withColumn("text", F.expr(f"CASE WHEN size(spans) > 0 THEN {text} ELSE text END"))
            .drop("spans"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind and written as kind:start:end."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["order"] < len(BASE_KINDS))
    counts = [F.expr(f"size(filter(spans, x -> x.kind = '{kind.name}'))").cast("long").alias(f"n_{kind.name}")
              for kind in BASE_KINDS]
    return find_spans(docs).select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                                   written(F.col("spans")).alias("spans"))
