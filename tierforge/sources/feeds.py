"""Delivered CSV feeds held as raw text lines (one row per file line).

Each line is classified against its feed's bronze schema with native string
expressions: the feed comes from the file name, line 1 is the header, one final
carriage return is removed, fields are split on every comma (quotes are plain
text), and every non-empty field must fit its column type. Accepted lines are
typed into bronze rows with the same expressions, so classification and
loading can never disagree.

Rules per type: integers are an optional '-' and decimal digits within the
column type's range; dates are yyyy-MM-dd; timestamps are yyyy-MM-dd or
yyyy-MM-dd HH:mm:ss; text holds at most ``TEXT_LIMIT`` characters. An empty
field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.schemas import FEEDS, TEXT_LIMIT, Feed

# A file with more bad lines is refused as a whole.
MAX_BAD_LINES = 10

FIELD_COUNT = "field_count"
TYPE = "type"
TOO_LONG = "too_long"

_INT_RE = r"\A-?[0-9]+\z"
_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_QUOTABLE_RE = rf',(?:"[^"]*+(?:""[^"]*+){{0,{TEXT_LIMIT}}}+"|(?!")[^,]*+)(?=,|\z)'
_TS_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def feed_name(file_path: Column) -> Column:
    """File name without '_<digits>.csv', e.g. 'cust_info'."""
    return F.regexp_extract(file_path, r"([^/]+)_[0-9]+\.csv$", 1)


def line_text(line: Column) -> Column:
    """The line with one final carriage return removed."""
    return F.regexp_replace(line, "\r\\z", "")


def fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def quoted_fields(text: Column) -> Column:
    """The fields if double quotes can enclose them, without the quotes around them.

    An enclosed field may hold commas, and two quotes stand for one. NULL if a field that
    starts with a quote does not end with one before the next comma or the line's end,
    or holds more quotes than a field may have characters.
    """
    marked = F.concat(F.lit(","), text)  # so that every field starts behind a comma
    found = F.regexp_extract_all(marked, F.lit(_QUOTABLE_RE), F.lit(0))
    inner = F.transform(found, lambda f: F.when(
        F.startswith(f, F.lit(',"')), F.replace(F.substring(f, F.lit(3), F.length(f) - 3), F.lit('""'), F.lit('"')))
        .otherwise(F.substring(f, F.lit(2), F.length(f))))
    return F.when(F.array_join(found, "") == marked, inner)


def _field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based) as text, NULL when empty or absent."""
    v = F.get(arr, i)
    return F.when(v != "", v)


def _typed(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.TimestampNTZType)):
        return v.try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(v, "yyyy-MM-dd")
    return v


_TYPE_CODES = {T.LongType: "bigint", T.IntegerType: "int", T.DateType: "date",
               T.TimestampNTZType: "timestamp",
               T.StringType: "text"}


def type_codes(feed: Feed) -> list[str]:
    """The feed's column types as short codes, in column order."""
    return [_TYPE_CODES[type(f.dataType)] for f in feed.schema.fields]


def _field_fault(value: Column, code: Column) -> Column:
    """NULL when one field fits its type code; else 'type' or 'too_long'."""
    v = F.when(value != "", value)
    is_int = v.rlike(_INT_RE)
    fits = (F.when(code == "bigint", is_int & v.try_cast("bigint").isNotNull())
            .when(code == "int", is_int & v.try_cast("int").isNotNull())
            .when(code == "date", v.rlike(_DATE_RE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull())
            .when(code == "timestamp", v.rlike(_TS_RE) & v.try_cast("timestamp_ntz").isNotNull())
            .otherwise(F.length(v) <= TEXT_LIMIT))
    kind = F.when(code == "text", F.lit(TOO_LONG)).otherwise(F.lit(TYPE))
    return F.when(v.isNotNull() & ~fits, kind)


def fault_reason(arr: Column, codes: Column) -> Column:
    """NULL for a good line, else 'field_count', or the fault of the first bad field.

    One lambda checks every field against its type code, so the expression
    stays the same size whatever the number of feeds and columns.
    """
    pairs = F.arrays_zip(arr.alias("v"), codes.alias("t"))
    faults = F.transform(pairs, lambda p: _field_fault(p["v"], p["t"]))
    first_fault = F.get(F.filter(faults, lambda x: x.isNotNull()), 0)
    return F.when(F.size(arr) != F.size(codes), F.lit(FIELD_COUNT)).otherwise(first_fault)


def typed_columns(feed: Feed, arr: Column) -> list[Column]:
    """The bronze columns of ``feed`` parsed from a field array (valid lines only)."""
    return [_typed(_field(arr, i), f.dataType).cast(f.dataType).alias(f.name)
            for i, f in enumerate(feed.schema.fields)]


def typed_sql(feed: Feed, values: str = "split(text, ',', -1)") -> str:
    """The same columns as SQL over the column ``text``, or over an array of fields."""
    return ", ".join(f"try_cast(nullif(get({values}, {i}), '') AS {f.dataType.simpleString()}) AS {f.name}"
                     for i, f in enumerate(feed.schema))


def codes_of_feed(feed: Column) -> Column:
    """The type codes of the named feed's columns."""
    return F.create_map(*[x for f in FEEDS for x in (F.lit(f.name), F.array(*[F.lit(c) for c in type_codes(f)]))])[feed]


def classify_lines(feed_lines: DataFrame) -> DataFrame:
    """Every data line of every known feed with its fault reason.

    Columns: line_id, delivered_at, file_path, feed, line_no, line, text,
    reason (NULL when the line is accepted), status ('ok' or 'bad').
    Header lines and lines empty after the carriage return is removed are dropped.
    """
    feed = feed_name(F.col("file_path"))
    text = line_text(F.col("line"))
    base = (feed_lines
            .select("line_id", "delivered_at", "file_path", "line_no", "line",
                    feed.alias("feed"), text.alias("text"))
            .where((F.col("line_no") != 1) & (F.col("text") != "")
                   & F.col("feed").isin(*[f.name for f in FEEDS])))
    reason = fault_reason(fields(F.col("text")), codes_of_feed(F.col("feed")))
    return (base.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("bad")))


def file_bad_counts(classified: DataFrame) -> DataFrame:
    """Per file: feed, delivered_at, ok and bad line counts (map-side combined)."""
    return (classified.groupBy("file_path", "feed", "delivered_at")
            .agg(F.count_if(F.col("status") == "ok").cast("long").alias("ok_lines"),
                 F.count_if(F.col("status") == "bad").cast("long").alias("bad_lines")))


def refusal(bad_lines: Column) -> Column:
    """The error of a file with too many bad lines, else NULL."""
    return F.when(bad_lines > MAX_BAD_LINES, F.concat(
        bad_lines.cast("string"), F.lit(f" bad lines exceed the limit of {MAX_BAD_LINES}")))


def refused_files(lines: DataFrame) -> DataFrame:
    """Every file with too many bad lines, with its error."""
    return file_bad_counts(lines).withColumn("error", refusal(F.col("bad_lines"))).where(F.col("error").isNotNull())


def of_accepted_files(lines: DataFrame) -> DataFrame:
    """The good lines of every file with at most ``MAX_BAD_LINES`` bad ones."""
    refused = (lines.where(F.col("reason").isNotNull()).groupBy("file_path").count()
               .where(F.col("count") > MAX_BAD_LINES))
    return lines.where(F.col("reason").isNull()).join(refused, "file_path", "left_anti")


def earliest_copies(lines: DataFrame) -> DataFrame:
    """One line per text: the one delivered first, then the smallest line_id.

    A text repeated a million times reaches the shuffle once per map task.
    """
    kept = lines.groupBy("text").agg(F.min_by("line_id", F.struct("delivered_at", "line_id")).alias("line_id"))
    return lines.join(kept.select("line_id"), "line_id", "left_semi")


def typed_rows(classified: DataFrame, feed: Feed, extra: list[str] | None = None) -> DataFrame:
    """Accepted lines of one feed as typed bronze rows (plus ``extra`` line columns)."""
    extra = extra or []
    ok = classified.where((F.col("feed") == feed.name) & (F.col("status") == "ok"))
    return ok.select(*extra, *typed_columns(feed, fields(F.col("text"))))
