"""Comma-separated feed files, read by column position with the bronze layouts.

Files are read as text lines and checked with the same rules as delivered
lines (``sources.feeds``): the header line is skipped, one final carriage
return is removed, fields are split on every comma (quotes are plain text) and
an empty field is NULL. A file with more than ``max_errors`` bad lines is
refused with ``FeedRejected``; otherwise its bad lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.schemas import Feed
from tierforge.sources.feeds import fault_reason, fields, line_text, type_codes, typed_columns


class FeedRejected(ValueError):
    """A feed file has more bad lines than allowed."""


# A feed file is named <feed>.csv or <feed>_<digits>.csv; the name may also
# be a folder holding the file's parts.
_FEED_IN_PATH = r"([^/=]+?)(?:_[0-9]+)?\.csv(?:/|$)"
_FEED_FILE = r"^(.*?\.csv)(?:/|$)"


def feed_file_lines(spark: SparkSession, path: str, feeds: list[Feed]) -> DataFrame:
    """Data lines of every feed file under ``path``: file, feed, raw line, text, fault reason.

    The header is recognised by its text: the layout's column names, compared
    case-insensitively. Files of other feeds are ignored. The parts of a file
    count as that one file.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    decoded = F.url_decode(F.col("_metadata.file_path"))
    feed = F.regexp_extract(decoded, _FEED_IN_PATH, 1)
    codes = F.create_map(*[x for f in feeds for x in (
        F.lit(f.name), F.array(*[F.lit(c) for c in type_codes(f)]))])
    headers = F.create_map(*[x for f in feeds for x in (
        F.lit(f.name), F.lit(",".join(f.schema.fieldNames()).lower()))])
    lines = (raw.select(F.regexp_extract("_metadata.file_path", _FEED_FILE, 1).alias("file_path"), feed.alias("feed"),
                        F.col("value").alias("line"), line_text(F.col("value")).alias("text"))
             .where(F.col("feed").isin(*[f.name for f in feeds]) & (F.col("text") != "")
                    & (F.lower(F.col("text")) != headers[F.col("feed")])))
    return lines.withColumn("reason", fault_reason(fields(F.col("text")), codes[F.col("feed")]))


def read_feed(spark: SparkSession, path: str, feed: Feed, max_errors: int = 10) -> DataFrame:
    """Typed rows of the feed's files under ``path``; raises when a file has too many bad lines."""
    lines = feed_file_lines(spark, path, [feed])
    refused = (lines.groupBy("file_path")
               .agg(F.count_if(F.col("reason").isNotNull()).alias("bad"))
               .where(F.col("bad") > max_errors).collect())
    if refused:
        detail = ", ".join(f"{r.file_path} ({r.bad} bad lines)" for r in refused)
        raise FeedRejected(f"{feed.name}: more than {max_errors} bad lines in {detail}")
    return (lines.where(F.col("reason").isNull())
            .select(*typed_columns(feed, fields(F.col("text")))))


def feed_file_report(spark: SparkSession, path: str, feeds: list[Feed],
                     max_errors: int = 10) -> DataFrame:
    """Per feed file under ``path``: data lines, bad lines and whether a load would accept it."""
    lines = feed_file_lines(spark, path, feeds)
    return (lines.groupBy("file_path", "feed").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("bad_lines"))
        .withColumn("status", F.when(F.col("bad_lines") > max_errors, "refused")
                    .otherwise("accepted")))
