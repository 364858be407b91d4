"""Date rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierforge.functions.text import col

# Order dates outside this range are suspicious.
ORDER_DATE_MIN = _dt.date(1900, 1, 1)
ORDER_DATE_MAX = _dt.date(2050, 1, 1)


def int_to_date(c: str | Column, guard: bool = True) -> Column:
    """yyyyMMdd integer -> DATE.

    With ``guard``, 0 or a value whose decimal text is not 8 characters long
    gives NULL. Text that does not form a calendar date gives NULL too.
    """
    c = col(c)
    text = c.cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    if not guard:
        return parsed
    return F.when((c == 0) | (F.length(text) != 8), F.lit(None).cast("date")).otherwise(parsed)


def start_of_day(c: str | Column) -> Column:
    """The timestamp at midnight of its day (stays TIMESTAMP_NTZ)."""
    return col(c).cast("date").cast("timestamp_ntz")


def null_after(c: str | Column, limit: _dt.date | _dt.datetime) -> Column:
    """NULL when the date lies after ``limit``; otherwise the date."""
    limit_date = limit.date() if isinstance(limit, _dt.datetime) else limit
    c = col(c)
    return F.when(c > F.lit(limit_date), F.lit(None).cast("date")).otherwise(c)


def day_before(c: str | Column) -> Column:
    """Midnight of the day before the timestamp's day."""
    return F.date_sub(col(c).cast("date"), 1).cast("timestamp_ntz")
