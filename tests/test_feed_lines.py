"""Line classification against a plain-Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierforge.schemas import FEED_BY_NAME
from tierforge.sources.feeds import classify_lines, type_codes

# Made-up field values: valid and broken integers, dates and timestamps,
# quotes, NUL bytes, spaces and text just over the length limit.
TOKENS = ["", "12", "-3", "+4", "007", " 7", "2147483648", "99999999999999999999",
          "2024-01-05", "2024-02-30", "2024-1-5", "2024-01-05 10:11:12", "2024-01-05 25:00:00",
          "abc", '"X', ' Jr"', "\x00\x00", "x" * 50, "y" * 51, "Ünïcödé"]

LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def _fits(value: str, code: str) -> bool:
    if code in LIMITS:
        return (re.fullmatch(r"-?[0-9]+", value) is not None
                and -LIMITS[code] <= int(value) < LIMITS[code])
    if code == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False
        try:
            dt.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    if code == "timestamp":
        for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
                             (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
                              "%Y-%m-%d %H:%M:%S")):
            if re.fullmatch(pattern, value):
                try:
                    dt.datetime.strptime(value, fmt)
                    return True
                except ValueError:
                    return False
        return False
    return len(value) <= 50


def expected_reason(line: str, feed: str):
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    codes = type_codes(FEED_BY_NAME[feed])
    if len(fields) != len(codes):
        return "field_count"
    for value, code in zip(fields, codes):
        if value != "" and not _fits(value, code):
            return "too_long" if code == "text" else "type"
    return None


line_strategy = st.tuples(
    st.sampled_from(["sales_details", "cust_info", "prd_info", "LOC_A101"]),
    st.lists(st.sampled_from(TOKENS), min_size=1, max_size=11),
    st.sampled_from(["", "\r", "\r\r"]))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(line_strategy, min_size=1, max_size=60))
def test_classification_matches_plain_rules(spark, lines):
    rows, want = [], {}
    for i, (feed, fields, ending) in enumerate(lines):
        line = ",".join(fields) + ending
        rows.append((i + 2, dt.datetime(2025, 10, 1), f"incoming/2025-10-01/x/{feed}_0000.csv",
                     i + 2, line))
        text = line[:-1] if line.endswith("\r") else line
        if text != "":
            want[i + 2] = expected_reason(line, feed)
    df = spark.createDataFrame(
        rows, "line_id long, delivered_at timestamp_ntz, file_path string, line_no int, line string")
    got = {r.line_id: r.reason for r in classify_lines(df).collect()}
    assert got == want
