"""Cursor filters on a hand-built log: strict lower bound, inclusive upper bound, nulls."""

from datetime import datetime

import pytest

from tidemark.functions.watermarks import parse_watermark, parse_watermark_text, watermark_status
from tidemark.sources.scans import log_delta, scan_bootstrap, scan_incremental

ROWS = [
    (1, datetime(2024, 1, 14, 23, 59, 59), "before the watermark"),
    (2, datetime(2024, 1, 15, 0, 0, 0), "on the watermark"),
    (3, datetime(2024, 1, 15, 0, 0, 0, 1), "just after it"),
    (4, datetime(2024, 1, 15, 0, 0, 5), "tie"),
    (5, datetime(2024, 1, 15, 0, 0, 5), "tie"),
    (6, None, "no cursor"),
    (7, datetime(2024, 1, 16, 0, 0, 0), "on the upper bound"),
    (8, datetime(2024, 1, 16, 0, 0, 1), "after the upper bound"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, "id bigint, created_at timestamp_ntz, detail string")


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.mark.parametrize("stored,upper,expected", [
    (None, None, [1, 2, 3, 4, 5, 6, 7, 8]),
    ("", None, [1, 2, 3, 4, 5, 6, 7, 8]),
    (None, "2024-01-15 00:00:00", [1, 2, 6]),
])
def test_bootstrap(log, stored, upper, expected):
    assert ids(scan_bootstrap(log, stored, upper)) == expected


@pytest.mark.parametrize("mark,upper,expected", [
    ("2024-01-15 00:00:00", None, [3, 4, 5, 7, 8]),
    ("2024-01-15 00:00:00", "2024-01-16 00:00:00", [3, 4, 5, 7]),
    ("2024-01-16 00:00:01", None, []),
])
def test_increment(log, mark, upper, expected):
    assert ids(scan_incremental(log, mark, upper)) == expected


def test_session_time_zone_changes_nothing(spark, log):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert ids(log_delta(log, "created_at", "2024-01-15 00:00:00")) == [3, 4, 5, 7, 8]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bootstrap_refuses_a_stored_watermark(log):
    with pytest.raises(ValueError):
        scan_bootstrap(log, "2024-01-15 00:00:00")


@pytest.mark.parametrize("text,status,value", [
    ("2024-01-15 00:00:00", "ok", datetime(2024, 1, 15)),
    ("2024-01-15T00:00:00", "ok", datetime(2024, 1, 15)),
    ("  2024-01-15 00:00:00\n", "ok", datetime(2024, 1, 15)),
    ("", "none", None),
    ("   ", "none", None),
    (None, "none", None),
    ("None", "invalid", None),
    ("2024-13-45 00:00:00", "invalid", None),
    ("2024-01-15", "invalid", None),
])
def test_watermark_text(spark, text, status, value):
    from pyspark.sql import functions as F

    row = (spark.createDataFrame([(text,)], "w string")
           .select(parse_watermark(F.col("w")).alias("v"), watermark_status(F.col("w")).alias("s"))
           .first())
    assert row["s"] == status and row["v"] == value
    if status == "invalid":
        with pytest.raises(ValueError):
            parse_watermark_text(text)
    else:
        assert parse_watermark_text(text) == value
