"""Calendar helpers: period starts, Monday weeks and age buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaplog.functions.time import check_granularity, monday_of, parse_observation_time, period_start
from snaplog.plans.history import age_bucket_start


def test_period_starts(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 5, 13, 45, 7, 123456),)], "t timestamp_ntz")
    row = df.select(*[period_start("t", g).alias(g) for g in ("hour", "day", "week", "month")]).first()
    assert row.hour == dt.datetime(2025, 3, 5, 13) and row.day == dt.datetime(2025, 3, 5)
    assert row.week == dt.datetime(2025, 3, 3) and row.month == dt.datetime(2025, 3, 1)
    with pytest.raises(ValueError):
        check_granularity("fortnight")


def test_monday_and_age_buckets(spark):
    days = [dt.date(2025, 3, 2), dt.date(2025, 3, 3), dt.date(2025, 3, 9), dt.date(2025, 3, 21), dt.date(2025, 3, 22),
            dt.date(2024, 6, 19), dt.date(2024, 6, 20)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: (r.monday, r.bucket) for r in df.select(
        "d", monday_of("d").alias("monday"), age_bucket_start(F.col("d"), dt.date(2025, 6, 20)).alias("bucket")).collect()}
    assert got[dt.date(2025, 3, 2)][0] == dt.date(2025, 2, 24)
    assert got[dt.date(2025, 3, 9)][0] == dt.date(2025, 3, 3)
    assert got[dt.date(2025, 3, 22)][1] == dt.date(2025, 3, 22)      # within 90 days: daily
    assert got[dt.date(2025, 3, 21)][1] == dt.date(2025, 3, 17)      # older: its Monday week
    assert got[dt.date(2024, 6, 20)][1] == dt.date(2024, 6, 20)      # week cut at the 365-day boundary
    assert got[dt.date(2024, 6, 19)][1] == dt.date(2024, 6, 1)       # older still: its month


def test_times_match_exactly(spark):
    texts = ["2031-05-06T07:08:09", "2031-05-06T07:08:09\n", " 2031-05-06 07:08:09", "2031-02-30 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_observation_time("s").alias("t"))
    assert [r.t for r in df.collect()] == [dt.datetime(2031, 5, 6, 7, 8, 9), None, None, None, None]
