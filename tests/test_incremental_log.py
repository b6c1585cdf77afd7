"""Day-by-day log maintenance equals a full rebuild, and reruns add nothing."""

import datetime as dt

from pyspark.sql import functions as F

from snaplog.plans import history, model
from snaplog.sources.tables import read_snapshots


def test_append_days_equals_rebuild_and_reruns_are_idempotent(spark, odd, scratch):
    store = f"{scratch}/store"
    got = history.append_days_to_log(spark, odd, log_dir=store)
    want = history.model.build_log(read_snapshots(spark, odd), history.PLAYLIST_PLAYS_LOG,
                                   history._playlist_ids(read_snapshots(spark, odd)))
    assert sorted(got.collect()) == sorted(want.collect())
    rows = model.usable_rows(read_snapshots(spark, odd))
    before = sorted(spark.read.parquet(f"{store}/log").collect())
    for day in (dt.date(2025, 3, 25), dt.date(2025, 3, 30), dt.date(2025, 3, 25)):
        history.append_day(store, spark, history.daily_totals(rows), day)
    assert sorted(spark.read.parquet(f"{store}/log").collect()) == before


def test_diff_of_one_day_equals_rebuilt_rows_of_that_day(spark, odd):
    got = sorted(history.diff_day_against_state(spark, odd).collect())
    full = history.model.build_log(read_snapshots(spark, odd), history.PLAYLIST_PLAYS_LOG,
                                   history._playlist_ids(read_snapshots(spark, odd)))
    want = sorted(full.where(F.to_date("ingest_timestamp") == F.lit("2025-03-31")).collect())
    assert got == want
