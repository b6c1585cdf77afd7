"""Edges of several jobs: empty parts, reruns, repeated field names and foreign CSV files."""

import json

import pytest

from snaplog.plans import history, incremental
from snaplog.sources.csv import read_csv
from tests.feeds import feed


@pytest.fixture()
def empty_feed(spark, scratch):
    feed(spark, []).write.parquet(f"{scratch}/snapshots.parquet")
    return scratch


def test_logs_of_an_empty_feed(spark, empty_feed):
    found = history.log_compression(spark, empty_feed).collect()
    assert len(found) == 4 and {(r.key_days, r.log_rows, r.kept_ratio) for r in found} == {(0, 0, None)}
    assert history.append_days_to_log(spark, empty_feed).count() == history.hot_cold_log_split(spark, empty_feed).count() == 0


def test_no_day_before_the_start(spark, odd):
    log = history.append_days_to_log(spark, odd, start="2025-01-01")
    assert log.count() == history.hot_cold_log_split(spark, odd, cutoff="2025-01-01").count() > 0


def test_second_ingest_assigns_nothing(spark, odd, scratch):
    assert incremental.incremental_ingest(spark, odd, f"{scratch}/store").count() > 0
    assert incremental.incremental_ingest(spark, odd, f"{scratch}/store").count() == 0


def test_backslashes_of_other_csv_files(spark, scratch):
    with open(f"{scratch}/other.csv", "w") as out:
        out.write("track\n\\\\N\n")
    assert read_csv(spark, f"{scratch}/other.csv", columns=["track"], null_marker="-", protected=False).first().track == "\\\\N"
