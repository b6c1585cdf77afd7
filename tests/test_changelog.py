"""Change-log semantics on hand-made feeds, through the in-memory normalisation call."""

import pytest

from snaplog.plans.model import normalize
from tests.feeds import feed

D1, D2, D3, D4 = "2031-09-14", "2031-09-15", "2031-09-16", "2031-09-17"


def test_empty_feed_gives_empty_typed_tables(spark):
    tables = normalize(feed(spark, []))
    assert len(tables) == 8
    for df in tables.values():
        assert df.count() == 0


def test_bad_granularity_rejected_before_work(spark):
    with pytest.raises(ValueError):
        normalize(feed(spark, []), granularity="fortnight")


def test_log_is_stable_under_its_own_reapplication(spark):
    rows = [dict(timestp=f"{d}T10:00:00", views=v) for d, v in [(D1, 1), (D2, 1), (D3, 2), (D4, 2)]]
    from snaplog.operators.changelog import change_log
    from snaplog.plans.model import usable_rows
    once = change_log(usable_rows(feed(spark, rows)), ["playlist_id"], ["plays"])
    twice = change_log(once.withColumnRenamed("ingest_timestamp", "t"), ["playlist_id"], ["plays"])
    assert sorted(once.collect()) == sorted(twice.collect())
