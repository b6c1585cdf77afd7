"""Feeds without a usable time: bounds are NULL with 0 rows, and the day spine is empty."""

from snaplog.plans import activity
from tests.feeds import feed


def test_no_usable_times(spark, monkeypatch, scratch):
    # Made-up rows whose times are all unusable.
    df = feed(spark, [dict(timestp="N/A"), dict(timestp=None), dict(timestp="2025-02-30T10:00:00")])
    monkeypatch.setattr(activity, "read_snapshots", lambda spark, d: df)
    bounds = activity.time_bounds(spark, scratch).collect()
    assert [(r.first_ts, r.last_ts, r.rows) for r in bounds] == [(None, None, 0)]
    assert activity.day_spine(spark, scratch).count() == 0
    assert activity.crawl_gaps(spark, scratch).count() == 0
    assert activity.quarantine_snapshot_rows(spark, scratch).where("reason = 'bad_time'").count() == 3
