"""The removal forecast, measured on a week it has not seen."""

import datetime as dt

from snaplog.plans.forecast import last_lists, listed_days, removal_chances, removal_forecast, with_outcome
from snaplog.sources.tables import read_snapshots
from tests.feeds import feed

START = dt.date(2025, 3, 31)


def test_removed_videos_rank_above_kept_ones(spark, sf001):
    listed = listed_days(read_snapshots(spark, sf001))
    rated = removal_forecast(spark, sf001)
    assert rated.where("p_removed is null or p_removed < 0 or p_removed > 1").count() == 0
    assert rated.count() == last_lists(listed, START).count()
    found = with_outcome(rated, listed, START).collect()
    removed, kept = ([r.p_removed for r in found if r.removed == flag] for flag in (1, 0))
    ahead = sum((a > b) + (a == b) / 2 for a in removed for b in kept) / (len(removed) * len(kept))
    assert len(found) > 300 and ahead >= 0.8


def test_later_rows_have_no_bearing(spark):
    rows = [dict(timestp="2025-03-30 08:00:00", video_id=v, position=p) for v, p in (("a", 1), ("b", None))]
    later = [dict(timestp="2025-04-02 08:00:00", video_id="c")]
    for found in (rows, rows + later):
        chances = removal_chances(listed_days(feed(spark, found)), START).collect()
        assert sorted((r.video_id, r.p_removed) for r in chances) == [("a", 0.5), ("b", 0.5)]
    assert removal_chances(listed_days(feed(spark, [])), START).count() == 0
