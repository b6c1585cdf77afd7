"""Source-keyed playlist ids: a key stored under another source is new for this one."""

from snaplog.plans.incremental import source_playlist_ids
from tests.feeds import feed


def test_second_source_ids(spark):
    # Made-up stored ids: K1 known under SPOTIFY, K2 only under YOUTUBE.
    stored = spark.createDataFrame([(5, "SPOTIFY", "K1"), (9, "YOUTUBE", "K2"), (7, "SPOTIFY", "K9")],
                                   "id bigint, source string, source_id string")
    rows = [dict(playlist_id=k, timestp="2025-03-01T10:00:00") for k in ("K1", "K2", "K3", "K2")]
    got = {r.source_id: (r.id, r.source) for r in source_playlist_ids(feed(spark, rows), stored, "SPOTIFY").collect()}
    assert got == {"K1": (5, "SPOTIFY"), "K2": (10, "SPOTIFY"), "K3": (11, "SPOTIFY")}
