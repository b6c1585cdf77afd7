"""The album feed model: album tables with album column names, same change semantics."""

from snaplog.plans.model import normalize
from snaplog.schemas import ALBUM_FEED, ALBUM_FEED_FIELDS
from pyspark.sql import types as T


def test_album_feed(spark):
    schema = T.StructType([T.StructField(n, t, True) for n, t in ALBUM_FEED_FIELDS])
    # Made-up album crawls: a rename on the second day, unchanged third day.
    base = dict(album_id="AL1", album_name="First", artwork_url="c", channel_id="UC1", views=10, num_tracks=2,
                video_id="v1", title="t", artist_name="a", image_url="i", track_title="tt", position=1)
    rows = [dict(base, timestp="2025-01-01T10:00:00"), dict(base, timestp="2025-01-02T10:00:00", album_name="Second"),
            dict(base, timestp="2025-01-03T10:00:00", album_name="Second"), dict(base, album_id=None,
                                                                                  timestp="2025-01-03T10:00:00")]
    df = spark.createDataFrame([tuple(r[n] for n, _ in ALBUM_FEED_FIELDS) for r in rows], schema)
    tables = normalize(df, fm=ALBUM_FEED)
    assert set(tables) == set(ALBUM_FEED.table_order)
    meta = tables["album_metadata_log"].orderBy("ingest_timestamp").collect()
    assert tables["album_metadata_log"].columns[:3] == ["album_id", "ingest_timestamp", "album_name"]
    assert [(r.album_id, r.album_name) for r in meta] == [(1, "First"), (1, "Second")]
    assert tables["albums"].collect()[0].source_id == "AL1"
    assert tables["album_plays_log"].count() == 1
