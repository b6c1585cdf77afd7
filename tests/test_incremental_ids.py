"""Stable ids: reruns assign nothing, merges are idempotent, ids and keys stay unique."""

from collections import Counter

from pyspark.sql import functions as F

from snaplog.plans import incremental
from snaplog.sources.tables import read_snapshots, read_table


def test_rerun_assigns_nothing_and_merge_is_idempotent(spark, odd, scratch):
    store = f"{scratch}/store"
    incremental.copy_store(spark, odd, store)
    feed = read_snapshots(spark, odd)
    first = incremental.ingest_batch_ids(spark, feed, store).collect()
    assert first
    merged_once = Counter(tuple(r) for r in incremental.read_store(spark, store).collect())
    second = incremental.ingest_batch_ids(spark, feed, store).collect()
    assert second == []
    merged_twice = Counter(tuple(r) for r in incremental.read_store(spark, store).collect())
    assert merged_once == merged_twice
    rows = list(merged_twice)
    assert len({(e, i) for e, i, _, _ in rows}) == len(rows)
    assert len({(e, s, k) for e, _, s, k in rows}) == len(rows)


def test_new_ids_follow_the_largest_stored_id(spark, odd, scratch):
    got = incremental.incremental_ingest(spark, odd, store_dir=f"{scratch}/store")
    for entity, table in [("playlist", "known_playlists"), ("user", "known_users"),
                          ("media_item", "known_media"), ("artist", "known_artists")]:
        top = read_table(spark, odd, table).agg(F.max("id")).first()[0]
        ids = sorted(r.new_id for r in got.where(F.col("entity") == entity).collect())
        assert ids == list(range(top + 1, top + 1 + len(ids)))
