"""Stable ids across loads: reuse stored ids, number new keys after the largest one.

Stored dimensions hold ``(id, source, source_id)`` (artists: ``(id, name)``).
A feed key is known when an equal string is stored under the feed's source
(artists match on the exact name).  New keys are numbered densely from the
entity's largest stored id plus one, in binary key order.  The new ids are
materialised before they are appended, so the result does not change when
the store does, and a rerun finds every key known and assigns nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.operators.ids import dense_ids
from snaplog.operators.quality import union_all
from snaplog.schemas import SOURCE_YOUTUBE
from snaplog.session import materialize, work_dir
from snaplog.sources.tables import read_snapshots, read_table


@dataclass(frozen=True)
class StoredDimension:
    entity: str
    table: str            # stored table name
    feed_column: str
    key_column: str       # 'source_id' or 'name'
    has_source: bool


STORED_DIMENSIONS = (
    StoredDimension("playlist", "known_playlists", "playlist_id", "source_id", True),
    StoredDimension("user", "known_users", "channel_id", "source_id", True),
    StoredDimension("media_item", "known_media", "video_id", "source_id", True),
    StoredDimension("artist", "known_artists", "artist_name", "name", False),
)


def new_keys(feed: DataFrame, stored: DataFrame, dim: StoredDimension, source: str = SOURCE_YOUTUBE) -> DataFrame:
    """Distinct non-NULL feed keys with no stored row (same source, exact string)."""
    keys = feed.select(F.col(dim.feed_column).alias("natural_key")).where(F.col("natural_key").isNotNull()).distinct()
    known = stored.where(F.col("source") == source) if dim.has_source else stored
    known = known.select(F.col(dim.key_column).alias("natural_key"))
    return keys.join(known, "natural_key", "left_anti")


def assign_new_ids(feed: DataFrame, stored: DataFrame, dim: StoredDimension) -> DataFrame:
    """``(entity, natural_key, new_id)`` for the feed's unknown keys, materialised."""
    top = stored.agg(F.max("id")).first()[0] or 0
    ids = dense_ids(new_keys(feed, stored, dim), "natural_key", start=top + 1)
    return materialize(ids.df.select(F.lit(dim.entity).alias("entity"), "natural_key", F.col("id").alias("new_id")))


def stored_rows(new_ids: DataFrame, dim: StoredDimension, source: str = SOURCE_YOUTUBE) -> DataFrame:
    """New ids in the stored dimension's own layout."""
    if dim.has_source:
        return new_ids.select(F.col("new_id").alias("id"), F.lit(source).alias("source"),
                              F.col("natural_key").alias("source_id"))
    return new_ids.select(F.col("new_id").alias("id"), F.col("natural_key").alias("name"))


def copy_store(spark: SparkSession, tables_dir: str, store_dir: str) -> None:
    """Start a writable store from the stored dimensions of a data folder; a store that exists stays."""
    for dim in STORED_DIMENSIONS:
        read_table(spark, tables_dir, dim.table).write.mode("ignore").parquet(f"{store_dir}/{dim.table}")


def ingest_batch_ids(spark: SparkSession, feed: DataFrame, store_dir: str) -> DataFrame:
    """Assign and append ids for one feed batch; returns the ids assigned now.

    Each entity's new ids are appended in one write.  After a stop, a rerun
    sees the entities already appended as known and numbers only the rest,
    so no id is assigned twice.
    """
    assigned = []
    for dim in STORED_DIMENSIONS:
        path = f"{store_dir}/{dim.table}"
        new = assign_new_ids(feed, spark.read.parquet(path), dim)
        stored_rows(new, dim).write.mode("append").parquet(path)
        assigned.append(new)
    return union_all(assigned)


def incremental_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ids for the feed's keys that the stored dimensions do not know yet."""
    store_dir = store_dir or work_dir(spark, "dimensions")
    copy_store(spark, tables_dir, store_dir)
    return ingest_batch_ids(spark, read_snapshots(spark, tables_dir), store_dir)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored dimensions as one table ``(entity, id, source, source_id)``."""
    parts = []
    for dim in STORED_DIMENSIONS:
        df = spark.read.parquet(f"{store_dir}/{dim.table}")
        source = F.col("source") if dim.has_source else F.lit(None).cast("string")
        parts.append(df.select(F.lit(dim.entity).alias("entity"), "id", source.alias("source"),
                               F.col(dim.key_column).alias("source_id")))
    return union_all(parts)


def upsert_dimensions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored dimensions after merging the feed's keys: stored rows unchanged plus new ones."""
    store_dir = store_dir or work_dir(spark, "dimensions")
    copy_store(spark, tables_dir, store_dir)
    ingest_batch_ids(spark, read_snapshots(spark, tables_dir), store_dir)
    return read_store(spark, store_dir)


def source_playlist_ids(feed: DataFrame, stored: DataFrame, source: str) -> DataFrame:
    """``(id, source, source_id)`` for every playlist key of a ``source`` feed.

    Keys stored under the same source keep their ids; keys stored only under
    another source count as new, so joins never confuse two sources' keys.
    """
    dim = STORED_DIMENSIONS[0]
    top = stored.agg(F.max("id")).first()[0] or 0
    new = dense_ids(new_keys(feed, stored, dim, source), "natural_key", start=top + 1)
    fresh = new.df.select("id", F.lit(source).alias("source"), F.col("natural_key").alias("source_id"))
    keys = feed.select(F.col(dim.feed_column).alias("source_id")).where(F.col("source_id").isNotNull()).distinct()
    known = stored.where(F.col("source") == source).join(keys, "source_id").select("id", "source", "source_id")
    return known.unionByName(fresh)


def ingest_source_playlists(feed: DataFrame, stored: DataFrame, source: str) -> DataFrame:
    """The play-total change log of a second source's feed, keyed by source-aware playlist ids.

    Columns: ``playlist_id`` (surrogate id), ``source``, ``source_id``,
    ``ingest_timestamp``, ``plays``.
    """
    from snaplog.plans import model
    from snaplog.schemas import PLAYLIST_PLAYS_LOG

    ids = source_playlist_ids(feed, stored, source)
    log = model.build_log(feed, PLAYLIST_PLAYS_LOG).withColumnRenamed("playlist_id", "source_id")
    return log.join(ids, "source_id").select(
        F.col("id").alias("playlist_id"), "source", "source_id", "ingest_timestamp", "plays")
