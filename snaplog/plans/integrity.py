"""Integrity jobs over the feed, the catalogue and the stored dimensions.

Stored dimensions (``known_playlists``, ``known_users``, ``known_media``,
``known_artists``) hold the ids earlier loads assigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.operators.quality import check_domain, check_foreign_key, check_not_null, check_unique, union_all
from snaplog.schemas import ALLOWED_SOURCES, SOURCE_YOUTUBE
from snaplog.sources.tables import read_snapshots, read_table

STORED = ("known_playlists", "known_users", "known_media")
# Feed column -> the stored dimension its values refer to.
FEED_REFERENCES = (
    ("playlist_id", "known_playlists"),
    ("channel_id", "known_users"),
    ("video_id", "known_media"),
)


def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated values of keys that should be unique, across feed, catalogue and dimensions."""
    parts = [
        check_unique(read_snapshots(spark, tables_dir), "snapshots", ["playlist_id", "video_id", "timestp"]),
        check_unique(read_table(spark, tables_dir, "catalogue"), "catalogue", ["isrc"]),
    ]
    for name in STORED:
        df = _stored(spark, tables_dir, name)
        parts += [check_unique(df, name, ["id"]), check_unique(df, name, ["source", "source_id"])]
    artists = _stored(spark, tables_dir, "known_artists")
    parts += [check_unique(artists, "known_artists", ["id"]), check_unique(artists, "known_artists", ["name"])]
    return union_all(parts)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed references to playlists, channels, videos and artists missing from the stored dimensions."""
    feed = read_snapshots(spark, tables_dir)
    parts = []
    for column, name in FEED_REFERENCES:
        parent = _stored(spark, tables_dir, name).where(F.col("source") == SOURCE_YOUTUBE)
        parts.append(check_foreign_key(feed, column, parent, "source_id"))
    parts.append(check_foreign_key(feed, "artist_name", _stored(spark, tables_dir, "known_artists"), "name"))
    return union_all(parts)


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the columns the warehouse requires to be filled."""
    parts = [
        check_not_null(read_snapshots(spark, tables_dir), "snapshots", ["playlist_id", "video_id", "timestp"]),
        check_not_null(read_table(spark, tables_dir, "catalogue"), "catalogue", ["track", "artist", "isrc"]),
    ]
    for name in STORED:
        parts.append(check_not_null(_stored(spark, tables_dir, name), name, ["id", "source", "source_id"]))
    parts.append(check_not_null(_stored(spark, tables_dir, "known_artists"), "known_artists", ["id", "name"]))
    return union_all(parts)


def check_source_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dimension rows whose source is NULL or not an allowed source."""
    return union_all([check_domain(_stored(spark, tables_dir, n), n, "source", ALLOWED_SOURCES) for n in STORED])


def retired_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored YOUTUBE playlists, channels and videos that the current feed never mentions."""
    feed = read_snapshots(spark, tables_dir)
    parts = []
    for (column, name), entity in zip(FEED_REFERENCES, ("playlist", "user", "media_item")):
        seen = feed.select(F.col(column).alias("source_id")).where(F.col("source_id").isNotNull()).distinct()
        stored = _stored(spark, tables_dir, name).where(F.col("source") == SOURCE_YOUTUBE)
        parts.append(stored.join(seen, "source_id", "left_anti").select(
            F.lit(entity).alias("entity"), "id", "source_id"))
    return union_all(parts)


def source_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys stored under two or more sources in one table."""
    parts = []
    for name in STORED:
        df = _stored(spark, tables_dir, name)
        parts.append(df.groupBy("source_id").agg(
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.array_sort(F.collect_list("id")).alias("ids"),
        ).where(F.size("sources") >= 2).select(F.lit(name).alias("table_name"), "source_id", "sources", "ids"))
    return union_all(parts)
