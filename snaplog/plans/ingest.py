"""Loads of other feeds into the playlist model: raw files of a crawler, and two sources at once.

Both return the four change logs stacked in one table, with the columns that a log lacks as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.operators.quality import union_all
from snaplog.plans import model
from snaplog.plans.normalized import normalize_albums
from snaplog.plans.publish import assert_integrity, warehouse_tables
from snaplog.schemas import FEED_COLUMNS, LOG_TABLES, SOURCE_SPOTIFY, SOURCE_YOUTUBE, TABLE_ORDER
from snaplog.session import materialize, work_dir
from snaplog.sources.pages import accepted_records, rejected_records
from snaplog.sources.tables import read_snapshots, read_table
from snaplog.sources.warehouse import load_tables

STACKED = (
    "playlist_id bigint, media_item_id bigint, ingest_timestamp timestamp_ntz, name string, cover_url string, user_id bigint,"
    " num_media_items int, plays bigint, position int, primary_title string, secondary_title string, artist_id bigint"
)
KEY_COLUMNS = ("playlist_id", "channel_id", "video_id")
#: Stands between a source and its natural key; sorts before all text.
SEPARATOR = "\0"


def stack_logs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The change logs under their warehouse column names in one table, ``log`` first."""
    parts = []
    for name in LOG_TABLES:
        log = tables[name]
        columns = [c.split() for c in STACKED.split(", ")]
        parts.append(log.select(
            F.lit(name).alias("log"), *[(F.col(c) if c in log.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns]))
    return union_all(parts)


def publish(spark: SparkSession, feed: DataFrame, warehouse_root: str, load_id: str) -> dict[str, DataFrame]:
    """Normalise a feed, check its eight tables and load them; returns them under warehouse names."""
    tables = {name: materialize(table) for name, table in model.normalize(feed).items()}
    assert_integrity(tables)
    named = warehouse_tables(tables)
    load_tables(spark, warehouse_root, load_id, named, TABLE_ORDER)
    return named


def ingest_feed_files(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of JSON array files, one array to a file, into dimensions and change logs.

    Records are accepted as in :mod:`snaplog.sources.pages`.  Files and records that aren't go to
    ``<out_dir>/dead_letters``, the tables to a warehouse in ``<out_dir>/warehouse``.  A folder that
    doesn't exist is an error.
    """
    out_dir = out_dir or work_dir(spark, "feed-files")
    files = spark.read.text(feed_dir, wholetext=True, recursiveFileLookup=True)
    pages = files.select(F.input_file_name().alias("page_id"), F.col("value").alias("body"))
    rejected_records(pages).write.parquet(f"{out_dir}/dead_letters")
    feed = materialize(accepted_records(pages).select(*FEED_COLUMNS).withColumn("timestp", F.col("timestp").cast("string")))
    return stack_logs(publish(spark, feed, f"{out_dir}/warehouse", "files"))


def crawled_rows(crawls: DataFrame, entity_type: str = "PLAYLIST") -> DataFrame:
    """Crawls of playlists or albums with nested tracks as feed rows, one per track."""
    rows = crawls.where(F.col("entity_type") == entity_type).withColumn("track", F.explode("tracks")).where("track is not null")
    return rows.select(
        F.col("entity_id").alias("playlist_id"), F.col("name").alias("playlist_name"), F.col("cover_url").alias("artwork_url"),
        F.col("owner_id").alias("channel_id"), F.col("play_count").alias("views"), F.col("track_count").alias("num_videos"),
        F.col("crawled_at").cast("string").alias("timestp"), F.col("track.track_id").alias("video_id"),
        F.col("track.name").alias("title"), F.col("track.artist").alias("artist_name"), F.col("track.image_url").alias("image_url"),
        F.lit(None).cast("string").alias("track_title"), F.col("track.position").alias("position"),
    )


def ingest_sources(spark: SparkSession, feeds: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the feeds of several sources into one set of tables, with ``source`` beside ``log``.

    Playlists, users and videos are known by source and natural key, so equal keys of two sources are
    two entities.  Artists are known by name and shared.
    """
    keyed = [
        feed.select(*FEED_COLUMNS).withColumns({c: F.concat(F.lit(source + SEPARATOR), c) for c in KEY_COLUMNS})
        for source, feed in feeds.items()
    ]
    tables = {name: materialize(table) for name, table in model.normalize(union_all(keyed)).items()}
    for name in ("playlists", "users", "media_items"):
        parts = F.split("source_id", SEPARATOR, 2)
        tables[name] = tables[name].select("id", parts[0].alias("source"), parts[1].alias("source_id"))
    assert_integrity(tables)
    named = warehouse_tables(tables)
    load_tables(spark, f"{out_dir}/warehouse", "-".join(feeds), named, TABLE_ORDER)
    logs = stack_logs(named)
    owners = [tables[t].select(F.col("id").alias(f"_{t}"), F.col("source").alias(f"{t}_source")) for t in ("playlists", "media_items")]
    logs = logs.join(owners[0], F.col("playlist_id") == F.col("_playlists"), "left")
    logs = logs.join(owners[1], F.col("media_item_id") == F.col("_media_items"), "left")
    columns = [c.split()[0] for c in STACKED.split(", ")]
    return logs.select("log", F.coalesce("playlists_source", "media_items_source").alias("source"), *columns)


def ingest_two_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored snapshots and the second source's playlist crawls in one set of tables."""
    feeds = {
        SOURCE_YOUTUBE: read_snapshots(spark, tables_dir),
        SOURCE_SPOTIFY: crawled_rows(read_table(spark, tables_dir, "spotify_crawls")),
    }
    return ingest_sources(spark, feeds, out_dir or work_dir(spark, "two-sources"))


def album_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise the second source's album crawls into album dimensions and change logs; row counts by table.

    Albums are an entity type of their own beside playlists, with the same change rules.
    """
    rows = crawled_rows(read_table(spark, tables_dir, "spotify_crawls"), "ALBUM")
    albums = rows.withColumnsRenamed({"playlist_id": "album_id", "playlist_name": "album_name", "num_videos": "num_tracks"})
    return normalize_albums(albums, SOURCE_SPOTIFY)
