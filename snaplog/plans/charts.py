"""Charts, stays and reach: where videos, artists, recordings and albums stand in playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplog.functions.time import monday_of
from snaplog.plans import model
from snaplog.plans.activity import current_members, with_time
from snaplog.plans.matching import match_isrc_normalized
from snaplog.sources.tables import read_snapshots, read_table


def current_credits(feed: DataFrame) -> DataFrame:
    """(video_id, artist_name): the credit of each video's newest row, as an exact string; none if that is null."""
    timed = with_time(feed).where(F.col("video_id").isNotNull() & F.col("t").isNotNull())
    newest = timed.groupBy("video_id").agg(F.max(F.struct("t", "artist_name")).alias("newest"))
    return newest.select("video_id", "newest.artist_name").where("artist_name is not null")


def artist_reach_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist, how many playlists and videos carry the artist right now."""
    feed = read_snapshots(spark, tables_dir)
    return current_members(feed).join(current_credits(feed), "video_id").groupBy("artist_name").agg(
        F.countDistinct("playlist_id").alias("playlists"), F.countDistinct("video_id").alias("videos"))


def seen_days(listed: DataFrame) -> DataFrame:
    """(playlist_id, day, number, next_day): the days on which each playlist was seen, numbered in order."""
    seen = Window.partitionBy("playlist_id").orderBy("day")
    return listed.select("playlist_id", "day").distinct().select(
        "playlist_id", "day", F.row_number().over(seen).alias("number"), F.lead("day").over(seen).alias("next_day"))


def daily_artist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists that enter or leave a playlist on each day it was seen.

    A playlist carries an artist while it lists any of the artist's videos, so an artist whose videos
    replace each other neither enters nor leaves.
    """
    feed = read_snapshots(spark, tables_dir)
    listed = model.usable_feed_rows(feed).select("playlist_id", F.to_date("t").alias("day"), "video_id").distinct()
    carried = listed.join(current_credits(feed), "video_id").select("playlist_id", "day", "artist_name").distinct()
    artist = Window.partitionBy("playlist_id", "artist_name").orderBy("number")
    number, before, after = F.col("number"), F.lag("number", 1, 0).over(artist), F.lead("number").over(artist)
    entered = F.when((number > 1) & (before != number - 1), F.struct("day", F.lit("entered").alias("change")))
    left = F.when(F.col("next_day").isNotNull() & ~after.eqNullSafe(number + 1), F.struct(F.col("next_day").alias("day"), F.lit("left").alias("change")))
    changes = carried.join(seen_days(listed), ["playlist_id", "day"]).select("playlist_id", "artist_name", F.array(entered, left).alias("changes"))
    return changes.select("playlist_id", "artist_name", F.explode(F.array_compact("changes")).alias("c")).select(
        "playlist_id", "c.day", "artist_name", "c.change")


def playlist_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken stay of a video in a playlist: its days, when it was gone, and its best position.

    Only days on which the playlist was seen count.  They are numbered, so a
    stay is a run of numbers without a gap.
    """
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir)).withColumn("day", F.to_date("t"))
    listed = rows.groupBy("playlist_id", "day", "video_id").agg(F.min("position").alias("position"))
    video = Window.partitionBy("playlist_id", "video_id").orderBy("number")
    return (
        listed.join(seen_days(listed), ["playlist_id", "day"])
        .withColumn("stay", F.col("number") - F.row_number().over(video))
        .groupBy("playlist_id", "video_id", "stay")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max_by("next_day", "day").alias("removed_on"),
             F.count("*").alias("seen_days"), F.min("position").alias("best_position"))
        .drop("stay")
    )


def weekly_song_chart(spark: SparkSession, tables_dir: str, places: int = 100) -> DataFrame:
    """Weekly charts of the videos in the most playlists, with last week's rank, peak and weeks on chart."""
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir)).withColumn("week", monday_of(F.to_date("t")))
    counts = rows.groupBy("week", "video_id").agg(F.countDistinct("playlist_id").alias("playlists"))
    place = Window.partitionBy("week").orderBy(F.col("playlists").desc(), "video_id")
    chart = counts.withColumn("rank", F.row_number().over(place).cast("int")).where(F.col("rank") <= places)
    video = Window.partitionBy("video_id").orderBy("week")
    in_last = F.lag("week").over(video) == F.date_sub("week", 7)
    return chart.select(
        "week", "rank", "video_id", "playlists",
        F.when(in_last, F.lag("rank").over(video)).alias("previous_rank"),
        F.min("rank").over(video).alias("peak_rank"),
        F.count("*").over(video).alias("weeks_on_chart"),
    )


def current_tracks(crawls: DataFrame) -> DataFrame:
    """(playlist_id, track_id, isrc): distinct tracks of all crawls on each playlist's last crawled day."""
    rows = crawls.where("entity_type = 'PLAYLIST' and entity_id is not null and crawled_at is not null")
    rows = rows.select(F.col("entity_id").alias("playlist_id"), F.to_date("crawled_at").alias("day"), "tracks")
    last = rows.groupBy("playlist_id").agg(F.max("day").alias("day"))
    tracks = rows.join(last, ["playlist_id", "day"]).select("playlist_id", F.explode("tracks").alias("track"))
    return tracks.select("playlist_id", "track.track_id", "track.isrc").distinct()


def recording_reach_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recording code, how many playlists of each source carry the recording right now."""
    codes = match_isrc_normalized(spark, tables_dir).select("video_id", "isrc").distinct()
    videos = current_members(read_snapshots(spark, tables_dir)).join(codes, "video_id").groupBy("isrc").agg(
        F.countDistinct("playlist_id").alias("youtube_playlists"), F.countDistinct("video_id").alias("videos"))
    tracks = current_tracks(read_table(spark, tables_dir, "spotify_crawls")).where("isrc is not null")
    tracks = tracks.groupBy("isrc").agg(F.countDistinct("playlist_id").alias("spotify_playlists"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("youtube_playlists", "spotify_playlists", "videos")]
    return videos.join(tracks, "isrc", "full_outer").select("isrc", *counts)


def recording_first_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recording code, when playlists of each source first listed it, and the days by which the feed was ahead."""
    rows = with_time(read_snapshots(spark, tables_dir)).where("playlist_id is not null and video_id is not null and t is not null")
    videos = rows.groupBy("video_id").agg(F.min("t").alias("first")).join(match_isrc_normalized(spark, tables_dir), "video_id")
    crawls = read_table(spark, tables_dir, "spotify_crawls").where("entity_type = 'PLAYLIST' and entity_id is not null and crawled_at is not null")
    tracks = crawls.select("crawled_at", F.explode("tracks.isrc").alias("isrc")).where("isrc is not null")
    firsts = videos.groupBy("isrc").agg(F.min("first").alias("youtube_first")).join(
        tracks.groupBy("isrc").agg(F.min("crawled_at").alias("spotify_first")), "isrc", "full_outer")
    return firsts.select("isrc", "youtube_first", "spotify_first", F.datediff("spotify_first", "youtube_first").alias("lead_days"))


def album_playlist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per album, how many of its tracks are in playlists right now, and in how many playlists."""
    crawls = read_table(spark, tables_dir, "spotify_crawls")
    albums = crawls.where("entity_type = 'ALBUM' and entity_id is not null and crawled_at is not null")
    newest = F.max_by(F.struct("name", "tracks"), F.struct("crawled_at", "crawl_id")).alias("newest")
    albums = albums.groupBy(F.col("entity_id").alias("album_id")).agg(newest).select("album_id", "newest.*")
    tracks = albums.select("album_id", F.explode("tracks").alias("track")).select("album_id", "track.track_id")
    tracks = tracks.where("track_id is not null").distinct()
    listed = current_tracks(crawls).select("playlist_id", "track_id").distinct()
    counts = tracks.join(listed, "track_id", "left").groupBy("album_id").agg(
        F.countDistinct("track_id").alias("tracks"),
        F.countDistinct(F.when(F.col("playlist_id").isNotNull(), F.col("track_id"))).alias("listed_tracks"),
        F.countDistinct("playlist_id").alias("playlists"),
    )
    found = [F.coalesce(counts[name], F.lit(0)).alias(name) for name in ("tracks", "listed_tracks", "playlists")]
    return albums.select("album_id", "name").join(counts, "album_id", "left").select("album_id", "name", *found)
