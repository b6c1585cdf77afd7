"""Activity jobs over the raw feed: current membership, reach, top lists, feed health.

Current membership is reduced early to distinct (playlist, day, video) rows --
a partial aggregate that collapses repeated crawls map-side -- before any
join, so a playlist holding a large share of the feed does not land whole on
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplog.functions.time import observed_between, parse_observation_time
from snaplog.operators.quality import union_all
from snaplog.plans import model
from snaplog.schemas import SNAPSHOT_COLUMNS
from snaplog.session import materialize
from snaplog.sources.tables import read_snapshots


def with_time(feed: DataFrame) -> DataFrame:
    """Feed rows with ``t`` (parsed time) and ``day`` (its calendar date)."""
    t = parse_observation_time("timestp")
    return feed.withColumn("t", t).withColumn("day", F.to_date("t"))


def current_members(feed: DataFrame) -> DataFrame:
    """Distinct (playlist_id, video_id) listed on each playlist's last seen day.

    The last seen day is the latest date of any row with a playlist and a
    time, even one without a video.
    """
    rows = with_time(feed).where(F.col("playlist_id").isNotNull() & F.col("t").isNotNull())
    daily = rows.select("playlist_id", "day", "video_id").distinct()
    last = daily.groupBy("playlist_id").agg(F.max("day").alias("day"))
    return daily.join(last, ["playlist_id", "day"]).where(F.col("video_id").isNotNull()).select(
        "playlist_id", "video_id")


def _ranked_top(counts: DataFrame, n: int, order: list) -> DataFrame:
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs_current(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` videos listed in the most playlists right now (ties by video id)."""
    members = current_members(read_snapshots(spark, tables_dir))
    counts = members.groupBy("video_id").agg(F.count(F.lit(1)).alias("playlists"))
    order = [F.col("playlists").desc(), F.col("video_id").asc()]
    return _ranked_top(counts, n, order).select("rank", "video_id", "playlists")


def top_songs_by_artist(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each artist, the ``n`` videos listed in the most playlists right now.

    A video's artist is the credit of its newest row.  The per-artist top-n is
    a ranked window with a group limit, which Spark evaluates partially before
    the shuffle.
    """
    feed = read_snapshots(spark, tables_dir)
    timed = with_time(feed).where(F.col("video_id").isNotNull() & F.col("t").isNotNull())
    artist = timed.groupBy("video_id").agg(F.max(F.struct("t", "artist_name")).alias("_s")).select(
        "video_id", F.col("_s.artist_name").alias("artist_name")).where(F.col("artist_name").isNotNull())
    counts = current_members(feed).groupBy("video_id").agg(F.count(F.lit(1)).alias("playlists"))
    w = Window.partitionBy("artist_name").orderBy(F.col("playlists").desc(), F.col("video_id").asc())
    ranked = counts.join(artist, "video_id").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("artist_name", "rank", "video_id", "playlists")


def membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per playlist and seen day after its first: videos added, removed, and set size."""
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir)).withColumn("day", F.to_date("t"))
    return membership_changes_of(rows.select("playlist_id", "day", "video_id"))


def membership_changes_of(presence: DataFrame) -> DataFrame:
    """Membership changes from ``(playlist_id, day, video_id)`` presence rows (repeats allowed).

    Each day's set is compared with the previous *seen* day's: the previous
    set is shifted onto the next seen day and full-outer-joined with the
    current set on (playlist, day, video).
    """
    sets = presence.select("playlist_id", "day", "video_id").distinct()
    days = sets.select("playlist_id", "day").distinct()
    w = Window.partitionBy("playlist_id").orderBy("day")
    nxt = days.select("playlist_id", F.col("day").alias("_prev_day"), F.lead("day").over(w).alias("day")).where(
        F.col("day").isNotNull())
    shifted = sets.withColumnRenamed("day", "_prev_day").join(nxt, ["playlist_id", "_prev_day"]).select(
        "playlist_id", "day", "video_id", F.lit(True).alias("_before"))
    current = sets.withColumn("_now", F.lit(True))
    both = current.join(shifted, ["playlist_id", "day", "video_id"], "full_outer")
    counts = both.groupBy("playlist_id", "day").agg(
        F.count(F.when(F.col("_before").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_now").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("_now"), 1)).alias("size"),
    )
    # Only days that have a previous seen day are reported.
    return counts.join(nxt.select("playlist_id", "day"), ["playlist_id", "day"]).select(
        "playlist_id", "day", "added", "removed", "size")


def video_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each video first appeared, and how many playlists ever listed it."""
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir))
    return rows.groupBy("video_id").agg(
        F.min(F.struct("t", "playlist_id")).alias("_first"),
        F.countDistinct("playlist_id").alias("playlists_ever"),
    ).select("video_id", F.col("_first.t").alias("first_seen"), F.col("_first.playlist_id").alias("first_playlist_id"),
             "playlists_ever")


def video_playlist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video and day: distinct playlists listing it and its best position."""
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir))
    return rows.groupBy("video_id", F.to_date("t").alias("day")).agg(
        F.countDistinct("playlist_id").alias("playlists"), F.min("position").alias("best_position"))


def artist_reach_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact artist string and day: playlists, videos and rows carrying it."""
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir)).where(F.col("artist_name").isNotNull())
    return rows.groupBy("artist_name", F.to_date("t").alias("day")).agg(
        F.countDistinct("playlist_id").alias("playlists"), F.countDistinct("video_id").alias("videos"),
        F.count(F.lit(1)).alias("rows"))


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: playlists it currently owns and their combined current play total."""
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir))
    current = rows.groupBy("playlist_id").agg(F.max(F.struct("t", "views", "channel_id")).alias("_c")).select(
        F.col("_c.channel_id").alias("channel_id"), F.col("_c.views").alias("views"))
    return current.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("playlists"), F.sum("views").alias("total_plays"))


def day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date from the first to the last observation, with row and playlist counts.

    The spine is ``sequence(first, last)`` exploded from the one-row bounds,
    left-joined with the per-day counts, so empty days show 0 and 0.
    """
    rows = with_time(read_snapshots(spark, tables_dir)).where(F.col("t").isNotNull())
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("playlist_id").alias("playlists"))
    spine = per_day.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("playlists", F.lit(0)).cast("long").alias("playlists"))


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest usable observation time (as timestamps) and the usable row count."""
    rows = model.usable_feed_rows(read_snapshots(spark, tables_dir))
    return rows.agg(F.min("t").alias("first_ts"), F.max("t").alias("last_ts"), F.count(F.lit(1)).alias("rows"))


def day_slice(spark: SparkSession, tables_dir: str, start: str = "2025-03-17 00:00:00") -> DataFrame:
    """Feed rows observed in ``[start, start + 1 day)``, with the parsed time ``ts``."""
    first = dt.datetime.fromisoformat(start)
    feed = read_snapshots(spark, tables_dir).where(observed_between("timestp", first, first + dt.timedelta(days=1)))
    return feed.withColumn("ts", parse_observation_time("timestp"))


def crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a playlist went unobserved between its first and last seen day."""
    rows = with_time(read_snapshots(spark, tables_dir)).where(
        F.col("playlist_id").isNotNull() & F.col("t").isNotNull())
    seen = rows.select("playlist_id", "day").distinct()
    w = Window.partitionBy("playlist_id").orderBy("day")
    gaps = seen.select("playlist_id", "day", F.lead("day").over(w).alias("_next")).where(
        F.datediff("_next", "day") > 1)
    return gaps.select("playlist_id", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next", 1))).alias("day"))


def arrival_lateness(spark: SparkSession, tables_dir: str, lateness_hours: int = 24) -> DataFrame:
    """Per observation day: rows, rows arriving late, and the largest delay in seconds."""
    rows = with_time(read_snapshots(spark, tables_dir)).where(F.col("t").isNotNull())
    delay = F.expr("timestampdiff(MICROSECOND, t, received_at)")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > F.lit(lateness_hours * 3600 * 1_000_000), 1)).alias("late_rows"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def _render(col: str, dtype: str) -> F.Column:
    c = F.col(col)
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def profile_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column: filled rows, distinct values, least and greatest value as text.

    Each column is reduced to its distinct values in a scan of its own.
    """
    feed = read_snapshots(spark, tables_dir)
    types = dict(feed.dtypes)
    parts = []
    for c in SNAPSHOT_COLUMNS:
        values = feed.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count("*").alias("rows"))
        figures = values.agg(F.sum("rows").alias("rows"), F.count("*").alias("distinct_values"),
                             F.min("value").alias("least"), F.max("value").alias("greatest"))
        parts.append(figures.select(
            F.lit(c).alias("column_name"), F.coalesce("rows", F.lit(0)).alias("non_null"), "distinct_values",
            _render("least", types[c]).alias("min_value"), _render("greatest", types[c]).alias("max_value")))
    return union_all(parts)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows identical in all 14 columns (NULL equal to NULL) that occur more than once.

    Hashes of the rows are counted first, so that no task holds all the texts it reads; only rows whose
    hash repeats are then compared in full.
    """
    feed = read_snapshots(spark, tables_dir).withColumn("_hash", F.xxhash64(*SNAPSHOT_COLUMNS))
    repeated = feed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    rows = feed.join(repeated, "_hash", "left_semi")
    counted = rows.groupBy("_hash", *SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).drop("_hash")


def quarantine_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows no change log can use, with the first reason that applies."""
    feed = read_snapshots(spark, tables_dir)
    reason = (F.when(F.col("playlist_id").isNull(), "missing_playlist_id")
              .when(F.col("video_id").isNull(), "missing_video_id")
              .when(parse_observation_time("timestp").isNull(), "bad_time"))
    return feed.select(reason.alias("reason"), *SNAPSHOT_COLUMNS).where(F.col("reason").isNotNull())


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct observation-time text with its parsed time and date (NULL if invalid)."""
    feed = read_snapshots(spark, tables_dir)
    texts = feed.select("timestp").where(F.col("timestp").isNotNull()).distinct()
    ts = parse_observation_time("timestp")
    return texts.select("timestp", ts.alias("ts"), F.to_date(ts).alias("day"))


def _pairs_among(members: DataFrame, left: DataFrame) -> DataFrame:
    """Co-listing counts of pairs ``a < b`` where ``a`` is restricted to ``left(video_id)``."""
    a = members.join(left, "video_id").select("playlist_id", F.col("video_id").alias("video_a"))
    b = members.select("playlist_id", F.col("video_id").alias("video_b"))
    return a.join(b, "playlist_id").where(F.col("video_a") < F.col("video_b")).groupBy("video_a", "video_b").agg(
        F.count(F.lit(1)).alias("playlists"))


def co_listed_videos(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` video pairs that appear together in the most current playlists.

    A pair listed together by at least ``k`` playlists has both videos in at
    least ``k`` playlists, so pairs are only formed among videos listed by at
    least a threshold ``k``; once ``n`` pairs reach ``k`` the top ``n`` is
    exact, otherwise ``k`` is halved.  If even ``k = 2`` leaves places open,
    the rest are pairs listed together once, in (video_a, video_b) order:
    they are found among the smallest ``video_a`` candidates, doubling that
    set until it yields enough pairs -- never by forming all pairs.
    """
    members = materialize(current_members(read_snapshots(spark, tables_dir)))
    reach = materialize(members.groupBy("video_id").agg(F.count(F.lit(1)).alias("_c")))
    top = reach.agg(F.max("_c")).first()[0] or 0
    order = [F.col("playlists").desc(), F.col("video_a").asc(), F.col("video_b").asc()]
    threshold = max(2, top // 2)
    while top >= 2:
        frequent = members.join(reach.where(F.col("_c") >= threshold), "video_id").select("playlist_id", "video_id")
        pairs = _pairs_among(frequent, frequent.select("video_id").distinct()).where(F.col("playlists") >= threshold)
        pairs = materialize(pairs)
        found = pairs.count()
        if found >= n:
            return _ranked_top(pairs, n, order).select("rank", "video_a", "video_b", "playlists")
        if threshold == 2:
            break
        threshold = max(2, threshold // 2)
    else:
        pairs, found = None, 0
    repeated = pairs
    # Videos that can start a pair: listed in a playlist with another video.
    sizes = members.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    starters = materialize(members.join(sizes, "playlist_id").select("video_id").distinct())
    take = max(1, n)
    once = None
    while True:
        left = starters.orderBy("video_id").limit(take)
        once = _pairs_among(members, left).where(F.col("playlists") == 1)
        enough = once.limit(n - found).count() >= n - found
        if enough or left.count() < take:
            break
        take *= 2
    best_once = once.orderBy("video_a", "video_b").limit(n - found)
    out = best_once if repeated is None else repeated.unionByName(best_once)
    return _ranked_top(out, n, order).select("rank", "video_a", "video_b", "playlists")
