"""History jobs over the change logs: as-of state, intervals, dense series, growth.

All take ``(spark, tables_dir)``; cut-off dates are keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplog.functions.time import monday_of, parse_observation_time
from snaplog.operators.changelog import (
    PERIOD,
    change_log,
    diff_against_state,
    keep_changes,
    latest_per_period,
    latest_state,
)
from snaplog.operators.quality import union_all
from snaplog.plans import model
from snaplog.schemas import (
    MEDIA_ITEMS,
    MEDIA_ITEM_METADATA_LOG,
    PLAYLIST_METADATA_LOG,
    PLAYLIST_PLAYS_LOG,
    PLAYLIST_POSITIONS_LOG,
    PLAYLISTS,
    USERS,
    LOGS,
)
from snaplog.session import materialize, work_dir
from snaplog.sources.tables import read_snapshots


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def _playlist_ids(feed: DataFrame):
    return model.build_dimensions(feed, [PLAYLISTS])


def playlist_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each playlist's last observed play total per calendar day (ties: greatest plays).

    This daily table is the base from which logs are recomputed when late rows
    arrive: the log alone cannot tell what an unlogged day looked like.
    """
    feed = read_snapshots(spark, tables_dir)
    daily = latest_per_period(model.usable_rows(feed), ["playlist_id"], ["plays"])
    daily = daily.select("playlist_id", F.col("_period").alias("day"), F.col("t").alias("ingest_timestamp"), "plays")
    return model.resolve(daily, _playlist_ids(feed))


def latest_logged_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each playlist's newest row of the play-total log: its current state."""
    feed = read_snapshots(spark, tables_dir)
    log = model.build_log(feed, PLAYLIST_PLAYS_LOG)
    return model.resolve(latest_state(log, ["playlist_id"]), _playlist_ids(feed))


def log_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-total log rows as intervals [valid_from, valid_to); the last is open (NULL)."""
    feed = read_snapshots(spark, tables_dir)
    log = model.build_log(feed, PLAYLIST_PLAYS_LOG)
    w = Window.partitionBy("playlist_id").orderBy("ingest_timestamp")
    out = log.select(
        "playlist_id", "plays", F.col("ingest_timestamp").alias("valid_from"),
        F.lead("ingest_timestamp").over(w).alias("valid_to"),
    )
    return model.resolve(out, _playlist_ids(feed))


def playlist_state_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-21 00:00:00") -> DataFrame:
    """Each playlist's metadata and play total as they stood just before ``as_of``.

    Each log contributes its newest row before the cut-off; the two are joined
    on the playlist, never on equal timestamps, since rows of one crawl differ
    by milliseconds.
    """
    feed = read_snapshots(spark, tables_dir)
    cut = _ts(as_of)
    meta = latest_state(model.build_log(feed, PLAYLIST_METADATA_LOG).where(F.col("ingest_timestamp") < cut),
                        ["playlist_id"]).withColumnRenamed("ingest_timestamp", "metadata_since")
    plays = latest_state(model.build_log(feed, PLAYLIST_PLAYS_LOG).where(F.col("ingest_timestamp") < cut),
                         ["playlist_id"]).withColumnRenamed("ingest_timestamp", "plays_since")
    both = meta.join(plays, "playlist_id", "full_outer").select(
        "playlist_id", "playlist_name", "cover_url", "user_id", "num_media_items", "metadata_since",
        "plays", "plays_since")
    return model.resolve(both, model.build_dimensions(feed, [PLAYLISTS, USERS]))


def daily_filled_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense daily play-total series per playlist, from its first log day to the feed's last day.

    Each log row covers the days up to the next log row; the last one runs to
    the latest calendar date of any observation.  ``sequence`` + ``explode``
    expand the intervals; a logged NULL stays NULL.
    """
    feed = read_snapshots(spark, tables_dir)
    last_day = feed.select(F.max(F.to_date(parse_observation_time("timestp")))).first()[0]
    log = model.build_log(feed, PLAYLIST_PLAYS_LOG)
    if last_day is None:
        return model.resolve(log.select("playlist_id", F.lit(None).cast("date").alias("day"), "plays").limit(0),
                             _playlist_ids(feed))
    w = Window.partitionBy("playlist_id").orderBy("ingest_timestamp")
    start = F.to_date("ingest_timestamp")
    end = F.coalesce(F.date_sub(F.lead(start).over(w), 1), F.lit(last_day))
    spans = log.select("playlist_id", "plays", start.alias("_from"), end.alias("_to"))
    out = spans.select("playlist_id", F.explode(F.sequence("_from", "_to")).alias("day"), "plays")
    return model.resolve(out, _playlist_ids(feed))


def daily_play_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each playlist's play total between consecutive seen days."""
    feed = read_snapshots(spark, tables_dir)
    daily = latest_per_period(model.usable_rows(feed), ["playlist_id"], ["plays"]).withColumnRenamed("_period", "day")
    w = Window.partitionBy("playlist_id").orderBy("day")
    out = daily.select(
        "playlist_id", "day", "plays",
        (F.col("plays") - F.lag("plays").over(w)).alias("delta"),
        F.datediff("day", F.lag("day").over(w)).cast("int").alias("gap_days"),
    )
    return model.resolve(out, _playlist_ids(feed))


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged position changes of a video in a playlist, with the previous position."""
    feed = read_snapshots(spark, tables_dir)
    log = model.build_log(feed, PLAYLIST_POSITIONS_LOG)
    w = Window.partitionBy("playlist_id", "media_item_id").orderBy("ingest_timestamp")
    out = log.select(
        "playlist_id", "media_item_id", "ingest_timestamp",
        F.lag("position").over(w).alias("old_position"), F.col("position").alias("new_position"),
        F.row_number().over(w).alias("_nth"),
    ).where(F.col("_nth") > 1).drop("_nth")
    return model.resolve(out, model.build_dimensions(feed, [PLAYLISTS, MEDIA_ITEMS]))


def playlist_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per playlist: days observed, metadata changes and play-total changes."""
    feed = read_snapshots(spark, tables_dir)
    rows = model.usable_rows(feed)
    seen = rows.groupBy("playlist_id").agg(F.countDistinct(F.to_date("t")).alias("seen_days"))
    meta = model.build_log(feed, PLAYLIST_METADATA_LOG).groupBy("playlist_id").agg(
        (F.count(F.lit(1)) - 1).alias("metadata_changes"))
    plays = model.build_log(feed, PLAYLIST_PLAYS_LOG).groupBy("playlist_id").agg(
        (F.count(F.lit(1)) - 1).alias("plays_changes"))
    out = meta.join(plays, "playlist_id", "full_outer").join(seen, "playlist_id", "left").select(
        "playlist_id", F.col("seen_days").cast("long").alias("seen_days"),
        F.col("metadata_changes").cast("long").alias("metadata_changes"),
        F.col("plays_changes").cast("long").alias("plays_changes"))
    return model.resolve(out, _playlist_ids(feed))


def log_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change log: observed key-days, log rows, and their ratio (NULL without key-days).

    A key has one state a day; the log's rows are the states that differ from the one before.
    """
    rows = model.usable_rows(read_snapshots(spark, tables_dir))
    counts = []
    for spec in LOGS:
        state = F.struct(*spec.tracked)
        previous = F.lag(state).over(Window.partitionBy(*spec.keys).orderBy(PERIOD))
        changed = latest_per_period(rows, spec.keys, spec.tracked).select(
            (previous.isNull() | ~state.eqNullSafe(previous)).alias("changed"))
        counts.append(changed.agg(
            F.lit(spec.table).alias("log_name"), F.count("*").alias("key_days"), F.count_if("changed").alias("log_rows")))
    return union_all(counts).withColumn("kept_ratio", F.expr("try_divide(log_rows, key_days)"))


def media_item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged version of every media item, with its natural video key."""
    feed = read_snapshots(spark, tables_dir)
    log = model.build_log(feed, MEDIA_ITEM_METADATA_LOG).withColumn("video_id", F.col("media_item_id"))
    out = log.select("media_item_id", "video_id", "ingest_timestamp", "primary_title", "secondary_title",
                     "artist_id", "media_cover_url")
    return model.resolve(out, model.build_dimensions(feed, [MEDIA_ITEMS, model.REFERENCES["artist_id"]]))


def plays_log_by_granularity(spark: SparkSession, tables_dir: str,
                             granularities: tuple[str, ...] = ("hour", "week", "month")) -> DataFrame:
    """The play-total change log at other calendar granularities (weeks start Monday)."""
    feed = read_snapshots(spark, tables_dir)
    rows = model.usable_rows(feed)
    parts = [
        change_log(rows, ["playlist_id"], ["plays"], "t", g).select(F.lit(g).alias("granularity"), "*")
        for g in granularities
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return model.resolve(out, _playlist_ids(feed))


def age_bucket_start(day: F.Column, as_of: dt.date) -> F.Column:
    """First day of a day's compaction bucket.

    Days within 90 days of ``as_of`` are their own bucket; older days within
    365 days fall in Monday-start weeks (cut at both boundaries); older ones
    in calendar months.
    """
    daily_from = F.lit(as_of - dt.timedelta(days=90))
    weekly_from = F.lit(as_of - dt.timedelta(days=365))
    return (F.when(day >= daily_from, day)
            .when(day >= weekly_from, F.greatest(monday_of(day), weekly_from))
            .otherwise(F.trunc(day, "month")))


def compact_history_by_age(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-20") -> DataFrame:
    """Play-total history, daily when recent, weekly after 90 days, monthly after 365."""
    feed = read_snapshots(spark, tables_dir)
    bucket = age_bucket_start(F.to_date("t"), dt.date.fromisoformat(as_of))
    periodic = latest_per_period(model.usable_rows(feed), ["playlist_id"], ["plays"], period=bucket)
    out = keep_changes(periodic, ["playlist_id"], ["plays"]).select(
        "playlist_id", F.col("_period").alias("bucket_start"), F.col("t").alias("ingest_timestamp"), "plays")
    return model.resolve(out, _playlist_ids(feed))


def late_row_corrections(spark: SparkSession, tables_dir: str, lateness_hours: int = 24) -> DataFrame:
    """Rows that late-arriving feed rows add to or remove from the play-total log.

    A row is late when it reached the feed more than ``lateness_hours`` after
    its observation time.  The log over on-time rows and the log over all rows
    are compared; each row in exactly one of them is listed.
    """
    feed = read_snapshots(spark, tables_dir)
    t = parse_observation_time("timestp")
    on_time = feed.where(t.isNull() | (F.col("received_at") <= t + F.expr(f"INTERVAL {lateness_hours} HOURS")))
    before = model.build_log(on_time, PLAYLIST_PLAYS_LOG)
    after = model.build_log(feed, PLAYLIST_PLAYS_LOG)

    def only_in(a: DataFrame, b: DataFrame) -> DataFrame:
        cond = [a["playlist_id"] == b["playlist_id"], a["ingest_timestamp"] == b["ingest_timestamp"],
                a["plays"].eqNullSafe(b["plays"])]
        return a.join(b, cond, "left_anti")

    out = only_in(after, before).withColumn("change", F.lit("added")).unionByName(
        only_in(before, after).withColumn("change", F.lit("removed")))
    return model.resolve(out, _playlist_ids(feed))


def diff_day_against_state(spark: SparkSession, tables_dir: str, day: str = "2025-03-31") -> DataFrame:
    """The rows one new day adds to a stored play-total log.

    The stored log stands in as the log of all days before ``day``; its newest
    row per playlist is the state.  The day's winning row per playlist is kept
    when the playlist is new or its plays differ (NULL equal to NULL).
    """
    feed = read_snapshots(spark, tables_dir)
    rows = model.usable_rows(feed)
    start = F.lit(day).cast("date")
    stored = change_log(rows.where(F.to_date("t") < start), ["playlist_id"], ["plays"])
    state = latest_state(stored, ["playlist_id"])
    batch = latest_per_period(rows.where(F.to_date("t") == start), ["playlist_id"], ["plays"]).select(
        "playlist_id", F.col("t").alias("ingest_timestamp"), "plays")
    out = diff_against_state(batch, state, ["playlist_id"], ["plays"])
    return model.resolve(out, _playlist_ids(feed))


#: Days of log rows after which the current state of all playlists is stored anew.
FOLD_DAYS = 7

STORED_LOG = "playlist_id string, ingest_timestamp timestamp_ntz, plays bigint"


def _write_partition(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def daily_totals(rows: DataFrame) -> DataFrame:
    """Each playlist's last play total of a day: ``playlist_id, ingest_timestamp, plays, day``."""
    return latest_per_period(rows, ["playlist_id"], ["plays"]).select(
        "playlist_id", F.col("t").alias("ingest_timestamp"), "plays", F.col(PERIOD).alias("day"))


def append_day(store_dir: str, spark: SparkSession, daily: DataFrame, day: dt.date) -> None:
    """Append one day's changed rows to a stored play-total log; ``daily`` has each playlist's state by ``day``.

    The store holds the log partitioned by ``day`` and, every FOLD_DAYS, each playlist's newest logged
    row (``state``, partitioned by ``as_of``).  Day ``d`` is compared with the newest such state before
    ``d`` and the few log days since, so that only what the day changes is read in full and written.
    Its log partition is replaced, so rerunning a day, or restarting in the middle of one, leaves
    exactly one copy of its rows.
    """
    state_dir, log_dir = f"{store_dir}/state", f"{store_dir}/log"
    folded = spark.read.schema(f"{STORED_LOG}, as_of date").parquet(state_dir)
    # One value per folded state.
    since = max((r[0] for r in folded.select("as_of").distinct().collect() if r[0] < day), default=None)
    recent = spark.read.schema(f"{STORED_LOG}, day date").parquet(log_dir).where(F.col("day") < F.lit(day))
    if since:
        recent = recent.where(F.col("day") > F.lit(since))
    state = latest_state(folded.where(F.col("as_of") == F.lit(since)).drop("as_of").unionByName(recent.drop("day")), ["playlist_id"])
    batch = daily.where(F.col("day") == F.lit(day)).select("playlist_id", "ingest_timestamp", "plays")
    delta = materialize(diff_against_state(batch, state, ["playlist_id"], ["plays"]))
    if since is None or (day - since).days >= FOLD_DAYS:
        after = latest_state(state.unionByName(delta), ["playlist_id"])
        _write_partition(after.withColumn("as_of", F.lit(day)), state_dir, "as_of")
    _write_partition(delta.withColumn("day", F.to_date("ingest_timestamp")), log_dir, "day")


def append_days_to_log(spark: SparkSession, tables_dir: str, start: str = "2025-03-24",
                       log_dir: str | None = None) -> DataFrame:
    """Maintain the play-total log one day at a time; the result equals a full rebuild.

    The log of the days before ``start`` is written first with its state
    snapshot; each later day of the feed is then appended in order with
    :func:`append_day`.  Returns the stored log read back, with surrogate ids.
    """
    feed = read_snapshots(spark, tables_dir)
    first = dt.date.fromisoformat(start)
    store_dir = log_dir or work_dir(spark, "plays-log")
    _write_partition(daily_totals(model.usable_rows(feed)), f"{store_dir}/daily", "day")
    daily = spark.read.schema(f"{STORED_LOG}, day date").parquet(f"{store_dir}/daily")
    before = keep_changes(daily.where(F.col("day") < F.lit(first)), ["playlist_id"], ["plays"], order="day")
    initial = materialize(before.select("playlist_id", "ingest_timestamp", "plays"))
    _write_partition(initial.withColumn("day", F.to_date("ingest_timestamp")), f"{store_dir}/log", "day")
    _write_partition(latest_state(initial, ["playlist_id"]).withColumn("as_of", F.lit(first - dt.timedelta(days=1))),
                     f"{store_dir}/state", "as_of")
    # One value per calendar day: bounded by the length of the feed's period.
    days = sorted(r[0] for r in daily.where(F.col("day") >= F.lit(first)).select("day").distinct().collect())
    for day in days:
        append_day(store_dir, spark, daily, day)
    stored = spark.read.schema(STORED_LOG).parquet(f"{store_dir}/log").drop("day")
    return model.resolve(stored, _playlist_ids(feed))


def hot_cold_log_split(spark: SparkSession, tables_dir: str, cutoff: str = "2025-03-24",
                       store_dir: str | None = None) -> DataFrame:
    """Store the play-total log as a cold tier partitioned by day and a hot tier, read back as one.

    Rows before ``cutoff`` go to the cold tier (partition pruning serves date
    ranges), the rest to the hot table.  The union of the two read back equals
    the log, each row tagged with its tier.
    """
    feed = read_snapshots(spark, tables_dir)
    log = materialize(model.build_log(feed, PLAYLIST_PLAYS_LOG, _playlist_ids(feed)))
    store_dir = store_dir or work_dir(spark, "plays-tiers")
    cut = _ts(cutoff)
    cold_dir, hot_dir = f"{store_dir}/cold", f"{store_dir}/hot"
    (log.where(F.col("ingest_timestamp") < cut).withColumn("day", F.to_date("ingest_timestamp"))
     .write.mode("overwrite").partitionBy("day").parquet(cold_dir))
    log.where(F.col("ingest_timestamp") >= cut).write.mode("overwrite").parquet(hot_dir)
    return read_tiers(spark, cold_dir, hot_dir)


def read_tiers(spark: SparkSession, cold_dir: str, hot_dir: str) -> DataFrame:
    columns = "playlist_id bigint, ingest_timestamp timestamp_ntz, plays bigint"
    cold = spark.read.schema(columns).parquet(cold_dir).drop("day").withColumn("tier", F.lit("cold"))
    hot = spark.read.schema(columns).parquet(hot_dir).withColumn("tier", F.lit("hot"))
    return cold.unionByName(hot)


def media_item_state_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-21 00:00:00") -> DataFrame:
    """Each video's titles, artist and thumbnail as they stood just before ``as_of``."""
    feed = read_snapshots(spark, tables_dir)
    log = model.build_log(feed, MEDIA_ITEM_METADATA_LOG).where(F.col("ingest_timestamp") < _ts(as_of))
    state = latest_state(log, ["media_item_id"]).withColumnRenamed("ingest_timestamp", "since")
    out = state.select("media_item_id", "primary_title", "secondary_title", "artist_id", "media_cover_url", "since")
    return model.resolve(out, model.build_dimensions(feed, [MEDIA_ITEMS, model.REFERENCES["artist_id"]]))


def stale_play_totals(spark: SparkSession, tables_dir: str, min_days: int = 7) -> DataFrame:
    """Playlists still observed whose reported play total has not changed for ``min_days`` or more.

    A total that stays put while the playlist keeps being crawled usually
    means the source stopped updating it.
    """
    feed = read_snapshots(spark, tables_dir)
    last_seen = model.usable_rows(feed).groupBy("playlist_id").agg(F.max(F.to_date("t")).alias("last_seen_day"))
    current = latest_state(model.build_log(feed, PLAYLIST_PLAYS_LOG), ["playlist_id"])
    out = current.join(last_seen, "playlist_id").select(
        "playlist_id", "plays", F.col("ingest_timestamp").alias("since"), "last_seen_day",
        F.datediff("last_seen_day", F.to_date("ingest_timestamp")).alias("stale_days"),
    ).where(F.col("stale_days") >= min_days)
    return model.resolve(out, _playlist_ids(feed))


def play_total_decreases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-total log rows whose total is lower than the playlist's previous logged total."""
    feed = read_snapshots(spark, tables_dir)
    log = model.build_log(feed, PLAYLIST_PLAYS_LOG)
    w = Window.partitionBy("playlist_id").orderBy("ingest_timestamp")
    out = log.select("playlist_id", "ingest_timestamp", F.lag("plays").over(w).alias("previous_plays"), "plays").where(
        F.col("plays") < F.col("previous_plays")).withColumn("decrease", F.col("previous_plays") - F.col("plays"))
    return model.resolve(out, _playlist_ids(feed))


def metadata_log_by_granularity(spark: SparkSession, tables_dir: str,
                                granularities: tuple[str, ...] = ("hour", "week", "month")) -> DataFrame:
    """The playlist metadata change log at other calendar granularities (weeks start Monday).

    Coarser periods keep fewer rows: only the last state of each week or
    month is compared with the previous one.
    """
    feed = read_snapshots(spark, tables_dir)
    rows = model.usable_rows(feed)
    spec = PLAYLIST_METADATA_LOG
    parts = [change_log(rows, list(spec.keys), list(spec.tracked), "t", g).select(F.lit(g).alias("granularity"), "*")
             for g in granularities]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return model.resolve(out, model.build_dimensions(feed, [PLAYLISTS, USERS]))
