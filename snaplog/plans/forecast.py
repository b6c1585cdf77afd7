"""Forecasting which videos a playlist will drop within the coming week.

Every week before the forecast is an example: what a playlist listed then, and what it still listed a
week later.  A logistic regression on the place in the list, its size, the video's time there and the
playlist's turnover learns from these weeks how likely a removal is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.operators.quality import union_all
from snaplog.plans import model
from snaplog.session import store
from snaplog.sources.tables import read_snapshots

HORIZON = dt.timedelta(days=7)
FEATURES = ("place", "size", "relative_place", "time_listed", "turnover", "place_in_turnover")


def listed_days(feed: DataFrame) -> DataFrame:
    """``(playlist_id, video_id, day, position)``: a video's best position on each day it was listed."""
    return model.usable_feed_rows(feed).groupBy("playlist_id", "video_id", F.to_date("t").alias("day")).agg(F.min("position").alias("position"))


def last_lists(listed: DataFrame, start: dt.date) -> DataFrame:
    """Each playlist's videos on its last seen day before ``start``, with FEATURES from the days up to then."""
    past = listed.where(F.col("day") < F.lit(start))
    last = past.groupBy("playlist_id").agg(F.max("day").alias("day"), F.min("day").alias("first_seen"))
    videos = past.groupBy("playlist_id", "video_id").agg(F.min("day").alias("first_listed"), F.max_by("position", "day").alias("position"), F.max("day").alias("last_listed"))
    known = videos.join(last, "playlist_id")
    still = F.col("last_listed") == F.col("day")
    lists = known.groupBy("playlist_id").agg(F.count_if(still).alias("videos"), F.count_if(~still).alias("dropped"))
    rows = known.where(still).join(lists, "playlist_id")
    # A video without a position counts as standing in the middle.
    position = F.coalesce("position", F.col("videos") / 2)
    weekly = 7 * F.col("dropped") / F.greatest(F.datediff("day", "first_seen"), F.lit(1))
    return rows.select(
        "playlist_id", "video_id",
        F.log1p(F.greatest(position, F.lit(0))).alias("place"), F.log1p("videos").alias("size"), (position / F.col("videos")).alias("relative_place"),
        F.log1p(F.datediff("day", "first_listed")).alias("time_listed"), F.log1p(weekly).alias("turnover"),
    ).withColumn("place_in_turnover", F.col("place") - F.col("turnover"))


def with_outcome(lists: DataFrame, listed: DataFrame, start: dt.date) -> DataFrame:
    """``lists`` with ``removed``: 1 if a video isn't on the playlist's last seen day of the week from ``start``.

    Playlists not seen in that week are left out.
    """
    week = listed.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(start + HORIZON)))
    last = week.groupBy("playlist_id").agg(F.max("day").alias("day"))
    kept = week.join(last, ["playlist_id", "day"]).select("playlist_id", "video_id", F.lit(0.0).alias("_kept"))
    seen = lists.join(last.select("playlist_id"), "playlist_id")
    return seen.join(kept, ["playlist_id", "video_id"], "left").withColumn("removed", F.coalesce("_kept", F.lit(1.0))).drop("_kept")


def removal_chances(listed: DataFrame, start: dt.date, weeks: int = 3) -> DataFrame:
    """``(playlist_id, video_id, p_removed)`` for the week from ``start``, learned from the ``weeks`` before.

    Without any earlier example every chance is one half.
    """
    known = store(listed.where(F.col("day") < F.lit(start)))
    starts = [start - n * HORIZON for n in range(1, weeks + 1)]
    examples = store(union_all([with_outcome(last_lists(known, week), known, week) for week in starts]))
    now = last_lists(known, start)
    if examples.isEmpty():
        return now.select("playlist_id", "video_id", F.lit(0.5).alias("p_removed"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    fitted = LogisticRegression(labelCol="removed", regParam=0.001).fit(vectors.transform(examples))
    chance = vector_to_array("probability")[1].alias("p_removed")
    return fitted.transform(vectors.transform(now)).select("playlist_id", "video_id", chance)


def removal_forecast(spark: SparkSession, tables_dir: str, start: str = "2025-03-31") -> DataFrame:
    """How likely each listed video is to leave its playlist within the week from ``start``."""
    return removal_chances(listed_days(read_snapshots(spark, tables_dir)), dt.date.fromisoformat(start))
