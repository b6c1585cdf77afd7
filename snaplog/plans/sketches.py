"""Approximate summaries with bounded error, computed in one aggregate pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.operators.changelog import latest_per_period
from snaplog.plans import model
from snaplog.sources.tables import read_snapshots

# log2 of the HLL sketch's register count: about 0.8% standard error when
# large; small groups are kept as exact coupon lists, so they do not suffer
# register collisions.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_videos_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct videos per exact artist string.

    Each artist keeps a mergeable HLL sketch of its video keys; sketches are
    built per partition and merged after the shuffle, so memory per artist is
    bounded however many rows it has.
    """
    feed = read_snapshots(spark, tables_dir).where(F.col("artist_name").isNotNull())
    sketch = F.hll_sketch_agg("video_id", HLL_LG_K)
    return feed.groupBy("artist_name").agg(F.hll_sketch_estimate(sketch).cast("long").alias("videos_est"))


def approx_play_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile of playlists' daily play totals."""
    feed = read_snapshots(spark, tables_dir)
    daily = latest_per_period(model.usable_rows(feed), ["playlist_id"], ["plays"]).where(F.col("plays").isNotNull())
    q = F.percentile_approx("plays", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return daily.groupBy(F.col("_period").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_videos(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` videos with the most feed rows.

    Per-video counts are partial aggregates (combined before the shuffle), so
    they are exact at the cost of one shuffle of distinct videos; the top-n is
    taken per partition and merged.  Exact counts satisfy any error bound.
    """
    feed = read_snapshots(spark, tables_dir).where(F.col("video_id").isNotNull())
    counts = feed.groupBy("video_id").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.orderBy(F.col("rows_est").desc(), F.col("video_id").asc()).limit(n)
