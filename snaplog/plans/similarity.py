"""Playlists with overlapping current video sets (Jaccard similarity).

Exact search is a set-similarity join with prefix filtering: videos are
ordered globally from rarest to most common, and two sets with Jaccard
similarity at least t must share a video among the first
``n - ceil(t * n) + 1`` videos of each.  Only those prefixes are joined, so
common videos -- listed by many playlists -- rarely produce candidates;
every candidate is then verified exactly.

Approximate search generates candidates with MinHash banding (LSH) instead,
then measures each candidate's similarity exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplog.plans.activity import current_members
from snaplog.sources.tables import read_snapshots

MIN_MEMBERS = 5


def eligible_members(feed: DataFrame, min_members: int = MIN_MEMBERS) -> DataFrame:
    """Current ``(playlist_id, video_id, n)`` of playlists with at least ``min_members`` videos."""
    members = current_members(feed)
    sizes = members.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_members)
    return members.join(sizes, "playlist_id")


def verify_pairs(candidates: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Exact overlap of candidate pairs ``(playlist_a, playlist_b)``; keeps Jaccard >= threshold."""
    a = members.select(F.col("playlist_id").alias("playlist_a"), "video_id", F.col("n").alias("na"))
    b = members.select(F.col("playlist_id").alias("playlist_b"), "video_id", F.col("n").alias("nb"))
    shared = candidates.join(a, "playlist_a").join(b, ["playlist_b", "video_id"]).groupBy(
        "playlist_a", "playlist_b", "na", "nb").agg(F.count(F.lit(1)).alias("shared"))
    jaccard = (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).cast("double")
    return shared.select("playlist_a", "playlist_b", "shared", jaccard.alias("jaccard")).where(
        F.col("jaccard") >= threshold)


def prefix_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a < b`` sharing a prefix video and passing the length filter."""
    freq = members.groupBy("video_id").agg(F.count(F.lit(1)).alias("_df"))
    ranked = members.join(freq, "video_id").withColumn(
        "_r", F.row_number().over(Window.partitionBy("playlist_id").orderBy("_df", "video_id")))
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1
    prefix = ranked.where(F.col("_r") <= prefix_len).select("playlist_id", "video_id", "n")
    a = prefix.select(F.col("playlist_id").alias("playlist_a"), "video_id", F.col("n").alias("na"))
    b = prefix.select(F.col("playlist_id").alias("playlist_b"), "video_id", F.col("n").alias("nb"))
    pairs = a.join(b, "video_id").where(F.col("playlist_a") < F.col("playlist_b"))
    length_ok = (F.col("nb") >= F.col("na") * threshold) & (F.col("na") >= F.col("nb") * threshold)
    return pairs.where(length_ok).select("playlist_a", "playlist_b").distinct()


def similar_playlists(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of playlists (``a < b``) whose current sets have Jaccard similarity >= ``threshold``."""
    members = eligible_members(read_snapshots(spark, tables_dir))
    return verify_pairs(prefix_candidates(members, threshold), members, threshold)


def minhash_candidates(members: DataFrame, bands: int, rows: int, seed: int = 17) -> DataFrame:
    """Pairs ``a < b`` whose MinHash signatures agree on all ``rows`` values of some band.

    Each of the ``bands * rows`` hash functions is ``xxhash64`` with its own
    seed; signatures are per-playlist minima (partial aggregates).
    """
    hashes = [F.min(F.xxhash64(F.lit(seed + i), "video_id")).alias(f"_h{i}") for i in range(bands * rows)]
    sig = members.groupBy("playlist_id").agg(*hashes)
    banded = sig.select("playlist_id", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"_h{b * rows + j}") for j in range(rows)]).alias("bucket"))
        for b in range(bands)])).alias("_b")).select("playlist_id", "_b.band", "_b.bucket")
    a = banded.select(F.col("playlist_id").alias("playlist_a"), "band", "bucket")
    b = banded.select(F.col("playlist_id").alias("playlist_b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col("playlist_a") < F.col("playlist_b")).select(
        "playlist_a", "playlist_b").distinct()


def lsh_parameters(recall_at: float = 0.6, recall: float = 0.99, rows: int = 3) -> tuple[int, int]:
    """Bands needed so a pair with similarity ``recall_at`` collides with probability ``recall``."""
    bands = math.ceil(math.log(1 - recall) / math.log(1 - recall_at ** rows))
    return bands, rows


def similar_playlists_approx(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Similar playlist pairs from MinHash LSH candidates, each candidate measured exactly."""
    members = eligible_members(read_snapshots(spark, tables_dir))
    bands, rows = lsh_parameters()
    found = verify_pairs(minhash_candidates(members, bands, rows), members, threshold)
    return found.select("playlist_a", "playlist_b", F.col("jaccard").alias("jaccard_est"))
