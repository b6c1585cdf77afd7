"""Mixing sources to target weights with exact quotas per output shard.

The documents of a source, in an order fixed by a seeded hash, form a stream of words that repeats
when it is used up.  The stream is drawn in blocks of equal word count until the source's target is
met.  A splitting tree deals the blocks out to the output shards: each node hands half of its shards
a multivariate-hypergeometric sample of its blocks per source, exactly as if all blocks had been
shuffled together and cut, but any shard can find its own quotas by walking down from the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplog.session import materialize
from snaplog.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
SHARD_WORDS = 1 << 24
BLOCK_WORDS = 1 << 14
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"

#: A source's order is split into so many ranges of the hash, each summed up on its own.
ORDER_RANGES_BITS = 12


def share_targets(sizes: list[int], weights: list[float], total: float, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``max_repeats`` times its size, and what is above
    goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    rest = total
    while open_:
        level = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * level >= max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = max_repeats * sizes[i] if full else weights[i] * level
            rest -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def shard_quotas(blocks: np.ndarray, depth: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks that one of 2**depth shards takes from each source."""
    first = np.zeros_like(blocks)
    for level in range(depth):
        node = shard >> (depth - level)
        draw = np.random.default_rng([seed, level, node])
        left = draw.multivariate_hypergeometric(blocks, int(blocks.sum()) // 2, method="marginals")
        if shard >> (depth - level - 1) & 1:
            first, blocks = first + left, blocks - left
        else:
            blocks = left
    return first, blocks


def _source_targets(ordered: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float) -> pd.DataFrame:
    """One row per source, in code-point order with null last."""
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    sizes["source"] = sizes["source"].astype(object).where(sizes["source"].notna(), None)
    rank = sizes["source"].map(lambda s: (s is None, s or ""))
    sizes = sizes.loc[sorted(sizes.index, key=lambda i: rank[i])].reset_index(drop=True)
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    words = [int(x) for x in sizes["source_size"]]
    sizes["target"] = share_targets(words, weight, total_share * sum(words), max_repeats)
    sizes["source_no"] = range(len(sizes))
    return sizes


def mixed_appearances(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document with its appearances in a mix of the sources.

    Sources in code-point order (null last) get ``weights`` in turn.  They share ``total_share`` times
    the words of all documents; a source is taken ``max_repeats`` times at most.

    Returns a row per appearance, and one with ``taken`` 0 for a document that has none: ``doc_id``,
    ``source``, ``doc_row`` (tells rows apart, also repeated ones), ``content`` (a hash of the text),
    ``size``, ``source_size``, ``target`` (words), ``repeat`` (from 0), ``taken`` (words that
    count towards the target; less than ``size`` only where the target ends inside the document), ``shard`` and
    ``shard_order`` (sort a shard by it).  Null and empty texts have size 0 and never appear.  Equal
    input rows give equal output in every run.  Only one row per source passes through the driver.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    ordered = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64(text_col).alias("content"),
            key.alias("key"),
        ).withColumn("range", F.shiftrightunsigned("key", 64 - ORDER_RANGES_BITS))
    )
    sources = _source_targets(ordered, weights, total_share, max_repeats)
    if sources.empty:
        sources = sources.astype({"source_size": "int64", "target": "float64"})
    quota = [round(t) for t in sources["target"]]
    shards = 1 << max(0, (max(1, -(-sum(quota) // shard_words)) - 1).bit_length())
    depth = shards.bit_length() - 1
    blocks = np.array([-(-q // BLOCK_WORDS) for q in quota], np.int64)

    def shard_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                first, count = shard_quotas(blocks, depth, int(shard), seed)
                source_no = np.repeat(np.arange(len(blocks)), count)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield pd.DataFrame({"source_no": source_no, "block": first[source_no] + within, "shard": int(shard)})

    dealt = spark.range(shards).mapInPandas(shard_blocks, "source_no bigint, block bigint, shard bigint")
    rows = [(s, int(n), float(t), i, q) for s, n, t, i, q in zip(sources["source"], sources["source_size"], sources["target"], sources["source_no"].tolist(), quota)]
    per_source = spark.createDataFrame(rows, "source string, source_size bigint, target double, source_no bigint, quota bigint")

    ranges = ordered.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before_range = F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(before_range, F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "content")
    placed = (
        ordered.withColumn("_sum", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("doc_row", F.row_number().over(within).cast("bigint"))
        .join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("at", F.col("_before") + F.col("_sum") - F.col("size"))
        .drop("_source", "_range")
        .join(F.broadcast(per_source.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
    )
    last_repeat = F.expr("(quota - 1 - at) div greatest(source_size, 1)")
    repeats = F.when((F.col("size") > 0) & (F.col("at") < F.col("quota")), F.sequence(F.lit(0).cast("bigint"), last_repeat))
    begins = F.col("at") + F.col("repeat") * F.col("source_size")
    appearances = (
        placed.withColumn("repeat", F.explode_outer(repeats))
        .withColumn("block", F.expr(f"(at + repeat * source_size) div {BLOCK_WORDS}"))
        .withColumn("taken", F.when(F.col("repeat").isNull(), 0).otherwise(F.least("size", F.col("quota") - begins)))
    )
    return appearances.join(dealt, ["source_no", "block"], "left").select(
        "doc_id",
        "source",
        F.struct("range", "doc_row").alias("doc_row"),
        "content",
        "size",
        "source_size",
        "target",
        "repeat",
        "taken",
        "shard",
        F.xxhash64(F.lit(seed), "shard", "key", "repeat").alias("shard_order"),
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, one output shard to a partition.

    Shards are in random order inside.  Documents are always whole, so a source may pass its target by
    less than one document.  ``options`` are those of ``mixed_appearances``.  Rows without words are
    never taken.
    """
    taken = materialize(mixed_appearances(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options).where("taken > 0"))
    draws = taken.select(
        F.col("doc_id").alias("_id"), F.col("content").alias("_content"), F.col("shard").alias("_shard"), F.col("shard_order").alias("_order")
    )
    repeated = taken.select("doc_id", "content", "doc_row").distinct().groupBy("doc_id", "content").count().where("count > 1")
    rows = docs if repeated.isEmpty() else docs.dropDuplicates([id_col, text_col, source_col])
    same = rows[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(rows[text_col]) == F.col("_content"))
    shards = (taken.agg(F.max("shard")).first()[0] or 0) + 1
    return (
        rows.join(draws, same)
        .repartitionById(shards, F.col("_shard").cast("int"))
        .sortWithinPartitions("_order")
        .drop("_id", "_content", "_shard", "_order")
    )


def documents_in_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document count towards its source's target, with the source's size and target."""
    appearances = mixed_appearances(read_table(spark, tables_dir, "documents"))
    return (
        appearances.groupBy("doc_id", "source", "doc_row", "content", "size", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
