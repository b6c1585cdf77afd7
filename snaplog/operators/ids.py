"""Dense surrogate ids in the binary order of a natural key.

The distinct keys of all groups (dimensions, say) are sorted together by range over many partitions and
stored once, because range boundaries are sampled.  A key's id is its place in the sorted rows, which
``monotonically_increasing_id`` gives within a partition (partition in the upper 31 bits, position in the
lower 33), shifted by the rows of its group in earlier partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplog.session import store

_POSITION_BITS = 33


@dataclass
class KeyedIds:
    """Distinct keys with dense ids: ``df(id bigint, <key>)``."""

    df: DataFrame
    key: str

    def lookup(self, key_alias: str = "_key", id_alias: str = "_id") -> DataFrame:
        """Two-column lookup (key, id)."""
        return self.df.select(F.col(self.key).alias(key_alias), F.col("id").alias(id_alias))


def columns_as_groups(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(group, key)``: the non-null values of several columns, grouped by column name, in one scan."""
    pairs = [F.struct(F.lit(c).alias("group"), F.col(c).alias("key")) for c in columns]
    return rows.select(F.inline(F.array(*pairs))).where(F.col("key").isNotNull())


def number_keys(keys: DataFrame, groups: Sequence[str], start: Mapping[str, int] | None = None) -> dict[str, KeyedIds]:
    """Number the distinct keys of each group densely from its ``start`` (1 unless given).

    ``keys`` has the columns ``group`` and ``key``.  Order is ascending binary (code point) order of the
    key, so ids are reproducible from the data alone.
    """
    placed = keys.distinct().orderBy("group", "key").withColumn("_place", F.monotonically_increasing_id())
    placed = store(placed)
    part = F.shiftright("_place", _POSITION_BITS).cast("int")
    # One row per group and partition: bounded by the partition count, not the data.
    counted = placed.groupBy("group", part.alias("part")).agg(F.count("*").alias("rows"), F.min("_place").alias("first"))
    by_group = defaultdict(list)
    for row in sorted(counted.collect()):
        by_group[row.group].append(row)
    numbered = {}
    for group in groups:
        found, following = by_group[group], (start or {}).get(group, 1)
        shifts = [0] * (max((row.part for row in found), default=0) + 1)
        for row in found:
            shifts[row.part] = following - row.first
            following += row.rows
        shift = F.get(F.lit(shifts).cast("array<bigint>"), part)
        ids = placed.where(F.col("group") == group).select((F.col("_place") + shift).alias("id"), F.col("key").alias(group))
        numbered[group] = KeyedIds(ids, group)
    return numbered


def dense_ids(values: DataFrame, key: str, start: int = 1) -> KeyedIds:
    """Number the distinct non-null values of one column densely from ``start``."""
    return number_keys(columns_as_groups(values, [key]), [key], {key: start})[key]
