"""Integrity checks that a file-based table store does not enforce by itself.

Each check returns the violating rows (or counts), never raises, so a loader
can decide what to do and a report can show everything at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(c: str | Column) -> Column:
    """A value rendered as text; integers in plain decimal."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def check_unique(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Key values occurring more than once (rows with a NULL key column are skipped).

    Returns ``table_name, key_columns, key_values, occurrences``.  The count is
    an aggregate with map-side combine, so a hot key costs no more than others.
    """
    filled = df.where(F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    dupes = filled.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return dupes.select(
        F.lit(table).alias("table_name"),
        F.array(*[F.lit(c) for c in cols]).alias("key_columns"),
        F.array(*[as_text(c) for c in cols]).alias("key_values"),
        "occurrences",
    )


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                      relation: str | None = None) -> DataFrame:
    """Distinct non-NULL references with no exact parent match, and how many rows carry each.

    References are first reduced to (value, rows) -- a partial aggregate --
    and only the distinct values meet the parent in a left-anti join.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_key")).agg(
        F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    missing = refs.join(keys, refs["missing_key"] == keys["_pk"], "left_anti")
    return missing.select(F.lit(relation or column).alias("relation"), "missing_key", "rows")


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count (0 included), from a single pass."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
        for c in cols])).alias("r")).select("r.*")


def check_domain(df: DataFrame, table: str, column: str, allowed: Sequence[str], id_column: str = "id") -> DataFrame:
    """Rows whose value is NULL or outside ``allowed`` (exact, case-sensitive)."""
    bad = F.col(column).isNull() | ~F.col(column).isin(list(allowed))
    return df.where(bad).select(F.lit(table).alias("table_name"), F.col(id_column).alias("id"),
                                F.col(column).alias("source"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
