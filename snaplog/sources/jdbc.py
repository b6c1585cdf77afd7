"""Relational warehouse access over JDBC.

Appends are plain inserts (not upserts), committed per partition by Spark,
so callers run their integrity checks before writing.  For a Postgres
warehouse whose ``source`` column is an enum, pass
``stringtype=unspecified`` in ``properties`` so text binds to the enum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table`` by column name."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
