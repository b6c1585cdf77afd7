"""Parquet tables of a data folder, read with their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.schemas import SNAPSHOT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed with the declared snapshot schema, columns in order."""
    df = read_table(spark, tables_dir, "snapshots")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA.fields])
