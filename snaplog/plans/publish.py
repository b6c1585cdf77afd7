"""End-to-end load of a playlist feed: normalise, check, write files, publish.

The eight tables are checked before anything reaches the warehouse:
unique primary and natural keys, foreign keys between logs and dimensions,
required columns and the source domain.  Any violation stops the load.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.functions.time import check_granularity
from snaplog.operators.quality import check_domain, check_foreign_key, check_not_null, check_unique, union_all
from snaplog.plans import model
from snaplog.schemas import (
    ALLOWED_SOURCES,
    DIMENSION_TABLES,
    FOREIGN_KEYS,
    LOGS,
    NATURAL_KEYS,
    OUTPUT_SCHEMAS,
    PRIMARY_KEYS,
    TABLE_ORDER,
    WAREHOUSE_RENAMES,
)
from snaplog.session import materialize, work_dir
from snaplog.sources.csv import read_csv, write_csv
from snaplog.sources.tables import read_snapshots, read_table
from snaplog.sources.warehouse import append_table, load_tables, read_appended, read_warehouse_table

# Output file name of each table (the media metadata log keeps its short name).
FILE_NAMES = {**{t: t for t in TABLE_ORDER}, **{s.table: s.file_name for s in LOGS}}


class IntegrityError(RuntimeError):
    """Raised when normalised tables violate a key, reference, filled or domain rule."""


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations of the eight tables as ``(check, table_name, detail)`` rows."""
    parts = []
    for name, key in {**PRIMARY_KEYS}.items():
        parts.append(check_unique(tables[name], name, key).select(
            F.lit("unique").alias("check"), "table_name", F.array_join("key_values", ",").alias("detail")))
    for name, key in NATURAL_KEYS.items():
        parts.append(check_unique(tables[name], name, key).select(
            F.lit("unique").alias("check"), "table_name", F.array_join("key_values", ",").alias("detail")))
    for child, column, parent in FOREIGN_KEYS:
        parts.append(check_foreign_key(tables[child], column, tables[parent], "id").select(
            F.lit("foreign_key").alias("check"), F.lit(child).alias("table_name"),
            F.concat_ws("=", "relation", F.col("missing_key").cast("string")).alias("detail")))
    for name in TABLE_ORDER:
        required = list(PRIMARY_KEYS[name]) + list(NATURAL_KEYS.get(name, ()))
        parts.append(check_not_null(tables[name], name, list(dict.fromkeys(required))).where(
            F.col("null_rows") > 0).select(F.lit("not_null").alias("check"), "table_name",
                                           F.col("column_name").alias("detail")))
    for name in DIMENSION_TABLES:
        if "source" in tables[name].columns:
            parts.append(check_domain(tables[name], name, "source", ALLOWED_SOURCES).select(
                F.lit("domain").alias("check"), "table_name", F.col("id").cast("string").alias("detail")))
    return union_all(parts)


def assert_integrity(tables: dict[str, DataFrame]) -> None:
    sample = integrity_violations(tables).limit(20).collect()
    if sample:
        raise IntegrityError(f"integrity checks failed, e.g. {[tuple(r) for r in sample]}")


def warehouse_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables under warehouse column names."""
    return {n: df.withColumnsRenamed(WAREHOUSE_RENAMES.get(n, {})) for n, df in tables.items()}


def write_table_files(tables: dict[str, DataFrame], out_dir: str) -> None:
    """One headed CSV folder per table under ``out_dir``, replacing earlier output."""
    for name in TABLE_ORDER:
        write_csv(tables[name], f"{out_dir}/{FILE_NAMES[name]}")


def read_table_files(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {name: read_csv(spark, f"{out_dir}/{FILE_NAMES[name]}", OUTPUT_SCHEMAS[name]) for name in TABLE_ORDER}


def feed_load_id(feed_path: str, granularity: str) -> str:
    """A load id fixed by the input, so a rerun of the same feed replaces its own load."""
    return hashlib.sha256(f"{feed_path}|{granularity}".encode()).hexdigest()[:16]


def ingest(spark: SparkSession, feed: DataFrame, output_dir: str, warehouse_root: str, load_id: str,
           granularity: str = "day") -> DataFrame:
    """Read, normalise, write files, check and publish one feed; returns per-table row counts.

    The granularity is validated before anything is written.  The eight
    tables are materialised once, so files, checks, warehouse and counts see
    the same rows.  Rerunning with the same ``load_id`` rewrites the same
    files and warehouse load instead of adding rows.
    """
    check_granularity(granularity)
    if granularity != "day":
        raise ValueError("the warehouse logs are daily; granularity must be 'day'")
    input_rows = feed.count()
    tables = {n: materialize(df) for n, df in model.normalize(feed, granularity).items()}
    write_table_files(tables, output_dir)
    assert_integrity(tables)
    load_tables(spark, warehouse_root, load_id, warehouse_tables(tables), TABLE_ORDER)
    counts = [(n, read_warehouse_table(spark, warehouse_root, n, load_id).count()) for n in TABLE_ORDER]
    return spark.createDataFrame([("input", input_rows)] + counts, "table_name string, row_count bigint")


def ingest_playlist_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         warehouse_root: str | None = None, granularity: str = "day") -> DataFrame:
    """Full load of the stored feed into CSV files and the warehouse; one summary row per table."""
    feed = read_snapshots(spark, tables_dir)
    base = work_dir(spark, "ingest")
    return ingest(spark, feed, output_dir or f"{base}/files", warehouse_root or f"{base}/warehouse",
                  feed_load_id(tables_dir, granularity), granularity)


def publish_warehouse(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Check the eight tables and load them, dimensions first; all or nothing."""
    feed = read_snapshots(spark, tables_dir)
    tables = {n: materialize(df) for n, df in model.normalize(feed).items()}
    assert_integrity(tables)
    root = warehouse_root or work_dir(spark, "warehouse")
    load_id = feed_load_id(tables_dir, "day")
    load_tables(spark, root, load_id, warehouse_tables(tables), TABLE_ORDER)
    rows = [(n, read_warehouse_table(spark, root, n, load_id).count(), n in DIMENSION_TABLES) for n in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, is_dimension boolean")


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight tables as CSV, read them back typed, and count rows not matched one-to-one."""
    feed = read_snapshots(spark, tables_dir)
    tables = {n: materialize(df) for n, df in model.normalize(feed).items()}
    out_dir = out_dir or work_dir(spark, "csv")
    write_table_files(tables, out_dir)
    back = read_table_files(spark, out_dir)
    parts = []
    for name in TABLE_ORDER:
        a, b = tables[name], back[name]
        mismatched = a.exceptAll(b).unionByName(b.exceptAll(a))
        parts.append(a.groupBy(F.lit(name).alias("table_name")).agg(F.count(F.lit(1)).alias("row_count")).join(
            mismatched.groupBy(F.lit(name).alias("table_name")).agg(F.count(F.lit(1)).alias("mismatched_rows")),
            "table_name", "left"))
    out = union_all([p.select("table_name", "row_count", F.coalesce("mismatched_rows", F.lit(0)).cast("long")
                              .alias("mismatched_rows")) for p in parts])
    counted = {r.table_name: r for r in out.collect()}
    rows = [(n, counted[n].row_count if n in counted else 0, counted[n].mismatched_rows if n in counted else 0)
            for n in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, mismatched_rows bigint")


def load_isrc_catalogue(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Append the catalogue's track, artist and code to the warehouse lookup, repeats kept."""
    root = warehouse_root or work_dir(spark, "lookup")
    append_table(read_table(spark, tables_dir, "catalogue").select("track", "artist", "isrc"), root, "isrc_lookup")
    return read_appended(spark, root, "isrc_lookup")
