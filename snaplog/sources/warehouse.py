"""A file-backed warehouse of versions: loads add up, and each becomes visible at once.

A version lists the folders ("parts") that make up each table.  A load writes new folders and, only
after all are written, appends one row that names the next version's parts to ``<root>/commits``.
Readers follow the newest such row, so a load that stops half-way is invisible and leaves everything
before it as it was.  One writer may work at a time; a commit on top of a version that is no longer the
newest is refused.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = (
    "version bigint, load_id string, committed_at timestamp_ntz, loads array<string>,"
    " parts array<struct<table: string, load_id: string, folder: string, first_day: date, last_day: date>>"
)


@dataclass(frozen=True)
class Part:
    """Rows of a table that one load wrote, with the days they cover if it told."""

    table: str
    load_id: str
    folder: str
    first_day: dt.date | None = None
    last_day: dt.date | None = None


@dataclass(frozen=True)
class Version:
    """What the warehouse holds: the loads that count, and the parts of its tables."""

    number: int = 0
    loads: tuple[str, ...] = ()
    parts: tuple[Part, ...] = field(default=())

    def of(self, table: str) -> tuple[Part, ...]:
        return tuple(part for part in self.parts if part.table == table)

    def without(self, tables: Iterable[str]) -> tuple[Part, ...]:
        """The parts of all other tables."""
        dropped = set(tables)
        return tuple(part for part in self.parts if part.table not in dropped)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit rows; none before the first load.  Any read error is raised."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/commits")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")


def newest_version(spark: SparkSession, root: str, load_id: str | None = None) -> Version:
    """The newest version, or the newest that ``load_id`` committed; an empty one if there is none."""
    found = commits(spark, root)
    found = found if load_id is None else found.where(F.col("load_id") == load_id)
    row = found.orderBy(F.col("version").desc()).first()
    return Version() if row is None else Version(row.version, tuple(row.loads), tuple(Part(*p) for p in row.parts))


def new_folder(load_id: str) -> str:
    """A folder name for one attempt at a load; no two attempts share one."""
    return f"loads/{load_id}-{uuid.uuid4().hex}"


def commit(spark: SparkSession, root: str, load_id: str, before: Version, loads: Sequence[str], parts: Sequence[Part]) -> Version:
    """Make ``parts`` the warehouse's contents, in place of those of the version ``before``."""
    if newest_version(spark, root).number != before.number:
        raise RuntimeError(f"another load was committed to {root} since version {before.number}")
    after = Version(before.number + 1, tuple(loads), tuple(parts))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    listed = [(p.table, p.load_id, p.folder, p.first_day, p.last_day) for p in parts]
    row = spark.createDataFrame([(after.number, load_id, now, list(loads), listed)], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return after


def load_tables(spark: SparkSession, root: str, load_id: str, tables: Mapping[str, DataFrame],
                order: Sequence[str]) -> None:
    """Write ``tables`` in ``order`` (dimensions before logs), then commit them as the whole contents."""
    folder = new_folder(load_id)
    for name in order:
        tables[name].write.parquet(f"{root}/{folder}/{name}")
    parts = [Part(name, load_id, f"{folder}/{name}") for name in order]
    commit(spark, root, load_id, newest_version(spark, root), [load_id], parts)


def committed_load(spark: SparkSession, root: str) -> str | None:
    """The newest committed load id, or None before the first commit."""
    row = commits(spark, root).orderBy(F.col("version").desc()).select("load_id").first()
    return row[0] if row else None


def read_parts(spark: SparkSession, root: str, parts: Sequence[Part], schema: str) -> DataFrame:
    """The rows of some parts of one table; no rows for no parts."""
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root}/{part.folder}" for part in parts))


def read_warehouse_table(spark: SparkSession, root: str, name: str, load_id: str | None = None) -> DataFrame:
    """A table as the newest version holds it, or as ``load_id`` left it."""
    parts = newest_version(spark, root, load_id).of(name)
    if not parts:
        raise FileNotFoundError(f"no committed load of {name} under {root}")
    return spark.read.parquet(*(f"{root}/{part.folder}" for part in parts))


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a warehouse table kept outside the load cycle (e.g. a lookup)."""
    df.write.mode("append").parquet(f"{root}/tables/{name}")


def read_appended(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/tables/{name}")
