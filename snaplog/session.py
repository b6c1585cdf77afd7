"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

# Settings the jobs are designed for.  Adaptive execution re-plans joins and
# splits skewed partitions at run time (one playlist can hold a large share of
# all feed rows); UTC keeps calendar days independent of the machine zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the DataFrames that made them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "snaplog", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's content so that several later plans see the same rows.

    With a shared checkpoint folder the rows are written there and lineage is
    cut, so a lost executor cannot make later plans see different rows.
    Without one the rows are persisted to memory and disk; recomputation of a
    lost block then replays the same RDD lineage.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def store(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for lookups: Spark knows the size of what it reads back.

    A small lookup is then broadcast from the start, and a large one never is.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        return materialize(df)
    path = work_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes and reads back.

    It lies under the shared checkpoint folder the cluster names, so every
    executor sees it; each call gets its own subfolder.
    """
    import uuid

    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
