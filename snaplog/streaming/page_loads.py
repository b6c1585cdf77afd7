"""Raw feed pages loaded into the warehouse as they are fetched.

Every micro-batch is one load (see :mod:`snaplog.plans.daily_loads`): new keys get lasting ids, and
records for days already logged correct the logs of their keys.  A batch that is replayed after a stop
finds its load counted and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaplog.plans.daily_loads import load_feed, start_warehouse, stored_keys, stored_logs
from snaplog.schemas import DIMENSIONS, FEED_COLUMNS, OUTPUT_SCHEMAS
from snaplog.session import store
from snaplog.sources.pages import accepted_records, rejected_records
from snaplog.streaming.state import stream_id, write_batch


class PageLoadSink:
    """``foreachBatch`` sink: accepted records to the warehouse, the others to dead letters."""

    def __init__(self, out_dir: str):
        self.root, self.rejects_dir = f"{out_dir}/warehouse", f"{out_dir}/dead_letters"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(rejected_records(batch), self.rejects_dir, batch_id)
        records = store(accepted_records(batch).select(*FEED_COLUMNS).withColumn("timestp", F.col("timestp").cast("string")))
        load_feed(spark, self.root, f"{stream_id(spark)}-{batch_id}", records)


def start_page_loads(pages_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Load ``pages_stream`` (``page_id``, ``body``) into ``<out_dir>/warehouse``, batch by batch."""
    spark, sink = pages_stream.sparkSession, PageLoadSink(out_dir)
    start_warehouse(spark, sink.root, {spec.table: spark.createDataFrame([], OUTPUT_SCHEMAS[spec.table]) for spec in DIMENSIONS})
    writer = pages_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_page_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The four change logs in one table, with the feed's natural keys in place of ids."""
    logs, keys = stored_logs(spark, f"{out_dir}/warehouse"), stored_keys(spark, f"{out_dir}/warehouse")
    for spec in DIMENSIONS:
        own = keys.where(F.col("group") == spec.feed_column).select(F.col("id").alias("_id"), F.col("key").alias("_key"))
        logs = logs.join(own, logs[spec.conformed] == own["_id"], "left").withColumn(spec.conformed, F.col("_key")).drop("_id", "_key")
    return logs.withColumnsRenamed({spec.conformed: spec.feed_column for spec in DIMENSIONS})
