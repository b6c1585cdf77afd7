"""Feed files: JSON arrays of records (or JSON lines) read against the declared feed schema.

Spark reads a file with one JSON array in one task, so a feed is best
delivered as many files or as JSON lines; both are accepted (in JSON-lines
mode a line holding an array yields one row per element).  With
``by_range``, large arrays are cut into records by many tasks.  Fields are read
as text, so one mistyped value cannot null out a whole record, then cast to
the declared types.  Whole numbers may be written as ``5.0`` or as text.
Values that have no such reading become NULL and are listed by
``unreadable_values``.  Malformed JSON fails the read instead of silently
producing empty rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplog.schemas import FEED_SCHEMA
from snaplog.sources.json_arrays import array_records

TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType(), True) for f in FEED_SCHEMA.fields])


def _typed(field: T.StructField) -> Column:
    """A text value in the field's type; a fraction of zeros does not count."""
    if isinstance(field.dataType, T.StringType):
        return F.col(field.name)
    return F.regexp_replace(field.name, r"\.0+$", "").try_cast(field.dataType)


def _read_text(spark: SparkSession, path: str, multiline: bool, by_range: bool = False) -> DataFrame:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise ValueError(f"feed path {path} does not exist")
    if by_range:
        parsed = F.from_json("record", TEXT_SCHEMA, {"mode": "FAILFAST"})
        return array_records(spark, path).select(parsed.alias("fields")).select("fields.*")
    return spark.read.schema(TEXT_SCHEMA).options(mode="FAILFAST", multiLine=multiline).json(path)


def read_feed_json(spark: SparkSession, path: str, multiline: bool = False, by_range: bool = False) -> DataFrame:
    """Typed feed rows from JSON files under ``path``; a missing path raises ``ValueError``.

    ``by_range`` reads each array with several tasks.  It fails on a record that is broken off, but takes
    a file that ends between two records as complete.
    """
    return _read_text(spark, path, multiline, by_range).select(*[_typed(f).alias(f.name) for f in FEED_SCHEMA.fields])


def unreadable_values(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """The values that ``read_feed_json`` turns into NULL: ``field``, ``value`` and the number of ``records``."""
    lost = [
        F.when(_typed(f).isNull(), F.struct(F.lit(f.name).alias("field"), F.col(f.name).alias("value")))
        for f in FEED_SCHEMA.fields if not isinstance(f.dataType, T.StringType)
    ]
    values = _read_text(spark, path, multiline).select(F.explode(F.array(*lost)).alias("lost")).select("lost.*")
    return values.where("value is not null").groupBy("field", "value").agg(F.count("*").alias("records"))
