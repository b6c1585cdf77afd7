"""Records of large JSON array files, read by many tasks.

Spark reads a file with one JSON array in a single task, because only the text before a place tells
whether a bracket there ends a record or stands inside a text.  Here the file is read as text that ends
at each closing brace, which Spark splits by byte range.  Sums over the pieces of a range, and then over
the ranges of a file, tell for each piece whether it starts inside a text, how deep it is nested, and to
which record it belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE = ("file", "start")


def _running(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """``pieces`` with the sum of ``value`` over all earlier pieces of the file as ``name``.

    Pieces are summed within their byte range; only one total for each range is summed over the file.
    """
    valued = pieces.withColumn("_value", value)
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    totals = valued.groupBy(*RANGE).agg(F.sum("_value").alias("_total")).select(*RANGE, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(*RANGE).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    summed = valued.join(totals, list(RANGE)).withColumn(name, F.col("_earlier") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return summed.drop("_value", "_earlier")


def array_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, record)``: the text of each object in the JSON arrays under ``path``.

    Arrays may be on one line or pretty-printed, and objects nested.  The text is cut out, not parsed: a
    record that is broken off at the end of a file is returned as it is.  Elements that are no objects
    are left out.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"),
        F.regexp_replace("value", r"\\.", "").alias("plain"))
    pieces = _running(pieces, F.regexp_count("plain", F.lit('"')), "quotes")
    # A piece that starts inside a text gets the quote that opened it, so that whole texts can be left out.
    opened = F.when(F.col("quotes") % 2 == 1, F.concat(F.lit('"'), "plain")).otherwise(F.col("plain"))
    pieces = pieces.withColumn("outside", F.regexp_replace(opened, r'"[^"]*("|$)', ""))
    closes = (F.col("quotes") + F.regexp_count("plain", F.lit('"'))) % 2 == 0
    pieces = pieces.withColumn("steps", F.regexp_count("outside", F.lit(r"\{")) - closes.cast("int"))
    pieces = _running(pieces, F.col("steps"), "depth")
    ends = closes & (F.col("depth") + F.col("steps") == 0)
    pieces = _running(pieces, ends.cast("int"), "number")
    parts = F.array_sort(F.collect_list(F.struct("start", "place", "text")))
    text = F.concat(F.array_join(F.transform(parts, lambda p: p["text"]), "}"), F.when(F.bool_or(ends), "}").otherwise(""))
    records = pieces.groupBy("file", "number").agg(F.regexp_replace(text, r"^[^{]*", "").alias("record"))
    return records.where("record != ''").select("file", "record")
