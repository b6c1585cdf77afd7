"""Publishing: reruns leave the same content, failed checks load nothing, bad arguments write nothing."""

import os

import pytest
from pyspark.sql import functions as F

from snaplog.plans import model, publish
from snaplog.schemas import TABLE_ORDER
from snaplog.sources.tables import read_snapshots
from snaplog.sources.warehouse import commits, load_tables, read_warehouse_table


def test_failed_check_loads_nothing(spark, odd, scratch, monkeypatch):
    feed = read_snapshots(spark, odd)
    publish.ingest(spark, feed, f"{scratch}/files", f"{scratch}/wh", "good")
    tables = model.normalize(feed)
    tables["media_items"] = tables["media_items"].where(F.col("id") > 1)
    tables["playlists"] = tables["playlists"].withColumn("source", F.lit("RADIO"))
    found = {r.check for r in publish.integrity_violations(tables).select("check").distinct().collect()}
    assert found == {"foreign_key", "domain"}
    monkeypatch.setattr(model, "normalize", lambda *args, **options: tables)
    with pytest.raises(publish.IntegrityError):
        publish.ingest(spark, feed, f"{scratch}/files", f"{scratch}/wh", "bad")
    assert [r.load_id for r in commits(spark, f"{scratch}/wh").collect()] == ["good"]


def test_stopped_rerun_leaves_the_load_readable(spark, scratch):
    tables = {name: spark.createDataFrame([(name,)], "value string") for name in ("first", "second")}
    load_tables(spark, scratch, "day", tables, ["first", "second"])
    broken = {"first": spark.createDataFrame([("new",)], "value string"), "second": spark.range(1).select(F.raise_error(F.lit("stop")))}
    with pytest.raises(Exception, match="stop"):
        load_tables(spark, scratch, "day", broken, ["first", "second"])
    assert [read_warehouse_table(spark, scratch, name).first().value for name in tables] == ["first", "second"]


def test_bad_granularity_writes_nothing(spark, odd, scratch):
    with pytest.raises(ValueError):
        publish.ingest(spark, read_snapshots(spark, odd), f"{scratch}/files", f"{scratch}/wh", "x", "fortnight")
    assert not os.path.exists(f"{scratch}/files") and not os.path.exists(f"{scratch}/wh")


def test_empty_feed_loads_eight_empty_tables(spark, scratch):
    from tests.feeds import feed
    counts = {r.table_name: r.row_count for r in
              publish.ingest(spark, feed(spark, []), f"{scratch}/files", f"{scratch}/wh", "empty").collect()}
    assert counts == {"input": 0, **{name: 0 for name in TABLE_ORDER}}
