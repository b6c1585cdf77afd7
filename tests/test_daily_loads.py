"""Loads that add up: the logs always equal a rebuild from the rows of the loads that count.  All feeds are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from snaplog.operators.quality import union_all
from snaplog.plans import daily_loads, model
from snaplog.plans.daily_loads import STORED_IDS, load_feed, start_warehouse, stored_log, stored_logs, withdraw
from snaplog.schemas import DIMENSIONS, LOGS, OUTPUT_SCHEMAS
from snaplog.sources.warehouse import commits, newest_version, read_warehouse_table
from tests.feeds import feed


def stored_ids(spark):
    rows = {
        "playlists": [(70, "YOUTUBE", "PL-quiet"), (7, "YOUTUBE", "PL-quiet"), (90, "SPOTIFY", "PL-b")],
        "users": [(5, "YOUTUBE", "UC-gone")], "media_items": [], "artists": [(3, "Marla Quist")],
    }
    return {t: spark.createDataFrame(r, OUTPUT_SCHEMAS[t]) for t, r in rows.items()}


def natural(spark, root, spec):
    """A stored log with natural keys in place of ids."""
    log = stored_log(spark, root, spec).toDF(*spec.columns)
    for dim in DIMENSIONS:
        if dim.conformed in log.columns:
            keys = read_warehouse_table(spark, root, dim.table).select(F.col("id").alias(dim.conformed), F.col(dim.key_name).alias("_key"))
            log = log.join(keys, dim.conformed, "left").withColumn(dim.conformed, F.col("_key")).drop("_key")
    return sorted(map(repr, log.select(*spec.columns).collect()))


def rebuilt(rows, spec):
    return sorted(map(repr, model.build_log(rows, spec).select(*spec.columns).collect()))


def random_feed(spark, seed, days):
    """Rows of few keys and values, so that days repeat, change back and collide."""
    draw = random.Random(seed)
    return feed(spark, [
        dict(playlist_id=draw.choice(["PL-quiet", "PL-a", "PL-b", None]), video_id=draw.choice(["v1", "v2"]), views=draw.choice([1, 2, None]),
             channel_id=draw.choice(["UC-x", "UC-y", None]), artist_name=draw.choice(["Marla Quist", "New", None]), position=draw.choice([1, 2]),
             timestp=f"2031-05-{draw.choice(days):02d} {draw.choice([8, 9]):02d}:00:00")
        for _ in range(12)
    ])


def test_loads_add_up_and_can_be_withdrawn(spark, scratch, monkeypatch):
    monkeypatch.setattr(daily_loads, "FOLD_PARTS", 3)
    monkeypatch.setattr(daily_loads, "OPEN_DAYS", 2)
    start_warehouse(spark, scratch, stored_ids(spark))
    feeds = {f"load-{i}": random_feed(spark, i, days) for i, days in enumerate([range(1, 6), [6, 4], [7], [8, 7, 6], [2, 9]])}
    loaded = {}
    for load_id, rows in feeds.items():
        load_feed(spark, scratch, load_id, rows)
        loaded[load_id] = rows
        if len(loaded) > 2:
            everything = union_all(list(loaded.values()))
            for spec in LOGS:
                assert natural(spark, scratch, spec) == rebuilt(everything, spec), (load_id, spec.table)
    before = sorted(map(repr, stored_logs(spark, scratch).collect()))

    withdraw(spark, scratch, "load-3")
    others = union_all([rows for load_id, rows in feeds.items() if load_id != "load-3"])
    for spec in LOGS:
        assert natural(spark, scratch, spec) == rebuilt(others, spec)
    number = newest_version(spark, scratch).number
    withdraw(spark, scratch, "load-3")
    assert newest_version(spark, scratch).number == number
    load_feed(spark, scratch, "load-3", feeds["load-3"])
    assert sorted(map(repr, stored_logs(spark, scratch).collect())) == before


def test_ids_last_and_reruns_change_nothing(spark, scratch):
    start_warehouse(spark, scratch, stored_ids(spark))
    first = feed(spark, [dict(timestp="2031-05-01 08:00:00"), dict(playlist_id="PL-b", timestp=None, channel_id=None)])
    load_feed(spark, scratch, "first", first)
    playlists = {(r.source, r.source_id, r.id) for r in read_warehouse_table(spark, scratch, "playlists").collect()}
    assert playlists == {("YOUTUBE", "PL-quiet", 70), ("YOUTUBE", "PL-quiet", 7), ("SPOTIFY", "PL-b", 90), ("YOUTUBE", "PL-b", 91)}
    assert stored_log(spark, scratch, LOGS[1]).first().playlist_id == 7
    load_feed(spark, scratch, "first", feed(spark, [dict(playlist_id="PL-other")]))
    start_warehouse(spark, scratch, {})
    assert commits(spark, scratch).count() == 2
    load_feed(spark, scratch, "nothing", first.limit(0))
    assert stored_logs(spark, scratch).count() == 4


def test_stopped_load_leaves_the_warehouse_readable(spark, scratch):
    start_warehouse(spark, scratch, stored_ids(spark))
    rows = feed(spark, [dict(timestp="2031-05-01 08:00:00")])
    load_feed(spark, scratch, "good", rows)
    before = stored_logs(spark, scratch).collect()
    next_day = feed(spark, [dict(timestp="2031-05-02 08:00:00", views=8, video_id="new")])
    broken = next_day.withColumn("position", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        load_feed(spark, scratch, "next", broken)
    assert stored_logs(spark, scratch).collect() == before
    load_feed(spark, scratch, "next", next_day)
    assert stored_log(spark, scratch, LOGS[1]).count() == 2


def test_stored_feed_day_by_day(spark, odd, scratch):
    border = dt.date(2025, 4, 6)
    found = daily_loads.daily_warehouse_loads(spark, odd, str(border), scratch)
    assert found.groupBy("log", "playlist_id", "media_item_id", "ingest_timestamp").count().where("count > 1").count() == 0
    for spec in LOGS:
        assert natural(spark, scratch, spec) == rebuilt(spark.read.parquet(f"{odd}/snapshots.parquet"), spec)
    assert set(STORED_IDS) == {spec.table for spec in DIMENSIONS}
    arrived = spark.read.parquet(f"{odd}/snapshots.parquet").where(F.col("received_at") >= F.lit(border).cast("timestamp_ntz"))
    assert commits(spark, scratch).count() == 2 + arrived.select(F.to_date("received_at")).distinct().count()


def test_loads_read_only_their_own_rows_and_the_last_states(spark, scratch):
    rows = feed(spark, [dict(timestp=f"2031-05-{d:02d} 08:00:00", views=d) for d in range(1, 21)])
    arrived = rows.withColumn("received_at", F.col("timestp").cast("timestamp_ntz"))
    stored = daily_loads.by_arrival(arrived, dt.date(2031, 5, 18)).withColumn("file", F.input_file_name())
    folders = {(r.file.split("/")[-2].split("=")[1], r.received_at.day) for r in stored.collect()}
    assert folders == {("2031-05-17", d) for d in range(1, 18)} | {(f"2031-05-{d}", d) for d in (18, 19, 20)}
    start_warehouse(spark, scratch, stored_ids(spark))
    folded = load_feed(spark, scratch, "first", rows).of("last_playlist_plays_log")
    assert [part.last_day for part in folded] == [dt.date(2031, 5, 13)]
    assert spark.read.parquet(f"{scratch}/{folded[0].folder}").count() == 1


def test_first_load_reads_the_feed_where_it_is(spark, scratch, monkeypatch):
    """Most of a stored feed belongs to its first load; only later days are worth a copy by day."""
    copied, by_arrival = [], daily_loads.by_arrival
    monkeypatch.setattr(daily_loads, "by_arrival", lambda rows, border: copied.append(rows.count()) or by_arrival(rows, border))
    rows = [dict(timestp=f"2031-05-0{d} 08:00:00", views=d, received_at=dt.datetime(2031, 5, d, 9)) for d in (1, 2, 3, 4)]
    feed(spark, rows).write.parquet(f"{scratch}/snapshots.parquet")
    for table, stored in stored_ids(spark).items():
        stored.write.parquet(f"{scratch}/{STORED_IDS[table]}.parquet")
    daily_loads.load_by_arrival(spark, scratch, f"{scratch}/warehouse", "2031-05-04")
    assert copied == [1]
    assert stored_log(spark, f"{scratch}/warehouse", LOGS[1]).count() == 4
