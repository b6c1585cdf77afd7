"""A warehouse that grows load by load, with stable ids, continued change logs and loads that can be withdrawn.

Besides the dimensions and logs, the warehouse keeps what each load knew of every key and day: its last
state.  These daily states tell which log rows a load adds, changes or removes, also for days long past,
so only those rows are written.  A withdrawn load's states just stop counting.

Three kinds of tables result, each made of parts that loads have written (see
:mod:`snaplog.sources.warehouse`):

* dimensions only grow, so ids never change and never pass to another key; ``keys`` has the id of each
  natural key of this source;
* ``daily_<log>`` holds the states, on natural keys;
* a log's parts hold its changes, by key and day, of which the newest counts.  Now and then they are
  folded into one part, as are the states that new rows are compared with (``last_<log>``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snaplog.operators.changelog import PERIOD, latest_per_period, log_corrections
from snaplog.operators.ids import KeyedIds, columns_as_groups, number_keys
from snaplog.operators.quality import union_all
from snaplog.plans import model
from snaplog.plans.ingest import stack_logs
from snaplog.schemas import DIMENSIONS, FEED_SCHEMA, LOGS, OUTPUT_SCHEMAS, PLAYLIST_FEED, REFERENCES, WAREHOUSE_RENAMES, LogSpec
from snaplog.session import work_dir
from snaplog.sources.tables import read_snapshots, read_table
from snaplog.sources.warehouse import Part, Version, commit, new_folder, newest_version, read_parts

#: Tables with the ids that earlier systems assigned, by dimension.
STORED_IDS = {"playlists": "known_playlists", "users": "known_users", "media_items": "known_media", "artists": "known_artists"}

#: Log parts after which a load folds them, and how many days before its last one stay apart from the
#: folded states.  Rows that arrive later than that are still logged rightly, from all stored states.
FOLD_PARTS = 8
OPEN_DAYS = 7

#: Calendar day on which a feed row was received.
ARRIVAL = "_arrival"

KEYS = "group string, key string, id bigint"


def _columns(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _state_columns(spec: LogSpec) -> str:
    kinds = {PLAYLIST_FEED.conformed_names[f.name]: f.dataType.simpleString() for f in FEED_SCHEMA.fields}
    return ", ".join([*(f"{c} {kinds[c]}" for c in spec.keys), f"{PERIOD} date, t timestamp_ntz", *(f"{c} {kinds[c]}" for c in spec.tracked)])


def _log_columns(spec: LogSpec) -> str:
    return f"{_columns(OUTPUT_SCHEMAS[spec.table])}, {PERIOD} date, logged boolean, version bigint"


class Load:
    """One attempt at a load: the parts it writes to a folder of its own."""

    def __init__(self, spark: SparkSession, root: str, load_id: str, before: Version):
        self.spark, self.root, self.load_id, self.before = spark, root, load_id, before
        self.folder = new_folder(load_id)
        self.written: list[Part] = []

    def write(self, rows: DataFrame, table: str, day: str | None = None) -> Part | None:
        """Write a part, unless there are no rows; with ``day``, note which days of that column it covers."""
        path, seen = f"{self.folder}/{table}", Observation()
        days = [F.min(day).alias("first"), F.max(day).alias("last")] if day else []
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), *days).write.parquet(f"{self.root}/{path}")
        if not seen.get["rows"]:
            return None
        self.written.append(Part(table, self.load_id, path, seen.get.get("first"), seen.get.get("last")))
        return self.written[-1]

    def read(self, parts: Iterable[Part], schema: str) -> DataFrame:
        return read_parts(self.spark, self.root, list(parts), schema)


def start_warehouse(spark: SparkSession, root: str, dimensions: Mapping[str, DataFrame]) -> Version:
    """Begin a warehouse with the ids that were given before; one that has begun stays as it is.

    A key that is stored twice is known by its least id.
    """
    before = newest_version(spark, root)
    if before.number:
        return before
    load, keys = Load(spark, root, "stored-ids", before), []
    for spec in DIMENSIONS:
        stored = dimensions[spec.table].select(*OUTPUT_SCHEMAS[spec.table].names)
        load.write(stored, spec.table)
        own = stored if spec.source is None else stored.where(F.col("source") == spec.source)
        keys.append(own.select(F.lit(spec.feed_column).alias("group"), F.col(spec.key_name).alias("key"), "id"))
    load.write(union_all(keys).groupBy("group", "key").agg(F.min("id").alias("id")), "keys")
    return commit(spark, root, load.load_id, before, [], load.written)


def _add_keys(load: Load, feed: DataFrame) -> dict[str, KeyedIds]:
    """Store ids for the feed's new keys, counting on from the largest id of each dimension.

    Returns the ids of all keys by conformed column name.
    """
    columns = [spec.feed_column for spec in DIMENSIONS]
    tops = [
        load.read(load.before.of(spec.table), "id bigint").agg(F.lit(spec.feed_column).alias("group"), F.max("id").alias("top"))
        for spec in DIMENSIONS
    ]
    start = {row.group: (row.top or 0) + 1 for row in union_all(tops).collect()}
    known = load.read(load.before.of("keys"), KEYS)
    ids = number_keys(columns_as_groups(feed, columns).distinct().join(known, ["group", "key"], "left_anti"), columns, start)
    for spec in DIMENSIONS:
        load.write(model.dimension_table(ids[spec.feed_column], spec), spec.table)
    new = [ids[c].df.select(F.lit(c).alias("group"), F.col(c).alias("key"), "id") for c in columns]
    load.write(union_all(new), "keys")
    return _lookups(load)


def _lookups(load: Load) -> dict[str, KeyedIds]:
    keys = load.read([*load.before.of("keys"), *(part for part in load.written if part.table == "keys")], KEYS)
    return {
        spec.conformed: KeyedIds(keys.where(F.col("group") == spec.feed_column).select("id", F.col("key").alias(spec.feed_column)), spec.feed_column)
        for spec in DIMENSIONS
    }


def _write_corrections(load: Load, spec: LogSpec, changed: DataFrame, others: DataFrame | None, ids: Mapping[str, KeyedIds]) -> None:
    """Write a log's part for the keys in ``changed``, from these flagged daily states and the ``others`` of their keys."""
    states = changed
    if others is not None:
        keys = changed.select(*spec.keys).distinct()
        states = others.join(keys, list(spec.keys), "left_semi").unionByName(changed)
    corrections = log_corrections(states, spec.keys, spec.tracked)
    rows = model.resolve(corrections, {c: ids[c] for c in (*spec.keys, *spec.tracked) if c in REFERENCES})
    rows = rows.withColumnRenamed("t", "ingest_timestamp").withColumn("version", F.lit(load.before.number + 1).cast("bigint"))
    load.write(rows, spec.table)


def load_feed(spark: SparkSession, root: str, load_id: str, feed: DataFrame) -> Version:
    """Add one load of feed rows to the warehouse; a load that counts already changes nothing.

    New keys get ids after the largest one stored.  Rows may belong to any day, also to days of
    earlier loads.  Ties between rows of one instant go by natural keys.
    """
    before = newest_version(spark, root)
    if load_id in before.loads:
        return before
    load = Load(spark, root, load_id, before)
    ids, rows = _add_keys(load, feed), model.usable_rows(feed)
    stale = _for_each_log(lambda spec: _load_log(load, spec, rows, ids))
    after = Version(before.number + 1, (*before.loads, load_id), (*before.without(stale), *load.written))
    return _commit(load, after)


def _for_each_log(write: Callable[[LogSpec], object]) -> list:
    """Work on all logs at once: each alone seldom fills a cluster.  Returns what is not None."""
    with ThreadPoolExecutor(len(LOGS)) as pool:
        return [result for result in pool.map(write, LOGS) if result is not None]


def _load_log(load: Load, spec: LogSpec, rows: DataFrame, ids: Mapping[str, KeyedIds]) -> str | None:
    """Write a load's daily states and log corrections; names the folded states if they no longer hold."""
    kinds, daily, last = _state_columns(spec), f"daily_{spec.table}", f"last_{spec.table}"
    # In order of days, so that later loads can skip most of a part.
    new = load.write(latest_per_period(rows, spec.keys, spec.tracked).sortWithinPartitions(PERIOD), daily, PERIOD)
    if new is None:
        return None
    known, folded = load.before.of(daily), load.before.of(last)
    reaches_back = bool(folded) and new.first_day <= folded[0].last_day
    if folded and not reaches_back:
        until = folded[0].last_day
        still_open = load.read((p for p in known if p.last_day > until), kinds).where(F.col(PERIOD) > F.lit(until))
        earlier = load.read(folded, kinds).unionByName(still_open)
    else:
        earlier = load.read(known, kinds)
    after = F.lit(True).alias("after")
    added = load.read([new], kinds).select("*", F.lit(False).alias("before"), after)
    # A first load has no earlier states to search for its keys.
    _write_corrections(load, spec, added, earlier.select("*", F.lit(True).alias("before"), after) if known else None, ids)
    return last if reaches_back else None


def withdraw(spark: SparkSession, root: str, load_id: str) -> Version:
    """Take a load's rows back out of the logs; one that doesn't count changes nothing.

    States that the load had replaced come back.  All ids stay, so that loading the same rows again
    restores logs and ids.
    """
    before = newest_version(spark, root)
    if load_id not in before.loads:
        return before
    load = Load(spark, root, f"without-{load_id}", before)
    ids = _lookups(load)

    def take_out(spec: LogSpec) -> list[Part]:
        kinds, states = _state_columns(spec), before.of(f"daily_{spec.table}")
        own = [part for part in states if part.load_id == load_id]
        counted = F.lit(True).alias("before")
        withdrawn = load.read(own, kinds).select("*", counted, F.lit(False).alias("after"))
        others = load.read((part for part in states if part.load_id != load_id), kinds)
        _write_corrections(load, spec, withdrawn, others.select("*", counted, F.lit(True).alias("after")), ids)
        return [*own, *before.of(f"last_{spec.table}")]

    dropped = sum(_for_each_log(take_out), [])
    parts = [part for part in before.parts if part not in dropped]
    return _commit(load, Version(before.number + 1, tuple(x for x in before.loads if x != load_id), (*parts, *load.written)))


def _commit(load: Load, after: Version) -> Version:
    """Commit a load, with logs folded that have many parts.

    A log's first load, often years of days, is folded at once: those after it need only its last states.
    """
    parts = after.parts
    for spec in LOGS:
        logged = len(after.of(spec.table))
        if logged >= FOLD_PARTS or logged == 1 and not after.of(f"last_{spec.table}"):
            parts = _fold(load, spec, Version(after.number, after.loads, parts)).parts
    return commit(load.spark, load.root, load.load_id, load.before, after.loads, parts)


def _fold(load: Load, spec: LogSpec, version: Version) -> Version:
    """Merge a log's parts into one, and keep each key's last state of the days that are closed."""
    daily, last, kinds = f"daily_{spec.table}", f"last_{spec.table}", _state_columns(spec)
    parts, logged = [*version.without([spec.table, last])], version.of(spec.table)
    if len(logged) > 1:
        merged = load.write(_log_rows(load.spark, load.root, version, spec), f"folded_{spec.table}")
        logged = [replace(merged, table=spec.table)] if merged else []
    parts.extend(logged)
    ends = [part.last_day for part in version.of(daily)]
    if ends:
        until = max(ends) - dt.timedelta(days=OPEN_DAYS)
        closed = load.read(version.of(daily), kinds).where(F.col(PERIOD) <= F.lit(until))
        state = F.struct(PERIOD, "t", *spec.tracked)
        kept = load.write(closed.groupBy(*spec.keys).agg(F.max(state).alias("state")).select(*spec.keys, "state.*"), last)
        if kept:
            parts.append(replace(kept, last_day=until))
    return Version(version.number, version.loads, tuple(parts))


def _log_rows(spark: SparkSession, root: str, version: Version, spec: LogSpec) -> DataFrame:
    """The rows of a log that count: those of its oldest part, unless a later part has changed them."""
    oldest, *later = version.of(spec.table) or (None,)
    rows = read_parts(spark, root, [oldest] if oldest else [], _log_columns(spec)).where("logged")
    if not later:
        return rows
    changes = read_parts(spark, root, later, _log_columns(spec))
    place = [*spec.keys, PERIOD]
    newest = changes.groupBy(*place).agg(F.max_by(F.struct(*changes.columns), "version").alias("row")).select("row.*")
    return rows.join(newest, place, "left_anti").unionByName(newest.where("logged"))


def stored_log(spark: SparkSession, root: str, spec: LogSpec) -> DataFrame:
    """A change log as the newest version holds it, under its warehouse column names."""
    rows = _log_rows(spark, root, newest_version(spark, root), spec)
    return rows.select(*spec.columns).withColumnsRenamed(WAREHOUSE_RENAMES.get(spec.table, {}))


def stored_keys(spark: SparkSession, root: str) -> DataFrame:
    """``(group, key, id)``: the id of each natural key, grouped by the feed's column."""
    return read_parts(spark, root, newest_version(spark, root).of("keys"), KEYS)


def stored_logs(spark: SparkSession, root: str) -> DataFrame:
    """All change logs of the warehouse in one table."""
    return stack_logs({spec.table: stored_log(spark, root, spec) for spec in LOGS})


def load_by_arrival(spark: SparkSession, tables_dir: str, root: str, first_until: str) -> None:
    """Load the stored feed: first all rows received before a date, then each later day's."""
    border = dt.date.fromisoformat(first_until)
    received = read_snapshots(spark, tables_dir)
    start = F.lit(border).cast("timestamp_ntz")
    # Most rows belong to the first load, which reads them where they are.
    feed = by_arrival(received.where(F.col("received_at") >= start), border)
    start_warehouse(spark, root, {table: read_table(spark, tables_dir, stored) for table, stored in STORED_IDS.items()})
    load_feed(spark, root, f"before-{border}", received.where(F.col("received_at") < start))
    # One value per calendar day.
    for day in sorted(row[0] for row in feed.select(ARRIVAL).distinct().collect()):
        load_feed(spark, root, str(day), feed.where(F.col(ARRIVAL) == F.lit(day)).drop(ARRIVAL))


def by_arrival(feed: DataFrame, border: dt.date) -> DataFrame:
    """The feed with its day of arrival, stored in a folder for each day so that a load reads only its own rows.

    All days before ``border`` share the folder of the day before it.  Rows that tell no arrival are left out.
    """
    day = F.greatest(F.to_date("received_at"), F.lit(border - dt.timedelta(days=1)))
    path = work_dir(feed.sparkSession, "arrivals")
    feed.where(F.col("received_at").isNotNull()).withColumn(ARRIVAL, day).write.partitionBy(ARRIVAL).parquet(path)
    return feed.sparkSession.read.schema(f"{_columns(feed.schema)}, {ARRIVAL} date").parquet(path)


def daily_warehouse_loads(spark: SparkSession, tables_dir: str, first_until: str = "2025-03-31", root: str | None = None) -> DataFrame:
    """The change logs after loading the feed day by day into one warehouse."""
    root = root or work_dir(spark, "daily-loads")
    load_by_arrival(spark, tables_dir, root, first_until)
    return stored_logs(spark, root)


def withdraw_load(spark: SparkSession, tables_dir: str, load_id: str = "2025-04-02", first_until: str = "2025-03-31",
                  root: str | None = None) -> DataFrame:
    """The change logs after the day-by-day loads, less one load that proved faulty."""
    root = root or work_dir(spark, "withdrawn-load")
    load_by_arrival(spark, tables_dir, root, first_until)
    withdraw(spark, root, load_id)
    return stored_logs(spark, root)
