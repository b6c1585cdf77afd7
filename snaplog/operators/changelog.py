"""Change capture: keep a period's state only when it differs from the last one.

For key columns K and tracked columns V the log holds, per key, the newest
row of each period (day by default), and only for periods whose V differs from
the key's previous seen period -- with NULL equal to NULL.  Because the newest
logged state after any seen period equals that period's state, comparing with
the previous *observed* period is the same as comparing with the newest
*logged* row, so the whole history is one plan: a top-1 aggregate per
(K, period) and one ``lag`` over K.  No loop over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplog.functions.time import period_key

PERIOD = "_period"
STATE = "_state"


def latest_per_period(
    rows: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    ts: str = "t",
    granularity: str = "day",
    period: Column | None = None,
) -> DataFrame:
    """Newest row per key and period; ties go to the greatest tracked values, NULLs last.

    ``max(struct(ts, *tracked))`` orders by time, then by the tracked columns
    with NULL as the least value, which is exactly the tie rule.  As an
    aggregate it is computed partially before the shuffle, so a key holding a
    large share of the rows is reduced map-side instead of landing whole on
    one task.  Returns ``keys, _period, <ts>, tracked``.
    """
    p = period if period is not None else period_key(F.col(ts), granularity)
    best = F.max(F.struct(F.col(ts).alias(ts), *[F.col(c) for c in tracked])).alias("_best")
    return (
        rows.where(F.col(ts).isNotNull())
        .groupBy(*keys, p.alias(PERIOD))
        .agg(best)
        .select(*keys, PERIOD, F.col(f"_best.{ts}").alias(ts), *[F.col(f"_best.{c}").alias(c) for c in tracked])
    )


def keep_changes(periodic: DataFrame, keys: Sequence[str], tracked: Sequence[str], order: str = PERIOD) -> DataFrame:
    """Rows whose tracked state differs (NULL-safe) from the key's previous row.

    The first row of a key has no predecessor: ``lag`` yields a NULL struct,
    which differs from any state, even one whose fields are all NULL.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    state = F.struct(*[F.col(c) for c in tracked])
    flagged = periodic.withColumn("_previous", F.lag(state).over(w))
    previous = F.col("_previous")
    return flagged.where(previous.isNull() | ~state.eqNullSafe(previous)).drop("_previous")


def change_log(
    rows: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    ts: str = "t",
    granularity: str = "day",
    period: Column | None = None,
) -> DataFrame:
    """The change log of ``rows``: ``keys, ingest_timestamp, tracked``.

    ``ingest_timestamp`` is the winning observation's own time.  Rows without
    a time enter no period and are dropped.
    """
    periodic = latest_per_period(rows, keys, tracked, ts, granularity, period)
    return keep_changes(periodic, keys, tracked).select(
        *keys, F.col(ts).alias("ingest_timestamp"), *tracked
    )


def log_corrections(states: DataFrame, keys: Sequence[str], tracked: Sequence[str], ts: str = "t") -> DataFrame:
    """How a change log must change when daily states are added to it, or taken back out.

    ``states`` has ``keys, _period, <ts>, tracked`` and two flags: ``before`` if the row counted when
    the log was made, ``after`` if it counts now.  Several rows of a key and period stand for the
    greatest of them, as in :func:`latest_per_period`.  Only keys with new or withdrawn states need to be
    given, but with all their periods from the state before the first of these on.

    Returns the periods whose log row appears, changes or vanishes: ``keys, _period, logged, <ts>,
    tracked``, with ``logged`` false for a row to remove.
    """
    state = F.struct(F.col(ts).alias(ts), *tracked)
    newest = [F.max(F.when(F.col(flag), state)).alias(f"_{flag}") for flag in ("before", "after")]
    periods = states.groupBy(*keys, PERIOD).agg(*newest)
    earlier = Window.partitionBy(*keys).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)

    def differs(column: str) -> Column:
        values = F.struct(*[F.col(f"{column}.{c}").alias(c) for c in tracked])
        previous = F.last(F.when(F.col(column).isNotNull(), values), ignorenulls=True).over(earlier)
        return F.col(column).isNotNull() & (previous.isNull() | ~values.eqNullSafe(previous))

    judged = periods.withColumn("_was", differs("_before")).withColumn("logged", differs("_after"))
    changed = (F.col("_was") != F.col("logged")) | (F.col("logged") & ~F.col("_before").eqNullSafe(F.col("_after")))
    return judged.where(changed).select(*keys, PERIOD, "logged", *[F.col(f"_after.{c}").alias(c) for c in (ts, *tracked)])


def latest_state(log: DataFrame, keys: Sequence[str], ts: str = "ingest_timestamp") -> DataFrame:
    """Each key's newest log row (its current state), via a partial top-1 aggregate."""
    others = [c for c in log.columns if c not in keys and c != ts]
    best = F.max(F.struct(F.col(ts).alias(ts), *[F.col(c) for c in others])).alias("_best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [ts] + others]).select(
        *log.columns
    )


def diff_against_state(
    batch_states: DataFrame, state: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Rows of one period's states that are new keys or differ from the stored state.

    ``batch_states`` holds at most one row per key (the period's winner) and
    ``state`` the newest logged row per key.  A left-anti join on the keys and
    NULL-safe equality of every tracked column keeps exactly the rows to log.
    """
    cond = [batch_states[k] == state[k] for k in keys] + [batch_states[c].eqNullSafe(state[c]) for c in tracked]
    return batch_states.join(state, cond, "left_anti")
