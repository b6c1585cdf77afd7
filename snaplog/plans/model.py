"""The playlist model: conform the feed, build dimensions, resolve ids, build logs.

Change logs are computed on the natural keys and only their (much smaller)
output is joined to the dimensions for surrogate ids.  Ids preserve the
binary order of the keys, so ordering and equality on the natural strings
give the same tie-breaks and changes as on the ids.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplog.functions.time import check_granularity, parse_observation_time
from snaplog.operators.changelog import change_log
from snaplog.operators.ids import KeyedIds, columns_as_groups, number_keys
from snaplog.schemas import (
    PLAYLIST_FEED,
    REFERENCES,
    DimensionSpec,
    FeedModel,
    LogSpec,
)

REQUIRED_REFERENCES = PLAYLIST_FEED.required


def conform(feed: DataFrame, fm: FeedModel = PLAYLIST_FEED) -> DataFrame:
    """Source-neutral column names, natural keys kept, plus ``t`` (parsed time)."""
    return feed.select(
        *[F.col(src).alias(dst) for src, dst in fm.conformed_names.items()],
        parse_observation_time(fm.feed_column("timestp")).alias("t"),
    )


def _all_present(columns) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_rows(feed: DataFrame, fm: FeedModel = PLAYLIST_FEED) -> DataFrame:
    """Conformed rows that can enter a change log: the required keys and a time."""
    return conform(feed, fm).where(_all_present(fm.required) & F.col("t").isNotNull())


def usable_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows (original names) usable by the logs, with the parsed time ``t``."""
    return feed.withColumn("t", parse_observation_time("timestp")).where(
        F.col("playlist_id").isNotNull() & F.col("video_id").isNotNull() & F.col("t").isNotNull()
    )


def dimension_table(ids: KeyedIds, spec: DimensionSpec) -> DataFrame:
    """The published dimension: ``id, source, source_id`` or ``id, name``."""
    cols = [F.col("id")]
    if spec.source is not None:
        cols.append(F.lit(spec.source).alias("source"))
    cols.append(F.col(ids.key).alias(spec.key_name))
    return ids.df.select(*cols)


def build_dimensions(feed: DataFrame, specs=PLAYLIST_FEED.dimensions) -> dict[str, KeyedIds]:
    """Dense ids per conformed reference column (``playlist_id``, ``user_id``, ...).

    Every non-null key of the feed has one, also those of rows that enter no log.
    """
    columns = [spec.feed_column for spec in specs]
    ids = number_keys(columns_as_groups(feed, columns), columns)
    return {spec.conformed: ids[spec.feed_column] for spec in specs}


def dimension_ids(feed: DataFrame, spec: DimensionSpec) -> KeyedIds:
    """The ids of one dimension."""
    return build_dimensions(feed, [spec])[spec.conformed]


def resolve(df: DataFrame, ids: Mapping[str, KeyedIds], required=REQUIRED_REFERENCES) -> DataFrame:
    """Swap natural keys for surrogate ids, column by column, keeping column order.

    Required references (playlist, media item) inner-join; optional ones
    (user, artist) left-join so that a NULL key gives a NULL id.  Every lookup
    is joined once.  Spark broadcasts a small one by its size in bytes, and
    spreads the rows of a hot key over several tasks otherwise (adaptive
    execution's skew join).
    """
    order = df.columns
    for column, keyed in ids.items():
        if column not in order:
            continue
        lookup = keyed.lookup(f"_key_{column}", f"_id_{column}")
        df = df.join(lookup, df[column] == lookup[f"_key_{column}"], "inner" if column in required else "left")
        df = df.drop(column, f"_key_{column}").withColumnRenamed(f"_id_{column}", column)
    return df.select(*order)


def build_log(
    feed: DataFrame,
    spec: LogSpec,
    ids: Mapping[str, KeyedIds] | None = None,
    granularity: str = "day",
    fm: FeedModel = PLAYLIST_FEED,
) -> DataFrame:
    """One change log of the feed, with surrogate ids when ``ids`` is given."""
    check_granularity(granularity)
    log = change_log(usable_rows(feed, fm), spec.keys, spec.tracked, "t", granularity)
    if ids is None:
        return log
    return cast_to_schema(resolve(log, ids, fm.required), spec.table, fm)


def cast_to_schema(df: DataFrame, table: str, fm: FeedModel = PLAYLIST_FEED) -> DataFrame:
    """Select and cast to a table's declared output schema, by column name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fm.output_schemas[table].fields])


def enrich(feed: DataFrame, ids: Mapping[str, KeyedIds], fm: FeedModel = PLAYLIST_FEED) -> DataFrame:
    """Feed rows with the required keys, keys swapped for ids, neutral names.

    ``timestp`` becomes the parsed time (NULL when the text is not a time).
    Repeated rows stay repeated.
    """
    rows = conform(feed, fm).where(_all_present(fm.required))
    rows = rows.withColumn("timestp", F.col("t")).drop("t")
    return resolve(rows, ids, fm.required).select(*fm.conformed_names.values())


def normalize(feed: DataFrame, granularity: str = "day", fm: FeedModel = PLAYLIST_FEED) -> dict[str, DataFrame]:
    """The tables of a feed: its dimensions and change logs (eight for playlists)."""
    check_granularity(granularity)
    ids = build_dimensions(feed, fm.dimensions)
    tables = {spec.table: dimension_table(ids[spec.conformed], spec) for spec in fm.dimensions}
    for spec in fm.logs:
        tables[spec.table] = build_log(feed, spec, ids, granularity, fm)
    return tables


__all__ = [
    "REFERENCES", "conform", "usable_rows", "usable_feed_rows", "dimension_ids", "dimension_table",
    "build_dimensions", "resolve", "build_log", "cast_to_schema", "enrich", "normalize",
]
