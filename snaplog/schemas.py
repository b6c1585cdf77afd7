"""Schemas, column mappings and table specs of the playlist model.

The feed is flat: one record per playlist, video and crawl, with the playlist's
attributes repeated on every video row.  It is normalised into four identity
dimensions (surrogate id plus natural key) and four change logs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SOURCE_YOUTUBE = "YOUTUBE"
SOURCE_SPOTIFY = "SPOTIFY"
# Values of the warehouse's source enumeration.
ALLOWED_SOURCES = ("YOUTUBE", "SPOTIFY")

# The 13 fields of a feed record, as the feed names and types them.
FEED_FIELDS = (
    ("playlist_id", T.StringType()),
    ("playlist_name", T.StringType()),
    ("artwork_url", T.StringType()),
    ("channel_id", T.StringType()),
    ("views", T.LongType()),
    ("num_videos", T.IntegerType()),
    ("timestp", T.StringType()),
    ("video_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_name", T.StringType()),
    ("image_url", T.StringType()),
    ("track_title", T.StringType()),
    ("position", T.IntegerType()),
)
FEED_COLUMNS = tuple(name for name, _ in FEED_FIELDS)
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# The stored feed adds the arrival time of each row.
SNAPSHOT_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType(), True)])
SNAPSHOT_COLUMNS = FEED_COLUMNS + ("received_at",)

# Feed name -> source-neutral name.  Natural keys keep their feed values here
# and are swapped for surrogate ids when the output is resolved.
CONFORMED_NAMES = {
    "playlist_id": "playlist_id",
    "playlist_name": "playlist_name",
    "artwork_url": "cover_url",
    "channel_id": "user_id",
    "views": "plays",
    "num_videos": "num_media_items",
    "timestp": "timestp",
    "video_id": "media_item_id",
    "title": "primary_title",
    "artist_name": "artist_id",
    "image_url": "media_cover_url",
    "track_title": "secondary_title",
    "position": "position",
}
ENRICHED_COLUMNS = tuple(CONFORMED_NAMES.values())


@dataclass(frozen=True)
class DimensionSpec:
    """An identity table: a dense surrogate id per distinct natural key."""

    table: str
    feed_column: str        # natural key in the feed
    key_name: str           # natural-key column of the output
    source: str | None      # constant source tag, or None for no source column
    conformed: str          # name of the id column in enriched rows and logs


PLAYLISTS = DimensionSpec("playlists", "playlist_id", "source_id", SOURCE_YOUTUBE, "playlist_id")
USERS = DimensionSpec("users", "channel_id", "source_id", SOURCE_YOUTUBE, "user_id")
MEDIA_ITEMS = DimensionSpec("media_items", "video_id", "source_id", SOURCE_YOUTUBE, "media_item_id")
ARTISTS = DimensionSpec("artists", "artist_name", "name", None, "artist_id")
DIMENSIONS = (PLAYLISTS, USERS, MEDIA_ITEMS, ARTISTS)


@dataclass(frozen=True)
class LogSpec:
    """A daily change log: key columns and tracked columns, in output order."""

    table: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    file_name: str

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + ("ingest_timestamp",) + self.tracked


PLAYLIST_METADATA_LOG = LogSpec(
    "playlist_metadata_log", ("playlist_id",),
    ("playlist_name", "cover_url", "user_id", "num_media_items"), "playlist_metadata_log")
PLAYLIST_PLAYS_LOG = LogSpec("playlist_plays_log", ("playlist_id",), ("plays",), "playlist_plays_log")
PLAYLIST_POSITIONS_LOG = LogSpec(
    "playlist_positions_log", ("playlist_id", "media_item_id"), ("position",), "playlist_positions_log")
MEDIA_ITEM_METADATA_LOG = LogSpec(
    "media_item_metadata_log", ("media_item_id",),
    ("primary_title", "secondary_title", "artist_id", "media_cover_url"), "media_item_metadata")
LOGS = (PLAYLIST_METADATA_LOG, PLAYLIST_PLAYS_LOG, PLAYLIST_POSITIONS_LOG, MEDIA_ITEM_METADATA_LOG)

# Columns that refer to a dimension, by conformed name.
REFERENCES = {d.conformed: d for d in DIMENSIONS}

# Warehouse column names that differ from the file outputs.
WAREHOUSE_RENAMES = {
    "playlist_metadata_log": {"playlist_name": "name"},
    "media_item_metadata_log": {"media_cover_url": "cover_url"},
}

_LONG, _INT, _STR, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OUTPUT_SCHEMAS = {
    "playlists": _schema(("id", _LONG), ("source", _STR), ("source_id", _STR)),
    "users": _schema(("id", _LONG), ("source", _STR), ("source_id", _STR)),
    "media_items": _schema(("id", _LONG), ("source", _STR), ("source_id", _STR)),
    "artists": _schema(("id", _LONG), ("name", _STR)),
    "playlist_metadata_log": _schema(
        ("playlist_id", _LONG), ("ingest_timestamp", _TS), ("playlist_name", _STR), ("cover_url", _STR),
        ("user_id", _LONG), ("num_media_items", _INT)),
    "playlist_plays_log": _schema(("playlist_id", _LONG), ("ingest_timestamp", _TS), ("plays", _LONG)),
    "playlist_positions_log": _schema(
        ("playlist_id", _LONG), ("media_item_id", _LONG), ("ingest_timestamp", _TS), ("position", _INT)),
    "media_item_metadata_log": _schema(
        ("media_item_id", _LONG), ("ingest_timestamp", _TS), ("primary_title", _STR),
        ("secondary_title", _STR), ("artist_id", _LONG), ("media_cover_url", _STR)),
}
TABLE_ORDER = tuple(OUTPUT_SCHEMAS)
DIMENSION_TABLES = TABLE_ORDER[:4]
LOG_TABLES = TABLE_ORDER[4:]

# Primary keys of the eight tables and the natural keys of the dimensions.
PRIMARY_KEYS = {
    "playlists": ("id",), "users": ("id",), "media_items": ("id",), "artists": ("id",),
    "playlist_metadata_log": ("playlist_id", "ingest_timestamp"),
    "playlist_plays_log": ("playlist_id", "ingest_timestamp"),
    "playlist_positions_log": ("playlist_id", "media_item_id", "ingest_timestamp"),
    "media_item_metadata_log": ("media_item_id", "ingest_timestamp"),
}
NATURAL_KEYS = {
    "playlists": ("source", "source_id"), "users": ("source", "source_id"),
    "media_items": ("source", "source_id"), "artists": ("name",),
}
# (child table, column, parent table) foreign keys between the eight tables.
FOREIGN_KEYS = (
    ("playlist_metadata_log", "playlist_id", "playlists"),
    ("playlist_metadata_log", "user_id", "users"),
    ("playlist_plays_log", "playlist_id", "playlists"),
    ("playlist_positions_log", "playlist_id", "playlists"),
    ("playlist_positions_log", "media_item_id", "media_items"),
    ("media_item_metadata_log", "media_item_id", "media_items"),
    ("media_item_metadata_log", "artist_id", "artists"),
)


@dataclass(frozen=True)
class FeedModel:
    """How one kind of snapshot feed maps onto identity dimensions and change logs.

    The operators are generic; a model names the feed's columns, the
    dimensions its keys populate, the logs it keeps and the references a row
    must carry to enter a log.
    """

    entity: str
    conformed_names: dict[str, str]       # feed column -> source-neutral name
    dimensions: tuple[DimensionSpec, ...]
    logs: tuple[LogSpec, ...]
    required: tuple[str, ...]             # conformed references that must be non-null
    output_schemas: dict[str, T.StructType]

    @property
    def references(self) -> dict[str, DimensionSpec]:
        return {d.conformed: d for d in self.dimensions}

    @property
    def table_order(self) -> tuple[str, ...]:
        return tuple(self.output_schemas)

    def feed_column(self, conformed: str) -> str:
        return next(src for src, dst in self.conformed_names.items() if dst == conformed)


PLAYLIST_FEED = FeedModel("playlist", CONFORMED_NAMES, DIMENSIONS, LOGS, ("playlist_id", "media_item_id"),
                          OUTPUT_SCHEMAS)

# Album snapshots: one row per album, track and crawl, shaped like the playlist feed.
ALBUM_FEED_FIELDS = (
    ("album_id", T.StringType()),
    ("album_name", T.StringType()),
    ("artwork_url", T.StringType()),
    ("channel_id", T.StringType()),
    ("views", T.LongType()),
    ("num_tracks", T.IntegerType()),
    ("timestp", T.StringType()),
    ("video_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_name", T.StringType()),
    ("image_url", T.StringType()),
    ("track_title", T.StringType()),
    ("position", T.IntegerType()),
)
ALBUM_CONFORMED_NAMES = {
    "album_id": "album_id", "album_name": "album_name", "artwork_url": "cover_url", "channel_id": "user_id",
    "views": "plays", "num_tracks": "num_media_items", "timestp": "timestp", "video_id": "media_item_id",
    "title": "primary_title", "artist_name": "artist_id", "image_url": "media_cover_url",
    "track_title": "secondary_title", "position": "position",
}
ALBUMS = DimensionSpec("albums", "album_id", "source_id", SOURCE_YOUTUBE, "album_id")
ALBUM_LOGS = (
    LogSpec("album_metadata_log", ("album_id",), ("album_name", "cover_url", "user_id", "num_media_items"),
            "album_metadata_log"),
    LogSpec("album_plays_log", ("album_id",), ("plays",), "album_plays_log"),
    LogSpec("album_positions_log", ("album_id", "media_item_id"), ("position",), "album_positions_log"),
    MEDIA_ITEM_METADATA_LOG,
)


def _renamed(schema: T.StructType, names: dict[str, str]) -> T.StructType:
    return T.StructType([T.StructField(names.get(f.name, f.name), f.dataType, True) for f in schema.fields])


_TO_ALBUM = {"playlist_id": "album_id", "playlist_name": "album_name"}
ALBUM_FEED = FeedModel(
    "album", ALBUM_CONFORMED_NAMES, (ALBUMS, USERS, MEDIA_ITEMS, ARTISTS), ALBUM_LOGS, ("album_id", "media_item_id"),
    {
        "albums": OUTPUT_SCHEMAS["playlists"], "users": OUTPUT_SCHEMAS["users"],
        "media_items": OUTPUT_SCHEMAS["media_items"], "artists": OUTPUT_SCHEMAS["artists"],
        "album_metadata_log": _renamed(OUTPUT_SCHEMAS["playlist_metadata_log"], _TO_ALBUM),
        "album_plays_log": _renamed(OUTPUT_SCHEMAS["playlist_plays_log"], _TO_ALBUM),
        "album_positions_log": _renamed(OUTPUT_SCHEMAS["playlist_positions_log"], _TO_ALBUM),
        "media_item_metadata_log": OUTPUT_SCHEMAS["media_item_metadata_log"],
    },
)
