"""Small hand-made feeds for edge-case tests; all values are made up."""

from __future__ import annotations

import datetime as dt

from snaplog.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

DEFAULTS = dict(playlist_id="PL-quiet", playlist_name="Quiet hours", artwork_url="cover-moon", channel_id="UC-harbour",
                views=300, num_videos=25, timestp=None, video_id="vid-tide", title="Low tide", artist_name="Marla Quist",
                image_url="still-tide", track_title="Low tide (demo)", position=4, received_at=dt.datetime(2030, 1, 1))


def feed(spark, rows):
    """``rows``: dicts overriding DEFAULTS (a NULL is given as ``None``)."""
    full = [tuple({**DEFAULTS, **r}[c] for c in SNAPSHOT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)
