"""Observation-time parsing and calendar periods.

Feed times arrive as text.  Only a zone-free ISO-8601 date-time is accepted:
``YYYY-MM-DD``, a ``T`` or a space, ``HH:MM:SS`` and an optional fraction of one
to six digits.  Anything else -- empty text, ``N/A``, a zone suffix, an
impossible date such as February 30 -- has no time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an observation time (anchored; surrounding spaces and a final line break fail).
ISO_NTZ_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(?![\s\S])"

GRANULARITIES = ("hour", "day", "week", "month")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_observation_time(text: str | Column) -> Column:
    """Text to TIMESTAMP_NTZ, or NULL when the text is not an accepted time.

    The shape check runs first; ``try_cast`` then rejects impossible dates and
    clock values.  Both are JVM expressions inside whole-stage codegen.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_NTZ_PATTERN), c.try_cast("timestamp_ntz"))


def observed_between(text: str, start: dt.datetime, end: dt.datetime) -> Column:
    """Whether a column's text is an accepted time from ``start`` to before ``end``.

    An accepted text begins with its date, so the range also holds for the text itself, where it
    reaches the Parquet scan and skips what can't match.
    """
    after = (end - dt.timedelta(microseconds=1)).date() + dt.timedelta(days=1)
    t = parse_observation_time(text)
    in_text = (F.col(text) >= F.lit(str(start.date()))) & (F.col(text) < F.lit(str(after)))
    return in_text & (t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))


def check_granularity(granularity: str) -> str:
    if granularity not in GRANULARITIES:
        raise ValueError(f"unsupported granularity {granularity!r}; use one of {GRANULARITIES}")
    return granularity


def monday_of(day: str | Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def period_start(ts: str | Column, granularity: str) -> Column:
    """Start of the calendar period holding ``ts``, as a TIMESTAMP_NTZ.

    Days are calendar dates of the zone-free time; weeks run Monday to Sunday.
    """
    check_granularity(granularity)
    t = _col(ts)
    day = F.to_date(t)
    if granularity == "day":
        start = day
    elif granularity == "week":
        start = monday_of(day)
    elif granularity == "month":
        start = F.trunc(day, "month")
    else:
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return start.cast("timestamp_ntz")


def period_key(ts: str | Column, granularity: str) -> Column:
    """A sortable key of the period holding ``ts`` (a date for days)."""
    if granularity == "day":
        return F.to_date(_col(ts))
    return period_start(ts, granularity)
