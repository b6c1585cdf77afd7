"""Headed CSV folders that round-trip exactly.

Spark's defaults lose data: timestamps are cut to milliseconds, whitespace is
trimmed, an empty string and NULL look alike, and a supplied schema binds
columns by position.  Here every non-NULL value is quoted, NULL is written as
the bare marker ``\\N``, and a text value that itself looks like a marker
(one or more backslashes then ``N``) gets one extra leading backslash, which
the reader removes again.  Reading binds columns by header name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
_TS_WRITE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TS_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_COMMON = dict(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
               nullValue=NULL_MARKER)


def _protect(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.regexp_replace(c, r"^(\\+N)$", r"\\\\$1")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder, replacing earlier output by default."""
    _protect(df).write.mode(mode).options(quoteAll=True, timestampNTZFormat=_TS_WRITE, **_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             columns: Sequence[str] | None = None, null_marker: str = NULL_MARKER,
             protected: bool = True) -> DataFrame:
    """Read a headed CSV folder, binding columns by header name, then casting.

    With ``schema`` the named columns are cast to its types; with ``columns``
    they are returned as text.  ``protected`` says that :func:`write_csv` wrote
    the files; the values of other files are taken as they are.  Every column is first read as text, so no
    value depends on type inference.
    """
    raw = spark.read.options(**{**_COMMON, "nullValue": null_marker}, multiLine=True,
                             timestampNTZFormat=_TS_READ).csv(path)
    wanted = [(f.name, f.dataType) for f in schema.fields] if schema is not None else \
        [(c, T.StringType()) for c in columns or raw.columns]
    out = []
    for name, dtype in wanted:
        c = F.col(f"`{name}`")
        if protected:
            c = F.regexp_replace(c, r"^\\(\\+N)$", "$1")
        if isinstance(dtype, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(_TS_READ))
        elif not isinstance(dtype, T.StringType):
            c = c.cast(dtype)
        out.append(c.alias(name))
    return raw.select(*out)
