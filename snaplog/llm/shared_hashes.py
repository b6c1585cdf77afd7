"""Hashes that more than one owner holds, out of far more than could be listed as rows.

Owners are documents or sets of shingles.  Their 64-bit hashes are dealt out to buckets by value, so
that equal ones meet, and travel in packed arrays of a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of a hash that travel beside its bucket.
LOW_BYTES = 5
LOW_BITS = np.uint64(8 * LOW_BYTES)
LOW_MASK = (np.uint64(1) << LOW_BITS) - np.uint64(1)
MAX_FREQUENCY = 255

PACKED = "part int, bucket int, owners binary, sizes binary, counts binary, low binary, frequency binary"
PACKED_NAMES = [c.split()[0] for c in PACKED.split(", ")]


def bucket_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int16 if parts < 1 << 15 else np.int32)


def travelling(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The form in which hashes come back: bucket and low bits."""
    return bucket_of(hashes, parts).astype(np.uint64) << LOW_BITS | hashes & LOW_MASK


def pack(
    part: np.ndarray,
    bucket: int | None,
    owner: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    low: np.ndarray,
    frequency: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Hashes dealt out by ``part``: per part the owners, how many hashes each has there, and these.

    ``owner`` numbers each hash's owner in ``ids`` and ascends.  Without a ``bucket`` the parts are buckets.
    """
    order = np.argsort(part, kind="stable")
    part, owner, low = part[order], owner[order], low[order]
    frequency = frequency[order] if len(frequency) else frequency
    rows = []
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        own, counts = np.unique(owner[a:b], return_counts=True)
        raw = np.ascontiguousarray(low[a:b]).view(np.uint8).reshape(-1, 8)[:, :LOW_BYTES].tobytes()
        to = int(part[a])
        per_owner = ids[own].tobytes(), sizes[own].astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()
        rows.append((to, to if bucket is None else bucket, *per_owner, raw, frequency[a:b].tobytes()))
    if rows:
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], PACKED_NAMES)


def unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Of packed rows: ids and sizes of the owners, and each hash's owner, value and frequency."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    counts = joined("counts", np.int32)
    raw = np.zeros((int(counts.sum()), 8), np.uint8)
    raw[:, :LOW_BYTES] = joined("low", np.uint8).reshape(-1, LOW_BYTES)
    in_row = [len(x) // LOW_BYTES for x in table["low"].to_pylist()]
    bucket = np.repeat(table["bucket"].to_numpy().astype(np.uint64), in_row)
    owner = np.repeat(np.arange(len(counts)), counts)
    return joined("owners", np.int64), joined("sizes", np.int32), owner, bucket << LOW_BITS | raw.view(np.uint64).ravel(), joined("frequency", np.uint8)


def deal_hashes(parts: int, ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed rows of each owner's distinct hashes, dealt out by value; ``sizes`` are passed on."""
    return pack(bucket_of(hashes, parts), None, owner, ids, sizes, hashes & LOW_MASK, np.zeros(0, np.uint8))


def keep_shared(dealt: DataFrame, parts: int) -> DataFrame:
    """Of dealt hashes those that two or more owners hold, with that number, dealt out by owner."""

    def shared(table: pa.Table) -> pa.Table:
        ids, sizes, owner, hashes, _ = unpack(table)
        first = np.zeros(len(ids), bool)
        first[np.unique(ids, return_index=True)[1]] = True
        owner, low = owner[first[owner]], hashes[first[owner]] & LOW_MASK
        order = np.argsort(low)
        _, count = np.unique(low[order], return_counts=True)
        frequency = np.zeros(len(low), np.uint8)
        frequency[order] = np.repeat(np.minimum(count, MAX_FREQUENCY), count)
        use = frequency > 1
        owner, low, frequency = owner[use], low[use], frequency[use]
        part = (ids[owner].view(np.uint64) % np.uint64(parts)).astype(np.int32)
        packed = pack(part, int(table["bucket"][0].as_py()), owner, ids, sizes, low, frequency)
        return pa.Table.from_batches(packed, table.schema)

    return dealt.groupBy("part").applyInArrow(shared, PACKED)
