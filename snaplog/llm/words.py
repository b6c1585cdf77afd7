"""Vectorised words of Arrow text columns.

A word is a maximal run of characters other than ASCII white space.  Those white-space bytes never
occur inside a multi-byte UTF-8 character, so words can be found and hashed on the raw bytes of a
whole Arrow batch, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes (a longer text makes a run of its own).
BLOCK_BYTES = 1 << 19

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_WORD_FACTORS = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_IS_MARK = np.zeros(256, bool)
_IS_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != ord("'")]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_tables = [_powers(_BASE, BLOCK_BYTES * 2), _powers(_INVERSE, BLOCK_BYTES * 2)]


def _power_table(which: int, n: int) -> np.ndarray:
    table = _power_tables[which]
    return table if len(table) >= n else _powers((_BASE, _INVERSE)[which], n)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat, at


@dataclass
class WordBlock:
    """Words of consecutive rows ``first`` to ``last`` (exclusive); words of row r are
    ``row_at[r - first]`` to ``row_at[r - first + 1]``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_at: np.ndarray

    def hashes(self, fold_case: bool) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` lower-cases A-Z first."""
        n = len(self.data)
        values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[self.data]
        values *= _power_table(0, n)[:n]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _power_table(1, n + 1)[self.starts])


def byte_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, row offsets) of a text column, in blocks of about BLOCK_BYTES."""
    flat, at = text_bytes(column)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(at) - 1)
        yield first, last, flat[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(0, n)[:n], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _power_table(1, n + 1)[: n + 1 - width])


def word_blocks(column: pa.Array, split_marks: bool = False) -> Iterator[WordBlock]:
    """The words of a text column, in blocks of about BLOCK_BYTES.

    ``split_marks`` also begins a word where an ASCII punctuation mark, other than an apostrophe,
    follows an ASCII letter.
    """
    for first, last, data, rows in byte_blocks(column):
        inside = ~_IS_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        splits = _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]] if split_marks else False
        begins[1:] |= splits
        row_starts = rows[:-1][rows[:-1] < len(data)]
        begins[row_starts] = inside[row_starts]
        starts = np.flatnonzero(begins)
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:]
        finishes[:-1] |= splits
        row_ends = rows[1:][rows[1:] > 0] - 1
        finishes[row_ends] = inside[row_ends]
        ends = np.flatnonzero(finishes) + 1
        yield WordBlock(first, last, data, starts, ends, np.searchsorted(starts, rows))


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, shingle hashes, row offsets) per block of rows.

    A row's hashes are those of its distinct runs of five lower-cased words, ascending.  A text of
    one to four words has one: all its words.  A text without words has none.
    """
    for block in word_blocks(column):
        words = block.hashes(fold_case=True)
        counts = np.diff(block.row_at)
        hashes = np.zeros(len(words), np.uint64)
        for k, factor in enumerate(_WORD_FACTORS):
            hashes[: len(words) - k] += words[k:] * factor
        row = np.repeat(np.arange(len(counts)), counts)
        left = np.repeat(block.row_at[1:], counts) - np.arange(len(words))
        whole = left >= SHINGLE_WORDS
        for r in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            at = block.row_at[r]
            short = words[at : block.row_at[r + 1]]
            hashes[at] = (short * _WORD_FACTORS[: len(short)]).sum(dtype=np.uint64) + np.uint64(len(short))
            whole[at] = True
        hashes, row = mix(hashes[whole]), row[whole]
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, row = hashes[new], row[new]
        yield block.first, block.last, hashes, np.searchsorted(row, np.arange(len(counts) + 1))
