"""Packing documents into training sequences by power-of-two decomposition.

Each document's token ids, closed by an end id, are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then the binary digits of the rest.  Every piece is a sequence
of its own, so no sequence crosses documents and none needs padding; batches take sequences of one
``length`` at a time.  Pieces of a document are independent of all other documents, so packing needs
no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplog.llm.memory import release_memory
from snaplog.llm.words import word_blocks
from snaplog.sources.tables import read_table

MAX_LENGTH = 4096
END_ID = 2

#: Words whose ids a worker remembers, about, and words given to the tokenizer in one call.
REMEMBERED_WORDS = 500_000
WORDS_PER_CALL = 500

#: Documents whose pieces are held at once.
DOCS_AT_ONCE = 500


class WordTokenizer:
    """Token ids of words, for tokenizers that drop white space and part words from punctuation.

    Such a tokenizer gives a text the ids of its words and marks one after another, so each distinct
    one is encoded once and remembered by its 64-bit hash.  When these are many, those that no later
    text had are forgotten: most words of a large corpus are rare.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.separator, self.separator_id = next(iter(self.special.items()))
        self.fold_case = self._ids("A") == self._ids("a")
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.met_again = np.zeros(0, bool)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words, and how many each has; a special token between words tells them apart."""
        ids = np.array(self._ids(self.separator.join(words)), np.uint32)
        breaks = np.flatnonzero(ids == self.separator_id)
        if len(breaks) == len(words) - 1:
            return np.delete(ids, breaks), np.diff(breaks, prepend=-1, append=len(ids)) - 1
        each = [self._ids(word) for word in words]
        return np.array([i for own in each for i in own], np.uint32), np.array([len(own) for own in each])

    def _learn(self, at: np.ndarray, hashes: np.ndarray, words: list[str]) -> None:
        """Add words by ascending hash; ``at`` is where each belongs among the known ones."""
        ids, counts = zip(*(self._encode(words[i : i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)))
        counts = np.concatenate(counts)
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *ids])
        self.known = np.insert(self.known, at, hashes)
        self.at = np.insert(self.at, at, starts)
        self.count = np.insert(self.count, at, counts)
        self.met_again = np.insert(self.met_again, at, False)

    def _forget_rare(self) -> None:
        """Keep the words met again since they were learned or last kept."""
        keep = self.met_again
        self.known, self.at, self.count = self.known[keep], self.at[keep], self.count[keep]
        starts = np.cumsum(self.count) - self.count
        self.ids = self.ids[np.repeat(self.at - starts, self.count) + np.arange(self.count.sum())]
        self.at, self.met_again = starts, np.zeros(len(starts), bool)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words belong among the known ones, and which are missing there."""
        at = np.searchsorted(self.known, hashes)
        missing = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        missing[inside] = self.known[at[inside]] != hashes[inside]
        return at, missing

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows, one after another, and the n + 1 offsets of the rows."""
        marked = [i for token in self.special for i in np.flatnonzero(pc.match_substring(column, token).fill_null(False))]
        if not marked:
            return self._encode_words(column)
        texts = column.to_pylist()
        whole = {i: np.array(self._ids(texts[i]), np.uint32) for i in marked}
        ids, rows = self._encode_words(pa.array([None if i in whole else t for i, t in enumerate(texts)], pa.large_string()))
        own = [whole.get(i, ids[rows[i] : rows[i + 1]]) for i in range(len(texts))]
        return np.concatenate(own), np.cumsum([0, *map(len, own)])

    def _encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, row_counts = [], []
        for block in word_blocks(column, split_marks=True):
            hashes, first, word = np.unique(block.hashes(self.fold_case), return_index=True, return_inverse=True)
            at, missing = self._find(hashes)
            self.met_again[at[~missing]] = True
            if missing.any():
                if len(self.known) > REMEMBERED_WORDS:
                    self._forget_rare()
                    at, missing = self._find(hashes)
                data = block.data.tobytes()
                spans = zip(block.starts[first[missing]], block.ends[first[missing]])
                self._learn(at[missing], hashes[missing], [data[a:b].decode("utf-8") for a, b in spans])
                at = np.searchsorted(self.known, hashes)
            counts, starts = self.count[at][word], self.at[at][word]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids.append(self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])])
            row_counts.append(np.diff(ends[block.row_at]))
        rows = np.concatenate([[0], *row_counts])
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum(rows).astype(np.int64)


def binary_pieces(n: int, longest: int) -> list[int]:
    """Lengths, longest first, of the power-of-two pieces that n ids are cut into."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


_tokenizers: dict[str, WordTokenizer] = {}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document into power-of-two pieces, each a sequence of its own.

    Returns one row per piece: ``id_col``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens`` (ids of the document with the
    end id), ``sequence_id`` (unique) and ``offset`` (always 0).  A null or empty text is one piece
    that holds the end id.  Repeated rows and null ids are packed like any other row.  Other columns
    are left out.  ``max_length`` is a power of two.  ``tokenizer_file`` holds a tokenizer that drops
    white space, parts words from punctuation and has a special token, and that all workers can read;
    by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        for batch in batches:
            for first in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(first, DOCS_AT_ONCE)
                ids, rows = _tokenizers[path].encode(part["text"])
                found = [[], [], [], []]
                for row, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                    closed = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    start = 0
                    for length in binary_pieces(len(closed) // 4, max_length):
                        for column, value in zip(found, (row, start, len(closed) // 4, closed[4 * start : 4 * (start + length)])):
                            column.append(value)
                        start += length
                made = [pa.array(x, kind) for x, kind in zip(found[1:], (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(found[0], pa.int32())), *made], ["id", "start", "doc_tokens", "ids"])
                release_memory()
            # The next batch is read before these names are set again.
            batch = part = None
            release_memory()

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {named.schema['id'].dataType.simpleString()}, start bigint, doc_tokens bigint, ids binary"
    return named.mapInArrow(pieces, schema).select(
        F.col("id").alias(id_col),
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
