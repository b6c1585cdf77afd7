"""Aligning the tokens of two tokenizers, and counting which tokens stand for each other.

Both tokenizers part a text at every space that follows a character other than a space and precedes a
visible one, so texts are aligned piece by piece, and each distinct piece of a block only once.

Two tokens are linked where their bytes overlap.  A first pass over the documents collects the distinct
pairs.  These are dealt out by the first tokenizer's id and numbered by a minimal perfect hash, so that
the documents holding each pair are counted in dense vectors, which are added up in a tree.  Blocks of
documents then get back the counts of their own pairs, checked against the stored keys, and a second
pass aligns the documents again and looks the counts up.  No step holds more than one block, or one
share of the pairs, at once.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snaplog.llm.perfect_hash import PerfectHash
from snaplog.llm.words import WordBlock, text_bytes
from snaplog.session import materialize
from snaplog.sources.tables import read_table

#: Text that is aligned in one task at a time, about.  Larger blocks repeat more of their pieces.
BLOCK_BYTES = 8 << 20

#: Shares of the pairs, by the first tokenizer's id.
SHARES = 16

#: Blocks whose pairs meet a share's table in one task, and count vectors that are added up in one.
BLOCKS_AT_ONCE = 1024
VECTORS_AT_ONCE = 8

#: Pieces that are tokenized in one call.
PIECES_AT_ONCE = 2000

#: How byte-level vocabularies of this kind part a text before merging bytes.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: First bytes of characters that may be white space, in any tokenizer's view.
_MAYBE_BLANK = np.zeros(256, bool)
_MAYBE_BLANK[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

#: A pair of ids is one number: the first id times this, plus the second.
PAIR_BASE = 1 << 32

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
PAIRS = "block bigint, share int, pairs array<bigint>, docs array<bigint>"
COUNTS = "block bigint, pairs array<bigint>, docs array<bigint>, best array<boolean>"


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def text_pieces(texts: pa.Array) -> WordBlock:
    """Where texts may be cut for both tokenizers; the space at a cut belongs to neither piece."""
    flat, at = text_bytes(texts)
    data, rows = flat[at[0] : at[-1]], at - at[0]
    cuts = np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] != 0x20) & ~_MAYBE_BLANK[data[2:]]) + 1
    row = np.searchsorted(rows, cuts, "right")
    cuts = cuts[(cuts > rows[row - 1]) & (cuts < rows[row] - 1)]
    filled = rows[:-1] < rows[1:]
    starts = np.sort(np.concatenate([rows[:-1][filled], cuts + 1]))
    ends = np.sort(np.concatenate([rows[1:][filled], cuts]))
    return WordBlock(0, len(texts), data, starts, ends, np.searchsorted(starts, rows))


@dataclass
class Aligned:
    """Distinct pieces of some texts: the groups as text, tokens, groups and links of each, and the links.

    ``pieces`` has each text's pieces, one text after another, and ``at`` the n + 1 offsets of the texts.
    """

    pieces: np.ndarray
    at: np.ndarray
    groups: list[str]
    sizes: np.ndarray
    links: np.ndarray

    def __post_init__(self) -> None:
        self.link_at = np.concatenate([[0], np.cumsum(self.sizes[:, 3])])

    def links_of(self, pieces: np.ndarray) -> np.ndarray:
        """The links of some pieces, one piece after another."""
        counts = self.sizes[pieces, 3]
        before = np.cumsum(counts) - counts
        return self.links[np.repeat(self.link_at[pieces] - before, counts) + np.arange(counts.sum())]


class Aligner:
    """Aligns texts between a byte-level tokenizer and a SentencePiece model."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_model)
        to_byte = byte_characters()
        vocabulary = sorted((i, token) for token, i in self.first.get_vocab().items())
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.token_bytes = (
            [bytes(to_byte.get(c, 0x3F) for c in token) for _, token in vocabulary],
            [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
        )
        self.lengths = [np.array([len(b) for b in own]) for own in self.token_bytes]
        # The same tokenizer in a quicker form: ids follow the order of the merges.
        special = self.first.get_added_tokens_decoder()
        ranks = {own: i for i, own in enumerate(self.token_bytes[0]) if i not in special}
        self.quick = tiktoken.Encoding("first", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        # An id as it is written within a group, and at the end of its side of a group.
        self.written = [
            np.array([f"{i}{mark}" for i in range(len(own)) for mark in (",", last)], object)
            for own, last in zip(self.token_bytes, "|;")
        ]

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a text."""
        try:
            first = self.quick.encode_to_numpy(f" {text}", disallowed_special=())
        except ValueError:  # white space over millions of characters
            first = self.first.encode(f" {text}", add_special_tokens=False).ids
        return np.asarray(first, np.int64), np.array(self.second.encode(text), np.int64)

    def _align(self, pieces: list[bytes], with_groups: bool) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups, sizes and links of pieces that may be read as one text.

        A piece that a tokenizer changes has none; it is found by halving.
        """
        text = b" ".join(pieces)
        ids = self._tokens(text.decode())
        whole = b" " + text
        if any(b"".join([own[i] for i in x.tolist()]) != whole for own, x in zip(self.token_bytes, ids)):
            if len(pieces) == 1:
                return [""], np.zeros((1, 4), np.int64), np.zeros(0, np.int64)
            half = len(pieces) // 2
            parts = [self._align(part, with_groups) for part in (pieces[:half], pieces[half:])]
            return parts[0][0] + parts[1][0], *(np.concatenate([x, y]) for x, y in zip(parts[0][1:], parts[1][1:]))
        token_ends = [np.cumsum(lengths[x]) for lengths, x in zip(self.lengths, ids)]
        # Between two neighbouring ends of either side lies one link.
        link_ends, group_ends = np.union1d(*token_ends), np.intersect1d(*token_ends, assume_unique=True)
        links = [x[np.searchsorted(ends, link_ends)] for x, ends in zip(ids, token_ends)]
        piece_ends = np.cumsum([len(piece) + 1 for piece in pieces])
        counts = [np.diff(np.searchsorted(ends, piece_ends, "right"), prepend=0) for ends in (*token_ends, group_ends, link_ends)]
        groups = self._write(ids, token_ends, group_ends, piece_ends) if with_groups else []
        return groups, np.stack(counts, axis=1), links[0] * PAIR_BASE + links[1]

    def _write(self, ids: tuple[np.ndarray, np.ndarray], token_ends: list[np.ndarray], group_ends: np.ndarray, piece_ends: np.ndarray) -> list[str]:
        """Each piece's groups as ``a1,a2|b1;a3|b2;``."""
        group = np.concatenate([np.searchsorted(group_ends, ends) for ends in token_ends])
        last = [np.isin(ends, group_ends, assume_unique=True) for ends in token_ends]
        tokens = np.concatenate([own[2 * x + end] for own, x, end in zip(self.written, ids, last)])
        order = np.argsort(group, kind="stable")
        tokens, at = tokens[order].tolist(), np.searchsorted(group_ends[group[order]], piece_ends, "right")
        return ["".join(tokens[a:b]) for a, b in zip([0, *at], at)]

    def align(self, texts: pa.Array, with_groups: bool = True) -> Aligned:
        """Align texts.  Null and empty texts, and those that a tokenizer changes, have no pieces."""
        block = text_pieces(texts)
        _, first, pieces = np.unique(block.hashes(fold_case=False), return_index=True, return_inverse=True)
        starts, ends = block.starts[first], block.ends[first]
        alone = (block.data[ends - 1] == 0x20) | _MAYBE_BLANK[block.data[starts]]
        order = np.argsort(~alone, kind="stable")
        data, runs = block.data.tobytes(), [*range(alone.sum()), *range(alone.sum(), len(order), PIECES_AT_ONCE), len(order)]
        found = [([], np.zeros((0, 4), np.int64), np.zeros(0, np.int64))]
        for a, b in zip(runs[:-1], runs[1:]):
            spans = zip(starts[order[a:b]].tolist(), ends[order[a:b]].tolist())
            found.append(self._align([data[start:end] for start, end in spans], with_groups))
        groups, sizes, links = zip(*found)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        sizes, pieces = np.concatenate(sizes), place[pieces]
        row = np.repeat(np.arange(len(texts)), np.diff(block.row_at))
        changed = np.bincount(row, sizes[pieces, 0] == 0, len(texts)) > 0
        at = np.concatenate([[0], np.cumsum(np.diff(block.row_at) * ~changed)])
        return Aligned(pieces[~changed[row]], at, [text for own in groups for text in own], sizes, np.concatenate(links))


aligner = cache(Aligner)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    """The items of all lists of a column."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def distinct_pairs(table: pa.Table, tokenizers: tuple[str, str]) -> pa.Table:
    """The linked pairs of a block of documents and how many of these hold each, in shares."""
    found = aligner(*tokenizers).align(table["text"].combine_chunks(), with_groups=False)
    pairs = [np.unique(found.links_of(np.unique(found.pieces[a:b]))) for a, b in zip(found.at[:-1], found.at[1:])]
    pairs, docs = np.unique(np.concatenate(pairs), return_counts=True)
    share = pairs // PAIR_BASE % SHARES
    order = np.argsort(share, kind="stable")
    ends = np.cumsum(np.bincount(share, minlength=SHARES))
    block = pa.array(np.full(SHARES, table["block"][0].as_py()), pa.int64())
    columns = [block, pa.array(np.arange(SHARES), pa.int32()), _lists(pairs[order], ends), _lists(docs[order], ends)]
    return pa.Table.from_arrays(columns, ["block", "share", "pairs", "docs"])


def number_pairs(table: pa.Table) -> pa.Table:
    """A share's perfect hash, with the pair of each number."""
    pairs = table["pair"].to_numpy()
    made = PerfectHash.of(pairs)
    keys = np.zeros(len(pairs), np.int64)
    keys[made.numbers(pairs)] = pairs
    columns = [table["share"][0].as_py()], [made.sizes.tobytes()], [made.bits.tobytes()], [keys.tobytes()]
    return pa.table(dict(zip(("share", "sizes", "bits", "keys"), columns)), HASHES)


HASHES = pa.schema([("share", pa.int32()), ("sizes", pa.binary()), ("bits", pa.binary()), ("keys", pa.binary())])
HASH_COLUMNS = "share int, sizes binary, bits binary, keys binary"
VECTORS = "share int, slice bigint, counts binary"


def _read_hash(table: pa.Table) -> tuple[PerfectHash, np.ndarray]:
    sizes, bits, keys = (np.frombuffer(table[c][0].as_py(), kind) for c, kind in (("sizes", np.int64), ("bits", np.uint64), ("keys", np.int64)))
    return PerfectHash(sizes, bits), keys


def _vector(share: int, part: int, counts: np.ndarray) -> pa.Table:
    columns = pa.array([share], pa.int32()), pa.array([part], pa.int64()), pa.array([counts.tobytes()], pa.binary())
    return pa.Table.from_arrays(columns, ["share", "slice", "counts"])


def count_vector(key: tuple, blocks: pa.Table, hashes: pa.Table) -> pa.Table:
    """The documents holding each of a share's pairs in some blocks, by the pair's number."""
    made, keys = _read_hash(hashes)
    counts = np.bincount(made.numbers(_numbers(blocks, "pairs")), _numbers(blocks, "docs"), len(keys)).astype(np.int64)
    return _vector(*(k.as_py() for k in key), counts)


def add_vectors(key: tuple, table: pa.Table) -> pa.Table:
    """The sum of some count vectors of one share."""
    total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in table["counts"])
    return _vector(*(k.as_py() for k in key), total)


def look_up(blocks: pa.Table, hashes: pa.Table) -> pa.Table:
    """Each block's pairs with their counts, and whether none of the first id's pairs has a higher one."""
    made, keys = _read_hash(hashes)
    counts = np.frombuffer(hashes["counts"][0].as_py(), np.int64)
    ids, first = np.unique(keys // PAIR_BASE, return_inverse=True)
    highest = np.zeros(len(ids), np.int64)
    np.maximum.at(highest, first, counts)
    pairs = _numbers(blocks, "pairs")
    number = made.numbers(pairs)
    if not (keys[number] == pairs).all():
        raise ValueError("documents changed between the passes")
    ends = np.cumsum([len(x) for x in blocks["pairs"]])
    columns = blocks["block"].combine_chunks(), *(_lists(v, ends) for v in (pairs, counts[number], (counts == highest[first])[number]))
    return pa.Table.from_arrays(columns, ["block", "pairs", "docs", "best"])


def measure(docs: pa.Table, counts: pa.Table, tokenizers: tuple[str, str]) -> pa.Table:
    """The alignment of each document of a block, given the counts of the block's pairs."""
    found = aligner(*tokenizers).align(docs["text"].combine_chunks())
    pairs = _numbers(counts, "pairs")
    order = np.argsort(pairs)
    # Pieces of texts that a tokenizer changes have links without a count, which nothing uses.
    place = order[np.minimum(np.searchsorted(pairs, found.links, sorter=order), len(pairs) - 1)] if len(pairs) else []
    by_link = [_numbers(counts, c)[place].astype(np.int64) if len(pairs) else np.zeros(len(found.links), np.int64) for c in ("best", "docs")]
    sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[found.link_at]) for v in by_link]
    columns = [np.diff(np.concatenate([[0], np.cumsum(v[found.pieces])])[found.at]) for v in (*found.sizes.T, *sums)]
    groups = ["".join([found.groups[i] for i in found.pieces[a:b]])[:-1] for a, b in zip(found.at[:-1], found.at[1:])]
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
    return pa.Table.from_arrays([docs["id"], *map(pa.array, columns), pa.array(digests)], ["id", *MEASURES, "groups_sha256"])


def align_tokenizers(
    docs: DataFrame,
    byte_tokenizer: str | None = None,
    piece_model: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align each text's tokens of a byte-level tokenizer (A) and of a SentencePiece model (B).

    Both read the text with a space before it.  Groups are the shortest runs of A and B tokens that end
    at the same byte; links are pairs of tokens whose bytes overlap, and a pair of ids counts as many
    documents as hold it linked.  Returns for each row ``id_col``; ``n_a`` and ``n_b`` (tokens);
    ``n_groups``; ``n_links``; ``n_best`` (links whose pair has the highest count of its A id, ties
    included); ``count_sum`` (the counts of all links); and ``groups_sha256``, a digest of the groups as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens: zeros and an empty digest.  Repeated rows count as documents of their own.  Other columns
    are left out.  Both files must be readable by all workers; by default they are byte_bpe_50k.json
    and piece_bpe_32k.model in TOKENIZER_DIR.  A's ids must follow the order of its merges.
    """
    tokenizers = tuple(
        given or os.path.join(os.environ["TOKENIZER_DIR"], name)
        for given, name in ((byte_tokenizer, "byte_bpe_50k.json"), (piece_model, "piece_bpe_32k.model"))
    )
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = named.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    slices = -(-blocks // BLOCKS_AT_ONCE)
    named = named.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    found = named.groupBy("block").applyInArrow(lambda table: distinct_pairs(table, tokenizers), PAIRS)
    found = materialize(found.withColumn("slice", F.col("block") % slices))
    distinct = found.select("share", F.explode("pairs").alias("pair")).distinct()
    hashes = materialize(distinct.groupBy("share").applyInArrow(number_pairs, HASH_COLUMNS))

    def with_blocks(tables: DataFrame):
        copies = tables.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))))
        held = found.where(F.size("pairs") > 0)
        return held.groupBy("share", "slice").cogroup(copies.groupBy("share", "slice"))

    vectors = with_blocks(hashes).applyInArrow(count_vector, VECTORS)
    left = slices
    while left > 1:
        left = -(-left // VECTORS_AT_ONCE)
        vectors = vectors.withColumn("slice", F.col("slice") % left).groupBy("share", "slice").applyInArrow(add_vectors, VECTORS)
    counted = materialize(hashes.join(vectors.drop("slice"), "share"))
    counts = with_blocks(counted).applyInArrow(look_up, COUNTS)

    kind = named.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{m} bigint' for m in MEASURES)}, groups_sha256 string"
    both = named.groupBy("block").cogroup(counts.groupBy("block"))
    return both.applyInArrow(lambda own, known: measure(own, known, tokenizers), schema).withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned, with how common its links are."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))
