"""Removing long repeated passages with suffix sorting.

A byte goes if it lies in a string of 100 bytes that also starts earlier, in the same document or in
one with a smaller id.  Sorting the suffixes at all positions would show these strings, but only few
positions matter: of the 32-byte strings in a 100-byte window, the one with the least hash anchors the
window, and equal windows have equal anchors.  So anchors that occur once are dropped first, and only
the surroundings of the others are sorted, both towards the right and, reversed, towards the left.
Common prefixes with the neighbours then tell for every window which others equal it.

The sort is deep-shallow: a multikey sort to a shallow depth, after which blind tries order the few
long strings that still tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm.shared_hashes import PACKED, bucket_of, deal_hashes, keep_shared, travelling, unpack
from snaplog.llm.words import byte_blocks, mix, window_hashes
from snaplog.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
#: Anchors in a window, and the furthest one from its start.
SPREAD = LENGTH - ANCHOR
#: Bytes around an anchor that its windows can reach.
AROUND = SPREAD + LENGTH

SHALLOW = 64

#: Groups of suffixes that are sorted one after another in one task.
GROUPS_PER_TASK = 8

SUFFIXES = "part int, docs binary, ids binary, starts binary, low binary, high binary, texts binary"
SPANS = "part int, docs binary, starts binary, ends binary"


class BlindTrie:
    """Orders distinct strings of equal length.

    Inner nodes hold only the depth at which their strings part.  A new string follows matching bytes
    down to any leaf, is compared once with that, and then has its place.
    """

    def __init__(self, length: int):
        self.length = length
        self.root: int | tuple[int, dict] | None = None
        self.strings: list[bytes] = []

    def add(self, string: bytes) -> None:
        leaf = len(self.strings)
        self.strings.append(string)
        if self.root is None:
            self.root = leaf
            return
        node = self.root
        while isinstance(node, tuple):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(string) ^ int.from_bytes(self.strings[node])
        depth = self.length - (differ.bit_length() + 7) // 8
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][string[depth]] = leaf
            return
        old = node
        while isinstance(old, tuple):
            old = next(iter(old[1].values()))
        made = (depth, {self.strings[old][depth]: node, string[depth]: leaf})
        if above is None:
            self.root = made
        else:
            above[1][string[above[0]]] = made

    def order(self) -> list[int]:
        """Numbers of the strings, ascending by content."""
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(child for _, child in sorted(node[1].items(), key=lambda x: -x[0]))
            elif node is not None:
                out.append(node)
        return out


def sort_strings(strings: np.ndarray) -> np.ndarray:
    """Order of the rows of a byte matrix: multikey sort by the first bytes, blind tries for what ties."""
    n, length = strings.shape
    padded = np.zeros((n, -(-length // 8) * 8), np.uint8)
    padded[:, :length] = strings
    words = padded.view(">u8").astype(np.uint64)
    shallow = min(SHALLOW // 8, words.shape[1])
    rest = mix(words[:, shallow:] + np.arange(1, words.shape[1] - shallow + 1, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    order = np.lexsort([rest, *words[:, :shallow].T[::-1]])
    same = (words[order[1:], :shallow] == words[order[:-1], :shallow]).all(axis=1)
    new_rest = rest[order[1:]] != rest[order[:-1]]
    begins = np.flatnonzero(np.concatenate([[True], ~same, [True]])) if n else np.zeros(0, int)
    differing = np.concatenate([[0], np.cumsum(same & new_rest)])
    for a, b in zip(begins[:-1], begins[1:]):
        if differing[b - 1] > differing[a]:
            group = order[a:b]
            heads = np.flatnonzero(np.concatenate([[True], new_rest[a : b - 1]]))
            trie = BlindTrie(length - 8 * shallow)
            for head in group[heads]:
                trie.add(strings[head, 8 * shallow :].tobytes())
            runs = np.split(group, heads[1:])
            order[a:b] = np.concatenate([runs[i] for i in trie.order()])
    return order


def common_prefixes(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each string, in the given order, shares with the one before; 0 for the first."""
    out = np.zeros(len(order), np.int16)
    for a in range(1, len(order), 20_000):
        b = min(len(order), a + 20_000)
        differ = strings[order[a:b]] != strings[order[a - 1 : b - 1]]
        out[a:b] = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    return out


def repeated_windows(around: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which windows also occur at an earlier row: (row, distance of the window's start before its anchor).

    Rows hold the bytes around equal or different anchors, in the order of the texts.  A row has the
    windows of distance ``low`` to ``high``.
    """
    right, left = around[:, SPREAD:], around[:, SPREAD - 1 :: -1]
    by_right, by_left = sort_strings(right), sort_strings(left)
    shared_right, shared_left = common_prefixes(right, by_right), common_prefixes(left, by_left)
    repeated = np.zeros((len(around), SPREAD + 1), bool)
    right_class, left_class = np.empty(len(around), np.int64), np.empty(len(around), np.int64)
    for distance in range(SPREAD + 1):
        right_class[by_right] = np.cumsum(shared_right < LENGTH - distance)
        left_class[by_left] = np.cumsum(shared_left < distance)
        rows = np.flatnonzero((low <= distance) & (distance <= high))
        _, first = np.unique(right_class[rows] << 32 | left_class[rows], return_index=True)
        repeated[rows, distance] = True
        repeated[rows[first], distance] = False
    return repeated


def anchored_windows(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per anchor its row, position, hash, and the first and last start of its windows.

    Anchors have the least of many hashes, so these are hashed once more to spread evenly over buckets.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    hashes = window_hashes(data, ANCHOR)
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= SPREAD + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = SPREAD + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(rows, np.arange(len(anchor)), "right") - 1
    whole = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= rows[row + 1])
    row, anchor = row[whole], anchor[whole]
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])[: len(anchor)])
    ends = np.append(begins[1:], len(anchor)) - 1 if len(begins) else begins
    return row[begins], anchor[begins], mix(~hashes[anchor[begins]]), whole[begins], whole[ends]


def _content(around: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of all that a row holds, its bytes and the range of its windows."""
    words = np.ascontiguousarray(around).view(np.uint64)
    content = low.astype(np.uint64) << np.uint64(8) | high.astype(np.uint64)
    for k in range(words.shape[1]):
        content = mix(content + words[:, k])
    return content


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _dealt(part: np.ndarray, columns: list[np.ndarray], schema: str) -> Iterator[pa.RecordBatch]:
    """Packed rows of parallel arrays, one row for each value of ``part``."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    rows = [(int(part[a]), *(np.ascontiguousarray(c[order[a:b]]).tobytes() for c in columns)) for a, b in zip(edges[:-1], edges[1:])]
    if rows:
        kinds = [pa.int32(), *[pa.binary()] * len(columns)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in schema.split(", ")])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(id_col, text).alias("doc"))


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """(doc, spans): per document the merged spans of bytes to remove, as pairs of 64-bit start and end.

    ``keyed`` has ``doc_id``, ``text`` (not null) and ``doc``, a hash of both.
    """
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch["doc"].to_numpy()
            for first, last, data, rows in byte_blocks(batch["text"]):
                row, _, hashes, _, _ = anchored_windows(data, rows)
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                new = np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])[: len(row)]
                yield from deal_hashes(parts, docs[first:last], np.zeros(last - first, np.int32), row[new], hashes[new])

    def shared_of_docs(table: pa.Table) -> pa.Table:
        ids, _, owner, hashes, _ = unpack(table)
        docs, number = np.unique(ids, return_inverse=True)
        order = np.argsort(number[owner], kind="stable")
        at = np.searchsorted(number[owner][order], np.arange(len(docs) + 1))
        found = [hashes[order[a:b]].tobytes() for a, b in zip(at[:-1], at[1:])]
        return pa.table({"shared_doc": pa.array(docs, pa.int64()), "shared": pa.array(found, pa.binary())})

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around anchors that other documents share or that recur in their own."""
        for batch in batches:
            docs = batch["doc"].to_numpy()
            doc_ids = batch["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
            shared = batch["shared"].to_pylist()
            for first, last, data, rows in byte_blocks(batch["text"]):
                row, anchor, hashes, start, end = anchored_windows(data, rows)
                form = travelling(hashes, parts)
                use = np.zeros(len(row), bool)
                at = np.searchsorted(row, np.arange(last - first + 1))
                for r in np.flatnonzero(np.diff(at)):
                    own = form[at[r] : at[r + 1]]
                    values, where, count = np.unique(own, return_inverse=True, return_counts=True)
                    again = count > 1
                    if shared[first + r]:
                        again |= np.isin(values, np.frombuffer(shared[first + r], np.uint64))
                    use[at[r] : at[r + 1]] = again[where]
                row, anchor, hashes, start, end = (x[use] for x in (row, anchor, hashes, start, end))
                near = anchor[:, None] + np.arange(-SPREAD, LENGTH)
                inside = (near >= rows[row][:, None]) & (near < rows[row + 1][:, None])
                around = np.where(inside, data[np.clip(near, 0, len(data) - 1)], 0).astype(np.uint8) if len(data) else np.zeros((0, AROUND), np.uint8)
                low, high = (anchor - end).astype(np.uint8), (anchor - start).astype(np.uint8)
                columns = [docs[first + row], doc_ids[first + row], anchor - rows[row], low, high]
                # What equals an earlier row of this block repeats it as a whole; its bytes needn't travel.
                order = np.lexsort((columns[2], columns[0], columns[1]))
                same = (columns[0][order[1:]] == columns[0][order[:-1]]) & (columns[2][order[1:]] == columns[2][order[:-1]])
                order = order[np.concatenate([[True], ~same])[: len(order)]]
                _, fresh = np.unique(_content(around[order], low[order], high[order]), return_index=True)
                new = np.zeros(len(order), bool)
                new[fresh] = True
                bucket = bucket_of(hashes, GROUPS_PER_TASK * parts)
                for chosen, texts in ((order[new], around), (order[~new], around[:, :0])):
                    yield from _dealt(bucket[chosen], [c[chosen] for c in (*columns, texts)], SUFFIXES)

    def spans(table: pa.Table) -> pa.Table:
        docs, ids, anchors = (_joined(table, name, np.int64) for name in ("docs", "ids", "starts"))
        low, high = _joined(table, "low", np.uint8), _joined(table, "high", np.uint8)
        around = _joined(table, "texts", np.uint8).reshape(-1, AROUND)
        with_text = pc.greater(pc.binary_length(table["texts"]), 0).to_numpy()
        known = np.flatnonzero(np.repeat(with_text, pc.binary_length(table["low"]).to_numpy()))
        order = np.lexsort((anchors[known], docs[known], ids[known]))
        at = known[order]
        new = np.concatenate([[True], (docs[at[1:]] != docs[at[:-1]]) | (anchors[at[1:]] != anchors[at[:-1]])])[: len(at)]
        order, at = order[new], at[new]
        # Rows that equal an earlier one in all they hold repeat it as a whole; only the others are sorted.
        _, first = np.unique(_content(around[order], low[at], high[at]), return_index=True)
        first.sort()
        distances = np.arange(SPREAD + 1, dtype=np.uint8)
        repeated = (low[:, None] <= distances) & (distances <= high[:, None])
        repeated[known[~np.isin(known, at)]] = False
        repeated[at[first]] = repeated_windows(around[order[first]], low[at[first]], high[at[first]])
        edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0, append=0)
        row, nearest = np.nonzero(edges == 1)
        furthest = np.nonzero(edges == -1)[1] - 1
        part = (docs[row].view(np.uint64) % np.uint64(parts)).astype(np.int32)
        columns = [docs[row], anchors[row] - furthest, anchors[row] - nearest + LENGTH]
        return pa.Table.from_batches(_dealt(part, columns, SPANS), pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())]))

    def merged(table: pa.Table) -> pa.Table:
        docs, starts, ends = (_joined(table, name, np.int64) for name in ("docs", "starts", "ends"))
        order = np.lexsort((starts, docs))
        docs, starts, ends = docs[order], starts[order], ends[order]
        found, at = np.unique(docs, return_index=True)
        out = []
        for a, b in zip(at, np.append(at[1:], len(docs))):
            reach = np.maximum.accumulate(ends[a:b])
            begins = np.flatnonzero(np.concatenate([[True], starts[a + 1 : b] > reach[:-1]]))
            finish = reach[np.append(begins[1:], b - a) - 1]
            out.append(np.stack([starts[a:b][begins], finish], axis=1).tobytes())
        return pa.table({"span_doc": pa.array(found, pa.int64()), "spans": pa.array(out, pa.binary())})

    shared = keep_shared(keyed.select("doc", "text").mapInArrow(deal_anchors, PACKED), parts)
    shared = shared.groupBy("part").applyInArrow(shared_of_docs, "shared_doc bigint, shared binary")
    with_shared = keyed.join(shared, keyed["doc"] == shared["shared_doc"], "left").select("doc_id", "text", "doc", "shared")
    found = with_shared.mapInArrow(suffixes, SUFFIXES).groupBy("part").applyInArrow(spans, SPANS)
    return found.groupBy("part").applyInArrow(merged, "span_doc bigint, spans binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document without its repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the
    remaining bytes; a cut can fall inside a character).  Null texts count as empty; null ids come before
    all others.  Documents that share an id are in the order of a hash of their texts; rows that share
    both are one document, and each gets its result.
    """
    keyed = _keyed(docs, id_col, text_col)
    spans = repeated_spans(keyed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            removed, runs, kept = [], [], []
            for text, found in zip(texts, batch["spans"].to_pylist()):
                pairs = np.frombuffer(found or b"", np.int64).reshape(-1, 2).tolist()
                edges = [0, *(x for pair in pairs for x in pair), len(text)]
                left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed.append(len(text) - len(left))
                runs.append(len(pairs))
                kept.append(left)
            numbers = [pa.array(x, pa.int64()) for x in (map(len, texts), removed, runs)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(spans, keyed["doc"] == spans["span_doc"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
