"""Document fingerprints from spot signatures.

Common words such as articles occur all through running text.  Each of them anchors a chain of the
content words that follow; the set of all chains marks a document's text, wherever it stands in a
page, and survives small edits.  Two fingerprints are compared by the Jaccard similarity of their
sets.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snaplog.llm.words import mix, word_blocks
from snaplog.sources.tables import read_table

#: Articles, prepositions, conjunctions and auxiliary verbs of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from has have he her his in is it its not of on or she that the their they"
    " this to was were which will with you"
    " als am auf aus bei das dem den der des die ein eine einem einen einer es für ich im ist mit nach nicht sich"
    " sie sind und von war wie zu zum zur über"
    " au aux avec ce ces cette dans de du elle en est et il la le les leur mais ne ou par pas plus pour qu que qui"
    " sa se ses son sont sur un une vous"
    " al como con del el esta este fue ha las lo los más no o para pero por sin su sus una y"
).split()

#: Content words in a chain.
CHAIN = 2

_FACTORS = np.random.default_rng(5).integers(1, 2**63, CHAIN + 1, dtype=np.uint64) | np.uint64(1)


def _common_hashes() -> np.ndarray:
    block = next(word_blocks(pa.array([" ".join(COMMON_WORDS)])))
    return np.unique(block.hashes(fold_case=True))


_COMMON = _common_hashes()


def signature_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct 32-bit signatures of each text, ascending.

    A text in which no anchor has a whole chain gets one signature, of all its words; a text without
    words gets none.
    """
    out = []
    for block in word_blocks(texts):
        words = block.hashes(fold_case=True)
        common = _COMMON[np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)] == words
        content, anchors = np.flatnonzero(~common), np.flatnonzero(common)
        follows = np.searchsorted(content, anchors)
        row_end = np.repeat(block.row_at[1:], np.diff(block.row_at))
        whole = follows + CHAIN <= len(content)
        anchors, follows = anchors[whole], follows[whole]
        whole = content[follows + CHAIN - 1] < row_end[anchors]
        anchors, follows = anchors[whole], follows[whole]
        chains = words[anchors] * _FACTORS[0]
        for k in range(CHAIN):
            chains += words[content[follows + k]] * _FACTORS[k + 1]
        chains = (mix(chains) >> np.uint64(32)).astype(np.uint32)
        at = np.searchsorted(anchors, block.row_at)
        for r in range(block.last - block.first):
            own = np.unique(chains[at[r] : at[r + 1]])
            if not len(own) and block.row_at[r] < block.row_at[r + 1]:
                every = words[block.row_at[r] : block.row_at[r + 1]]
                order = mix(np.arange(len(every), dtype=np.uint64) + _FACTORS[0])
                own = (mix((every * (order | np.uint64(1))).sum(keepdims=True)) >> np.uint64(32)).astype(np.uint32)
            out.append(own)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def fingerprint_text(signatures: np.ndarray) -> str:
    """Signatures as a string, eight hexadecimal digits each."""
    return signatures.astype(">u4").tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """A column with the fingerprint of each text; equal texts have equal fingerprints, null counts as empty."""
    return pa.array([fingerprint_text(s) for s in signature_sets(texts)], pa.string())


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(part, role, doc_id, text): the documents in ascending id order, each part sorted in one partition.

    Role 0 marks the documents of a part.  A row of role 1 closes the part: the document that follows
    its last one; after the last part this is the very first document.  Rows that share an id are in
    the order of their texts' hashes, null ids come first.  The text is shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("content"))
    ids = ids.repartitionByRange(parts, F.col("doc_id").asc_nulls_first(), "content")
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "content"))
    bounds = [r[0] for r in ids.groupBy(F.spark_partition_id()).agg(first.alias("first")).select("first").collect()]
    bounds = sorted({(b.known, b.doc_id or 0, b.content) for b in bounds})
    if not bounds:
        return docs.select(F.lit(0).alias("part"), F.lit(0).alias("role"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    @F.arrow_udf("array<struct<part: int, role: int>>")
    def places(doc_ids: pa.Array, contents: pa.Array) -> pa.Array:
        """A row's part, and the part before it when it is the first of its own."""
        out = []
        for doc_id, content in zip(doc_ids.to_pylist(), contents.to_pylist()):
            row = (doc_id is not None, doc_id or 0, content)
            part = bisect_right(bounds, row) - 1
            out.append([{"part": part, "role": 0}])
            if bounds[part] == row:
                out[-1].append({"part": (part or len(bounds)) - 1, "role": 1})
        return pa.array(out, pa.list_(pa.struct([("part", pa.int32()), ("role", pa.int32())])))

    return (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("content"))
        .withColumn("place", F.explode(places("doc_id", "content")))
        .select("place.part", "place.role", "doc_id", "text", "content")
        .repartitionById(len(bounds), "part")
        .sortWithinPartitions("part", "role", F.col("doc_id").asc_nulls_first(), "content")
        .drop("content")
    )


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str], list[str]]]:
    """Ids, texts and following texts of the documents in sorted parts; the closing rows only follow."""
    held_id, held_text, held = None, "", False
    for batch in batches:
        ids, texts, after = [], [], []
        rows = zip(batch["role"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        for role, doc_id, text in rows:
            text = text or ""
            if held:
                ids.append(held_id)
                texts.append(held_text)
                after.append(text)
            held_id, held_text, held = doc_id, text, not role
        yield ids, texts, after


FINGERPRINTS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents, beside those of a half-overwritten text and of the next document.

    The edited text replaces the last half of a document's characters (rounded down) by the first as
    many of the document with the next id; the last document is followed by the first.  Shows how far
    fingerprints of a text that is half kept, and of an unrelated one, lie apart.  Null texts count as
    empty.  A lone document is its own next one.  Columns other than the id and the text are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, after in with_next(batches):
            edited = [t[: len(t) - len(t) // 2] + a[: len(t) // 2] for t, a in zip(texts, after)]
            own, other, following = (signature_sets(pa.array(x, pa.large_string())) for x in (texts, edited, after))
            columns = [
                pa.array(ids, pa.int64()),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(e.encode("utf-8")).hexdigest() for e in edited], pa.string()),
                pa.array([fingerprint_text(s) for s in own], pa.string()),
                pa.array([fingerprint_text(s) for s in other], pa.string()),
                pa.array([likeness(a, b) for a, b in zip(own, other)], pa.float64()),
                pa.array([likeness(a, b) for a, b in zip(own, following)], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FINGERPRINTS.split(", ")])

    return in_id_order(docs, id_col, text_col).mapInArrow(compare, FINGERPRINTS)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with its edited text's and the next document's."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
