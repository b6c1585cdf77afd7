"""Joining texts whose five-word shingles have a Jaccard similarity of 0.75 or more.

Rare shingles come first.  One pass over all texts finds the shingles that occur in one text only:
they can't match, so a set with more than a quarter of them has no partner and drops out at once.
The others are ordered by frequency, and only the first few of each set are joined: two similar sets
share one of those.  Candidates must then pass bounds on the sets' lengths, on what can follow the
shared position, and on the overlap of the rest by parts of the hash range, before their whole sets
are compared, once per pair.

Equal sets are one set throughout.  Pairs within a large group of near copies aren't listed: sets are
first compared with one of those that share a shingle, and only what this leaves unconnected is compared
with the rest of its surroundings, by counting shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm.shared_hashes import PACKED, deal_hashes, keep_shared, unpack
from snaplog.llm.words import mix, shingle_sets
from snaplog.operators.components import connected_components
from snaplog.session import materialize
from snaplog.sources.tables import read_table

#: Two sets are similar when 7 times the shared shingles reach 3 times the sum of the sizes: Jaccard 3/4.
SHARED, SIZES = 7, 3

#: Sets of a family of groups that are compared with as many others in one task, about.
BLOCK_SETS = 5000

#: Parts of the hash range in which the suffix filter counts shingles.
SUFFIX_PARTS = 64

SETS = "set_id bigint, size bigint, shingles binary, frequency binary"


def _set_ids(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set's content."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(0x632BE59BD9B4E019)))])
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def shingle_set(text: str):
    """A column with ``size`` and ``set_id`` of a text's set of shingles; null and wordless texts have size 0."""

    @F.arrow_udf("struct<size: bigint, set_id: bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        found = [(np.diff(at), _set_ids(hashes, at)) for _, _, hashes, at in shingle_sets(texts)]
        sizes, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(ids)], ["size", "set_id"])

    return sets(F.col(text))


def repeated_shingle_sets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The distinct shingle sets that can have a partner, with their shingles that other sets share.

    One row per set: ``set_id``, ``size`` (of the whole set), ``shingles`` (ascending 64-bit hashes) and
    ``frequency`` (of each, one byte: the sets that hold it, at most 255).
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, at in shingle_sets(batch["text"]):
                ids, sizes = _set_ids(hashes, at), np.diff(at)
                first = np.zeros(len(ids), bool)
                first[np.unique(ids, return_index=True)[1]] = True
                owner = np.repeat(np.arange(len(ids)), sizes)
                use = first[owner]
                yield from deal_hashes(parts, ids, sizes, owner[use], hashes[use])

    def gather(table: pa.Table) -> pa.Table:
        ids, sizes, owner, hashes, frequency = unpack(table)
        sets, first, number = np.unique(ids, return_index=True, return_inverse=True)
        owner, sizes = number[owner], sizes[first].astype(np.int64)
        enough = 4 * np.bincount(owner, minlength=len(sets)) >= 3 * sizes
        use = enough[owner]
        owner, frequency, hashes = owner[use], frequency[use], hashes[use]
        order = np.lexsort((hashes, owner))
        owner, hashes, frequency = owner[order], hashes[order], frequency[order]
        kept = np.flatnonzero(enough)
        at = np.searchsorted(owner, kept), np.searchsorted(owner, kept, "right")
        return pa.table(
            {
                "set_id": pa.array(sets[kept], pa.int64()),
                "size": pa.array(sizes[kept], pa.int64()),
                "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(*at)], pa.binary()),
                "frequency": pa.array([frequency[a:b].tobytes() for a, b in zip(*at)], pa.binary()),
            }
        )

    dealt = docs.select(F.col(text_col).alias("text")).mapInArrow(deal, PACKED)
    return keep_shared(dealt, parts).groupBy("part").applyInArrow(gather, SETS)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first shared shingles of each set, rare ones first, with their positions in the whole set."""
    for batch in batches:
        columns = [[], [], [], []]
        rows = zip(*(batch[c].to_pylist() for c in ("set_id", "size", "shingles", "frequency")))
        for set_id, size, shingles, frequency in rows:
            hashes = np.frombuffer(shingles, np.int64)
            unique = size - len(hashes)
            length = size - -(-3 * size // 4) + 1 - unique
            order = np.lexsort((hashes, np.frombuffer(frequency, np.uint8)))[:length]
            for column, values in zip(columns, (hashes[order], np.full(length, set_id), np.full(length, size), unique + np.arange(length))):
                column.append(values)
        made = [pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in columns]
        yield pa.RecordBatch.from_arrays(made, ["shingle", "set_id", "size", "position"])


def _possible(a: str, b: str):
    """Length and positional filter for two sets that share a shingle."""
    rest = f"least({a}.size - {a}.position, {b}.size - {b}.position)"
    needed = f"{SIZES} * ({a}.size + {b}.size)"
    return F.expr(f"{SHARED} * least({a}.size, {b}.size) >= {needed} and {SHARED} * {rest} >= {needed}")


def _suffix_counts(hashes: np.ndarray) -> np.ndarray:
    return np.bincount((mix(hashes) >> np.uint64(58)).astype(np.int64), minlength=SUFFIX_PARTS)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that are similar: by a bound from counts in parts of the hash range, then by their sets."""
    for batch in batches:
        found = ([], [])
        rows = zip(*(batch[c].to_pylist() for c in ("src", "dst", "sizes", "a", "b")))
        for src, dst, sizes, a, b in rows:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            if SHARED * np.minimum(_suffix_counts(a), _suffix_counts(b)).sum() < SIZES * sizes:
                continue
            if SHARED * len(np.intersect1d(a, b, assume_unique=True)) >= SIZES * sizes:
                found[0].append(src)
                found[1].append(dst)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["src", "dst"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one, other = (sets.select(F.col("set_id").alias(k), F.col("size").alias(f"{k}_size"), F.col("shingles").alias(v)) for k, v in (("src", "a"), ("dst", "b")))
    both = pairs.join(one, "src").join(other, "dst").withColumn("sizes", F.col("src_size") + F.col("dst_size"))
    return both.select("src", "dst", "sizes", "a", "b").mapInArrow(_verify, "src bigint, dst bigint")


def similar_set_groups(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(node, label): the connected groups of similar sets; sets without a partner may be missing."""
    sets = materialize(repeated_shingle_sets(docs, text_col))
    prefixes = materialize(sets.mapInArrow(_prefixes, "shingle bigint, set_id bigint, size bigint, position bigint"))
    member = F.struct("set_id", "size", "position")
    hubs = prefixes.groupBy("shingle").agg(F.min(member).alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    near_hub = (
        prefixes.alias("m").join(hubs, "shingle").where("m.set_id != hub.set_id").where(_possible("m", "hub"))
        .select(F.col("hub.set_id").alias("src"), F.col("m.set_id").alias("dst")).distinct()
    )
    near_hub = materialize(near_hub)
    links = materialize(_similar(near_hub, sets))
    nodes = sets.select(F.col("set_id").alias("node"))
    groups = connected_components(nodes, links)

    # Sets of different groups that share a shingle still may be similar.
    labelled = prefixes.join(groups, prefixes["set_id"] == groups["node"]).drop("node")
    mixed = labelled.groupBy("shingle").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    mixed = materialize(labelled.join(mixed.select("shingle", "least"), "shingle").select("set_id", "label", "least").distinct())
    if mixed.isEmpty():
        return groups
    more = materialize(_links_across(mixed, sets))
    return groups if more.isEmpty() else connected_components(nodes, links.union(more))


def _links_across(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """(src, dst): enough links between groups to connect all that are connected.

    ``mixed`` has the sets that share a shingle with another group: ``set_id``, ``label`` and the
    ``least`` label there.  Groups that shingles connect make a family.  All sets of a family outside its
    largest group are compared with the family's sets, in blocks of bounded size.
    """
    edges = mixed.select(F.col("label").alias("src"), F.col("least").alias("dst"))
    families = connected_components(edges.select(F.col("src").alias("node")), edges, "family")
    members = mixed.select("set_id", "label").distinct().join(families, F.col("label") == F.col("node")).drop("node")
    sizes = members.groupBy("family", "label").count().groupBy("family").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.sum("count").alias("others"), F.max("count").alias("in_main")
    )
    blocks = sizes.select(
        "family", "main", F.ceil(F.col("others") / BLOCK_SETS).alias("blocks"), F.ceil((F.col("others") - F.col("in_main")) / BLOCK_SETS).alias("outer_blocks")
    )
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("outer", F.pmod(F.xxhash64("set_id"), "outer_blocks"))
    zero = F.lit(0).cast("bigint")
    compared = placed.withColumn("outer", F.explode(F.sequence(zero, F.col("outer_blocks") - 1))).withColumn("asks", F.lit(False))
    asking = placed.where("label != main").withColumn("block", F.explode(F.sequence(zero, F.col("blocks") - 1))).withColumn("asks", F.lit(True))
    rows = compared.unionByName(asking).join(sets, "set_id").select("family", "block", "outer", "asks", "set_id", "label", "size", "shingles")
    return rows.groupBy("family", "block", "outer").applyInArrow(_compare_block, "src bigint, dst bigint")


def _compare_block(table: pa.Table) -> pa.Table:
    """For each asking set and other group one link, if there is any, from the counts of shared shingles."""
    asks = table["asks"].to_numpy()
    ids, labels, sizes = (table[name].to_numpy() for name in ("set_id", "label", "size"))
    shingles = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    others = np.flatnonzero(~asks)
    held = np.concatenate([np.zeros(0, np.uint64), *(shingles[i] for i in others)])
    holder = np.repeat(np.arange(len(others)), [len(shingles[i]) for i in others])
    order = np.argsort(held, kind="stable")
    held, holder = held[order], holder[order]
    found = ([], [])
    for i in np.flatnonzero(asks):
        first, last = np.searchsorted(held, shingles[i]), np.searchsorted(held, shingles[i], "right")
        counts = last - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(holder[at], minlength=len(others))
        linked = others[(SHARED * both >= SIZES * (sizes[i] + sizes[others])) & (labels[others] != labels[i])]
        linked = linked[np.unique(labels[linked], return_index=True)[1]]
        found[0].extend([ids[i]] * len(linked))
        found[1].extend(ids[linked])
    return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("src", "dst"), found)})


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Of each document ``doc_id``, ``content`` (a hash of the text), ``size`` and the ``group`` of its shingle set."""
    keys = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("content"), shingle_set(text_col).alias("found"))
        .select("doc_id", "content", "found.*")
    )
    groups = similar_set_groups(docs, text_col)
    return keys.join(groups, keys["set_id"] == groups["node"], "left").withColumn("group", F.coalesce("label", "set_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a shingle is five
    of them in a row, and a text of fewer words is one shingle.  Returns a row for each input row: the
    id as ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the least id that can be
    reached by links of similarity 0.75 or more.  Null, empty and blank texts have no shingles and are
    alone.  Repeated rows link with each other; null ids count only where a group has no other.
    """
    grouped = _grouped(docs, id_col, text_col)
    least = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: that of the least id.

    All documents without words stay.  Of rows that share the least id, one stays.
    """
    grouped = materialize(_grouped(docs, id_col, text_col))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "content")).alias("first")
    one = grouped.where("size > 0").groupBy("group").agg(first).select("first.doc_id", "first.content")
    rows = grouped.where("size > 0").groupBy("doc_id", "content").agg(F.count("*").alias("rows"))
    one = one.join(rows, one["doc_id"].eqNullSafe(rows["doc_id"]) & (one["content"] == rows["content"])).select(one["doc_id"], one["content"], "rows")
    wordless = grouped.where("size = 0").select("doc_id", "content", F.lit(1).alias("rows")).distinct()
    stay = materialize(one.union(wordless).select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"), "rows"))

    def kept(which: str) -> DataFrame:
        same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_content"))
        return docs.join(stay.where(which), same, "left_semi")

    if stay.where("rows > 1").isEmpty():
        return kept("rows = 1")
    return kept("rows = 1").union(kept("rows > 1").dropDuplicates([id_col, text_col]))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
