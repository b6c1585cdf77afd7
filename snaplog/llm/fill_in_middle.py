"""Texts rearranged for fill-in-the-middle training.

A text's lines are its units.  Two cut points, drawn from a hash of the document's id, part them into
prefix, middle and suffix, and these are written with a mark before each, the middle last.  Each batch
is worked on as whole Arrow columns: texts are split into lists of units, flattened with the row that
each unit came from, numbered within their row, filtered by role, and joined again row by row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm.words import byte_blocks
from snaplog.sources.tables import read_table

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")

FORMS = "id {}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def hash_numbers(id_col: str, seed: int, count: int = 4) -> list[Column]:
    """Unsigned 32-bit numbers that follow from a seed and an id, the same on every run; null counts as ''."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(count)]


def units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The lines of all texts, each with its line break, their rows and numbers there, and each row's count."""
    lists = pc.split_pattern(texts, "\n")
    lines, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    number = np.arange(len(lines)) - (np.cumsum(sizes) - sizes)[row]
    last = number == sizes[row] - 1
    lines = pc.binary_join_element_wise(lines, pc.if_else(pa.array(last), "", "\n").cast(lines.type), pa.scalar("", lines.type))
    whole = ~(last & (pc.binary_length(lines).to_numpy() == 0))
    return lines.filter(pa.array(whole)), row[whole], number[whole], np.bincount(row[whole], minlength=len(texts))


def joined(lines: pa.Array, row: np.ndarray, role: np.ndarray, rows: int) -> pa.Array:
    """The units with a role, joined row by row."""
    at = np.concatenate([[0], np.cumsum(np.bincount(row[role], minlength=rows))])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(at, pa.int64()), lines.filter(pa.array(role))), pa.scalar("", lines.type))


def rearranged(batch: pa.RecordBatch, marks: tuple[str, str, str]) -> pa.RecordBatch:
    """One batch of ``id``, ``text``, ``plain``, ``suffix_first``, ``cut`` and ``other_cut`` in its new form."""
    texts = batch["text"].cast(pa.large_string()).fill_null("")
    lines, row, number, n = units(texts)
    cuts = [batch[c].to_numpy() % (n + 1) for c in ("cut", "other_cut")]
    first, second = np.minimum(*cuts)[row], np.maximum(*cuts)[row]
    roles = number < first, number >= second, (number >= first) & (number < second)
    prefix, suffix, middle = (joined(lines, row, role, len(n)) for role in roles)
    plain = pc.or_(batch["plain"], pa.array(n == 0))
    for mark in marks:
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    p, s, m = (pa.scalar(mark, pa.large_string()) for mark in marks)
    none = pa.scalar("", pa.large_string())
    prefix_first = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)
    suffix_first = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none)
    form = pc.if_else(plain, "plain", pc.if_else(batch["suffix_first"], "spm", "psm"))
    output = pc.if_else(plain, texts, pc.if_else(batch["suffix_first"], suffix_first, prefix_first))
    chars = [pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays(
        [batch["id"], pa.array(n, pa.int64()), form, *chars, output.cast(pa.string())],
        ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    rearrange_percent: int = 100,
    suffix_first_percent: int = 50,
    marks: tuple[str, str, str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rewrite each text as prefix, suffix and middle, or leave it plain.

    Returns for each row ``id_col``, ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars``
    (null where plain) and ``output``.  ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix,
    prefix, middle), or 'plain' for texts outside ``rearrange_percent``, without characters or with one
    of the ``marks``.  A null text counts as empty.  Equal rows get equal results, and rows with a null
    id share their draw.  Other columns are left out.
    """
    if any(a[:1] in b[1:] for a, b in product(marks, marks)) or len(set(marks)) < 3 or "" in marks:
        raise ValueError("marks must differ, and none may begin with a character from inside a mark")
    h = hash_numbers(id_col, seed)
    named = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        (h[2] % 100 >= rearrange_percent).alias("plain"),
        (h[3] % 100 < suffix_first_percent).alias("suffix_first"),
        h[0].alias("cut"),
        h[1].alias("other_cut"),
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, *_ in byte_blocks(batch["text"]):
                yield rearranged(batch.slice(first, last - first), marks)

    made = named.mapInArrow(rearrange, FORMS.format(named.schema["id"].dataType.simpleString()))
    return made.withColumnRenamed("id", id_col)


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from, exactly."""
    parts = F.split(F.col(output), "|".join(re.escape(mark) for mark in marks), -1)
    prefix_first = F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))
    suffix_first = F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", prefix_first).otherwise(suffix_first)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form, with checksums of its output and of the text restored from that."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
