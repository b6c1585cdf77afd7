"""Quality rules on how much of a text repeats itself.

Runs of several numbers of words are hashed by rolling on from the next shorter run, all texts of a
batch at once.  For each length, the characters of words inside runs that repeat an earlier one are
measured, and so are those of repeated lines; each character counts once.  A longer run can repeat only
where a shorter one does, so most texts are settled after the shortest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm.words import WordBlock, byte_blocks, mix, word_blocks
from snaplog.sources.tables import read_table

MIN_WORDS = 50

#: Words of a run that counts for n_repeat_words, and the greatest share of these, in percent.
SHORT_RUN = 3
MAX_REPEAT_PERCENT = 50

#: Greatest share of characters in repeated runs, by their number of words, and in repeated lines.
MAX_RUN_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_SHARE = 0.20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")

_ROLL = np.uint64(0x9E3779B97F4A7C15)
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[at])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which occur again after their first place."""
    order = np.argsort(keys, kind="stable")
    again, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    same = keys[order[1:]] == keys[order[:-1]]
    again[order[1:][same]] = True
    more[order[:-1][same]] = True
    return again | more, again


def _lines(block: WordBlock, rows: np.ndarray) -> WordBlock:
    """The lines that hold a word."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([rows[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))[: len(starts)]
    ends -= block.data[ends - 1] == 0x0A
    worded = np.searchsorted(block.starts, starts) < np.searchsorted(block.starts, ends)
    starts, ends = starts[worded], ends[worded]
    return WordBlock(block.first, block.last, block.data, starts, ends, np.searchsorted(starts, rows))


def repetition_counts(texts: pa.Array, run_lengths: Sequence[int]) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of rows the COUNTS, then the characters in repeated runs of each length."""
    for block, (*_, rows) in zip(word_blocks(texts), byte_blocks(texts)):
        counts = np.diff(block.row_at)
        row = np.repeat(np.arange(len(counts)), counts)
        begins = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        chars = begins[block.ends] - begins[block.starts]
        row_key = mix(np.arange(1, len(counts) + 1, dtype=np.uint64))

        lines = _lines(block, rows)
        line_row = np.repeat(np.arange(len(counts)), np.diff(lines.row_at))
        _, dup_line = _repeated(lines.hashes(fold_case=False) ^ row_key[line_row])
        words_at = np.searchsorted(block.starts, np.stack([lines.starts, lines.ends]))
        line_chars = np.diff(np.concatenate([[0], np.cumsum(chars)])[words_at], axis=0)[0]

        words = block.hashes(fold_case=False)
        left = np.repeat(block.row_at[1:], counts) - np.arange(len(words))
        run, length, places, shares = words.copy(), 1, np.arange(len(words)), {}
        for wanted in sorted({SHORT_RUN, *run_lengths}):
            while length < wanted:
                following = words[length:]
                run[: len(following)] = run[: len(following)] * _ROLL + following
                length += 1
            places = places[left[places] >= wanted]
            twice, again = _repeated(mix(run[places]) ^ row_key[row[places]])
            shares[wanted] = [_covered(places[flags], wanted, len(words)) for flags in (twice, again)]
            places = places[twice]
        yield (
            counts,
            _row_sums(chars, block.row_at),
            _row_sums(_IS_SYMBOL[block.data], rows),
            _row_sums(dup_line, lines.row_at),
            _row_sums(shares[SHORT_RUN][0], block.row_at),
            _row_sums(line_chars * dup_line, lines.row_at),
            *(_row_sums(chars * shares[n][1], block.row_at) for n in run_lengths),
        )


def _covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in one of the runs of ``length`` words from ``starts``."""
    steps = np.bincount(starts, minlength=words + 1) - np.bincount(starts + length, minlength=words + 1)
    return np.cumsum(steps)[:words] > 0


def repetition(text: str, run_lengths: Sequence[int]) -> Column:
    """A struct of COUNTS and ``dup_run_chars``, an array with one number for each run length."""
    run_lengths = list(run_lengths)
    kind = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ", dup_run_chars: array<bigint>>"

    @F.arrow_udf(kind)
    def count(texts: pa.Array) -> pa.Array:
        found = list(repetition_counts(texts, run_lengths)) or [(np.zeros(0, np.int64),) * (len(COUNTS) + len(run_lengths))]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
        runs = np.stack(columns[len(COUNTS) :], axis=1).ravel() if run_lengths else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(run_lengths), pa.int32()), pa.array(runs))
        return pa.StructArray.from_arrays([*map(pa.array, columns[: len(COUNTS)]), lists], [*COUNTS, "dup_run_chars"])

    return count(F.col(text))


def repetition_rules(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_run_shares: dict[int, float] | None = None,
    max_line_share: float = MAX_LINE_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Judge each text by its length and by what it repeats.

    Returns for each row ``id_col``; ``n_words`` (runs of characters other than ASCII white space);
    ``word_chars`` (characters in them); ``n_symbols`` (of ``#*$%&|<>``); ``n_dup_lines`` (lines with a
    word that equal an earlier line); ``n_repeat_words`` (words in runs of three that occur twice or
    more); ``base_failed`` (fewer than ``min_words``, or more than ``max_repeat_percent`` of the words
    repeated); ``kept`` (neither that, nor a share of characters in repeated lines or runs above its
    limit); and these shares, ``dup_line_share`` and ``dup_run_shares`` by number of words.  Null, empty
    and blank texts have no words and are not kept.  Other columns are left out.
    """
    limits = dict(sorted((MAX_RUN_SHARES if max_run_shares is None else max_run_shares).items()))
    found = docs.select(F.col(id_col).alias("id"), repetition(text_col, list(limits)).alias("c")).select("id", "c.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    all_chars = F.greatest("word_chars", F.lit(1))
    shares = [(F.get("dup_run_chars", i) / all_chars) for i in range(len(limits))]
    line_share = F.col("dup_line_chars") / all_chars
    varied = line_share <= max_line_share
    for share, limit in zip(shares, limits.values()):
        varied &= share <= limit
    by_length = F.map_from_arrays(F.array(*map(F.lit, limits)), F.array(*shares)) if limits else F.create_map().cast("map<int, double>")
    return found.select(
        F.col("id").alias(id_col), *COUNTS[:5], failed.alias("base_failed"), (~failed & varied).alias("kept"),
        line_share.alias("dup_line_share"), by_length.alias("dup_run_shares"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repetition counts and whether the rules keep it."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))
