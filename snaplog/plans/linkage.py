"""Linking videos to catalogue recordings whose title or artist is spelled differently.

Candidates agree in one of the two fields and in the first or last letters of the other.  They are of
three kinds: the same recording, another title by the same artist, and the same title by another artist.
A spelling mistake spoils one end of a name, while different names differ at both, so title and artist
are each compared at their start, at their end and as a whole.  How often the comparisons agree for each kind is learned by
expectation maximisation, without labelled pairs, and gives every candidate its probability of being the
same recording.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.functions.text import nfkc
from snaplog.plans.matching import current_versions, read_lookup
from snaplog.session import materialize, store
from snaplog.sources.tables import read_snapshots

#: Compared parts; each agrees fully (2), nearly (1) or not (0).
PARTS = ("title_start", "title_end", "title", "artist_start", "artist_end", "artist")
LEVELS = 3

#: Shares with which learning starts: how often the parts of a title and of an artist agree, by kind of pair.
FIRST_SHARES = {"same recording": (0.9, 0.9), "same artist": (0.1, 0.9), "same title": (0.9, 0.1)}

#: What parts the artists of a joint credit.
BETWEEN_ARTISTS = r"\s+(?:feat\.?|ft\.?|featuring|with|and|x|&)\s+|\s*[,;]\s*"

BLOCK_CHARS = 3


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def spelled_records(rows: DataFrame, title: str, artist: str) -> DataFrame:
    """``rows`` with ``name`` (plain lower-case title) and ``credits`` (its artists, sorted).

    Rows without a letter or digit in either are left out.
    """
    artists = F.transform(F.split(F.lower(nfkc(artist)), BETWEEN_ARTISTS), _plain)
    found = rows.withColumns({"name": _plain(F.lower(nfkc(title))), "credits": F.array_sort(F.array_distinct(F.filter(artists, lambda c: c != "")))})
    return found.where((F.col("name") != "") & (F.size("credits") > 0))


def _blocks() -> Column:
    """Hashes that two records share if one field agrees and the other's first or last letters do."""

    def of_credit(credit: Column) -> Column:
        ends = [F.left, F.right]
        keys = [(credit, cut(F.col("name"), F.lit(BLOCK_CHARS))) for cut in ends] + [(F.col("name"), cut(credit, F.lit(BLOCK_CHARS))) for cut in ends]
        return F.array(*[F.xxhash64(F.lit(i), *key) for i, key in enumerate(keys)])

    return F.array_distinct(F.flatten(F.transform("credits", of_credit)))


def _agreement(a: Column, b: Column) -> list[Column]:
    """How far the first halves, the last halves and the whole of two names agree."""
    length = F.greatest(F.length(a), F.length(b))
    half = F.ceil(length / 2).cast("int")
    halves = [F.levenshtein(cut(a, half), cut(b, half)) for cut in (F.left, F.right)]
    levels = [F.when(distance == 0, 2).when(distance <= F.greatest(half / 4, F.lit(1)), 1).otherwise(0) for distance in halves]
    alike = 1 - F.levenshtein(a, b) / length
    return [*levels, F.when(alike >= 0.75, 2).when(alike >= 0.5, 1).otherwise(0)]


def compare(pairs: DataFrame) -> DataFrame:
    """``pairs`` of ``name``, ``credits``, ``other_name`` and ``other_credits`` with the PARTS.

    Of joint credits, the two most similar artists are compared.
    """
    couples = F.flatten(F.transform("credits", lambda a: F.transform(
        "other_credits", lambda b: F.struct((F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).alias("distance"), a.alias("a"), b.alias("b")))))
    named = pairs.withColumn("_closest", F.array_min(couples))
    fields = (F.col("name"), F.col("other_name")), (F.col("_closest.a"), F.col("_closest.b"))
    levels = [level for field in fields for level in _agreement(*field)]
    return named.withColumns(dict(zip(PARTS, levels))).drop("_closest")


@dataclass
class PairKinds:
    """The share of each kind of pair, and of each level of each part by kind; the first kind is the match."""

    shares: np.ndarray
    levels: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of each kind for patterns of levels."""
        likelihood = self.shares * np.prod(self.levels[:, np.arange(len(PARTS)), patterns], axis=2).T
        return likelihood / likelihood.sum(axis=1, keepdims=True)


def learn_kinds(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> PairKinds:
    """Expectation maximisation over the patterns that occur, with their counts."""
    agree = np.repeat(np.array(list(FIRST_SHARES.values())), len(PARTS) // 2, axis=1)
    start = np.stack([0.8 * (1 - agree), np.full_like(agree, 0.2), 0.8 * agree], axis=2)
    model = PairKinds(np.full(len(start), 1 / len(start)), start)
    for _ in range(rounds):
        weight = model.posterior(patterns) * counts[:, None]
        levels = np.stack([(weight[:, :, None] * (patterns == level)[:, None]).sum(axis=0) for level in range(LEVELS)], axis=2)
        # Half a pair of each level keeps what was never seen possible.
        model = PairKinds(weight.sum(axis=0) / counts.sum(), (levels + 0.5) / (levels + 0.5).sum(axis=2, keepdims=True))
    return model


def link_records(videos: DataFrame, recordings: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Score the candidates between two tables of ``name`` and ``credits``.

    Returns the distinct pairs of at least ``min_probability``: both records and ``probability``.
    Without candidates there is nothing to learn from, and no pair results.
    """
    sides = [side.select("name", "credits").distinct().withColumn("_block", F.explode(_blocks())) for side in (videos, recordings)]
    other = sides[1].withColumnsRenamed({"name": "other_name", "credits": "other_credits"})
    pairs = sides[0].join(other, "_block").drop("_block").distinct()
    compared = materialize(compare(pairs))
    # At most one row for each of the 729 patterns.
    seen = compared.groupBy(*PARTS).count().collect()
    if not seen:
        return compared.drop(*PARTS).withColumn("probability", F.lit(0.0))
    patterns = np.array([row[: len(PARTS)] for row in seen])
    model = learn_kinds(patterns, np.array([row["count"] for row in seen]))
    rows = [(*map(int, p), float(chance)) for p, chance in zip(patterns, model.posterior(patterns)[:, 0]) if chance >= min_probability]
    scores = videos.sparkSession.createDataFrame(rows, ", ".join(f"{p} int" for p in PARTS) + ", probability double")
    return compared.join(F.broadcast(scores), list(PARTS)).drop(*PARTS)


def learned_isrc_match(spark: SparkSession, tables_dir: str, min_probability: float = 0.5) -> DataFrame:
    """Recording codes of each video, also where the catalogue spells title or artist differently.

    One row per video and code, with the ``probability`` of the best spelling that gives the code, and
    ``same_spelling`` if title and artists agree in full.
    """
    current = current_versions(read_snapshots(spark, tables_dir))
    videos = store(spelled_records(current, "track_title", "artist_name").select("video_id", "name", "credits"))
    codes = store(spelled_records(read_lookup(spark, tables_dir).where("isrc is not null"), "track", "artist").select("isrc", "name", "credits").distinct())
    links = link_records(videos, codes, min_probability)
    other = codes.withColumnsRenamed({"name": "other_name", "credits": "other_credits"})
    found = links.join(videos, ["name", "credits"]).join(other, ["other_name", "other_credits"])
    same = (F.col("name") == F.col("other_name")) & (F.col("credits") == F.col("other_credits"))
    return found.groupBy("video_id", "isrc").agg(F.max("probability").alias("probability"), F.bool_or(same).alias("same_spelling"))
