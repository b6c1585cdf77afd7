"""Language identification by unigram models over the pieces of a public vocabulary.

A word can be cut into vocabulary pieces in many ways.  Its probability in a language is the sum over
all of them of the product of the pieces' probabilities, which a forward pass over the word's
characters finds without listing the cuts.  Piece probabilities are learned per language by
expectation maximisation with the same sums.  A text's likelihood is the product over its words.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from snaplog.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"

#: Longer runs of letters are cut into words of this many letters.
MAX_WORD = 24
MAX_PIECE = 12

#: Labelled documents per language that a model is learned from, about; the sample is drawn by a hash of the id.
SAMPLE_DOCS = 500
ROUNDS = 4

#: Counts added to every piece, and the probability of a letter outside the vocabulary.
SMOOTHING = 0.05
UNKNOWN = 1e-7

REMEMBERED_WORDS = 300_000
UNDETERMINED = "und"


def text_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters, long ones cut."""
    words = LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, words)):
        # Numerals such as one half or a circled one are word characters, but no letters.
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if any(len(w) > MAX_WORD for w in words):
        words = [w[i : i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]
    return words


def letter_pieces(path: str) -> list[str]:
    """The vocabulary's pieces of lower-case letters, with their mark of a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted(
        {p for p in pieces if p.lower() == p and len(p) <= MAX_PIECE and LETTERS.fullmatch(p.removeprefix(WORD_START) or "1")}
    )


class Lattice:
    """Every cut of some words into pieces: for each end and piece length, the piece of each word."""

    _BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        hashes = np.array([self._hash(np.array([[ord(c) for c in p]], np.uint64))[0] for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def _hash(self, letters: np.ndarray) -> np.ndarray:
        out = np.zeros(len(letters), np.uint64)
        for column in letters.T:
            out = (out + column) * self._BASE
            out ^= out >> np.uint64(29)
        return out

    def cuts(self, words: list[str]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """Lengths of the words (with the start mark), and (start, end, rows, pieces) in order of end."""
        marked = [WORD_START + w for w in words]
        lengths = np.array([len(w) for w in marked])
        letters = np.zeros((len(words), lengths.max()), np.uint64)
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")
        letters[np.arange(letters.shape[1]) < lengths[:, None]] = codes
        found = []
        for start in range(letters.shape[1]):
            rows = np.flatnonzero(lengths > start)
            state = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, min(start + MAX_PIECE, letters.shape[1]) + 1):
                still = lengths[rows] >= end
                rows, state = rows[still], state[still]
                state = (state + letters[rows, end - 1]) * self._BASE
                state ^= state >> np.uint64(29)
                at = np.minimum(np.searchsorted(self.hashes, state), len(self.hashes) - 1)
                known = self.hashes[at] == state
                piece = np.where(known, self.order[at], self.unknown)
                use = known | (end == start + 1)
                if use.any():
                    found.append((start, end, rows[use], piece[use]))
        return lengths, sorted(found, key=lambda x: x[1])


def forward(lengths: np.ndarray, cuts: list, probabilities: np.ndarray) -> np.ndarray:
    """Summed probability of each word's prefixes over all cuts: (end, word, language)."""
    sums = np.zeros((lengths.max() + 1, len(lengths), probabilities.shape[1]))
    sums[0] = 1
    for start, end, rows, piece in cuts:
        sums[end, rows] += sums[start, rows] * probabilities[piece]
    return sums


def backward(lengths: np.ndarray, cuts: list, probabilities: np.ndarray) -> np.ndarray:
    """Summed probability of what follows each position: (start, word, language)."""
    sums = np.zeros((lengths.max() + 1, len(lengths), probabilities.shape[1]))
    sums[lengths, np.arange(len(lengths))] = 1
    for start, end, rows, piece in sorted(cuts, key=lambda x: -x[0]):
        sums[start, rows] += sums[end, rows] * probabilities[piece]
    return sums


@dataclass
class LanguageModel:
    """Piece probabilities (piece, language); the last row is for letters outside the vocabulary."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray

    def word_scores(self, words: list[str], lattice: Lattice) -> np.ndarray:
        """Log probability of each word in each language."""
        lengths, cuts = lattice.cuts(words)
        sums = forward(lengths, cuts, self.probabilities)
        return np.log(np.maximum(sums[lengths, np.arange(len(words))], 1e-300)).astype(np.float32)


def learn(words: list[str], counts: np.ndarray, languages: list[str], pieces: list[str]) -> LanguageModel:
    """Fit piece probabilities to word counts (word, language) by expectation maximisation."""
    lattice = Lattice(pieces)
    floor = np.full((1, len(languages)), UNKNOWN)
    probabilities = np.concatenate([np.full((len(pieces), len(languages)), 1 / len(pieces)), floor])
    if not words:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    blocks = [slice(i, i + 10_000) for i in range(0, len(words), 10_000)]
    for _ in range(ROUNDS):
        expected = np.full((len(pieces) + 1, len(languages)), SMOOTHING)
        for block in blocks:
            lengths, cuts = lattice.cuts(words[block])
            ahead, behind = forward(lengths, cuts, probabilities), backward(lengths, cuts, probabilities)
            share = counts[block] / np.maximum(behind[0], 1e-300)
            for start, end, rows, piece in cuts:
                weight = ahead[start, rows] * probabilities[piece] * behind[end, rows] * share[rows]
                for k in range(len(languages)):
                    expected[:, k] += np.bincount(piece, weight[:, k], len(expected))
        probabilities = np.concatenate([expected[:-1] / expected[:-1].sum(axis=0), floor])
    return LanguageModel(languages, pieces, probabilities)


@F.arrow_udf(ArrayType(StringType()))
def _words(texts: pa.Array) -> pa.Array:
    return pa.array([text_words(t) for t in texts.to_pylist()], pa.list_(pa.string()))


def learn_languages(
    labelled: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    vocabulary_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """A model of the languages in ``lang_col``, from about ``sample_docs`` documents of each.

    Rows without a language or text teach nothing.  A language whose texts hold no letter isn't
    learned.  ``vocabulary_file`` is a sentencepiece model on the driver; by default
    piece_bpe_32k.model in TOKENIZER_DIR.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null"
    )
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    pieces = letter_pieces(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if not sizes:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    drawn = (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30)) < share[F.col("lang")]
    counts = rows.where(drawn).select("lang", F.explode(_words("text")).alias("word")).groupBy("word", "lang").count().toArrow()
    word, lang = (counts[name].combine_chunks().dictionary_encode() for name in ("word", "lang"))
    table = np.zeros((len(word.dictionary), len(lang.dictionary)))
    table[word.indices.to_numpy(), lang.indices.to_numpy()] = counts["count"].to_numpy()
    order = np.argsort(lang.dictionary.to_pylist())
    return learn(word.dictionary.to_pylist(), table[:, order], [lang.dictionary[int(i)].as_py() for i in order], pieces)


def identify(text: str, model: LanguageModel):
    """A column with the likeliest language of a text column (``lang``) and its probability (``score``).

    ``und`` with score 0 where a text is null or has no letter, or no language was learned.
    """

    class Scorer:
        lattice = None

        def start(self) -> None:
            if self.lattice is None:
                self.lattice = Lattice(model.pieces)
                self.forget()

        def forget(self) -> None:
            self.known, self.scores = {}, np.zeros((0, len(model.languages)), np.float32)

        def score(self, texts: list[str | None]) -> np.ndarray:
            """Log likelihood of each text in each language; nan where it has no letter."""
            self.start()
            if len(self.known) > REMEMBERED_WORDS:
                self.forget()
            words = [text_words(t) for t in texts]
            new = list({w for own in words for w in own} - self.known.keys())
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            fresh = [model.word_scores(new[i : i + 20_000], self.lattice) for i in range(0, len(new), 20_000)]
            self.scores = np.concatenate([self.scores, *fresh])
            known = self.known
            out = np.full((len(texts), len(model.languages)), np.nan)
            for i, own in enumerate(words):
                if own:
                    out[i] = self.scores[[known[w] for w in own]].sum(axis=0, dtype=np.float64)
            return out

    scorer = Scorer()

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for i in range(0, len(texts), 500):
            part = texts[i : i + 500].to_pylist()
            for own in scorer.score(part) if model.languages else np.full((len(part), 1), np.nan):
                if np.isnan(own[0]):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                else:
                    names.append(model.languages[int(own.argmax())])
                    scores.append(float(1 / np.exp(own - own.max()).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return language(F.col(text))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, by id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    )
    model = learn_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identify("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
