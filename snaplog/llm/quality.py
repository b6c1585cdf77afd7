"""Document quality by attention over passages.

Labels say which documents are good, not which of their passages.  Each passage is encoded on its own,
a gated attention learns from the documents' labels which passages tell, and the document is scored by
its attention-weighted passages.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from snaplog.llm.words import word_blocks
from snaplog.sources.tables import read_table

PASSAGE_WORDS = 64

#: Labelled documents that a model is fitted to, about; drawn by a hash of the id.
SAMPLE_DOCS = 6000
STEPS = 250
RATE = 0.02
DECAY = 1e-4
HIDDEN = 24
ATTENTION = 12

THRESHOLD = 0.3

#: Kinds of bytes that a passage is described by: each ASCII mark, and groups of the others.
_MARKS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_KIND = np.zeros(256, np.int64)
_KIND[[*range(ord("a"), ord("z") + 1)]] = 1
_KIND[[*range(ord("A"), ord("Z") + 1)]] = 2
_KIND[[*range(ord("0"), ord("9") + 1)]] = 3
_KIND[ord("\n")] = 4
_KIND[128:] = 5
_KIND[_MARKS] = np.arange(6, 6 + len(_MARKS))
KINDS = 6 + len(_MARKS)
FEATURES = KINDS + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features (passage, feature) of all texts' passages, and the n + 1 offsets of the texts.

    The square roots of the shares of each kind of byte, the share of distinct words, and the log of
    the word length and of the number of words.
    """
    features, counts = [np.zeros((0, FEATURES), np.float32)], [np.zeros(1, np.int64)]
    for block in word_blocks(texts):
        words = np.diff(block.row_at)
        passages = -(-words // PASSAGE_WORDS)
        counts.append(passages)
        n = int(passages.sum())
        if not n:
            continue
        row = np.repeat(np.arange(len(words)), passages)
        first = block.row_at[row] + PASSAGE_WORDS * (np.arange(n) - np.repeat(np.cumsum(passages) - passages, passages))
        last = np.minimum(first + PASSAGE_WORDS, block.row_at[row + 1])
        begin = block.starts[first]
        owner = np.zeros(len(block.data), np.int64)
        owner[begin[1:]] = 1
        kinds = np.bincount(np.cumsum(owner) * KINDS + _KIND[block.data], minlength=n * KINDS).reshape(n, KINDS)
        hashes = block.hashes(fold_case=True)
        passage = np.repeat(np.arange(n), last - first)
        order = np.lexsort((hashes, passage))
        new = np.concatenate([[True], (hashes[order[1:]] != hashes[order[:-1]]) | (passage[order[1:]] != passage[order[:-1]])])
        distinct = np.bincount(passage, new, minlength=n)
        size = last - first
        letters = np.add.reduceat(block.ends - block.starts, first)
        shares = np.sqrt(kinds / kinds.sum(axis=1, keepdims=True))
        features.append(np.column_stack([shares, distinct / size, np.log(letters / size), np.log(size) / 4]).astype(np.float32))
    return np.concatenate(features), np.cumsum(np.concatenate(counts))


@dataclass
class PassageAttention:
    """Weights of the encoder, of the attention's content and gate, and of the score."""

    encode: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray

    @classmethod
    def start(cls, seed: int = 3) -> PassageAttention:
        draw = np.random.default_rng(seed)
        shapes = (FEATURES + 1, HIDDEN), (HIDDEN, ATTENTION), (HIDDEN, ATTENTION), (ATTENTION,), (HIDDEN + 1,)
        return cls(*(draw.normal(size=s) / np.sqrt(s[0]) for s in shapes))

    def forward(self, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Probabilities of documents whose passages start at ``at``, and all steps on the way."""
        hidden = np.tanh(x @ self.encode[:-1] + self.encode[-1])
        content, gate = np.tanh(hidden @ self.content), 1 / (1 + np.exp(-hidden @ self.gate))
        weight = (content * gate) @ self.attend
        counts = np.diff(np.append(at, len(x)))
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, at), counts))
        weight /= np.repeat(np.add.reduceat(weight, at), counts)
        pooled = np.add.reduceat(weight[:, None] * hidden, at)
        odds = 1 / (1 + np.exp(-np.clip(pooled @ self.score[:-1] + self.score[-1], -50, 50)))
        return odds, pooled, weight, content, gate, hidden

    def gradients(self, x: np.ndarray, at: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss by each field."""
        odds, pooled, weight, content, gate, hidden = self.forward(x, at)
        counts = np.diff(np.append(at, len(x)))
        error = (odds - labels) / len(labels)
        score = np.append(pooled.T @ error, error.sum())
        to_pooled = np.repeat(error, counts)[:, None] * self.score[:-1]
        value = (to_pooled * hidden).sum(axis=1)
        to_weight = weight * (value - np.repeat(np.add.reduceat(weight * value, at), counts))
        to_content = to_weight[:, None] * self.attend * gate * (1 - content**2)
        to_gate = to_weight[:, None] * self.attend * content * gate * (1 - gate)
        to_hidden = (weight[:, None] * to_pooled + to_content @ self.content.T + to_gate @ self.gate.T) * (1 - hidden**2)
        encode = np.concatenate([x.T @ to_hidden, to_hidden.sum(axis=0, keepdims=True)])
        return [encode, hidden.T @ to_content, hidden.T @ to_gate, (content * gate).T @ to_weight, score]


def fit(x: np.ndarray, at: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> PassageAttention:
    """Fit by Adam over the whole sample."""
    model = PassageAttention.start()
    names = [f.name for f in fields(model)]
    mean, square = [0.0] * len(names), [0.0] * len(names)
    for step in range(1, steps + 1):
        for i, (name, slope) in enumerate(zip(names, model.gradients(x, at, labels))):
            own = getattr(model, name)
            slope = slope + DECAY * own
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            own -= RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return model


@F.arrow_udf(ArrayType(FloatType()))
def _flat_features(texts: pa.Array) -> pa.Array:
    features, at = passage_features(texts)
    return pa.ListArray.from_arrays(pa.array(at * FEATURES, pa.int32()), pa.array(features.ravel()))


def learn_quality(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> PassageAttention | None:
    """A model of the 0/1 labels in ``labels`` (by ``id_col``), from about ``sample_docs`` documents.

    Several labels of a document count as their mean; null labels and texts without words teach
    nothing.  None if there is nothing to learn from.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.avg(label_col).alias("label"))
    share = min(1.0, sample_docs / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < F.lit(share * (1 << 30)))
    rows = docs.select(id_col, text_col).join(known, id_col).select("label", _flat_features(text_col).alias("features"))
    rows = rows.where(F.size("features") > 0).toArrow()
    if not len(rows):
        return None
    features = rows["features"].combine_chunks()
    x = features.flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64)
    counts = features.value_lengths().to_numpy() // FEATURES
    return fit(x, np.cumsum(counts) - counts, rows["label"].to_numpy())


def quality_score(text: str, model: PassageAttention | None):
    """A column with the probability that a text has label 1; 0 for null texts and texts without words.

    Without a model every other text scores 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for a in range(0, len(texts), 1000):
            x, at = passage_features(texts[a : a + 1000])
            found = np.zeros(len(at) - 1)
            some = np.diff(at) > 0
            if some.any():
                found[some] = model.forward(x.astype(np.float64), at[:-1][some])[0] if model else 0.5
            out.append(found)
        return pa.array(np.concatenate([np.zeros(0), *out]))

    return score(F.col(text))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of them, by id, is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = learn_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
