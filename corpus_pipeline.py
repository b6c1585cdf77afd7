"""From raw documents to packed training sequences, one operator a stage.

Each stage takes the session, the documents that the stage before has kept, and the folder of the raw
tables.  Its result is written and read again before the next stage starts.  All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm.languages import identify, learn_languages
from snaplog.llm.mixing import mix_documents
from snaplog.llm.ngram_join import drop_near_duplicates
from snaplog.llm.packing import pack_documents
from snaplog.llm.secrets import redact_secrets
from snaplog.session import work_dir
from snaplog.sources.tables import read_table

#: Texts below this probability of their likeliest language are rejected, as are those without letters.
MIN_LANGUAGE_SCORE = 0.5


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents without letters or with no clear language.

    Where no document tells its language, none can be learned, and every text with letters stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify("text", model)["score"] >= MIN_LANGUAGE_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark; all documents stay."""
    return with_length(redact_secrets(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target asks."""
    return with_length(mix_documents(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of power-of-two lengths."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
