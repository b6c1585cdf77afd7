from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplog.llm.languages import WORD_START, Lattice, document_languages, forward, identify, learn_languages, text_words


def test_forward_sums_every_segmentation():
    pieces = [WORD_START, WORD_START + "a", "a", "b", "ab", "ba", "aba"]
    lattice = Lattice(pieces)
    odds = np.array([0.1, 0.2, 0.05, 0.15, 0.25, 0.1, 0.15, 1e-7])[:, None]
    words = ["abab", "a", "bz"]
    lengths, cuts = lattice.cuts(words)
    found = forward(lengths, cuts, odds)[lengths, np.arange(3), 0]

    def brute(rest):
        if not rest:
            return 1.0
        own = [(p, odds[i, 0]) for i, p in enumerate(pieces) if rest.startswith(p)]
        if not any(len(p) == 1 for p, _ in own):
            own.append((rest[0], 1e-7))
        return sum(x * brute(rest[len(p) :]) for p, x in own)

    assert found == pytest.approx([brute(WORD_START + w) for w in words])


def test_long_words_are_cut():
    assert text_words("X" * 50 + " 12 Été") == ["x" * 24, "x" * 24, "xx", "été"]


def test_numerals_are_no_letters():
    assert text_words("½ ² ① Ⅷ x² 一") == ["x", "一"]


def test_two_languages(spark):
    north, south = (["".join(p) for p in product(a, "eo", b)] for a, b in (("kst", "rn"), ("lmp", "vz")))
    rows = [(i, " ".join((north if i % 2 else south)[j % 12] for j in range(i, i + 20)), "no" if i % 2 else "so") for i in range(60)]
    rows += [(60, "text without a language", None), (61, None, "no"), (1, rows[1][1], "no"), (None, "kern", "no")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["no", "so"]
    asked = spark.createDataFrame([("ter ker SOR " * 3000,), ("lez poz",), (None,), ("",), ("12 %$ ٣ ½",)], "text string")
    found = [tuple(r.f) for r in asked.select(identify("text", model).alias("f")).collect()]
    assert [f[0] for f in found] == ["no", "so", "und", "und", "und"]
    assert all(0.5 < f[1] <= 1 for f in found[:2]) and [f[1] for f in found[2:]] == [0, 0, 0]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(empty)
    assert spark.createDataFrame([("a",)], "text string").select(identify("text", model).alias("f")).first().f.lang == "und"
    assert empty.select(identify("text", model)).count() == 0


def test_held_out_accuracy(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, sf001).where("held_out").join(langs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
