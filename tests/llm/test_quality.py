import random

import numpy as np
import pytest

from snaplog.llm.quality import FEATURES, PassageAttention, document_quality, learn_quality, quality_score


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    x, at, labels = draw.normal(size=(9, FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model = PassageAttention.start()

    def loss():
        odds = model.forward(x, at)[0]
        return -np.mean(labels * np.log(odds) + (1 - labels) * np.log(1 - odds))

    for name, slope in zip(("encode", "content", "gate", "attend", "score"), model.gradients(x, at, labels)):
        weights = getattr(model, name)
        place = tuple(n // 2 for n in weights.shape)
        weights[place] += 1e-5
        above = loss()
        weights[place] -= 2e-5
        below = loss()
        weights[place] += 1e-5
        assert slope[place] == pytest.approx((above - below) / 2e-5, rel=1e-3, abs=1e-9)


def test_one_bad_passage_tells(spark):
    draw = random.Random(2)
    plain = [f"{draw.choice('bcdfg')}a{draw.choice('lmnr')}e" for _ in range(50)]
    rows, labels = [], []
    for i in range(400):
        words = [draw.choice(plain) for _ in range(draw.randrange(70, 400))]
        if i % 2:
            at = draw.randrange(len(words) - 60)
            words[at : at + 60] = [w.upper() + "!!" for w in words[at : at + 60]]
        rows.append((i, " ".join(words)))
        labels.append((i, 1 - i % 2))
    labels += [(1, None), (7, 0), (None, 1), (9999, 1)]
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (3, rows[3][1])], "doc_id long, text string")
    model = learn_quality(docs.where("doc_id % 4 < 2"), spark.createDataFrame(labels, "doc_id long, quality int"))
    found = docs.select("doc_id", quality_score("text", model).alias("s")).collect()
    right = [(r.s > 0.5) == (r.doc_id % 2 == 0) for r in found if r.doc_id < 400 and r.doc_id % 4 > 1]
    assert np.mean(right) > 0.95
    assert [r.s for r in found if r.doc_id in (500, 501)] == [0, 0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None and docs.select(quality_score("text", model)).first()[0] == 0.5


def test_held_out_documents(spark, sf001):
    scores = document_quality(spark, sf001).where("held_out")
    found = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    good, bad = found.score[found.quality == 1], found.score[found.quality == 0]
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.95
    assert (found.predicted == (found.score >= 0.3)).all()
