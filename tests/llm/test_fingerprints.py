import hashlib

import pyarrow as pa

from snaplog.llm.fingerprints import compare_with_edits, document_fingerprints, likeness, signature_sets

ROWS = [
    (3, "The river rose over the old stone bridge and the town was flooded by night."),
    (1, "The river rose over the old stone bridge and the town was flooded by noon."),
    (2, None),
    (5, ""),
    (4, "ünïcode 🙂🙂🙂"),
    (4, "ünïcode 🙂🙂🙂"),
    (None, "no id"),
    (6, "of long texts " * 9000),
]


def test_signatures():
    a, b, c, d, e = signature_sets(pa.array([ROWS[0][1], ROWS[1][1], "no chain", None, "chain no"]))
    assert 0.6 < likeness(a, b) < 1
    assert len(c) == len(e) == 1 and likeness(c, e) == 0 and likeness(c, c) == 1
    assert len(d) == 0 and likeness(d, d) == 1 and likeness(d, a) == 0


def test_edited_texts(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, role string").repartition(5)
    found = compare_with_edits(docs).toPandas()
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    texts = [r[1] or "" for r in ordered]
    edited = [t[: len(t) - len(t) // 2] + texts[(i + 1) % len(texts)][: len(t) // 2] for i, t in enumerate(texts)]
    assert sorted(found.edited_sha256) == sorted(hashlib.sha256(e.encode()).hexdigest() for e in edited)
    assert sorted(found.n_chars) == sorted(map(len, texts))
    assert len(set(found.fingerprint[found.doc_id == 4])) == 1


def test_no_documents(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus_fingerprints_tell_edits_from_other_texts(spark, sf001):
    found = document_fingerprints(spark, sf001).toPandas()
    assert len(found) == 1000 and found.near_edited.mean() > 0.25 and found.near_next.mean() < 0.05
