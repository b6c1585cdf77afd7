import random

import numpy as np

from snaplog.llm.repeats import documents_without_repeats, remove_repeats, sort_strings


def brute_force(rows):
    """Bytes left of each text, by a set of all 100-byte strings seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc_id] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]))
    return out


def found(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in frame.collect()}


def test_sorting_deep_ties():
    draw = np.random.default_rng(3)
    strings = draw.integers(97, 99, (400, 100), np.uint8)
    strings[100:, :70] = strings[0, :70]
    strings[200:, :90] = strings[0, :90]
    strings[390:] = strings[389]
    order = sort_strings(strings)
    assert [s.tobytes() for s in strings[order]] == sorted(s.tobytes() for s in strings)


def test_passages(spark):
    draw = random.Random(8)
    passages = ["".join(draw.choice("abcdé \n") for _ in range(draw.choice((80, 99, 100, 101, 150, 700)))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [draw.choice(passages) if draw.random() < 0.5 else "".join(draw.choice("xyz ü") for _ in range(draw.randrange(90))) for _ in range(draw.randrange(6))]
        rows.append((i * 3 % 151, "".join(parts)))
    rows += [(200, None), (201, ""), (202, "r" * 5000), (203, "ab " * 900), (204, "r" * 120), (205, "\0" * 150), (None, passages[-1]), (206, rows[3][1] * 30)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, doc string").repartition(7)
    assert found(remove_repeats(docs)) == brute_force(rows)


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "one text " * 8 + "that is long enough to be found again by a hundred bytes"), (2, "other")]
    assert remove_repeats(spark.createDataFrame(rows * 3, "doc_id long, text string")).where("n_removed > 0").count() == 0


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = {doc_id: x[:3] for doc_id, x in brute_force(rows).items()}
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in documents_without_repeats(spark, sf001).collect()} == want
