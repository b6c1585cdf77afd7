import hashlib
import re

import pytest

from snaplog.llm.fill_in_middle import fill_in_middle, rearranged_documents, restored

ROWS = [
    (1, "one\ntwo\nthree\n", "kept out"),
    (2, None, None),
    (3, "", ""),
    (4, "\n\n\n", ""),
    (5, "no line break", ""),
    (6, "a mark <S> of the\nformat itself", ""),
    (7, "ünïcode\r\n日本語 🙂 same line\n<P", ""),
    (8, "line\n" * 60_000 + "end", ""),
    (9, "S>\nM>\n<\n<<\n", ""),
    (1, "one\ntwo\nthree\n", "kept out"),
    (None, "no\nid\n", ""),
    *[(i, "".join(f"line {k}\n" for k in range(i % 9)), "") for i in range(100, 180)],
]


def expected(doc_id, text):
    """The result row by the plain definition."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_match_the_definition(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, output string")
    made = fill_in_middle(docs).withColumn("restored", restored()).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in made))) == sorted(repr(expected(*row[:2])) for row in ROWS)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    texts = sorted(row[1] or "" for row in ROWS)
    assert sorted(r.restored for r in made) == texts


def test_rates(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n string")
    assert {r.form for r in fill_in_middle(docs, rearrange_percent=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, suffix_first_percent=0).collect()} == {"plain", "psm"}


def test_ambiguous_marks_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).count() == 0
    for marks in (("<P>", "<P>", "<M>"), ("ab", "ba", "c"), ("", "x", "y")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)


def test_corpus(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = rearranged_documents(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        *start, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r)[:5] == tuple(start)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
