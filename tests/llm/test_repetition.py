import random
import re
from collections import Counter

from snaplog.llm.repetition import MAX_RUN_SHARES, judged_documents, repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
draw = random.Random(5)


def wordy(n, vocabulary):
    return " ".join(f"w{draw.randrange(vocabulary)}" + draw.choice(["", "", "\n", "|", "é"]) for _ in range(n))


ROWS = [
    (1, None, "kept out"),
    (2, "", ""),
    (3, " \n\t\n ", ""),
    (4, "one two one two one two", ""),
    (5, "same line\nsame line\r\nsame line\n\n\nsame line", ""),
    (6, "a b c d e f " * 5000, ""),
    (7, "ünï 日本語 x 🙂 #*$%&|<> " + "<b>", ""),
    (7, "ünï 日本語 x 🙂 #*$%&|<> " + "<b>", ""),
    (None, "no id\n\nno id\n\nno id", ""),
    *[(100 + i, wordy(20 * i, 10 ** (1 + i % 4)), "") for i in range(24)],
    (200, "\n".join([wordy(12, 10**6)] * 2 + [wordy(12, 10**6) for _ in range(3)]), ""),
    (201, " ".join([wordy(12, 10**6)] * 2 + [wordy(12, 10**6) for _ in range(4)]), ""),
]


def expected(text):
    """The result by the plain definition."""
    text = text or ""
    words = WORD.findall(text)
    chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    again = [line for i, line in enumerate(lines) if line in lines[:i]]

    def covered(n, first_too):
        runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        held, seen, inside = Counter(runs), set(), set()
        for i, run in enumerate(runs):
            if held[run] > 1 and (first_too or run in seen):
                inside.update(range(i, i + n))
            seen.add(run)
        return inside

    repeated = len(covered(3, True))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    line_share = sum(len(w) for line in again for w in WORD.findall(line)) / max(chars, 1)
    run_shares = {n: sum(len(words[i]) for i in covered(n, False)) / max(chars, 1) for n in MAX_RUN_SHARES}
    varied = line_share <= 0.2 and all(run_shares[n] <= limit for n, limit in MAX_RUN_SHARES.items())
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), chars, symbols, len(again), repeated, failed, not failed and varied, line_share, run_shares


def test_counts_match_the_definition(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_words string")
    found = [(*r[:9], dict(sorted(r[9].items()))) for r in repetition_rules(docs).collect()]
    assert sorted(map(repr, found)) == sorted(repr((row[0], *expected(row[1]))) for row in ROWS)
    assert {r[7] for r in found} == {True, False}
    judged = {r[0]: r for r in found}
    for long_enough_but_repeated in (200, 201):
        assert not judged[long_enough_but_repeated][6] and not judged[long_enough_but_repeated][7]


def test_limits_are_parameters(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_words string")
    loose = repetition_rules(docs, 0, 100, {}, 1.0).collect()
    assert all(r.kept and not r.dup_run_shares for r in loose)
    assert repetition_rules(docs.limit(0)).count() == 0


def test_corpus(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = judged_documents(spark, sf0001).collect()
    assert len(found) == len(texts)
    assert all(tuple(r)[1:] == expected(texts[r.doc_id]) for r in found)
