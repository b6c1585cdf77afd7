import random
import re
from collections import Counter, defaultdict

from snaplog.llm.ngram_join import near_duplicate_documents, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows):
    """(doc_id, set size, least id reachable) by counting the shingles that all pairs share."""
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    holders, first = defaultdict(list), {}
    for i, own in enumerate(sets):
        if own:
            parent[find(i)] = find(first.setdefault(own, i))
    for own, i in first.items():
        for j, both in Counter(j for s in own for j in holders[s]).items():
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                parent[find(i)] = find(j)
        for s in own:
            holders[s].append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((str(d), len(s), str(least.get(find(i)) if s else d)) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def found(frame):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in frame.collect())


def test_edited_copies_and_odd_rows(spark):
    draw = random.Random(4)
    words = [f"W{i}" for i in range(400)]
    texts = [[draw.choice(words) for _ in range(draw.choice((3, 5, 6, 30, 120)))] for _ in range(40)]
    boiler = [draw.choice(words) for _ in range(25)]
    rows = []
    for text in texts:
        for _ in range(draw.choice((1, 2, 12))):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words).lower()
            rows.append((len(rows), draw.choice((" ", "\n ")).join(copy + boiler * draw.randrange(2))))
    rows += [(1000, None), (1001, ""), (1002, " \t"), (5, rows[5][1]), (5, rows[9][1]), (None, rows[7][1]), (None, "lonely"), (1003, "a b c d e"), (1004, "A b c d e"), (1005, "a b c d")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, label string")
    assert found(near_duplicates(docs)) == brute_force(rows)


def test_large_group_of_near_copies(spark):
    draw = random.Random(5)
    text = [f"w{draw.randrange(9000)}" for _ in range(150)]
    rows = []
    for i in range(600):
        copy = list(text)
        for _ in range(draw.randrange(9)):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(9000)}"
        rows.append((i, " ".join(copy)))
    assert found(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert found(near_duplicate_documents(spark, sf001)) == brute_force(rows)
