"""Dense ids: dense from the start, in binary key order."""

from snaplog.operators.ids import dense_ids


def test_ids_follow_binary_order(spark):
    # Made-up keys: case, spacing, empty string, non-Latin text and repeats.
    keys = ["b", "a", "B", "", " a", "é", "é", "별", "a", None, "z" * 50] + [f"k{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    rows = dense_ids(df, "k", start=11).df.collect()
    expected = sorted({k for k in keys if k is not None}, key=lambda s: s.encode("utf-8"))
    assert [r.k for r in sorted(rows, key=lambda r: r.id)] == expected
    assert sorted(r.id for r in rows) == list(range(11, 11 + len(expected)))


def test_no_keys(spark):
    assert dense_ids(spark.createDataFrame([(None,)], "k string"), "k").df.count() == 0
