import numpy as np
import pytest

from snaplog.llm import mixing
from snaplog.llm.mixing import documents_in_mix, mix_documents, mixed_appearances, share_targets, shard_quotas


def test_targets_stop_at_twice_the_size():
    assert share_targets([100, 100, 100], [5, 2, 1], 450) == pytest.approx([200, 500 / 3, 250 / 3])
    assert share_targets([10, 0], [5, 2], 15) == [15, 0]
    assert share_targets([], [], 0) == []


def test_shards_share_every_block_once():
    blocks = np.array([70, 0, 31, 2])
    parts = [shard_quotas(blocks, 3, shard, 1) for shard in range(8)]
    assert sum(count for _, count in parts).tolist() == blocks.tolist()
    for source, n in enumerate(blocks):
        drawn = [b for first, count in parts for b in range(first[source], first[source] + count[source])]
        assert sorted(drawn) == list(range(n))
    assert {int(count.sum()) for _, count in parts} <= {12, 13}


@pytest.fixture()
def docs(spark):
    rows = [(i, "a b  c " * (1 + i % 7), f"s{i % 3}", "clash") for i in range(300)]
    rows += [(7, "a b  c ", "s1", ""), (7, "a b  c ", "s1", ""), (None, "x y", None, None), (900, None, "s1", ""), (901, " ", "s9", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_sources_meet_their_targets(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    mix = mixed_appearances(docs, shard_words=500).toPandas()
    assert mix.groupby("doc_row").size().sum() == len(mix)
    documents = mix.drop_duplicates(["doc_id", "source", "doc_row", "content"])
    assert len(documents) == docs.count()
    for _, own in mix.groupby("source", dropna=False):
        assert own.taken.sum() == round(own.target.iloc[0])
        assert own.target.iloc[0] <= 2 * own.source_size.iloc[0]
    assert mix.taken.sum() == pytest.approx(1.5 * documents["size"].sum(), abs=3)
    assert (mix.taken <= mix["size"]).all() and mix.repeat.max() == 1
    assert mix.shard[mix.taken > 0].notna().all() and mix.shard.nunique() == 16
    loads = mix.groupby("shard").taken.sum()
    assert loads.max() < 2 * loads.min()


def test_reruns_agree(docs):
    once, again = (sorted(map(str, mixed_appearances(d).collect())) for d in (docs, docs.repartition(5)))
    assert once == again


def test_no_documents(spark):
    assert mixed_appearances(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_documents_stay_whole(spark):
    texts = {i: " ".join(f"w{i}" for _ in range(40 + i)) for i in range(30)}
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, source string")
    counted = mixed_appearances(docs).where("taken > 0").toPandas()
    assert (counted.taken < counted["size"]).any()
    mix = mix_documents(docs).toPandas()
    assert sorted(mix.doc_id) == sorted(counted.doc_id)
    assert all(texts[i] == text for i, text in zip(mix.doc_id, mix.text))
    assert mix.doc_id.value_counts().max() <= 2


def test_corpus_mix(spark, sf0001):
    found = documents_in_mix(spark, sf0001).toPandas()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").toPandas().set_index("doc_id")
    assert sorted(found.doc_id) == sorted(docs.index)
    words = docs.text.str.split(r"[\x20\x09-\x0D]+", regex=True).map(lambda w: sum(map(bool, w)))
    assert found.set_index("doc_id")["size"].to_dict() == words.to_dict()
    assert (found.taken <= 2 * found["size"]).all()
