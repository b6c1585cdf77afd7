import functools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snaplog.llm import packing
from snaplog.llm.packing import WordTokenizer, binary_pieces, pack_documents, packed_documents

ROWS = [
    (1, "Plain words, and 'quoted' ones: it's fine.", "kept out"),
    (2, None, None),
    (3, "", ""),
    (4, " \t\n ", ""),
    (5, "ünïcode space 日本語 🙂 <|endoftext|> <|startoftext|>x", ""),
    (6, "long " * 9000, ""),
    (1, "Plain words, and 'quoted' ones: it's fine.", "kept out"),
    (None, "no id", ""),
]


@functools.cache
def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def reference_ids(text):
    return [*reference_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def test_binary_pieces():
    assert binary_pieces(4096 * 2 + 5, 4096) == [4096, 4096, 4, 1]
    assert binary_pieces(1, 4096) == [1]


def test_pieces_hold_every_token_once(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, length string")
    pieces = pack_documents(docs).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc_id, text in {(r[0], r[1]) for r in ROWS}:
        copies = sum(r[0] == doc_id for r in ROWS)
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)[::copies]
        ids = np.frombuffer(b"".join(b for _, b in own), "<u4").tolist()
        assert ids == reference_ids(text)
    for p in pieces:
        assert p.length == len(p.ids) // 4 <= 4096 and p.length & (p.length - 1) == 0 and p.offset == 0


def test_rare_words_are_forgotten_and_common_ones_kept(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    learned, learn = [], tokenizer._learn

    def noted(at, hashes, words):
        learned.extend(words)
        learn(at, hashes, words)

    monkeypatch.setattr(tokenizer, "_learn", noted)
    for i in range(40):
        texts = [f"common words {' '.join(f'rare{i}x{k}' for k in range(30))}", "common again"]
        ids, rows = tokenizer.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(rows[:-1], rows[1:])] == [reference_ids(t)[:-1] for t in texts]
        assert len(tokenizer.known) <= 100 + 33
    assert learned.count("common") == learned.count("again") == 1
    assert learned.count("rare0x0") == 1


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), max_length=100)


def test_corpus_matches_the_tokenizer(spark, sf0001):
    found = {}
    for p in packed_documents(spark, sf0001).collect():
        found.setdefault(p.doc_id, []).append(p)
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array(reference_ids(row.text), "<u4")
        for p in found[row.doc_id]:
            assert p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
        assert sum(p.length for p in found[row.doc_id]) == len(ids)
