import hashlib
import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from snaplog.llm import token_alignment
from snaplog.llm.perfect_hash import PerfectHash
from snaplog.llm.token_alignment import align_tokenizers, aligned_documents

ROWS = [
    (1, "The cat sat on the mat. The cat sat.", "kept out"),
    (2, None, None),
    (3, "", ""),
    (4, "  two  spaces\n\nand lines \t ", ""),
    (5, "ünïcode 日本語　🙂 x <|endoftext|> <s></s> <0x41>", ""),
    (6, "a space that isn't one: ▁ so no tokens", ""),
    (7, "long" * 20_000, ""),
    (8, "word " * 20_000, ""),
    (9, "gap" + " " * 1_500_000 + "gap", ""),
    (1, "The cat sat on the mat. The cat sat.", "kept out"),
    (None, "no id, the cat", ""),
]


@cache
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


@cache
def first_bytes(i):
    token = tokenizers()[0].id_to_token(i)
    return bytes(token_alignment.byte_characters()[c] for c in token)


@cache
def second_bytes(i):
    piece = tokenizers()[1].id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if tokenizers()[1].is_byte(i) else piece.replace("▁", " ").encode()


def whole_alignment(text):
    """Ids, groups and links of a text by the plain definition, tokenized in one go."""
    if not text:
        return [], [], [], []
    a = tokenizers()[0].encode(" " + text, add_special_tokens=False).ids
    b = tokenizers()[1].encode(text)
    spans = []
    for ids, to_bytes in ((a, first_bytes), (b, second_bytes)):
        if b"".join(map(to_bytes, ids)) != (" " + text).encode():
            return [], [], [], []
        ends = np.cumsum([len(to_bytes(i)) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    group_of = [np.searchsorted(cuts, [e for _, e in s]).tolist() for s in spans]
    groups = [([], []) for _ in cuts]
    for side, ids in enumerate((a, b)):
        for g, i in zip(group_of[side], ids):
            groups[g][side].append(i)
    links, first = [], 0
    for x, (s, e) in zip(a, spans[0]):
        while spans[1][first][1] <= s:
            first += 1
        k = first
        while k < len(b) and spans[1][k][0] < e:
            links.append((x, b[k]))
            k += 1
    return a, b, groups, links


def expected(texts):
    aligned = [whole_alignment(text) for text in texts]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for a, b, groups, links in aligned:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if a else ""
        sums = sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)
        yield len(a), len(b), len(groups), len(links), *sums, digest


@pytest.mark.parametrize("at_once", [1024, 2])
def test_alignment_matches_the_definition(spark, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 4 << 20 if at_once > 2 else 10_000)
    monkeypatch.setattr(token_alignment, "BLOCKS_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "VECTORS_AT_ONCE", 3)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, block string")
    found = sorted(repr(tuple(r)) for r in align_tokenizers(docs).collect())
    assert found == sorted(repr((row[0], *want)) for row, want in zip(ROWS, expected([r[1] for r in ROWS])))


def test_nothing_to_align(spark):
    docs = spark.createDataFrame(ROWS[1:3], "doc_id long, text string, n_a string")
    assert [tuple(r)[1:] for r in align_tokenizers(docs).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert align_tokenizers(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab .,'s1\n\t\r  　\x1c\x85é日🙂<>|▁"), max_size=40))
def test_piecewise_equals_whole(text):
    folder = os.environ["TOKENIZER_DIR"]
    model = token_alignment.aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = model.align(pa.array([text, None, text]))
    a, b, groups, links = whole_alignment(text)
    pieces = found.pieces[: found.at[1]]
    assert found.at[1] == found.at[2] == len(found.pieces) - len(pieces)
    assert found.sizes[pieces].sum(axis=0).tolist() == [len(a), len(b), len(groups), len(links)]
    assert [(x // 2**32, x % 2**32) for x in found.links_of(pieces).tolist()] == links
    written = "".join(f"{','.join(map(str, x))}|{','.join(map(str, y))};" for x, y in groups)
    assert "".join(found.groups[p] for p in pieces) == written


def test_byte_characters():
    alphabet = token_alignment.byte_characters()
    assert sorted(alphabet.values()) == list(range(256))
    assert all(ByteLevel().decode([c]) == chr(b) for c, b in alphabet.items() if b < 128)


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 1000, 100_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**60, n))
        made = PerfectHash.of(keys)
        assert np.sort(made.numbers(keys)).tolist() == list(range(len(keys)))
        assert len(made.bits) * 64 <= 5 * len(keys) + 1000


def test_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    found = {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, sf0001).collect()}
    assert found == dict(zip((d.doc_id for d in docs), expected([d.text for d in docs])))
