import hashlib
import os
import random
import string
import time

from snaplog.llm.secrets import find_secrets, load_encoding, looks_random, redact_secrets, secret_scan, secret_spans

# Made up for the tests: none of these strings has ever been a real credential.
ACCESS = "AKIA" + "ABCDEFGHIJ234567"
RANDOM = "tGz7Qw9xLp2VbN4mKs8RfY1j"


def encoding():
    return load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_random_strings_take_many_tokens():
    assert looks_random(RANDOM, encoding())
    for plain in (
        "d41d8cd98f00b204e9800998ecf8427e",
        "123e4567-e89b-12d3-a456-426614174000",
        "read_customer_orders_2024_final",
        "getUserAccountSettings2",
        "articles/2024/06/summer-holidays",
    ):
        assert not looks_random(plain, encoding()), plain


def test_long_names_and_numbers_take_no_time():
    encoding()
    slug = "com/2024/understanding-distributed-transactions-part-b-in-postgresql"
    began = time.process_time()
    assert not looks_random(slug, encoding())
    looks_random("1234567890" * 6 + "a", encoding())
    assert time.process_time() - began < 1


def test_random_strings_of_any_place_and_length():
    draw = random.Random(1)  # made-up keys
    for letters in (string.ascii_letters, string.ascii_letters + string.digits):
        for before in ("", "/services/integration/webhook/callback/", ACCESS + "/"):
            for length in (16, 20, 24, 40):
                keys = ["".join(draw.choices(letters, k=length)) for _ in range(200)]
                spans = [secret_spans(f"see {before}{key} now", encoding()) for key in keys]
                end = 4 + len(before) + length
                assert sum(any(kind == 3 and b == end for _, kind, b in own) for own in spans) >= 0.9 * len(keys), (before, length)
    for plain in ("/services/integration/webhook/callback/", "com/watch/12345678901234567890", "HAVE_DIRENT_D_TYPE", "-" * 80, "backup-20240615123045-production"):
        assert secret_spans(plain, encoding()) == [], plain


def test_spans(spark):
    rows = [
        (1, f'ünï API_KEY = "abc123", {ACCESS} end'),
        (2, "password: short token=12345 secret=123456"),
        (3, "hash d41d8cd98f00b204e9800998ecf8427e"),
        (4, f"key {RANDOM}."),
        (5, None),
        (6, ""),
        (7, "clean words only " * 5000),
        (7, "PaſSword=notascii1 Key"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [[tuple(s) for s in r.f] for r in docs.select(find_secrets("text").alias("f")).collect()]
    assert found == [
        [("assign", 4, 21), ("access", 24, 44)],
        [("assign", 28, 41)],
        [("hex", 5, 37)],
        [("random", 4, 28)],
        [],
        [],
        [],
        [],
    ]


def test_redaction_keeps_all_else(spark):
    docs = spark.createDataFrame([(1, f"a token={'0a' * 15} b", "x"), (1, None, "y"), (2, "clean", None)], "doc_id long, text string, kind string")
    assert [tuple(r) for r in redact_secrets(docs).collect()] == [(1, "a [secret] b", "x"), (1, None, "y"), (2, "clean", None)]


def test_corpus_digest(spark, sf0001):
    found = secret_scan(spark, sf0001)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
    for row in found.collect():
        known = ",".join(s for s in row.spans.split(",") if s and not s.startswith("random"))
        assert row.base_sha256 == hashlib.sha256(known.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len([s for s in known.split(",") if s])
