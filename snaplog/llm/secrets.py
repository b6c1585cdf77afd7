"""Secrets in text: known key formats, and random strings that a tokenizer can't compress.

A byte-pair vocabulary spends few tokens on words and identifiers, which it has seen, and many on
random characters.  A long unbroken string with few characters per token is therefore likely a key,
unless it has the form of a digest or of a public identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm.memory import release_memory
from snaplog.sources.tables import read_table

#: Forms with a minimum length: of the value after an assignment, of the whole string otherwise.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
MIN_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings to test by their tokens: unbroken and long.  Of distinct strings in package notes 10.6 % give a false
#: alarm with 10 characters at least, 7.8 % with 14, 2.6 % with 16 and 2.9 % with 20.
MIN_RANDOM = 16
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
LETTER = re.compile(r"[A-Za-z]")
#: Paths and assignments consist of such parts.
PATH_PART = re.compile(r"[^/=]+")
#: Parts of an identifier's form that are shorter may belong to a key.
MIN_PLAIN_PART = 4
MAX_CHARS_PER_TOKEN = 2.2

#: Digests (MD5, SHA-1, SHA-2 in hexadecimal), UUIDs, and identifiers made of words and short numbers.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Each run of letters or digits is taken whole, so a string can be read in one way only.
IDENTIFIER = re.compile(r"[_/=+-]*+(?:(?:(?<![A-Za-z0-9])[A-Za-z](?![A-Za-z0-9])|[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?:[a-z]{2,}+)?|[0-9]{1,8}+(?![0-9]))[_/=+-]*+)++")
#: An identifier has so many characters for each word or number in it.
IDENTIFIER_CHARS_PER_PART = 3.5
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

#: Documents whose redacted texts are held as Python strings at once.
DOCS_AT_ONCE = 500

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"

#: How the vocabulary file's byte-pair encoding splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tiktoken.Encoding] = {}


def load_encoding(path: str) -> tiktoken.Encoding:
    """A tiktoken encoding from a file of base64 byte strings and ranks."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def is_identifier(text: str) -> bool:
    """Whether a string consists of words and short numbers."""
    return bool(IDENTIFIER.fullmatch(text)) and len(text) >= IDENTIFIER_CHARS_PER_PART * len(PART.findall(text))


def looks_random(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether a string with letters takes too many tokens for its length and isn't a digest or identifier."""
    if not LETTER.search(text) or DIGEST.fullmatch(text) or UUID.fullmatch(text) or is_identifier(text):
        return False
    return len(text) < max_chars_per_token * len(encoding.encode_ordinary(text))


def random_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """(start, end) of the random strings in an unbroken string.

    That is the whole string or, where plain words hide a key in it, what lies between parts that are
    identifiers, or else single parts.
    """
    if looks_random(text, encoding, max_chars_per_token):
        return [(0, len(text))]
    parts = [m.span() for m in PATH_PART.finditer(text)]
    found = []
    for plain, run in groupby(parts, lambda p: p[1] - p[0] >= MIN_PLAIN_PART and is_identifier(text[p[0] : p[1]])):
        if plain:
            continue
        run = list(run)
        for spans in ([(run[0][0], run[-1][1])], run):
            hits = [(a, b) for a, b in spans if b - a >= MIN_RANDOM and looks_random(text[a:b], encoding, max_chars_per_token)]
            if hits:
                found += hits
                break
    return found


def secret_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, ascending; offsets in code points.

    Random strings are looked for outside the spans of known forms.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((a, b) for a, _, b in found)
    for m in CANDIDATE.finditer(text):
        start = m.start()
        for a, b in [*(k for k in known if k[0] < m.end() and start < k[1]), (m.end(), m.end())]:
            if a - start >= MIN_RANDOM:
                found += [(start + i, 3, start + j) for i, j in random_spans(text[start:a], encoding, max_chars_per_token)]
            start = max(start, b)
    return sorted(found)


def find_secrets(text: str, vocabulary_file: str | None = None, max_chars_per_token: float = MAX_CHARS_PER_TOKEN):
    """A column with the secrets of a text column: kind, start and end (code points, end exclusive).

    Spans come by start, then in the order of KINDS; spans of different kinds may overlap.  A null or
    empty text has none.  ``vocabulary_file`` is a tiktoken rank file that all workers can read; by
    default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(path)
        return pa.array(
            [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t.as_py() or "", encoding, max_chars_per_token)]
                for t in texts
            ],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
        )

    return spans(F.col(text))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; all else stays, row by row.

    Overlapping spans are replaced by one mark.  Null texts stay null.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def redact(text: str | None, encoding: tiktoken.Encoding) -> str | None:
        end, parts = 0, []
        for a, _, b in secret_spans(text or "", encoding):
            if a >= end:
                parts += [text[end:a], mark]
            end = max(end, b)
        return "".join([*parts, text[end:]]) if parts else text

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(path)
        for texts in batches:
            runs = (texts[i : i + DOCS_AT_ONCE] for i in range(0, max(len(texts), 1), DOCS_AT_ONCE))
            yield pa.concat_arrays([pa.array([redact(t.as_py(), encoding) for t in run], pa.string()) for run in runs])
            texts = runs = None
            release_memory()

    return docs.withColumn(text_col, redacted(F.col(text_col)))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, a digest of those, and all spans."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", find_secrets("text").alias("found"))

    def joined(spans: str):
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    known = "filter(found, s -> s.kind != 'random')"
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    *listed, random = counts
    return found.select("doc_id", *listed, F.sha2(joined(known), 256).alias("base_sha256"), joined("found").alias("spans"), random)
