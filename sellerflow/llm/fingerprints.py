"""Fingerprints of documents as multisets of paragraphs.

Every paragraph hashes to a wide vector, and a document's fingerprint is their
sum modulo 2**64.  So the order of paragraphs does not matter, and a
paragraph is added or taken away without reading the rest.  The vector has two
parts: ``DIGEST`` lanes of 64 bits from a digest of the whole paragraph, which
tell different texts apart, and ``LANES`` lanes of 64 bits that count the
paragraph's word triples with hashed signs, which tell how alike texts are.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerflow.llm.shingles import WordHasher, chunks, mixed, runs

DIGEST = 8
LANES = 128
ROWS = 500  # rows whose texts are strings in Python at a time


def paragraphs(text: str | None) -> list[str]:
    """The lines of a text that hold more than white space."""
    return [line for line in (text or "").split("\n") if line and not line.isspace()]


def _triples(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each three consecutive words of a paragraph, with its number; a
    shorter paragraph is one run of all its words."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    hashes, owners = [], []
    for width in (1, 2, 3):
        found = runs(words, width)
        at = np.arange(len(found))
        inside = at + width <= ends[owner[: len(found)]]
        whole = counts[owner[: len(found)]] == width
        use = inside & (whole if width < 3 else True)
        hashes.append(found[use])
        owners.append(owner[: len(found)][use])
    return np.concatenate(hashes), np.concatenate(owners)


def fingerprint_vectors(hasher: WordHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The digest lanes and the counting lanes of each text."""
    digests = np.zeros((len(texts), DIGEST), np.uint64)
    lanes = np.zeros((len(texts), LANES), np.int64)
    for part in chunks(texts):
        split = [paragraphs(t) for t in texts[part]]
        flat = [p for own in split for p in own]
        if not flat:
            continue
        text_of = np.repeat(np.arange(part.start, part.stop), [len(own) for own in split])
        raw = b"".join([hashlib.blake2b(p.encode("utf-8", "surrogatepass"), digest_size=8 * DIGEST).digest() for p in flat])
        np.add.at(digests, text_of, np.frombuffer(raw, "<u8").reshape(-1, DIGEST))
        hashes, owners = _triples(*hasher.words(flat))
        hashes = mixed(hashes)
        lane = text_of[owners] * LANES + (hashes % np.uint64(LANES)).astype(np.int64)
        sign = 1 - 2 * (hashes >> np.uint64(63)).astype(np.int64)
        low, high = part.start * LANES, part.stop * LANES
        lanes.reshape(-1)[low:high] += np.bincount(lane - low, sign, high - low).astype(np.int64)
    return digests, lanes


def spell(digest: np.ndarray, lanes: np.ndarray) -> str:
    """The fingerprint as text; counts take 2, 4 or 8 bytes each, the fewest that hold them all."""
    width = next(w for w in (2, 4, 8) if np.array_equal(lanes.astype(f"<i{w}"), lanes))
    return base64.b64encode(digest.astype("<u8").tobytes() + lanes.astype(f"<i{width}").tobytes()).decode()


def read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    counts = raw[8 * DIGEST :]
    return np.frombuffer(raw[: 8 * DIGEST], "<u8"), np.frombuffer(counts, f"<i{len(counts) // LANES}").astype(np.int64)


def added(one: str, other: str) -> str:
    """The fingerprint of the paragraphs of both."""
    (a, x), (b, y) = read(one), read(other)
    return spell(a + b, x + y)


def removed(one: str, other: str) -> str:
    """The fingerprint of ``one`` without the paragraphs of ``other``."""
    (a, x), (b, y) = read(one), read(other)
    return spell(a - b, x - y)


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of each text of a column; null counts as empty, whose sum is zero."""

    def compute(texts: pd.Series) -> pd.Series:
        digests, lanes = fingerprint_vectors(WordHasher(), texts.tolist())
        return pd.Series([spell(d, v) for d, v in zip(digests, lanes, strict=True)], dtype=object)

    return F.pandas_udf(compute, "string")(text)


def _alike(one: np.ndarray, other: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How alike fingerprints are, by their texts and their counts."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    norms = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = (x * y).sum(axis=1) / np.maximum(norms, 1)
    return np.where(one == other, 1.0, np.clip(cosine, 0, 1))


def likeness(one: str | Column, other: str | Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1 (equal).

    This is the cosine of their counts of word triples, give or take a tenth."""

    def compute(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        x, y = (np.array([read(f)[1] for f in s]) for s in (a, b))
        return pd.Series(_alike(a.to_numpy(), b.to_numpy(), x, y))

    return F.pandas_udf(compute, "double")(one, other)


def compared(text: str | Column, *others: str | Column) -> Column:
    """The ``fingerprint`` of a text, and in ``others`` that of each other text with its ``likeness`` to the first.

    The values are those of ``fingerprint`` and ``likeness``.  Both are made in one pass, so a
    task needs one Python worker, and only a few rows' texts are strings there at a time."""
    entry = pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})
    kind = pa.struct({"fingerprint": pa.string(), "others": pa.list_(entry)})

    def compute(*columns: pa.Array) -> pa.Array:
        hasher, parts = WordHasher(), []
        for start in range(0, len(columns[0]), ROWS):
            found = [fingerprint_vectors(hasher, c.slice(start, ROWS).to_pylist()) for c in columns]
            prints = [np.array([spell(d, v) for d, v in zip(*f, strict=True)], object) for f in found]
            near = [_alike(prints[0], p, found[0][1], f[1]) for p, f in zip(prints[1:], found[1:], strict=True)]
            pairs = [[{"fingerprint": p, "likeness": n} for p, n in zip(*o, strict=True)] for o in zip(prints[1:], near, strict=True)]
            rows = [{"fingerprint": p, "others": [o[i] for o in pairs]} for i, p in enumerate(prints[0])]
            parts.append(pa.array(rows, kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    returned = "fingerprint string, others array<struct<fingerprint: string, likeness: double>>"
    return F.arrow_udf(compute, returned)(text, *others)
