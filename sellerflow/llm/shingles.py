"""64-bit hashes of the word shingles of many texts at once.

Words are runs of other than white space, with A-Z in lower case.  A word's hash
is a polynomial of its bytes, so all words of a batch come from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64
# Bytes hashed together: bounds the memory of a task.
CHUNK = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class WordHasher:
    """Hashes of the words of texts, with the powers of BASE it has needed so far."""

    def __init__(self):
        self._grow(CHUNK + 1)

    def _grow(self, size: int) -> None:
        one = np.ones(1, np.uint64)
        inverse = pow(BASE, -1, MODULUS)
        self.powers = np.cumprod(np.concatenate([one, np.full(size, BASE, np.uint64)]), dtype=np.uint64)
        self.inverses = np.cumprod(np.concatenate([one, np.full(size, inverse, np.uint64)]), dtype=np.uint64)

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of ``texts`` and the number of words of each text."""
        encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
        data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
        if len(data) + 1 > len(self.powers):
            self._grow(len(data) + 1)
        inside = IS_WORD[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)])])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        text_ends = np.cumsum([len(e) + 1 for e in encoded])
        counts = np.diff(np.searchsorted(starts, np.concatenate([[0], text_ends])))
        return hashes, counts


def chunks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about CHUNK characters; a longer text is one by itself."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK // 2:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each ``width`` consecutive words."""
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : k + len(total)]
    return mixed(total)


def shingle_sets(hasher: WordHasher, texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending.

    Fewer than ``width`` words make one shingle together; no word makes none."""
    sets = []
    for part in chunks(texts):
        words, counts = hasher.words(texts[part])
        shingles = runs(words, width)
        start = 0
        for n in counts.tolist():
            if n >= width:
                sets.append(np.unique(shingles[start : start + n - width + 1]))
            else:
                sets.append(runs(words[start : start + n], n) if n else np.empty(0, np.uint64))
            start += n
    return sets
