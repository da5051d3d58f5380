"""Token ids of whole texts, with the encoder's work done once per distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# In a byte-level BPE a blank before a visible character always opens a new
# pre-token, so the stretches between such blanks can be encoded on their own.
WORD_CUT = re.compile(r" (?=\S)")
# The split into pre-tokens that byte-level BPE vocabularies of this family use.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Marks that end most words; each is one pre-token after letters.
CLOSING = frozenset(".,!?;:")
# New entries in a worker's table before those not used since the last time go.  A worker has two
# tables of two generations; at some 200 bytes an entry they take about 80 MB.
TABLE_SIZE = 100_000
SLICE = 1 << 21  # characters of the texts whose words are looked up together


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a byte-level BPE, read once where the job is planned.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.  The text
    (1.5 MB) is sent along with the tasks, so executors need no such file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_spelling() -> dict[int, str]:
    """Byte-level BPE files spell printable bytes as themselves and the others
    as the characters from U+0100 on, in ascending order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(256 + i) for i, b in enumerate(others)}


SPELLING = _byte_spelling()


class _Table(dict):
    """A table that fills when asked, and forgets what was not asked for in a while."""

    def __init__(self):
        super().__init__()
        self.old = {}

    def __missing__(self, key: str) -> bytes:
        ids = self.old.get(key)
        if ids is None:
            ids = self.find(key)
        self[key] = ids
        return ids

    def shrink(self) -> None:
        if len(self) > TABLE_SIZE:
            self.old = dict(self)
            self.clear()


class _Parts(_Table):
    """Pre-token -> its ids."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def find(self, part: str) -> bytes:
        if part[1:].isalpha() and part.isascii() and part[0] == " ":
            spelled = SPELLING[32] + part[1:]
        else:
            spelled = part.encode().decode("latin-1").translate(SPELLING)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()


class _Words(_Table):
    """Stretch without the blank before it -> its ids with that blank.

    Plain words, with or without a closing mark, need no pattern search."""

    def __init__(self, parts: _Parts):
        super().__init__()
        self.parts = parts

    def find(self, word: str) -> bytes:
        if word.isalpha():
            return self.parts.find(" " + word)
        if not word or word[0].isspace():  # the blank before it opens no pre-token
            raise KeyError(word)
        if word[-1] in CLOSING and word[:-1].isalpha():
            return self[word[:-1]] + self.parts[word[-1]]
        return b"".join([self.parts[part] for part in PRE_TOKEN.findall(" " + word)])


class Encoder:
    """Encodes texts to unsigned 32-bit ids, as little-endian bytes.

    A string that the definition adds as a token, such as an end mark, is that one id
    wherever it stands.  As the value of a Spark broadcast, one encoder serves all
    tasks of a worker process."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.definition = definition
        self.parts = _Parts(Tokenizer.from_str(definition).model)
        self.words = _Words(self.parts)
        added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.loads(definition)["added_tokens"]}
        self.added = added
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def __reduce__(self):
        return Encoder, (self.definition,)

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``; a null or empty text has none."""
        if not text:
            return b""
        self.words.shrink()
        self.parts.shrink()
        if any(token in text for token in self.added):
            return b"".join([self.added.get(piece) or self.encode_plain(piece) for piece in self.cut.split(text)])
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        first, *rest = text.split(" ")
        try:
            ids = b"".join(map(self.words.__getitem__, rest))
        except KeyError:  # some blanks stand together or before other white space
            first, *rest = WORD_CUT.split(text)
            ids = b"".join(map(self.words.__getitem__, rest))
        return b"".join([self.parts[part] for part in PRE_TOKEN.findall(first)]) + ids

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """``encode`` of each text.  Words are looked up once for all texts of a slice."""
        found, begin, size = [], 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text or "")
            if size > SLICE or i == len(texts):
                found += self._encode_slice(texts[begin:i])
                begin, size = i, 0
        return found

    def _encode_slice(self, texts: list[str | None]) -> list[bytes]:
        self.words.shrink()
        self.parts.shrink()
        whole = [text or "" for text in texts]
        words = pc.split_pattern(pa.array(whole, pa.large_string()), " ")
        table = words.flatten().dictionary_encode()
        codes, first = table.indices.to_numpy(), words.offsets.to_numpy()[:-1]
        # Words that open a text have no blank before them and get entries of their own.
        codes = codes.copy()
        opening = table.dictionary.take(pa.array(codes[first])).to_pylist()
        codes[first] = len(table.dictionary) + np.arange(len(first))
        ids, odd = [], []
        # Arrow makes all strings of an array at once; one by one, they would take a fifth of the time.
        for i, word in enumerate(table.dictionary.to_numpy(zero_copy_only=False)):
            try:  # only plain words are worth keeping for other slices
                ids.append(self.words[word] if word.isalpha() else self.words.find(word))
            except KeyError:  # its blank belongs to the white space around it
                ids.append(b"")
                odd.append(i)
        ids += [b"".join([self.parts[part] for part in PRE_TOKEN.findall(word)]) for word in opening]

        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = (np.cumsum(sizes) - sizes)[codes]
        sizes = sizes[codes]
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        cuts = np.concatenate(([0], ends[np.append(first[1:], len(codes)) - 1])) * 4
        found = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        alone = np.searchsorted(first, np.flatnonzero(np.isin(codes, odd)), "right") - 1 if odd else []
        for i in {*alone, *(i for i, text in enumerate(whole) if any(token in text for token in self.added))}:
            found[i] = self.encode(whole[i])
        return found
