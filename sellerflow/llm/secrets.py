"""Secrets in texts: known shapes, and strings that their surroundings do not explain.

Beside patterns for assigned passwords, access keys and long hex strings, each
long token near a word such as "secret", or near another such token, is a candidate.  A zstandard compressor
is primed with the text around the candidate and with a dictionary trained on
identifiers, which also holds how often each character occurs in them.  The bytes
that the candidate still adds, for its length, are its novelty.  Names, paths and
repeated values take clearly fewer bytes than characters; random strings do not.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from math import log2
from random import Random

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
# Cheap test for texts that can hold an assignment at all.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

# Words that make a token near them worth a look.  They may end a longer word (authtoken)
# but not begin one: "author" and "secretary" say nothing of secrets.
SENSITIVE = re.compile(
    r"(?i:passwords?|passwd|passphrase|secrets?|tokens?|api_?keys?|credentials?|private(?:_?key)?|bearer|auth|authorization)"
    r"(?![a-z])(?!(?<=[A-Z]{2})[A-Z])"
)
MIN_CANDIDATE = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_CANDIDATE)
JOINT = re.compile(r"[A-Z][_/-]+[A-Z]")
NAME = re.compile(r"[A-Za-z0-9_-]{1,40}=")
REACH = 80  # characters between a sensitive word or a candidate and the next candidate
WRAPPED = 60  # characters from which a candidate can be a full line of a longer string
LAST_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_=-]{1,%d})[ \t]*(?=\r?\n|\Z)" % (MIN_CANDIDATE - 1))
AROUND = 2000  # characters of surrounding text on either side in the dictionary
NOVELTY = 0.77  # added bytes per character from which a candidate is reported
LEAD = "quiet_harbour-velvet/giraffeMeadowLanternPebble_"  # put before a candidate: very short blocks stay uncompressed
OWN_CODE = 1024  # characters above which the compressor may make a code for the string itself
CODE_TABLE = 10  # bytes that such a code takes at least
WORDS = """
access account address all article base bearer blog build by category check client close common config connection
content controller count create customer data database date day default delete document domain edit event file filter
find first for from group handler header home host image index invoice item key last library line link list load local
main manager message module month name network new next not number old on open option order package page path payment
photo post private process product profile provider public query read record remove report request resource response
result row run save search send server service session set setting sort start state static status stop string summer
system table template test text the thread time to type update user value version video view with word write year
password secret token credential authorization
""".split()


@cache
def identifier_dictionary() -> bytes:
    """A small zstandard dictionary trained on names joined from common words, then the words."""
    draw = Random(0)
    names = []
    for i in range(4000):
        words = draw.sample(WORDS, draw.randint(2, 5))
        capitals = "".join(word.title() for word in words)
        styles = (words[0] + capitals[len(words[0]) :], capitals, "_".join(words), "-".join(words), "/".join(words))
        names.append((styles[i % 5] + (str(draw.randint(0, 2030)) if i % 7 == 0 else "")).encode())
    return zstandard.train_dictionary(1024, names, k=64, d=6, level=3).as_bytes() + " ".join(WORDS).encode()


def novelty(candidate: str, around: str) -> float:
    """Bytes per character that ``candidate`` adds to what the dictionaries hold.

    Joined parts in capitals, as in the names of constants, are measured in small letters."""
    if candidate.upper() == candidate and JOINT.search(candidate):
        candidate, around = candidate.lower(), around.lower()
    primed = zstandard.ZstdCompressionDict(
        identifier_dictionary() + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_FULLDICT
    )
    # Greedy search is the strongest that codes short strings by the dictionary's statistics.
    how = zstandard.ZstdCompressionParameters.from_level(
        9, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    packer = zstandard.ZstdCompressor(dict_data=primed, compression_params=how)
    return (len(packer.compress((LEAD + candidate).encode())) - len(packer.compress(LEAD.encode()))) / len(candidate)


def least_novelty(candidate: str, least: float = NOVELTY) -> float:
    """Bytes per character from which ``candidate`` is random: ``least`` or, for long ones,
    what a random string over their characters adds, if that is less."""
    if len(LEAD) + len(candidate) <= OWN_CODE:
        return least
    return min(least, log2(max(2, len(set(candidate)))) / 8 + CODE_TABLE / len(candidate))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the strings of known shapes; each kind's are apart."""
    found = [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of the long strings near a sensitive word, before or after it.

    Strings near a candidate are candidates too, so that a key block of many lines
    is followed to its end.  A name in front of a value, as in my_token=..., is no
    part of it."""
    words = [(*m.span(), True) for m in SENSITIVE.finditer(text)]
    if not words:
        return []
    strings = []
    for m in CANDIDATE.finditer(text):
        name = NAME.match(m.group())
        start = m.start() + (name.end() if name and SENSITIVE.search(name.group()) else 0)
        if m.end() - start >= MIN_CANDIDATE:
            strings.append((start, m.end(), False))
    found, group, near, reached = [], [], False, 0
    for start, end, is_word in sorted(words + strings):
        if start - reached > REACH:
            found += group if near else []
            group, near = [], False
        near |= is_word
        group += [] if is_word else [(start, end)]
        reached = max(reached, end)
    return found + (group if near else [])


def novel_secrets(text: str, known: list[tuple[int, int, int]], least: float = NOVELTY) -> list[tuple[int, int, int]]:
    """Candidates that known spans do not cover whole and nothing explains."""
    covered: list[list[int]] = []  # stretches of known spans, apart and in order
    for start, end, _ in sorted(known):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])

    def is_known(start: int, end: int) -> bool:
        before = bisect_right(covered, start, key=lambda stretch: stretch[0])
        return before > 0 and covered[before - 1][1] >= end

    found = []
    for start, end in candidates(text):
        if is_known(start, end):
            continue
        around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
        if novelty(text[start:end], around) >= least_novelty(text[start:end], least):
            found.append((start, end, 3))
            rest = LAST_LINE.match(text, end) if end - start >= WRAPPED else None
            if rest and not is_known(*rest.span(1)):
                found.append((*rest.span(1), 3))
    return found


def _spelled(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def scan_secrets(docs: DataFrame, least: float = NOVELTY) -> DataFrame:
    """Spans of secrets in every whole text of ``docs(doc_id, text)``, a row per row.

    Returns doc_id, the numbers n_assign, n_access, n_hex and n_novel, ``spans``
    ("kind:start:end" in code points, end exclusive, comma-joined in order of start)
    and base_sha256, the digest of the same string without novel spans.  A null
    text counts as empty; other columns are not read."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = known_secrets(text or "")
                novel = novel_secrets(text or "", known, least)
                counts = [sum(kind == k for _, _, kind in known) for k in range(3)]
                digest = hashlib.sha256(_spelled(known).encode()).hexdigest()
                rows.append((*counts, len(novel), digest, _spelled(known + novel)))
            columns = ["n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"]
            out = pd.DataFrame(rows, columns=columns)
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        scan,
        "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string",
    )
