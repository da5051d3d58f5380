"""Encoder, packing, token files and token trees against the tokenizers library."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from sellerflow.llm.encoder import Encoder, tokenizer_definition
from sellerflow.llm.packing import best_fit, local_search, pack_documents, pack_sizes
from sellerflow.llm.token_files import pack_words, read_token_files, token_checksums, unpack_words, write_token_files
from sellerflow.llm.token_trees import TokenTree, count_tokens, recount_tokens, stretches
from sellerflow.session import shared_dir
from tests.llm.conftest import TEXTS

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def reference():
    """Ids of a text as the library gives them for the whole text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_definition())


def random_text(rng: random.Random, size: int) -> str:
    return "".join(rng.choice(" \n\t abé1.'s\x1c\x85　-,Z") for _ in range(size))


END = "<|endoftext|>"


def test_encoder_equals_the_library(encoder, reference):
    rng = random.Random(1)
    texts = TEXTS + [random_text(rng, rng.randint(0, 30)) for _ in range(2000)]
    texts += [END, END + "a b", f"a {END} b", f"a{END}{END} ", "a b" + END, END[:-1], f"in {END.upper()} case"]
    expected = [reference(text) for text in texts]
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == expected
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == expected
    assert encoder.encode_all([]) == [] and encoder.encode_all([None, ""]) == [b"", b""]


@pytest.mark.parametrize("largest", [1, 2, 100, 5000, 50_257, 2**31])
def test_words_round_trip(largest):
    rng = np.random.default_rng(largest)
    for n in (0, 1, 2, 3, 4, 59, 60, 61, 5000):
        ids = rng.integers(0, largest, n).astype("<u4")
        words, escaped, offsets = pack_words(ids)
        assert unpack_words(words, escaped).tolist() == ids.tolist()
        for i, start in enumerate(offsets):  # any stretch can be read by itself
            skipped = int((ids[:start] >= 2**15 - 1).sum())
            rest = unpack_words(words[128 * i :], escaped[skipped:])
            assert rest.tolist() == ids[start:].tolist()


def test_token_files(spark, docs, no_docs, reference):
    path = shared_dir(spark, "test-tokens")
    write_token_files(docs, path)
    found = sorted(map(tuple, token_checksums(read_token_files(spark, path)).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for row in sorted(docs.select("doc_id", "text").collect(), key=lambda r: r.doc_id):
        ids = reference(row.text) + [0]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    path = shared_dir(spark, "test-tokens")
    write_token_files(no_docs, path)
    assert read_token_files(spark, path).count() == 0


def test_packing_places_every_token_once(docs, no_docs, reference):
    packed = pack_documents(docs, capacity=64).toPandas()
    ids = {r.doc_id: reference(r.text) + [2] for r in docs.collect()}
    for row in packed.itertuples():
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert len(piece) == row.length and zlib.crc32(np.array(piece, "<u4").tobytes()) == row.ids_crc32
        assert row.length == 64 or row.piece == 0
    assert packed.length.sum() == sum(map(len, ids.values())) + len(ids[0])  # row 0 is there twice
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset == ends - packed.length).all() and ends.max() <= 64
    assert pack_documents(no_docs).count() == 0


def test_local_search_saves_sequences():
    rng = random.Random(2)
    sizes = [rng.randint(200, 600) for _ in range(600)]
    bins = best_fit(sizes, 1024)
    before, squares = sum(map(bool, bins.items)), sum((1024 - f) ** 2 for f in bins.free)
    local_search(bins, sizes)
    assert sum(map(bool, bins.items)) < before
    assert sum((1024 - f) ** 2 for f in bins.free) > squares
    assert sorted(i for items in bins.items for i in items) == list(range(600))
    assert pack_sizes([5, 5, 5], 10) and pack_sizes([], 10) == []


def one_step_left(bins, sizes) -> bool:
    """Whether any underfull bin can give one or two items to one at least as full, by brute force."""
    underfull = [b for b, items in enumerate(bins.items) if items and bins.free[b]]
    for b in underfull:
        mine = [sizes[i] for i in bins.items[b]]
        totals = set(mine) | {x + y for n, x in enumerate(mine) for y in mine[n + 1 :]}
        for other in underfull:
            backs = [0] + [sizes[i] for i in bins.items[other]]
            if other != b and bins.free[other] <= bins.free[b]:
                if any(0 < total - back <= bins.free[other] for total in totals for back in backs):
                    return True
    return False


def test_local_search_reaches_every_bin():
    """Best fit lays like lengths together, so the least filled bins have no partner among themselves."""
    rng = random.Random(5)
    sizes = [min(max(round(rng.gauss(262, 40)), 1), 1024) for _ in range(4000)]
    bins = best_fit(sizes, 1024)
    before, least = sum(map(bool, bins.items)), -(-sum(sizes) // 1024)
    local_search(bins, sizes)
    used = sum(map(bool, bins.items))
    assert used - least < 0.5 * (before - least)
    assert not one_step_left(bins, sizes)
    assert sorted(i for items in bins.items for i in items) == list(range(4000))
    assert all(sum(sizes[i] for i in items) == 1024 - free for items, free in zip(bins.items, bins.free, strict=True))


def test_trees_follow_any_edit(encoder):
    count = lambda s: len(encoder.encode(s)) // 4
    rng = random.Random(3)
    for size in [10] * 300 + [600] * 100:
        text = random_text(rng, rng.randint(0, size))
        tree = TokenTree.of([(len(s), count(s)) for s in stretches(text)] or [(0, 0)])
        for _ in range(4):
            start, removed, inserted = rng.randint(0, size), rng.randint(0, size // 2), random_text(rng, rng.randint(0, size))
            expected = text[:start] + inserted + text[start + removed :]
            text, _ = tree.edit(text, start, removed, inserted, count)
            assert text == expected and tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_recount_encodes_little(docs, no_docs, reference):
    edited = "doc_id", "text", "array(struct(9 AS start, 3 AS removed, ' new' AS inserted), null) AS edits"
    found = recount_tokens(count_tokens(docs.selectExpr(*edited))).collect()
    assert all(r.tokens[1] == len(reference(r.text)) for r in found) and len(found) == 13
    assert next(r for r in found if r.doc_id == 10).encoded_chars < 1000  # of about 350,000
    assert recount_tokens(count_tokens(no_docs.selectExpr(*edited))).count() == 0


def test_encoder_forgets_words_that_are_not_asked_for():
    encoder = Encoder(tokenizer_definition())
    letters = "abcdefghijklmnopqrst"
    words = ["".join(w) for w in itertools.islice(itertools.product(letters, repeat=5), 400_000)]
    for i in range(0, len(words), 20_000):
        encoder.encode_all([" ".join(words[i : i + 20_000])])
    assert len(encoder.words) + len(encoder.words.old) < 250_000
