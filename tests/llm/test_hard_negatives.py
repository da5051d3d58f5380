"""Hard negatives against a search through all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerflow.llm import hard_negatives as HN

VECTORS = "vec_id long, label int, embedding array<float>, v string, tile int"


def brute_force(rows, every):
    whole = {
        (r[0], r[1], tuple(math.floor(256 * x) for x in r[2]))
        for r in rows
        if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])
    }
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))  # a shorter vector has zeros at its end
    found = set()
    for anchor in (r for r in whole if r[0] % every == 0):
        ranked = sorted((r for r in whole if r[0] != anchor[0]), key=lambda r: (-score(anchor, r), r[0]))
        for positive in [r for r in ranked if r[1] == anchor[1]][:5]:
            p = score(anchor, positive)
            hard = [r for r in ranked if r[1] != anchor[1] and 80 * p <= 100 * score(anchor, r) <= 100 * p][:5]
            found |= {(anchor[0], positive[0], i, r[0], p, score(anchor, r)) for i, r in enumerate(hard, 1)}
    return found


def mined(spark, rows, every):
    vectors = spark.createDataFrame([(*r, "x", 9) for r in rows], VECTORS).repartition(3)
    found = [tuple(r) for r in HN.mine_hard_negatives(vectors, F.col("vec_id") % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("length", [1, 3, 24])
def test_equals_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(HN, "SMALLEST_TILE", 200)
    rng = np.random.default_rng(length)
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in rng.normal(size=length).round(1)]) for i in range(900)]
    rows += [(1000 + i, i % 2, [0.5] * length) for i in range(150)]  # many ties
    rows += rows[:3] + [(2000, None, [0.1]), (2010, 1, None), (2020, 1, [None] * length), (2030, 1, [math.nan]), (2040, 1, [math.inf])]
    rows += [(2050, 2, []), (2060, 2, [1.0]), (2070, 7, [1.0] * length)]
    assert mined(spark, rows, 10) == brute_force(rows, 10)


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, [], 2) == set()
    assert mined(spark, [(1, 1, [1.0]), (3, 1, [1.0])], 2) == set()


def test_tree_finds_all_in_many_leaves():
    rng = np.random.default_rng(5)
    ids, labels, vectors = np.arange(20_000), rng.integers(0, 3, 20_000), rng.integers(-90, 90, (20_000, 2)).astype(np.int32)
    tree, asked = HN.BoxTree(ids, labels, vectors), np.arange(40)
    low, high = np.full((40, 2), -5000), np.tile([4000, 9000], (40, 1))
    query, window, found, scores = tree.search(vectors[asked], labels[asked], low, high, 7, False, asked)
    for q in asked:
        s = vectors @ vectors[q]
        for w, most in enumerate((4000, 9000)):
            fits = np.flatnonzero((labels != labels[q]) & (s >= -5000) & (s <= most))
            best = fits[np.lexsort((fits, -s[fits]))][:7]
            mine = (query == q) & (window == w)
            assert found[mine].tolist() == best.tolist() and scores[mine].tolist() == s[best].tolist()


def test_large_components_keep_exact_scores():
    a = np.array([[HN.LIMIT, -3], [2**26, 1]], np.int64)
    assert HN.products(a, a).tolist() == [[2**54 + 9, 2**53 - 3], [2**53 - 3, 2**52 + 1]]
