"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerflow.llm.components import connected_components
from sellerflow.llm.exact_dedup import EXACT_DUPLICATES_SQL, drop_exact_duplicates, exact_duplicates
from sellerflow.llm.jaccard_join import drop_near_duplicates, linked, near_duplicates, search_units
from tests.llm.conftest import DOCS, rows


def brute_components(sets: dict[int, frozenset], percent: int = 80) -> dict[int, int]:
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def shingles(text: str | None) -> frozenset:
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(zip(*[words[i:] for i in range(5)], strict=False))


def test_exact_duplicates_of_odd_texts(docs, no_docs):
    found = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert exact_duplicates(docs).count() == docs.count()
    assert (found[1].keep_id, found[1].group_size, found[1].kept) == (0, 3, False)  # row 0 is there twice
    assert (found[4].keep_id, found[3].kept) == (3, True)  # null equals empty
    assert found[5].keep_id == 5  # one blank is not empty
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(12)) - {1, 4}
    assert exact_duplicates(no_docs).count() == 0


def test_texts_with_one_hash_stay_apart(spark):
    frame = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "aa")], "doc_id long, text string")
    same_hash = lambda text: F.lpad(F.hex(F.length(text)), 32, "0")
    found = {r.doc_id: r.keep_id for r in exact_duplicates(frame, same_hash).collect()}
    assert found == {1: 1, 2: 2, 3: 1}


def test_exact_duplicates_match_sql(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert sorted(map(tuple, exact_duplicates(documents).collect())) == sorted(duck.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_near_duplicates_of_odd_texts(docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    assert found == {i: (len(sets[i]), c) for i, c in brute_components(sets).items()}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(range(12)) - {1, 2, 7}
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicates_with_a_shared_passage_and_chains(spark):
    """Made-up documents: one passage in all, and copies of which each changes the last."""
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for _ in range(12):
        words = [f"v{rng.randrange(10**6)}" for _ in range(rng.choice([8, 45, 90, 200]))]
        for _ in range(rng.choice([1, 3, 9])):
            words = words.copy()
            words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words + passage))
    frame = spark.createDataFrame(rows(texts, 100), DOCS)
    found = {r.doc_id: r.component_id for r in near_duplicates(frame).collect()}
    expected = brute_components({100 + i: shingles(t) for i, t in enumerate(texts)})
    assert found == expected
    in_blocks = near_duplicates(frame, block=300)  # most groups take several tasks
    assert {r.doc_id: r.component_id for r in in_blocks.collect()} == expected


def test_each_two_nodes_of_a_large_group_meet(spark):
    groups = spark.createDataFrame([(n, 0 if n < 40 else 40) for n in range(50)], "node long, group long")
    sets = groups.select("node", F.lit(10).cast("long").alias("n_shingles"))
    units: dict[tuple, set] = {}
    for row in search_units(groups, sets, 100).collect():
        units.setdefault(tuple(row.unit), set()).add(row.node)
    assert units.pop((40, 0, 0)) == set(range(40, 50))
    assert len(units) == 6 and max(map(len, units.values())) < 40
    assert all(any({a, b} <= nodes for nodes in units.values()) for a in range(40) for b in range(40))


@pytest.mark.parametrize("seed", range(30))
def test_search_finds_every_link(seed):
    rng = np.random.default_rng(seed)
    sets, base = [], rng.integers(0, 2**60, 60).astype(np.uint64)
    for _ in range(40):
        if rng.random() < 0.1:
            base = rng.integers(0, 2**60, rng.integers(1, 90)).astype(np.uint64)
        base = np.where(rng.random(len(base)) < 0.08, rng.integers(0, 2**60, len(base)).astype(np.uint64), base)
        sets.append(np.unique(base[rng.random(len(base)) < 0.97]) if len(base) > 2 else np.unique(base))
    sets = [s for s in sets if len(s)]
    expected = brute_components({i: frozenset(s.tolist()) for i, s in enumerate(sets)})
    assert linked(sets, 80).tolist() == [expected[i] for i in range(len(sets))]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(i, 100) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
