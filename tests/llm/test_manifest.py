"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sellerflow.llm.merkle import verify_documents, write_manifest
from sellerflow.session import shared_dir

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        found.append(nodes)
    return found


def expected(rows, texts):
    """doc_id -> leaf, subroot, root, proof, folded root, verified, with ``texts`` in place of the rows'."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted({r for r in rows if r[1] == s}, key=lambda r: (r[0] is not None, r[0])) for s in sources}
    trees = {s: levels([leaf(r) for r in members[s]]) for s in sources}
    above = levels([trees[s][-1][0] for s in sources])
    found = {}
    for n, s in enumerate(sources):
        for i, r in enumerate(members[s]):
            node, around = leaf((*r[:4], texts.get(r[0], r[4]))), []
            for tree, place in ((trees[s], i), (above, n)):
                for nodes in tree[:-1]:
                    run = place // 3 * 3
                    before, after = nodes[run:place], nodes[place + 1 : run + 3]
                    around, node, place = around + before + after, sha(*before, node, *after), place // 3
            root = above[-1][0]
            found[r[0], s] = (trees[s][0][i], trees[s][-1][0], root, sha(*around), node, node == root)
    return found


def check(spark, rows, texts):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    path = shared_dir(spark, "test-manifest")
    write_manifest(docs, path)
    changed = spark.createDataFrame([(r[0], r[1], r[2], r[3], texts.get(r[0], r[4]), None) for r in rows], DOCS)
    found = {(r.doc_id, r.source): tuple(r)[2:] for r in verify_documents(changed, path).collect()}
    assert found == expected(rows, texts)
    return path


def test_far_ids_nulls_and_repeated_rows(spark):
    ids = [None, -(2**62), -5, 0, 1, 63, 64, 65, 70_000, 2**40, 2**40 + 1, 2**63 - 1]
    rows = [(i, s, "en", 3, f"text {i}\n{s}", "x") for i in ids for s in (None, "", "é", "b")][:-1]
    rows += rows[:2] + [(7, "alone", None, None, None, None)]
    path = check(spark, rows, {64: "changed", -5: None})
    stranger = spark.createDataFrame([(8, "alone", None, None, "new", None), (1, "nowhere", None, None, "new", None)], DOCS)
    for row in verify_documents(stranger, path).collect():
        assert row.root is None and row.folded_root is None and row.verified is False


def test_more_leaves_than_one_array_holds(spark):
    rows = [(i * 3, "big", None, i, f"t{i}", None) for i in range(1500)] + [(1, "small", None, 1, "t", None)]
    check(spark, rows, {300: "changed", 4497: "changed"})


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    path = shared_dir(spark, "test-manifest")
    write_manifest(docs, path)
    assert verify_documents(docs, path).count() == 0
    assert verify_documents(spark.createDataFrame([(1, None, None, None, "t", None)], DOCS), path).where(~F.col("verified")).count() == 1
