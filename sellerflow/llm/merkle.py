"""A Merkle manifest: one digest that vouches for every document of a dataset.

A document's digest is a leaf.  Leaves of a source stand in ascending order of doc_id,
and every ``RUN`` neighbours are hashed into one node until one is left, the source's
subroot.  The subroots, in order of source, give the root in the same way.

No leaf is sorted to find its place.  Each source keeps a bitmap of its ids in 64-bit
words, with the number of ids before each word; a document's rank follows from its word.
Leaves then go to slots of arrays that hold ``CHUNK`` neighbours, and each array gives up
to ``LEVELS`` levels of the tree at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerflow.session import stage_table

RUN = 3
LEVELS = 6
CHUNK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The place of documents without an id: before all others.
NO_ID = -(1 << 63)
BEFORE_BIT = "~shiftleft(-1L, CAST(id & 63 AS INT))"
BIT = "shiftleft(1L, CAST(id & 63 AS INT))"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def depth(size: int) -> int:
    """Levels above ``size`` nodes."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def climb(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the levels above them."""
    found = [nodes]
    for _ in range(levels):
        nodes = [digest("".join(nodes[i : i + RUN])) for i in range(0, len(nodes), RUN)]
        found.append(nodes)
    return found


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """What surrounds the node at ``place`` in its run, then its parent, and so on below
    the top: by turns the nodes before it and those after it, joined."""
    path = []
    for nodes in levels[:-1]:
        run = place - place % RUN
        path += ["".join(nodes[run:place]), "".join(nodes[place + 1 : run + RUN])]
        place //= RUN
    return path


def fold(node: str, path: list[str]) -> str:
    """The top that ``node`` leads to with these siblings."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = digest(before + node + after)
    return node


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or - if null."""

    def spelled(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, fields)), 256)


def leaves_of(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """source (as a key that is never null), id, word and leaf; one row per source and doc_id."""
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return (
        docs.select(source.alias("source"), ids.alias("id"), leaf_digest(fields).alias("leaf"))
        .groupBy("source", "id")
        .agg(F.min("leaf").alias("leaf"))
        .withColumn("word", F.shiftright("id", 6))
    )


def with_bases(counts: DataFrame, key: str, least: int, most: int) -> DataFrame:
    """Adds ``base``, the sum of ``n`` over the source's smaller keys, which lie from ``least`` to ``most``.

    At most 65,536 neighbouring keys are summed in one place; the sums of such stretches
    are summed in the same way."""
    stretch = f"{key}_"
    few = most - least < 1 << 16
    before = Window.partitionBy("source", stretch).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn(stretch, F.lit(0) if few else F.shiftright(key, 16))
    local = local.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    if few:
        return local.drop(stretch)
    sums = stage_table(local.groupBy("source", stretch).agg(F.sum("n").alias("n")), "manifest-directory")
    above = with_bases(sums, stretch, least >> 16, most >> 16).select("source", stretch, F.col("base").alias("above"))
    return local.join(above, ["source", stretch]).withColumn("base", F.col("base") + F.col("above")).drop(stretch, "above")


def id_index(leaves: DataFrame) -> DataFrame:
    """The ids of each source as words of 64 bits: source, word, bits, n (bits set) and base (bits set before)."""
    least, most = leaves.agg(F.min("word"), F.max("word")).first()
    words = leaves.groupBy("source", "word").agg(F.bit_or(F.expr(BIT)).alias("bits"))
    words = stage_table(words.withColumn("n", F.bit_count("bits").cast("long")), "manifest-bitmaps")
    return with_bases(words, "word", least or 0, most or 0)


def located(leaves: DataFrame, index: DataFrame) -> DataFrame:
    """``leaves`` with their rank in the source; null if the index lacks the id."""
    known = F.expr(f"bits & {BIT}") != 0
    rank = F.col("base") + F.bit_count(F.expr(f"bits & {BEFORE_BIT}"))
    return leaves.join(index, ["source", "word"], "left").select("source", "id", "leaf", F.when(known, rank).alias("rank"))


def slots(nodes: DataFrame, *columns: str) -> DataFrame:
    """The nodes of each tree in arrays by rank, ``CHUNK`` ranks to a row."""
    members = F.sort_array(F.collect_list(F.struct("rank", *columns)))
    grouped = nodes.groupBy("source", F.expr(f"rank DIV {CHUNK}").alias("chunk")).agg(members.alias("m"))
    return grouped.select("source", "chunk", *[F.col(f"m.{c}").alias(c) for c in ("rank", *columns)])


def tops(chunks: DataFrame, sizes: DataFrame) -> DataFrame:
    """``chunks`` with the size of their tree and the node that each leads to."""

    def top(nodes: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([climb(list(n), min(LEVELS, depth(s)))[-1][0] for n, s in zip(nodes, size, strict=True)], dtype=object)

    return chunks.join(sizes, "source").withColumn("top", F.pandas_udf(top, "string")("leaf", "size"))


def paths(nodes: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """For each node(source, rank, leaf): its siblings up to the top of its tree, and that top.

    ``most`` is the size of the largest tree."""

    def around(leaves: pd.Series, size: pd.Series) -> pd.Series:
        levels = [climb(list(n), min(LEVELS, depth(s))) for n, s in zip(leaves, size, strict=True)]
        return pd.Series([[siblings(found, i) for i in range(len(found[0]))] for found in levels], dtype=object)

    chunks = stage_table(tops(slots(nodes, "leaf"), sizes), "manifest-level")
    each = chunks.withColumn("path", F.pandas_udf(around, "array<array<string>>")("leaf", "size")).select(
        "source", "chunk", "top", F.explode(F.arrays_zip("rank", "path")).alias("node")
    ).select("source", "chunk", "top", "node.rank", "node.path")
    if most <= CHUNK:
        return each.drop("chunk")
    above = paths(
        chunks.select("source", F.col("chunk").alias("rank"), F.col("top").alias("leaf")),
        sizes.withColumn("size", F.ceil(F.col("size") / CHUNK)), -(-most // CHUNK),
    ).select("source", F.col("rank").alias("chunk"), F.col("path").alias("rest"), F.col("top").alias("end"))
    return each.join(above, ["source", "chunk"]).select("source", "rank", F.concat("path", "rest").alias("path"), F.col("end").alias("top"))


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with their rank by ``key``, counted from 0 within ranges and then over them."""
    ordered = stage_table(
        rows.repartitionByRange(key).sortWithinPartitions(key).withColumn("place", F.monotonically_increasing_id()), "manifest-order"
    ).withColumn("range", F.shiftright("place", 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ordered.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    rank = F.col("base") + F.col("place").bitwiseAND((1 << 33) - 1)
    return ordered.join(bases, "range").withColumn("rank", rank).drop("range", "base", "place")


def write_manifest(docs: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> None:
    """Writes the manifest of ``docs`` to the folder ``path``, which must be new.

    ``index`` holds the bitmaps; ``chunks`` the leaves, with what leads from them to the
    root.  Rows without an id or source have their place before the others.  Rows of one
    source that share an id are one leaf, that of the smallest digest."""
    leaves = stage_table(leaves_of(docs, fields), "manifest-leaves")
    spark = docs.sparkSession
    id_index(leaves).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    sizes = index.groupBy("source").agg(F.sum("n").alias("size"))
    most, sources = sizes.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()

    chunks = stage_table(tops(slots(located(leaves, index), "leaf"), sizes), "manifest-chunks")
    up = paths(
        chunks.select("source", F.col("chunk").alias("rank"), F.col("top").alias("leaf")),
        sizes.withColumn("size", F.ceil(F.col("size") / CHUNK)), -(-most // CHUNK),
    ).select("source", F.col("rank").alias("chunk"), "path", F.col("top").alias("subroot"))
    up = stage_table(up, "manifest-paths")
    subroots = numbered(up.where("chunk = 0").select("source", F.col("subroot").alias("leaf")), "source")
    over = paths(
        subroots.select(F.lit("").alias("source"), "rank", "leaf"),
        spark.createDataFrame([("", sources)], "source string, size long"), sources,
    ).select("rank", F.col("path").alias("rest"), F.col("top").alias("root"))
    over = subroots.join(over, "rank").select("source", "rest", "root")
    chunks.select("source", "chunk", "size", "leaf").join(up, ["source", "chunk"]).join(over, "source").select(
        "source", "chunk", "size", F.col("leaf").alias("leaves"), F.concat("path", "rest").alias("path"), "subroot", "root"
    ).write.parquet(f"{path}/chunks")


def verify_documents(docs: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Checks ``docs`` against the manifest in ``path``.

    Per source and doc_id: the manifest's leaf, subroot and root, proof_sha256 (digest of
    the leaf's siblings up to the root), folded_root (what the document at hand gives with
    them) and verified.  A document that the manifest lacks is not verified and has nulls."""
    spark: SparkSession = docs.sparkSession
    claims = located(leaves_of(docs, fields), spark.read.parquet(f"{path}/index"))
    claims = stage_table(claims, "manifest-claims")
    columns = "id long, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for chunk in batch.itertuples(index=False):
                levels = climb(list(chunk.leaves), min(LEVELS, depth(chunk.size)))
                upper, roots = list(chunk.path), {}
                rest = "".join(upper)
                for doc_id, claim, rank in zip(chunk.id, chunk.leaf, chunk.rank, strict=True):
                    place = int(rank) % CHUNK
                    local = siblings(levels, place)
                    top = fold(claim, local)
                    if top not in roots:
                        roots[top] = fold(top, upper)
                    proof = digest("".join(local) + rest)
                    rows.append((doc_id, chunk.source, levels[0][place], chunk.subroot, chunk.root, proof, roots[top]))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    known = slots(claims.where("rank IS NOT NULL"), "id", "leaf").join(spark.read.parquet(f"{path}/chunks"), ["source", "chunk"])
    checked = known.select("source", "size", "id", "leaf", "rank", "leaves", "path", "subroot", "root").mapInPandas(check, columns)
    absent = claims.where("rank IS NULL").select("id", "source", *[F.lit(None).cast("string").alias(c.split()[0]) for c in columns.split(", ")[2:]])
    doc_id = F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
    source = F.when(F.col("source") != "", F.substring("source", 2, 2147483647)).alias("source")
    return checked.unionByName(absent).select(
        doc_id, source, "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
