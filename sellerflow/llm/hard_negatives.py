"""Hard negatives for training embeddings: rows of another label that score nearly as high
as a positive.

Vectors are dealt to tiles, ranges by label and first coordinates, and each task packs its
tile into an R-tree (sort-tile-recursive).  A box of the tree bounds the inner product of a
query with all vectors in it, coordinate by coordinate.  The search takes boxes in order of
their upper bound and leaves out those outside the wanted scores or below what it has.

Scores are exact integers: each component is first rounded down to a multiple of 1/256.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.session import stage_table

SCALE = 256
LIMIT = 1 << 27  # larger components count as this, so that scores of up to 512 components fit 64 bits
LEAF = 512
FANOUT = 16
TILE = 1 << 19  # vectors in a tile at most, about; with 64 components 128 MB
SMALLEST_TILE = 1 << 12
QUERIES = 256  # searched together
NONE = np.iinfo(np.int64).min


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of integer vectors, in the fastest type that holds them."""
    a, b = np.asarray(a, np.float64), np.asarray(b, np.float64)
    bound = np.sqrt(np.square(a).sum(1).max(initial=0) * np.square(b).sum(1).max(initial=0))  # of all partial sums
    kind = np.float32 if bound < 1 << 23 else np.float64 if bound < 1 << 52 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def tile_order(points: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """Sort-tile-recursive packing: ``rows`` cut into slabs along one coordinate, each slab
    along the next, down to leaves."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or axis == points.shape[1]:
        return [rows[i : i + LEAF] for i in range(0, len(rows), LEAF)]
    slabs = int(np.ceil(leaves ** (1 / (points.shape[1] - axis))))
    rows = rows[np.argsort(points[rows, axis], kind="stable")]
    size = -(-leaves // slabs) * LEAF
    return [leaf for i in range(0, len(rows), size) for leaf in tile_order(points, rows[i : i + size], axis + 1)]


class BoxTree:
    """An R-tree over vectors with ids and labels; rows of one id that are equal count once."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        rows = np.arange(len(ids))
        if len(np.unique(ids)) < len(ids):
            rows = np.unique(np.column_stack((ids, labels, vectors)), axis=0, return_index=True)[1]
        # A label, as its place among the tile's labels, is a coordinate like the others, and the first to cut by.
        self.names, places = np.unique(labels, return_inverse=True)
        points = np.column_stack((places.astype(np.int32), vectors))
        leaves = tile_order(points, rows)
        self.ids, self.labels, self.vectors = ids, places, vectors
        self.levels = [leaves]
        self.boxes = [np.stack([(points[rows].min(0), points[rows].max(0)) for rows in leaves])]
        while len(self.boxes[-1]) > 1:
            below = self.boxes[-1]
            starts = range(0, len(below), FANOUT)
            self.levels.append([np.arange(i, min(i + FANOUT, len(below))) for i in starts])
            self.boxes.append(np.stack([(below[i : i + FANOUT, 0].min(0), below[i : i + FANOUT, 1].max(0)) for i in starts]))

    def bounds(self, level: int, nodes: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest product that a query can have in each box."""
        low, high = self.boxes[level][nodes, 0, 1:], self.boxes[level][nodes, 1, 1:]
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return products(up, low) + products(down, high), products(up, high) + products(down, low)

    def search(
        self, queries: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool,
        own_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per query and window of scores (columns of ``low`` and ``high``) the first ``k``
        rows of the query's label, or of others: (query, window, id, score)."""
        place = np.minimum(np.searchsorted(self.names, labels), len(self.names) - 1)
        labels = np.where(self.names[place] == labels, place, -1)
        found = [[np.zeros(0, np.int64)] * 3 for _ in range(low.shape[1])]  # query, id, score
        least = low.copy()  # what a row must score by now
        order = count()
        top = len(self.levels) - 1
        everyone = np.arange(len(queries))
        queue = [(0, next(order), top, 0, *(b[:, 0] for b in self.bounds(top, np.array([0]), queries)))]
        while queue:
            _, _, level, node, lowest, highest = heapq.heappop(queue)
            first, last = self.boxes[level][node, :, 0]
            fits = (labels >= first) & (labels <= last) if same_label else ~((labels == first) & (first == last))
            wanted = everyone[fits & ((highest[:, None] >= least) & (lowest[:, None] <= high)).any(1)]
            if not len(wanted):
                continue
            inside = self.levels[level][node]
            if level:
                lowest, highest = self.bounds(level - 1, inside, queries)
                for i, child in enumerate(inside):
                    heapq.heappush(queue, (-int(highest[wanted, i].max()), next(order), level - 1, child, lowest[:, i], highest[:, i]))
                continue
            scores = products(queries[wanted], self.vectors[inside])
            allowed = (labels[wanted, None] == self.labels[inside]) == same_label
            if same_label:
                allowed &= own_ids[wanted, None] != self.ids[inside]
            for window, rows in enumerate(found):
                hits = allowed & (scores >= least[wanted, window, None]) & (scores <= high[wanted, window, None])
                if len(inside) > k and hits.sum() > 8 * k * len(hits):  # rows below the k-th of this leaf can't be among the first
                    kept = np.where(hits, scores, NONE)
                    hits &= kept >= np.partition(kept, -k, axis=1)[:, -k, None]
                query, row = np.nonzero(hits)
                if len(query):
                    new = wanted[query], self.ids[inside[row]], scores[query, row]
                    found[window] = rows = first_of_each(*map(np.concatenate, zip(rows, new, strict=True)), k)
                    full = np.flatnonzero(np.bincount(rows[0], minlength=len(queries)) == k)
                    ends = np.searchsorted(rows[0], full, "right") - 1
                    least[full, window] = np.maximum(least[full, window], rows[2][ends])
        windows = np.repeat(np.arange(len(found)), [len(rows[0]) for rows in found])
        query, ids, scores = (np.concatenate(column) for column in zip(*found, strict=True))
        return query, windows, ids, scores


def first_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The first ``k`` rows of each query, by descending score, then ascending id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query, "left") < k
    return [query[kept], ids[kept], scores[kept]]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and v (integers) of the rows that have an id, a label and only finite components."""
    component = lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x.cast("double") * SCALE))).cast("int")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.transform("embedding", component).alias("v")
    )


def tiled(vectors: DataFrame) -> DataFrame:
    """``whole_vectors`` with their tile, padded with zeros to one length and stored."""
    rows, length = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    parallel = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = max(-(-rows // TILE), min(parallel, -(-rows // SMALLEST_TILE)), 1)
    padded = F.concat("v", F.array_repeat(F.lit(0), F.lit(length or 0) - F.size("v")))
    ranges = ["label", F.get("v", F.lit(0)), F.get("v", F.lit(1)), "vec_id"]
    dealt = vectors.withColumn("v", padded).repartitionByRange(tiles, *ranges)
    return stage_table(dealt.withColumn("tile", F.spark_partition_id()), "vector-tiles")


def search_tiles(tiles: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows in each tile for every row of ``anchors``(tile, vec_id, label, v,
    windows): anchor_id, window, vec_id, score.

    A tile's vectors come first in its task and stay there; its anchors stream past them."""
    columns = ["tile", "vec_id", "label", "v", "windows"]
    windows = "array<struct<low:bigint,high:bigint>>"
    members = tiles.withColumn("windows", F.lit(None).cast(windows))
    number = tiles.agg(F.coalesce(F.max("tile"), F.lit(0)) + 1).first()[0]
    both = members.select(*columns).unionByName(anchors.select(*columns)).withColumn("asks", F.col("windows").isNotNull())
    dealt = both.repartitionById(number, "tile").sortWithinPartitions("tile", "asks", "label")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, parts, tree = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["tile", "asks"], sort=True):
                if key[0] != tile:
                    tile, parts, tree = key[0], [], None
                if not key[1]:
                    parts.append((rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["v"])))
                    continue
                if tree is None:
                    tree, parts = BoxTree(*map(np.concatenate, zip(*parts, strict=True))), []
                for i in range(0, len(rows), QUERIES):
                    asked = rows.iloc[i : i + QUERIES]
                    ids = asked["vec_id"].to_numpy()
                    # Anchors with fewer windows than others get some that no score is in.
                    most = max(map(len, asked["windows"]))
                    limits = np.array([[(w["low"], w["high"]) for w in ws] + [(1, 0)] * (most - len(ws)) for ws in asked["windows"]])
                    query, window, found, scores = tree.search(
                        np.stack(asked["v"]), asked["label"].to_numpy(), limits[:, :, 0], limits[:, :, 1], k, same_label, ids
                    )
                    yield pd.DataFrame({"anchor_id": ids[query], "window": window, "vec_id": found, "score": scores})

    return dealt.mapInPandas(search, "anchor_id long, window int, vec_id long, score long")


def first_rows(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor and window over all tiles, with their rank."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of other labels that score from ``lowest_percent`` of the positive's
    score up to all of it.

    ``vectors`` has vec_id, label and embedding.  Rows with a null in any of them, or a
    component that is null or not finite, take no part; vectors of unlike lengths are
    padded with zeros.  Equal rows count once; a vec_id should have one row otherwise.
    All rows are searched, for all anchors.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score."""
    tiles = tiled(whole_vectors(vectors))
    anchors = tiles.where(is_anchor).drop("tile").dropDuplicates(["vec_id"])
    any_score = F.array(F.struct(F.lit(NONE + 1).alias("low"), F.lit(-NONE - 1).alias("high")))
    holders = tiles.select("tile", "label").distinct()
    near = search_tiles(tiles, anchors.join(holders, "label").withColumn("windows", any_score), positives, True)
    near = stage_table(first_rows(near, positives), "positives")

    # The window of a positive: its score and the least that a negative may have.
    lowest = F.ceil(F.col("score").cast("decimal(20,0)") * lowest_percent / 100).cast("long")
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", lowest.alias("low"), F.col("score").alias("high")))).alias("w")
    )
    windows = F.transform("w", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high")))
    every_tile = F.explode(F.sequence(F.lit(0), F.lit(tiles.agg(F.coalesce(F.max("tile"), F.lit(0))).first()[0])))
    placed = anchors.join(asked, "vec_id").select("vec_id", "label", "v", windows.alias("windows"), every_tile.alias("tile"))
    hard = first_rows(search_tiles(tiles, placed, negatives, False), negatives)
    chosen = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
