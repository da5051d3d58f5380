"""Near duplicates: an exact Jaccard join on word shingles by T-occurrence search.

Two documents that share enough must occur together in at least T of the
inverted lists of their shingles.  So the longest lists can be set aside: a
partner shows up in the short ones, and the long ones are only probed for it.

1. Each text becomes its number of shingles, a key of the whole set and a
   sketch: its ``SKETCH`` smallest shingle hashes.  Equal sets become one.
2. Partners share at least ``SHARED`` hashes of their sketches (see
   ``required``), so each document leaves out its ``SHARED`` - 1 most frequent
   ones.  What remains and occurs elsewhere connects it to candidate groups;
   passages that many documents share don't, since their lists are long.
3. Within a group the search runs over the inverted lists of the whole sets and
   gives exact overlaps (``linked``).  A group too large for one task is dealt to
   blocks, and each two blocks are searched together (``search_units``).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.components import connected_components
from sellerflow.llm.shingles import WordHasher, shingle_sets
from sellerflow.session import stage_table

SKETCH = 48
SHARED = 20
# Bits of the filter that keeps most texts without candidates from being shuffled: this
# many for each set in a candidate group, up to a bound on what is broadcast (64 MB).
BITS_PER_NODE = 64
MOST_BITS = 1 << 29
# Shingles in a block of a candidate group; a task holds two blocks (about 400 MB).
BLOCK = 4_000_000


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, set_key (128 bits; null for no shingle) and sketch per row."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            sets = shingle_sets(hasher, batch["text"].tolist(), width)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_shingles": [len(s) for s in sets],
                    "set_key": keys,
                    "sketch": [s[:SKETCH].view(np.int64) for s in sets],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, sketch array<long>"
    )


def required(n: Column, percent: int) -> Column:
    """Sketch hashes that a document of ``n`` shingles shares with any partner.

    While the sketches hold both sets whole, that is the overlap itself.  For larger
    sets the ``SKETCH`` smallest hashes of the union are a random sample of it: at 80 %
    fewer than ``SHARED`` of them are common once in a thousand million borderline pairs."""
    whole = SKETCH * percent // 100
    return F.when(n <= whole, F.ceil(n * percent / 100)).otherwise(SHARED * percent // 80)


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """node and component: groups that no link leaves, of ``sets(node, n_shingles, sketch)``."""
    tokens = sets.select("node", "n_shingles", F.explode("sketch").alias("token"))
    lists = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    shared = (
        tokens.join(lists, "token")
        .groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("length", "token"))).alias("lists"))  # at most SKETCH
    )
    size = F.least("n_shingles", F.lit(SKETCH))
    alone = size - F.size("lists")
    short = F.greatest(size - required(F.col("n_shingles"), percent) + 1 - alone, F.lit(0)).cast("int")
    kept = stage_table(
        shared.select("node", F.explode(F.slice("lists", F.lit(1), short)).alias("list")).select("node", "list.token"),
        "short-lists",
    )
    hubs = kept.groupBy("token").agg(F.min("node").alias("hub"))
    return connected_components(kept.join(hubs, "token").select(F.col("node").alias("a"), F.col("hub").alias("b")))


class InvertedLists:
    """shingle -> the sets that hold it, ascending."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        self.tokens, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def occurring(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets that share at least ``least`` shingles with ``query``, and how many.

        The longest lists are set aside; the short ones are merged, and what occurs in
        them often enough is looked up in the long ones by binary search."""
        at = np.searchsorted(self.tokens, query)
        starts, ends = self.starts[at], self.ends[at]
        by_length = np.argsort(ends - starts, kind="stable")
        longest = int(ends[by_length[-1]] - starts[by_length[-1]])
        # More lists set aside: less to merge, but more candidates to look up.
        aside = min(least - 1, int(least / (0.01 * math.log(longest + 1) + 1)))
        short, long = by_length[: len(query) - aside], by_length[len(query) - aside :]
        merged = np.concatenate([self.owners[a:b] for a, b in zip(starts[short], ends[short], strict=True)])
        counts = np.bincount(merged, minlength=len(self.sets))
        found = np.flatnonzero(counts >= least - aside)
        counts = counts[found]
        for a, b in zip(starts[long], ends[long], strict=True):
            holders = self.owners[a:b]
            place = np.minimum(np.searchsorted(holders, found), b - a - 1)
            counts += holders[place] == found
        enough = counts >= least
        return found[enough], counts[enough]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected to by links.

    Sets link when 100 * common >= ``percent`` * all of their shingles.  Distance (the
    share of shingles not common) obeys the triangle inequality: once a search from
    one set has found everything up to twice the allowed distance, sets that link to
    it need no search of their own if nothing outside the component is near enough."""
    n = len(sets)
    labels = np.arange(n)
    if n == 1:
        return labels
    lists, open_ = InvertedLists(sets), np.ones(n, bool)
    reach = 1 - percent / 100
    wide = max(2 * percent - 100, 1)
    for i in range(n):
        if not open_[i]:
            continue
        if not labels.any():
            break
        found, common = lists.occurring(sets[i], max(1, -(-wide * len(sets[i]) // 100)))
        union = len(sets[i]) + lists.sizes[found] - common
        near = found[100 * common >= percent * union]
        joined = np.unique(labels[near])
        labels[np.isin(labels, joined)] = joined[0]
        distance = 1 - common / union
        outside = distance[labels[found] != labels[i]]
        nearest = min(outside.min(initial=1.0), 1 - wide / 100)
        open_[near[distance[np.isin(found, near)] + reach < nearest - 1e-9]] = False
        open_[i] = False
    return labels


def search_units(groups: DataFrame, sets: DataFrame, block: int) -> DataFrame:
    """node and unit (group, x, y) for each search that a node of ``groups(node, group)`` takes part in.

    A group of up to ``block`` shingles is one unit.  A larger one is dealt to blocks of
    about that size, and each two of them, x and y, are a unit: any two nodes meet."""
    sized = groups.join(sets.select("node", "n_shingles"), "node")
    large = (
        sized.groupBy("group")
        .agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
        .where("blocks > 1")
    )
    # Each row of it stands for more than ``block`` shingles, so it is small for any input.
    dealt = groups.join(F.broadcast(large), "group", "left")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    unit = lambda x, y: F.struct("group", x.cast("int").alias("x"), y.cast("int").alias("y"))
    pairs = F.transform(others, lambda other: unit(F.least(own, other), F.greatest(own, other)))
    whole = F.array(unit(F.lit(0), F.lit(0)))
    return dealt.select("node", F.explode(F.when(F.col("blocks").isNull(), whole).otherwise(pairs)).alias("unit"))


def only_nodes(texts: DataFrame, nodes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``texts`` without most rows whose node is not in ``nodes``, and without a shuffle.

    The hashes of the nodes are set in bitmaps, which go to every task.  Beyond
    ``most_bits`` the filter fills up: more rows pass, but none is lost."""
    bits = min(most_bits, 1 << (BITS_PER_NODE * nodes.count()).bit_length())
    slot = F.pmod(F.xxhash64("node"), F.lit(bits))
    place = F.bitmap_bit_position(slot)
    bitmaps = nodes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "bucket")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bucket", "bitmap")


def link_groups(members: DataFrame, percent: int, width: int) -> DataFrame:
    """node and component within each group of ``members(group, node, text)``."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        group, nodes, sets = None, [], []

        def flush() -> pd.DataFrame:
            order = np.argsort(nodes, kind="stable")  # so that the first is the smallest
            ordered = np.array(nodes, np.int64)[order]
            labels = linked([sets[i] for i in order], percent)
            return pd.DataFrame({"node": ordered, "component": ordered[labels]})

        for batch in batches:
            for this, node, found in zip(
                batch["group"], batch["node"], shingle_sets(hasher, batch["text"].tolist(), width), strict=True
            ):
                if this != group and nodes:
                    yield flush()
                    nodes, sets = [], []
                group = this
                nodes.append(node)
                sets.append(found)
        if nodes:
            yield flush()

    return (
        members.select("group", "node", "text")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInPandas(link, "node long, component long")
    )


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, block: int = BLOCK) -> DataFrame:
    """Groups of documents connected by links, over every whole text of ``docs(doc_id, text)``.

    Two documents link when at least ``percent`` % of all their distinct ``width``-word
    shingles are common to both.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.  A text with fewer words is one shingle; a null
    text or one without words has none and links with nothing.  Rows without an id get
    the component of the texts equal to theirs.  Rows that repeat an id count as one
    document; other columns are not read.  ``block`` bounds the shingles that a task
    searches at once, and changes no result."""
    signed = stage_table(signatures(docs, width), "signatures")
    sets = (
        signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("node"),
            F.first("n_shingles").alias("n_shingles"),
            F.min_by("sketch", "doc_id").alias("sketch"),
        )
    )
    groups = candidate_groups(sets, percent).withColumnsRenamed({"component": "group"})
    texts = only_nodes(docs.select(F.col("doc_id").alias("node"), "text"), groups.select("node"))
    units = search_units(groups, sets, block).select("node", F.xxhash64("unit").alias("group"))
    links = link_groups(texts.join(units, "node"), percent, width)
    # A node of several units has a component in each: what they share is one.
    links = connected_components(links.select(F.col("node").alias("a"), F.col("component").alias("b")))
    keys = (
        sets.select("set_key", "node")
        .join(links, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component"))
    )
    return signed.join(keys, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near duplicates, all columns as
    they were.  Rows without an id are dropped."""
    kept = near_duplicates(docs, percent).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
