"""Mixing sources to target weights, cut at each source's exact budget.

Every document gets a hash-random key.  Ranges of the key split each source
into slices of about equal weight, whatever its size: sums per slice are added
up along the source, and each document's place within its slice completes its
place in the source.  No task sees more than one slice of a source, so one
source may hold most of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
# Key ranges per source: 2**12.
SLICE_BITS = 12


def match(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys``, where null equals null."""
    theirs = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    on = [left[k].eqNullSafe(theirs[f"{k}_right"]) for k in keys]
    return left.join(theirs, on).drop(*[f"{k}_right" for k in keys])


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words in the whole text; null: 0) of ``docs``."""
    words = F.regexp_count(F.col("text"), F.lit(WORD)).cast("long")
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).alias("size"))


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """source and weight for each row of ``sources(source)``: the weights repeat
    along the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle_column = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source", cycle_column[place % len(cycle)].alias("weight"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Targets of ``sources(source, source_size, weight)``, a row per source.

    All targets together are ``share`` times all sizes, split by weight.  A
    target stops at ``most`` times its source's size and the excess is shared
    again among the others.  That settles at one level of words per weight: the
    highest that is left when the sources are capped in the order in which they
    fill up."""
    cap = most * F.col("source_size")
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("cap", cap)
        .withColumn("level", left / weight_left)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", F.greatest("target", F.lit(0.0)).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs(doc_id, text, source)``; ``weights(source, weight)`` with positive
    weights, or null for a repeating 3, 1, 2.  Returns doc_id, source, size,
    source_size, target (of the source) and taken: whole epochs of the source
    first, then documents in key order up to the budget, whose last document is
    taken in part.  Null is a source of its own.  A document without words takes
    part with 0.  Repeated rows count as documents of their own; equal seeds give
    equal mixes."""
    sized = stage_table(word_counts(docs), "mix-sizes")
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "slice", F.shiftright("key", 64 - SLICE_BITS)
    )
    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    given = cycled_weights(sources.select("source")) if weights is None else weights
    targets = source_targets(match(sources, given.select("source", "weight"), "source"), share, most)
    along = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        "source", "slice", F.coalesce(F.sum("slice_size").over(along), F.lit(0)).alias("slice_start")
    )

    within = (
        Window.partitionBy("source", "slice")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = keyed.withColumn("place", F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("slice_start") - F.col("place")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return match(placed, match(starts, targets, "source"), "source", "slice").select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, as often as the mix takes them.

    Documents stay whole: the one at the edge of a budget is taken if at least
    half of it fits.  Rows without an id are dropped.  Options are those of
    ``mix_sources``."""
    times = "_times"
    while times in docs.columns:
        times += "_"
    copies = F.floor(F.max(F.col("taken") / F.col("size")) + 0.5).cast("int")
    taken = mix_sources(docs, **options).where("taken > 0").groupBy("doc_id").agg(copies.alias(times))
    repeated = docs.join(taken.where(F.col(times) > 0), "doc_id").withColumn(
        times, F.explode(F.sequence(F.lit(1), times))
    )
    return repeated.select(*docs.columns)
