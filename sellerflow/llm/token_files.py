"""Token ids in files of 64-bit words (Simple-8b), read back whole or in part.

The files are a Parquet table with a row per block of consecutive documents:

* ``part``, ``block``: the order of the blocks;
* ``start``: ids of the part before the block;
* ``doc_ids``, ``n_tokens``: the block's documents and their numbers of ids;
* ``words``: little-endian 64-bit words.  The top 4 bits select how many ids a
  word holds, and in how many bits each (``LAYOUTS``), lowest first;
* ``escaped``: ids too wide to pack well, in order, in 4 bytes each; ``ESCAPE`` stands for each
  of them in the words;
* ``offsets``: ids before every ``STRIDE``-th word, so that a reader can decode
  any stretch of words by itself.

Spark's committer writes the files, so a lost executor leaves no half block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerflow.llm.encoder import Encoder, tokenizer_definition

# (ids per word, bits per id) by selector.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = (1 << 15) - 1
STRIDE = 128
# The layout with the fewest bits that hold a value.
NARROWEST = np.searchsorted([(1 << bits) - 1 for _, bits in LAYOUTS], np.arange(ESCAPE + 1)).astype(np.uint8)
BLOCK_IDS = 1 << 18
BLOCKS = (
    "part int, block int, start long, doc_ids array<long>, n_tokens array<long>, "
    "words binary, escaped binary, offsets array<long>"
)


def pack_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, escaped ids and offsets of a run of ids."""
    wide = ids >= ESCAPE
    escaped, values = ids[wide], np.where(wide, ESCAPE, ids).astype(np.uint16)
    n = len(values)
    # For each id: the layout that packs most ids from there on.  widest[i] is the
    # narrowest layout for the ids i to i + span - 1, from the maxima of two shorter spans.
    chosen = np.full(n, len(LAYOUTS) - 1, np.uint8)
    widest, span = NARROWEST[values], 1
    for selector in range(len(LAYOUTS) - 2, -1, -1):
        count, bits = LAYOUTS[selector]
        if count > n:
            break
        while span < count:
            step = min(span, count - span)
            widest, span = np.maximum(widest[: len(widest) - step], widest[step:]), span + step
        if bits <= 15:
            fits = widest <= selector
            chosen[: len(fits)][fits] = selector
    short = [n - i for i in range(min(n, 3), 0, -1)]  # ends that fewer than four ids reach
    for i in short:
        if LAYOUTS[chosen[i]][0] == 1 and n - i > 1:
            chosen[i] = len(LAYOUTS) - (n - i)
    counts = np.array([c for c, _ in LAYOUTS], np.uint8)
    step, at, begins = counts[chosen].tobytes(), 0, []
    while at < n:
        begins.append(at)
        at += step[at]
    begins = np.array(begins, np.int64)
    selectors = chosen[begins]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selectors == selector)
        for k in range(count if len(mine) else 0):
            words[mine] |= values[begins[mine] + k].astype(np.uint64) << np.uint64(bits * k)
    return words, escaped, begins[::STRIDE]


def unpack_words(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of a run of whole words, as unsigned 32-bit integers."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS])[selectors]
    begins = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selectors == selector)
        for k in range(count if len(mine) else 0):
            ids[begins[mine] + k] = words[mine] >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)
    ids[ids == ESCAPE] = escaped
    return ids.astype("<u4")


def write_token_files(
    docs: DataFrame, path: str, end_id: int = 0, definition: str | None = None
) -> None:
    """Writes the ids of ``docs(doc_id, text)`` to the folder ``path``, which must be new.

    Documents are in ascending order of doc_id (null first), each with ``end_id``
    at its end; a null or empty text is that one id.  Only the two columns are
    read, and repeated rows are written each time."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(definition or tokenizer_definition()))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, size = [], [], 0

        def flush() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            words, escaped, offsets = pack_words(ids)
            lengths = [len(t) // 4 for t in texts]
            row = (part, block, start, doc_ids, lengths, words.astype("<u8").tobytes(), escaped.astype("<u4").tobytes(), offsets)
            return pd.DataFrame([row], columns=[field.split()[0] for field in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.value.encode_all(list(batch["text"])), strict=True):
                ids += end
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield flush()
                    block, start = block + 1, start + size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document of a folder of token files: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    stored = spark.read.schema(BLOCKS).parquet(path)
    # One row per file: a file holds one part.
    parts = stored.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = unpack_words(np.frombuffer(row.words, "<u8"), np.frombuffer(row.escaped, "<u4")).tobytes()
                lengths = np.asarray(row.n_tokens, np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, "Int64"),
                        "start": row.base + row.start + ends - lengths,
                        "n_tokens": lengths,
                        "ids": [ids[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)],
                    }
                )

    # One small row per file, so that the blocks themselves need no shuffle.
    return stored.join(F.broadcast(bases), "part").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of ``read_token_files``."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
