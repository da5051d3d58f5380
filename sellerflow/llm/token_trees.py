"""Token counts that survive edits.

A document keeps a segment tree over stretches of pre-tokens: each leaf has the
characters and the tokens of one stretch, each inner node the sums below it.  An
edit finds its leaves by character position; only they and the context at their
edges are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sellerflow.llm.encoder import WORD_CUT, Encoder, tokenizer_definition

# Characters of a leaf, about.
LEAF = 256
TREE = "chars array<long>, tokens array<long>"


def stretches(text: str) -> list[str]:
    """``text`` cut before blanks where a new pre-token always begins."""
    cuts, at = [0], LEAF
    while at < len(text) and (found := WORD_CUT.search(text, at)):
        cuts.append(found.start())
        at = found.start() + LEAF
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class TokenTree:
    """Sums of characters and tokens; node 1 is the root, node i has 2i and 2i + 1 below."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int64)
        sums[:, width : width + len(leaves)] = np.array(leaves, np.int64).reshape(-1, 2).T
        while width > 1:
            half = width // 2
            sums[:, half:width] = sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            width = half
        return cls(*sums)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position (the last one, at the end), and its start."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        chars_more, tokens_more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += chars_more
            self.tokens[node] += tokens_more
            node //= 2

    def leaves(self) -> list[tuple[int, int]]:
        half = len(self.chars) // 2
        return [(c, t) for c, t in zip(self.chars[half:].tolist(), self.tokens[half:].tolist(), strict=True) if c]

    def edit(self, text: str, start: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replaces ``removed`` characters of ``text`` from ``start`` on.

        Returns the new text and the number of characters encoded again.  Positions
        outside the text are moved to its edge."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        # A leaf begins with a blank and a visible character: an edit of either, or
        # right behind the last leaf's end, concerns the leaf before as well.
        first, begin = self.leaf_at(max(start - 2, 0))
        last, last_begin = self.leaf_at(end)
        stop = last_begin + int(self.chars[last])
        region = text[begin:start] + inserted + text[end:stop]
        parts = [(len(s), count(s)) for s in stretches(region)] if region else []
        if len(parts) <= last - first + 1:
            parts += [(0, 0)] * (last - first + 1 - len(parts))
            for node, part in zip(range(first, last + 1), parts, strict=True):
                self.set_leaf(node, *part)
        else:  # more leaves than before: new sums over old and new counts
            half = len(self.chars) // 2
            keep = lambda a, b: list(zip(self.chars[a:b].tolist(), self.tokens[a:b].tolist(), strict=True))
            grown = [leaf for leaf in keep(half, first) + parts + keep(last + 1, 2 * half) if leaf[0]]
            tree = TokenTree.of(grown)
            self.chars, self.tokens = tree.chars, tree.tokens
        return text[:start] + inserted + text[end:], len(region)


def count_tokens(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """``docs(doc_id, text, edits)`` with the tree of each text as ``chars`` and ``tokens``.

    A null text counts as empty.  The number of tokens is ``tokens[1]``."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(definition or tokenizer_definition()))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder.value.encode
        for batch in batches:
            trees = [
                TokenTree.of([(len(s), len(encode(s)) // 4) for s in stretches(text)] if text else [(0, 0)])
                for text in batch["text"]
            ]
            yield batch.assign(chars=[t.chars for t in trees], tokens=[t.tokens for t in trees])

    kept = docs.select("doc_id", "text", "edits")
    return kept.mapInPandas(build, f"doc_id long, text string, edits {kept.schema['edits'].dataType.simpleString()}, {TREE}")


def recount_tokens(counted: DataFrame, definition: str | None = None) -> DataFrame:
    """Applies ``edits``, an array of (start, removed, inserted), in order to rows of ``count_tokens``.

    Returns doc_id, the new text, its tree, and encoded_chars: the characters that had
    to be encoded.  Null edits, or a null inside one, change nothing there."""
    encoder = counted.sparkSession.sparkContext.broadcast(Encoder(definition or tokenizer_definition()))

    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = lambda s: len(encoder.value.encode(s)) // 4
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                tree, text, encoded = TokenTree(np.array(row.chars), np.array(row.tokens)), row.text or "", 0
                for edit in row.edits if row.edits is not None else ():
                    if edit is not None:
                        start, removed = (0 if pd.isna(edit[k]) else int(edit[k]) for k in ("start", "removed"))
                        text, more = tree.edit(text, start, removed, edit["inserted"] or "", count)
                        encoded += more
                rows.append((text, tree.chars, tree.tokens, encoded))
            out = pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded_chars"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return counted.mapInPandas(recount, f"doc_id long, text string, {TREE}, encoded_chars long")
