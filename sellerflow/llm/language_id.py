"""Language of a text by cross-parsing against labelled text.

Each language has a suffix automaton of some labelled text.  A text is parsed
into the longest phrases that the automaton knows, one after the other.  The
language that needs the fewest phrases, for the size of its sample, wins.

The sample is the only bounded part: at most ``sample_docs`` hash-chosen
documents and ``sample_chars`` characters per language.  Every text is parsed
whole.  Texts of a batch are parsed side by side, in stretches of ``STRETCH``
characters, with one step of all automata per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
STRETCH = 512
# Texts parsed side by side, in characters: bounds the memory of a task.
SIDE_BY_SIDE = 2_000_000
# Marks a step that began a new phrase.
NEW_PHRASE = np.int32(1 << 30)


def suffix_automaton(codes: list[int], letters: int) -> np.ndarray:
    """Transitions (state, letter) -> state of the suffix automaton of ``codes``.

    Where the automaton has no transition a phrase ends: the entry is the state
    after the letter alone, marked with NEW_PHRASE."""
    steps, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and code not in steps[p]:
            steps[p][code] = state
            p = link[p]
        if p >= 0:
            q = steps[p][code]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and steps[p].get(code) == q:
                    steps[p][code] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    table = np.empty((len(steps), letters), np.int32)
    table[:] = [steps[0].get(code, 0) for code in range(letters)]
    table |= NEW_PHRASE
    for state, out in enumerate(steps):
        if out:
            table[state, list(out)] = list(out.values())
    return table


class Model:
    """Suffix automata of several languages over one alphabet.

    Letters outside the alphabet (its ``size`` most frequent characters, in lower
    case) share one code."""

    def __init__(self, samples: dict[str, str], size: int = 63):
        self.languages = sorted(samples)
        texts = {name: self._fold(text) for name, text in samples.items()}
        letters, counts = np.unique(np.concatenate([self._points(t) for t in texts.values()] or [[]]), return_counts=True)
        self.alphabet = np.sort(letters[np.argsort(-counts, kind="stable")][:size]).astype(np.int64)
        self.letters = size + 1
        tables = [suffix_automaton(self.codes(texts[name]).tolist(), self.letters) for name in self.languages]
        self.starts = np.cumsum([0] + [len(t) for t in tables])[:-1].astype(np.int32)
        self.table = np.concatenate([t + s for t, s in zip(tables, self.starts, strict=True)]).ravel() if tables else np.empty(0, np.int32)
        # A phrase of a larger sample is longer by chance: its position costs log(size).
        self.costs = np.log([max(2, len(texts[name])) for name in self.languages])

    @staticmethod
    def _fold(text: str) -> str:
        return " ".join(text.lower().split())

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")

    def codes(self, text: str) -> np.ndarray:
        lookup = np.zeros(0x3000, np.uint8)
        near = self.alphabet[self.alphabet < 0x3000]
        lookup[near] = np.arange(1, len(near) + 1)
        points = self._points(text)
        codes = lookup[np.minimum(points, 0x2FFF)]
        far = np.flatnonzero(points >= 0x2FFF)
        if len(far):
            at = np.minimum(np.searchsorted(self.alphabet, points[far]), len(self.alphabet) - 1)
            codes[far] = np.where(self.alphabet[at] == points[far], at + 1, 0)
        return codes

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases of each text (row) in each language (column)."""
        codes = [self.codes(self._fold(t)) for t in texts]
        parts = [-(-len(c) // STRETCH) for c in codes]
        owner = np.repeat(np.arange(len(texts)), parts)
        text_codes = np.zeros((len(owner), STRETCH), np.uint8)
        lengths = np.full(len(owner), STRETCH)
        at = 0
        for c, n in zip(codes, parts, strict=True):
            if n:
                text_codes[at : at + n].ravel()[: len(c)] = c
                lengths[at + n - 1] = len(c) - STRETCH * (n - 1)
                at += n
        # Longest stretches first: those still running are always a prefix.
        order = np.argsort(-lengths, kind="stable")
        steps, lengths, owner = text_codes[order].T.astype(np.int32, order="C"), lengths[order], owner[order]
        running = len(owner) - np.searchsorted(lengths[::-1], np.arange(STRETCH), side="right")
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for k, start in enumerate(self.starts):
            state = np.full(len(owner), start, np.int32)
            found = np.zeros(len(owner), np.int32)
            for position in range(STRETCH):
                n = running[position]
                if not n:
                    break
                step = self.table[state[:n] * np.int32(self.letters) + steps[position, :n]]
                found[:n] += step >> 30
                state[:n] = step & (NEW_PHRASE - 1)
            counts[:, k] = np.bincount(owner, found, len(texts))
        return counts + 1

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the share by which the winner needs fewer
        phrases than the next language, from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        costs = self.phrases(texts) * self.costs
        best = costs.argmin(axis=1)
        ranked = np.sort(costs, axis=1)
        score = 1 - ranked[:, 0] / ranked[:, 1] if costs.shape[1] > 1 else np.ones(len(texts))
        return [self.languages[b] for b in best], score


def learn_languages(labelled: DataFrame, sample_docs: int = 100, sample_chars: int = 40_000) -> Model:
    """Fits a model on ``labelled(doc_id, text, lang)``; rows without a text or lang don't count.

    Per language, at most ``sample_docs`` documents chosen by a hash of their id are
    read, and at most ``sample_chars`` characters of them, spread over all of them.  What
    is taken of a text begins at a hashed place in it and goes on at its beginning."""
    narrow = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = narrow.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sample_docs)
    ids = [row.doc_id for row in chosen.collect() if row.doc_id is not None]
    texts: dict[str, list[str]] = {}
    rows = labelled.where(F.col("doc_id").isin(ids)).where("lang IS NOT NULL AND text IS NOT NULL")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text"), F.lit(1))).cast("int")
    turned = F.concat(F.substring("text", start + 1, F.lit(sample_chars)), F.lit("\n"), F.substring("text", F.lit(1), start))
    for row in sorted(rows.select("doc_id", "lang", F.substring(turned, 1, sample_chars).alias("text")).collect()):
        texts.setdefault(row.lang, []).append(row.text)
    samples = {}
    for lang, found in texts.items():
        each = sample_chars // len(found)
        samples[lang] = "\n".join(text[: max(each, 1)] for text in found)
    return Model(samples)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs(doc_id, text, ...)`` as doc_id, lang_pred and score (0 to 1).

    A text that is null or has no letter is "und" with score 0.  Only the two
    columns are read; each row is judged by itself."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if t and any(map(str.isalpha, t)) else None for t in batch["text"]]
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            group, size = [], 0
            for i, text in enumerate([*texts, None]):
                if text:
                    group.append(i)
                    size += len(text)
                if group and (size >= SIDE_BY_SIDE or i == len(texts)):
                    langs[group], scores[group] = shared.value.predict([texts[g] for g in group])
                    group, size = [], 0
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": langs, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(identify, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def known_language_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without texts in which no language can be told, all columns as they were."""
    known = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select("doc_id")
    return docs.join(known, "doc_id", "left_semi")
