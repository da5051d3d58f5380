"""Text quality by regularised quadratic discriminant analysis.

Good and poor documents are two normal distributions over transformed statistics
of a text, such as the share of symbols among its characters.  Each class has its own
covariance, shrunk so that few labels suffice; a document's score weighs its two
densities.
"""

from __future__ import annotations

import operator
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Character classes: what a character does in a text.
BLANK, LINE_END, LETTER, CAPITAL, DIGIT, CLOSING, SYMBOL = range(7)
CLASSES = 7
CLOSING_MARKS = ".,;:!?…。、！？"
STATISTICS = (
    "words", "word_length", "capitals", "digits", "closing_marks", "symbols", "line_length",
    "runs_of_closing_marks", "runs_of_symbols", "symbols_alone", "capitals_in_words", "unclosed_lines", "doubled_words",
)
# Every text is measured as if it followed this, so that a few words are no extreme.
PLAIN = "This is a plain sentence, and its 12 words say very little.\n"
# Share of the average variance in each shrunk covariance.
SHRINKAGE = 0.05
PIECE = 1 << 20
_classes: np.ndarray | None = None


def character_classes() -> np.ndarray:
    """The class of every code point, made once per worker."""
    global _classes
    if _classes is None:
        by_category = {"Lu": CAPITAL, "Lt": CAPITAL, "Nd": DIGIT, "Nl": DIGIT, "No": DIGIT, "Zs": BLANK, "Zl": LINE_END, "Zp": LINE_END}
        first = {"L": LETTER, "M": LETTER, "C": BLANK}
        found = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
        for code in range(sys.maxunicode + 1):
            category = unicodedata.category(chr(code))
            found[code] = by_category.get(category, first.get(category[0], SYMBOL))
        found[[ord(c) for c in CLOSING_MARKS]] = CLOSING
        found[[10, 11, 12, 13]] = LINE_END
        _classes = found
    return _classes


def follow_ups(text: str) -> np.ndarray:
    """How often a character of class b (column) follows one of class a (row), with a
    line end before and after the text; counted in pieces, so that memory stays small."""
    total, last = np.zeros(CLASSES * CLASSES, np.int64), [LINE_END]
    for begin in range(0, len(text), PIECE):
        codes = np.frombuffer(text[begin : begin + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = np.concatenate((last, character_classes()[codes])).astype(np.uint8)
        total += np.bincount(kinds[:-1] * np.uint8(CLASSES) + kinds[1:], minlength=CLASSES * CLASSES)
        last = kinds[-1:]
    total[int(last[0]) * CLASSES + LINE_END] += 1
    return total.reshape(CLASSES, CLASSES)


def text_statistics(text: str | None) -> np.ndarray:
    """The values of ``STATISTICS``: logarithms of smoothed ratios, so that none is
    infinite; a null text counts as empty."""
    text = PLAIN + (text or "")
    pairs = follow_ups(text)
    of = pairs.sum(0)
    between, within = slice(BLANK, LINE_END + 1), slice(LETTER, CLASSES)
    words = pairs[between, within].sum()
    characters = of[within].sum()
    lines = pairs[within, LINE_END].sum() + pairs[BLANK, LINE_END]
    split = text.split()
    doubled = sum(map(operator.eq, split, split[1:]))
    ratios = (
        (words, 1),
        (characters, words),
        (of[CAPITAL], characters),
        (of[DIGIT], characters),
        (of[CLOSING], words),
        (of[SYMBOL], words),
        (words, lines),
        (pairs[CLOSING, CLOSING], words),
        (pairs[SYMBOL, SYMBOL], words),
        (pairs[between, SYMBOL].sum(), words),
        (pairs[CAPITAL, CAPITAL], characters),
        (pairs[LETTER, LINE_END] + pairs[CAPITAL, LINE_END], lines),
        (doubled, words),
    )
    return np.array([np.log((a + 0.5) / (b + 1)) for a, b in ratios])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and its text's statistics, a row per row of ``docs(doc_id, text)``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [text_statistics(t) for t in batch["text"]]})

    kept = docs.select("doc_id", "text")
    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInPandas(measure, f"doc_id {id_type}, x array<double>")


@dataclass
class QualityModel:
    """Of each class, poor and good: its mean, the inverse of its covariance's Cholesky
    factor, and the logarithm of its prior times that factor's determinant."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability that documents with the statistics ``x`` are good."""
        from_poor, from_good = (np.square((x - m) @ f.T).sum(1) for m, f in zip(self.means, self.factors, strict=True))
        odds = (from_good - from_poor) / 2 + self.constants[0] - self.constants[1]
        return 1 / (1 + np.exp(np.clip(odds, -500, 500)))


def learn_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """A model from ``labelled(x, quality)``: statistics of documents and 1 for good or 0 for poor.

    All rows with a label count; Spark sums them, so the driver gets two rows however
    many there are.  A class without rows has the moments of the other, so that scores
    are its smoothed share."""
    size = len(STATISTICS)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.col("x")[i] for i in range(size)]
    rows = labelled.where("quality IN (0, 1)").groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in upper]).alias("products"),
    ).collect()
    moments = {}
    for row in rows:
        mean, square = np.array(row.sums) / row.n, np.zeros((size, size))
        for (i, j), total in zip(upper, row.products, strict=True):
            square[i, j] = square[j, i] = total / row.n
        moments[row.quality] = row.n, mean, square - np.outer(mean, mean)
    total = sum(n for n, _, _ in moments.values())
    # Statistics are weighed by their spread within the classes.
    pooled = sum((n * np.diag(c) for n, _, c in moments.values()), np.zeros(size)) / max(total, 1)
    spread = np.sqrt(np.maximum(pooled, 1e-6))
    model = QualityModel([], [], [])
    for quality in (0, 1):
        n, mean, covariance = moments.get(quality) or (0, *moments.get(1 - quality, (0, np.zeros(size), np.eye(size)))[1:])
        scaled = covariance / np.outer(spread, spread)
        average = max(np.trace(scaled) / size, 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * scaled + shrinkage * average * np.eye(size))
        model.means.append(mean)
        model.factors.append(np.linalg.inv(factor) / spread)
        model.constants.append(float(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum()))
    return model


def score_quality(statistics: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on)
    for each row of ``document_statistics``."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.scores(np.stack(batch["x"])) if len(batch) else np.zeros(0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    id_type = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInPandas(judge, f"doc_id {id_type}, score double, predicted int")
