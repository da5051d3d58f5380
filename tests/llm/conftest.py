"""Documents with every oddity that an operator must take."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string, _times int, node string"
# Made-up texts: copies, near copies, nulls, no words, other scripts and one very long text.
WORDS = [f"word{i}" for i in range(120)]
TEXTS = [
    " ".join(WORDS),
    " ".join(WORDS).replace(" ", "\n\t", 5),
    " ".join(WORDS[:-1] + ["changed"]),
    None,
    "",
    " \n\t ",
    "one",
    "One",
    "日本語のテキスト 🙂 naïve café",
    "12 34 --- 56",
    " ".join(f"w{i % 7919}" for i in range(60_000)),
    "The quick brown fox, it's said, jumps over\n\nthe lazy dog .  ",
]


def rows(texts=TEXTS, first=0):
    langs, sources = ["en", None, "de"], ["a", "b", None, "c"]
    return [
        (first + i, t, langs[i % 3], sources[i % 4], None, "x", i, None) for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def docs(spark):
    """The odd texts, one row of them twice."""
    return spark.createDataFrame(rows() + rows()[:1], DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
