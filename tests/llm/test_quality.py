"""The quality classifier on odd rows, made-up classes and held-out labels."""

from __future__ import annotations

import os

import numpy as np

from sellerflow.llm.quality import STATISTICS, document_statistics, follow_ups, learn_quality, score_quality, text_statistics
from sellerflow.llm.queries import quality_scores


def labelled(spark, x, quality):
    return spark.createDataFrame([(r.tolist(), q) for r, q in zip(x, quality)], "x array<double>, quality int")


def test_model_equals_moments_of_each_class(spark):
    rng = np.random.default_rng(1)
    quality = np.arange(600) % 3 // 2
    x = rng.normal(size=(600, len(STATISTICS))) * (1 + quality[:, None]) + quality[:, None]
    model = learn_quality(labelled(spark, x, quality.tolist()), shrinkage=0.0)
    density = []
    for q in (0, 1):
        mean, covariance = x[quality == q].mean(0), np.cov(x[quality == q].T, bias=True)
        away = x - mean
        spread = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        density.append(np.log(((quality == q).sum() + 1) / 602) - 0.5 * (spread + np.linalg.slogdet(covariance)[1]))
    assert np.allclose(model.scores(x), 1 / (1 + np.exp(density[0] - density[1])))


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Some words, 12 of them!\n\n" * 50
    whole = follow_ups(text)
    monkeypatch.setattr("sellerflow.llm.quality.PIECE", 7)
    assert (follow_ups(text) == whole).all() and whole.sum() == len(text) + 1


def test_odd_rows_and_missing_labels(spark, docs, no_docs):
    statistics = document_statistics(docs)
    for labels in ([], [1], [0, 0]):
        x = np.stack([text_statistics("Some text.")] * len(labels)) if labels else np.zeros((0, len(STATISTICS)))
        rows = score_quality(statistics, learn_quality(labelled(spark, x, labels))).collect()
        assert len(rows) == docs.count()
        share = (sum(labels) + 1) / (len(labels) + 2)
        assert all(abs(r.score - share) < 1e-9 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert score_quality(document_statistics(no_docs), learn_quality(labelled(spark, np.zeros((0, 1)), []))).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.98
