"""Quality classifier from trusted examples and unlabelled text.

Trusted good documents are positives; everything else is unlabelled text that
holds both kinds. A linear model minimises the non-negative unbiased risk: the
risk of calling unlabelled text good, less the part that the hidden positives
account for, which may not fall below zero. That needs the share of good
documents among all, the class prior, estimated from the rated documents.

The model is fitted on a bounded sample and scores every text in one pass.
Features describe the text alone: how its bytes are distributed, and how often
its words and word pairs repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written
from urbanpulse.sources.tables import read_table

#: Documents in the training sample, for positives and for unlabelled text each.
SAMPLE_DOCUMENTS = 10_000
STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4
GOOD_FROM = 0.7


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the byte shares, shares of repeated words, and the length."""
    raw = (text or "").encode()
    words = raw.split()
    n = max(len(words), 1)
    pairs = set(zip(words, words[1:]))
    same = sum(map(bytes.__eq__, words, words[1:]))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(len(raw), 1)
    more = [len(set(words)) / n, len(pairs) / n, same / n, np.log1p(n) / 10]
    return np.concatenate([np.sqrt(shares), more]).astype(np.float32)


class QualityModel:
    """Weights of a logistic model on standardised text features."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float):
        self.prior = prior
        self.mean = unlabelled.mean(axis=0)
        self.scale = unlabelled.std(axis=0) + 1e-3
        good, mixed = self._standardised(positive), self._standardised(unlabelled)
        self.weights = np.zeros(good.shape[1], np.float32)
        moment, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, STEPS + 1):
            gradient = self._gradient(good, mixed) + WEIGHT_DECAY * self.weights
            moment = 0.9 * moment + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient ** 2
            self.weights -= LEARNING_RATE * (moment / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.hstack([scaled, np.ones((len(scaled), 1), np.float32)])

    def _gradient(self, good: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Gradient of the non-negative risk with the logistic loss."""
        good_score, mixed_score = good @ self.weights, mixed @ self.weights
        bad_risk = np.logaddexp(0, mixed_score).mean() - (
            self.prior * np.logaddexp(0, good_score).mean())
        bad = _sigmoid(mixed_score) @ mixed / len(mixed) - (
            self.prior * _sigmoid(good_score) @ good / len(good))
        if bad_risk < 0:  # fitted to noise: step back
            return -bad
        return bad - self.prior * _sigmoid(-good_score) @ good / len(good)

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._standardised(features) @ self.weights).astype(float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on ``doc_id`` and ``text`` of documents and on labels of ``quality`` 0 or 1.

    Only the labels' positives are examples; the zeros count for the prior alone.
    Samples are the documents with the smallest hashed ids. None without positives.
    """
    rated = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    prior = rated.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    order = F.xxhash64("doc_id")
    ids = documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    good = ids.join(rated.filter("quality = 1").select("doc_id").distinct(), "doc_id")
    sampled = written(
        good.orderBy(order).limit(SAMPLE_DOCUMENTS).withColumn("good", F.lit(True)).union(
            ids.orderBy(F.xxhash64("doc_id", F.lit(1))).limit(SAMPLE_DOCUMENTS).withColumn(
                "good", F.lit(False))), "quality-sample")
    rows = (documents.join(F.broadcast(sampled), "doc_id")  # twice SAMPLE_DOCUMENTS ids at most
            .select("good", _features("text").alias("features")).toPandas())
    features = np.array(rows["features"].tolist(), np.float32).reshape(len(rows), -1)
    chosen = rows["good"].to_numpy(bool)
    if not chosen.any() or chosen.all():
        return None
    return QualityModel(features[chosen], features[~chosen], min(prior, 0.99))


def _features(text: str) -> Column:
    @F.pandas_udf("array<float>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return compute(text)


def quality_score(model: QualityModel | None, text: str = "text") -> Column:
    """Probability that a text is good; without a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if len(texts):
                yield pd.Series(model.score(np.array([text_features(t) for t in texts])))
            else:
                yield pd.Series([], dtype=float)

    return score(text)


def held_out() -> Column:
    """A quarter of the documents, chosen by their ids, is kept out of the training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and class of every document, by a model of the other documents' labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    model = fit_quality_model(documents.filter(~held_out()), labels.filter(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"),
                              quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
