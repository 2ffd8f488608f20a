"""Held-out accuracy of the quality classifier."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from urbanpulse.llm import quality_classifier as qc


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = qc.score_corpus(spark, root)
    rated = scored.filter("held_out").join(labels, "doc_id")
    got = rated.groupBy("quality").agg(F.avg("predicted").alias("p"), F.count("*").alias("n")).collect()
    share = {r.quality: r.p for r in got}
    assert share[1] > 0.97
    assert share[0] < 0.1


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert qc.fit_quality_model(none, none) is None
    rows = spark.createDataFrame(
        [(k, t, q) for k, (t, q) in enumerate([(None, 1), ("", 0), ("a b", None), ("### $$$", 0)] * 5)]
        + [(None, "x", 1), (1, "x", 1)], none.schema)
    model = qc.fit_quality_model(rows, rows)
    scores = [r[0] for r in rows.select(qc.quality_score(model)).collect()]
    assert len(scores) == 22 and all(0 <= s <= 1 for s in scores)
    assert [r[0] for r in rows.limit(1).select(qc.quality_score(None)).collect()] == [0.5]
