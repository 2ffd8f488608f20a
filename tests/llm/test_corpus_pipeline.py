"""The pipeline keeps its documents' columns and its decisions take effect."""

from __future__ import annotations

import corpus_pipeline


def test_run(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*landed.columns, "token_ids", "n_tokens", "round_trip"]
    n = result.count()
    assert 0.5 * landed.count() < n < landed.count()
    assert result.filter("round_trip").count() == n
    assert result.select("doc_id").distinct().count() == n


def test_stages_with_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.selectExpr("*", "1 AS n_words", "2 AS hash").unionByName(docs.selectExpr("*", "1 AS n_words", "2 AS hash").limit(3))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd)
        assert left.columns == docs.columns
        assert 0 < left.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd).count() == 0
