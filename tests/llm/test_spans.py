"""Match positions against plain regular expressions, in texts with very many matches too."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from urbanpulse.llm.secret_scan import find_secrets
from urbanpulse.llm.spans import BLOCK, find_spans


@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 100_000])
def test_every_match_is_found(spark, n):
    text = "é 12, " * n + "😀"
    row = spark.createDataFrame([(text,)], "text string").select(find_spans(F.col("text"), "[0-9]+", 3).alias("s"))
    want = [(m.start(), 3, m.end(), m[0]) for m in re.finditer("[0-9]+", text)]
    assert [tuple(span) for span in row.first().s] == want


def test_text_with_many_secrets_finishes(spark, tmp_path):
    """The credentials are made up."""
    text = "".join(f"token=abc{k:06} " for k in range(10_000))
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert find_secrets(spark, str(tmp_path)).first().n_assign == 10_000
