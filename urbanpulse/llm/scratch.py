"""Intermediate tables in the shared work folder.

Writing an intermediate result cuts its lineage: a lost executor costs the
re-reading of a file, not the recomputation of everything before it. It also
gives the planner the true size of the result for later joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from urbanpulse.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
