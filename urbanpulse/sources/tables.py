"""Parquet scans of the landed tables under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.schemas import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; known tables are read with their declared schema."""
    reader = spark.read
    schema = INPUT_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
