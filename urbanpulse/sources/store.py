"""Atomically published tables on any Hadoop-compatible file system.

A table folder holds one sub-folder per written version and a ``_committed``
folder with one empty marker file per finished version. Writers write a new
version folder and create its marker only after the write has succeeded;
readers take the newest committed version. So a partly written table is
never visible, a rewrite replaces the table for readers in one step, and no
earlier version is ever deleted by the library.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_committed"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; creation is atomic on the supported file systems."""
    fs, p = filesystem(spark, path)
    out = fs.create(p, False)
    if text:
        out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = filesystem(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = filesystem(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_stamp(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and change times of all files under ``path``."""
    fs, p = filesystem(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()


def current_version(spark: SparkSession, table: str) -> str | None:
    names = list_names(spark, f"{table}/{COMMITTED}")
    return f"{table}/{names[-1]}" if names else None


def is_committed(spark: SparkSession, table: str) -> bool:
    return current_version(spark, table) is not None


def write_table(df: DataFrame, table: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write a new version of ``table`` and publish it; returns the version path."""
    spark = df.sparkSession
    name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    version = f"{table}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    write_marker(spark, f"{table}/{COMMITTED}/{name}")
    return version


def read_table(spark: SparkSession, table: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the newest committed version of ``table`` under a declared schema."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {table}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def write_tables(tables: dict[str, DataFrame], table: str) -> str:
    """Write several sub-tables as one version of ``table``, published together."""
    spark = next(iter(tables.values())).sparkSession
    name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for sub, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{table}/{name}/{sub}")
    write_marker(spark, f"{table}/{COMMITTED}/{name}")
    return f"{table}/{name}"


def read_sub_table(spark: SparkSession, table: str, sub: str, schema=None) -> DataFrame | None:
    """A sub-table of the newest committed version, or None before the first commit."""
    version = current_version(spark, table)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{version}/{sub}")
