"""Landing raw exports as immutable, timestamped snapshots.

A landing run tags every delivered row with the city and the run's UTC start
time and appends it under ``city=<city>/landed_stamp=<stamp>``; earlier
snapshots are never rewritten, and later scans prune by partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.sources import store

STAMP_FORMAT = "%Y%m%dT%H%M%SZ"
DEFAULT_CITY = "harbourton"


def run_start() -> dt.datetime:
    """The landing run's start: now in UTC, to the second."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def utc_stamp(landed_ts: dt.datetime) -> str:
    return landed_ts.astimezone(dt.timezone.utc).strftime(STAMP_FORMAT)


def tag_snapshot(rows: DataFrame, city: str, landed_ts: dt.datetime) -> DataFrame:
    ts = F.lit(landed_ts).cast("timestamp")
    return rows.select(F.lit(city).alias("city"), ts.alias("landed_ts"),
                       F.lit(utc_stamp(landed_ts)).alias("landed_stamp"), "*")


def land_snapshot(rows: DataFrame, target: str, city: str = DEFAULT_CITY,
                  landed_ts: dt.datetime | None = None) -> DataFrame:
    """Append ``rows`` as a new snapshot under ``target``; returns that snapshot."""
    spark = rows.sparkSession
    landed_ts = landed_ts or run_start()
    tagged = tag_snapshot(rows, city, landed_ts)
    partition = f"{target}/city={city}/landed_stamp={utc_stamp(landed_ts)}"
    if store.exists(spark, partition):
        raise FileExistsError(f"snapshot {partition} already exists")
    tagged.write.mode("append").partitionBy("city", "landed_stamp").parquet(target)
    landed = (spark.read.option("basePath", target).parquet(partition))
    return landed.select("city", "landed_ts", "landed_stamp",
                         *[c for c in rows.columns])


def land_request_export(lines: DataFrame, target: str, city: str = DEFAULT_CITY,
                        landed_ts: dt.datetime | None = None) -> DataFrame:
    """Land every raw export line byte for byte (header and empty lines included)."""
    return land_snapshot(lines.select("file_name", "line_no", "line"), target, city, landed_ts)


def land_budget_export(budget: DataFrame, target: str, city: str = DEFAULT_CITY,
                       landed_ts: dt.datetime | None = None) -> DataFrame:
    """Land every budget line as delivered, exact repeats included."""
    cols = ["source_file", "fiscal_year", "department", "program", "budget"]
    return land_snapshot(budget.select(*cols), target, city, landed_ts)
