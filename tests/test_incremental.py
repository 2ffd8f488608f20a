"""The stored weekly table after each export."""

from __future__ import annotations

from pyspark.sql import functions as F

from urbanpulse.functions.timeparse import parse_timestamp_text
from urbanpulse.operators.incremental import IncrementalVolumes, latest_cells, row_cells
from urbanpulse.session import new_run_dir


def landed(spark):
    """Three exports: request 1 moves to another neighbourhood, then loses its open time."""
    rows = [(1, 1, "North", "2024-01-02"), (2, 1, "North", "2024-01-03"), (1, 2, "South", "2024-01-02"),
            (1, 2, "South", "2024-01-02"), (1, 3, "South", None), (3, 3, "North", "2024-01-03")]
    return spark.createDataFrame(rows, "request_id long, day int, neighbourhood string, opened_date string").select(
        "request_id", F.expr("timestamp '2024-02-01' + make_interval(0, 0, 0, day)").alias("snapshot_ts"),
        F.lit("pothole").alias("service_type"), "neighbourhood", "opened_date")


def volumes(table):
    return sorted((r.neighbourhood, r.volume) for r in table.collect())


def test_one_merge_keeps_the_table_after_every_export(spark):
    rows = landed(spark)
    table = IncrementalVolumes(spark, new_run_dir(spark, "incremental"), [])
    assert volumes(table.merge_all(rows)) == [("North", 2)]
    assert len(table._commits()) == 1
    times = [r.snapshot_ts for r in rows.select("snapshot_ts").distinct().orderBy("snapshot_ts").collect()]
    assert [volumes(table.table(t)) for t in times] == [
        [("North", 2)], [("North", 1), ("South", 1)], [("North", 2)]]
    stepwise = IncrementalVolumes(spark, new_run_dir(spark, "incremental"), [])
    assert volumes(stepwise.merge_all(rows, exports_per_merge=1)) == [("North", 2)]
    assert volumes(stepwise.table(times[1])) == [("North", 1), ("South", 1)]


def test_open_times_are_parsed_once_per_row(spark):
    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp(")

    rows = landed(spark)
    once = parsers(rows.select(parse_timestamp_text("opened_date")))
    assert once > 0
    assert parsers(row_cells(rows, [])) == once
    assert parsers(latest_cells(rows, [])) == once
