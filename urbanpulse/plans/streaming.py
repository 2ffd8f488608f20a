"""Streaming queries: the request table read as a stream and processed to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.plans.features import load_payloads
from urbanpulse.plans.requests import load_rules
from urbanpulse.session import configure, new_run_dir
from urbanpulse.sources.tables import table_path
from urbanpulse.streaming import requests as streams


def _stream(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return streams.request_stream(spark, table_path(root, "service_requests"))


def streaming_current_requests(spark: SparkSession, root: str) -> DataFrame:
    """The current row per request, maintained from the request stream."""
    out = streams.stream_current_requests(_stream(spark, root), new_run_dir(spark, "stream-current"))
    return out.select("request_id", "snapshot_ts", "first_snapshot_ts", "n_exports", "status",
                      "neighbourhood", "service_type", "opened_date", "closed_date", "updated_date")


def streaming_weekly_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Weekly volumes maintained from the request stream, late and re-exported rows included."""
    return streams.stream_weekly_volumes(_stream(spark, root), new_run_dir(spark, "stream-weekly"),
                                         load_rules(spark, root))


def streaming_dedupe_exports(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct landed row emitted once, as it first arrives on the stream."""
    return streams.stream_dedupe(_stream(spark, root), new_run_dir(spark, "stream-dedupe"))


def streaming_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Change alerts re-evaluated after every micro-batch of the request stream."""
    return streams.stream_change_alerts(_stream(spark, root), new_run_dir(spark, "stream-alerts"),
                                        load_rules(spark, root), load_payloads(spark, root))
