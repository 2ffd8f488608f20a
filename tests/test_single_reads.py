"""Jobs that read the landed requests once."""

from __future__ import annotations

from pyspark.sql import functions as F

from urbanpulse.plans import history
from urbanpulse.plans.requests import load_rules
from urbanpulse.streaming import requests as streams


def test_backlog_reads_landed_rows_once(spark, sf0001):
    assert not [f for f in history.weekly_backlog(spark, sf0001).inputFiles() if "service_requests" in f]


def test_scorecards_read_landed_rows_once(spark, sf0001, monkeypatch):
    seen = []
    original = history.areas.area_scorecards
    monkeypatch.setattr(history.areas, "area_scorecards",
                        lambda parsed, areas: seen.extend(parsed.inputFiles()) or original(parsed, areas))
    assert history.build_area_scorecards(spark, sf0001).count() > 0
    assert seen and not [f for f in seen if "service_requests" in f]


def test_streamed_volumes_read_each_row_once(spark, sf0001, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        seen.add(1)
        return True

    path = f"{sf0001}/service_requests.parquet"
    stream = streams.request_stream(spark, path).filter(counted("request_id"))
    volumes = streams.stream_weekly_volumes(stream, str(tmp_path), load_rules(spark, sf0001))
    assert volumes.count() > 0
    assert seen.value == spark.read.parquet(path).count()
