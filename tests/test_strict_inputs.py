"""Odd but legal input: long fields, stray line ends, other time zones, failed gates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from urbanpulse.functions.timeparse import parse_timestamp_text
from urbanpulse.operators import weather
from urbanpulse.sources import exports, landing


def test_long_quoted_field_is_one_field(spark):
    long = 'x;""' * 25_000
    row = spark.createDataFrame([(f'a;"{long}";b',)], "line string")
    fields = row.select(exports.split_fields(F.col("line"))).first()[0]
    assert fields == ["a", 'x;"' * 25_000, "b"]


def test_header_name_loses_unicode_white_space(spark):
    row = spark.createDataFrame([("  Local Area ",)], "name string")
    assert row.select(exports.clean_name(F.col("name"))).first()[0] == "local area"


def test_coordinates_must_be_decimal_numbers(spark):
    lines = [("f", 1, "latitude;longitude"), ("f", 2, "49.28d;-123.1"), ("f", 3, "1e1;NaNd")]
    rows = exports.scan_export_files(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert [(r.latitude, r.longitude) for r in rows.orderBy("line_no").collect()] == [(None, -123.1), (10.0, None)]


def test_text_with_a_line_end_is_no_timestamp(spark):
    row = spark.createDataFrame([("2024-01-02\n",)], "t string")
    assert row.select(parse_timestamp_text("t")).first()[0] is None


def test_empty_list_is_an_empty_payload(spark):
    row = spark.createDataFrame([(1, 2024, 1, dt.datetime(2024, 1, 1), 200, "[]")],
                                "fetch_id long, year int, week int, fetched_at timestamp, status int, payload string")
    assert weather.weather_payload_audit(row).first()["outcome"] == "empty"


def test_landing_in_another_session_zone(spark, tmp_path):
    rows = spark.createDataFrame([("f", 1, "a;b")], "file_name string, line_no int, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    try:
        start = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
        landed = landing.land_request_export(rows, str(tmp_path / "landed"), landed_ts=start)
        assert landed.first()["landed_stamp"] == "20240102T030405Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
