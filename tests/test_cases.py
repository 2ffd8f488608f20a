"""Hand-written edge cases on small invented rows (made up for these tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import first_monday_week_start, iso_week_monday
from urbanpulse.functions.timeparse import parse_timestamp_text
from urbanpulse.operators import evaluation as ev
from urbanpulse.operators import hierarchy as hier
from urbanpulse.operators import report as rep
from urbanpulse.operators import volumes as vol
from urbanpulse.operators import weather as wx
from urbanpulse.operators.taxonomy import category_expr
from urbanpulse.schemas import EXPORT_LINES
from urbanpulse.sources import exports

# Order matters: a lamp on a bridge is a matter of bridges.
RULES = [("Bridge", "Structures"), ("Lamp", "Lighting"), ("Fallen Tree", "Green Spaces"), ("Hedge", "Green Spaces")]


def utc(*args):
    return dt.datetime(*args)


@pytest.mark.parametrize("text,expected", [
    ("2025-01-05T17:30:00-08:00", utc(2025, 1, 6, 1, 30)),
    ("2025-01-06T09:00:00Z", utc(2025, 1, 6, 9, 0)),
    ("2025-01-06 09:00:00", utc(2025, 1, 6, 9, 0)),
    ("2025-01-06", utc(2025, 1, 6)),
    ("2025-01-06T09:00:00.1234567Z", utc(2025, 1, 6, 9, 0, 0, 123456)),
    ("2025-01-06T09:00:00.5+01:00", utc(2025, 1, 6, 8, 0, 0, 500000)),
    ("1900-01-01T00:00:00Z", utc(1900, 1, 1)),
    ("01/03/2025", None),
    ("10:30:00", None),
    (" 2025-01-06", None),
    ("2025-02-30", None),
    ("not a date", None),
    ("", None),
])
def test_open_time_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_timestamp_text("t").alias("ts")).first()
    assert got["ts"] == expected


def test_week_conventions(spark):
    rows = spark.createDataFrame([(2025, 1), (2026, 1), (2021, 53), (2024, 1)], "year int, week int")
    got = {(r.year, r.week): (r.iso, r.w) for r in rows.select(
        "year", "week", iso_week_monday("year", "week").alias("iso"),
        first_monday_week_start("year", "week").alias("w")).collect()}
    assert got[(2025, 1)] == (dt.date(2024, 12, 30), dt.date(2025, 1, 6))
    assert got[(2026, 1)] == (dt.date(2025, 12, 29), dt.date(2026, 1, 5))
    assert got[(2024, 1)] == (dt.date(2024, 1, 1), dt.date(2024, 1, 1))


def test_rule_order_case_and_missing(spark):
    rows = spark.createDataFrame(
        [("Lamp on the bridge",), ("FALLEN TREE hit a hedge",), ("Fallen  tree",),
         ("NA",), (None,), ("streetlamps",)], "service_type string")
    got = [r[0] for r in rows.select(category_expr("service_type", RULES)).collect()]
    assert got == ["Structures", "Green Spaces", "Other", "Other", "Other", "Lighting"]


def _weekly(spark, rows):
    return spark.createDataFrame(
        [(2024, w, dt.date(2024, 1, 1) + dt.timedelta(weeks=w - 1), "c", "n", v) for w, v in rows],
        "year int, week int, week_start date, category string, neighbourhood string, volume bigint")


def test_moving_average_skips_missing_weeks(spark):
    weekly = _weekly(spark, [(1, 10), (2, 20), (3, 30), (7, 40), (8, 50)])
    got = [r.moving_avg_4w for r in vol.add_moving_average(weekly).orderBy("week").collect()]
    assert got == [10, 15, 20, 25, 35]


@pytest.mark.parametrize("ones,flagged", [(9, False), (10, True)])
def test_outlier_threshold_is_exact(spark, ones, flagged):
    weekly = _weekly(spark, [(w, 1) for w in range(1, ones + 1)] + [(ones + 1, 100)])
    got = vol.add_outlier_flag(weekly).filter(F.col("volume") == 100).first()["is_outlier"]
    assert got is flagged


def test_constant_and_single_series_never_flagged(spark):
    weekly = _weekly(spark, [(w, 5) for w in range(1, 6)])
    assert vol.add_outlier_flag(weekly).filter("is_outlier").count() == 0


def test_weekly_weather_reduction(spark):
    payloads = spark.createDataFrame([
        (1, 2024, 1, utc(2024, 1, 2), 200, '{"hourly":[{"temp":4,"rain":{"1h":0.5}},{"temp":8},{"rain":{"1h":1.25}}]}'),
        (2, 2024, 2, utc(2024, 1, 9), 200, "{}"),
        (3, 2024, 3, utc(2024, 1, 16), 200, '{"hourly":[{"temp":1'),
        (4, 2024, 4, utc(2024, 1, 23), 429, '{"cod":429}'),
        (5, 2024, 5, utc(2024, 1, 30), 200, '{"hourly":[{"temp":3}]}'),
        (6, 2024, 5, utc(2024, 1, 31), 200, '{"hourly":[{"temp":9}]}'),
        (6, 2024, 5, utc(2024, 1, 31), 200, '{"hourly":[{"temp":9}]}'),
    ], "fetch_id bigint, year int, week int, fetched_at timestamp, status int, payload string")
    got = {r.week: r for r in wx.weekly_weather(payloads).collect()}
    assert (got[1].temp_c, got[1].rain_mm) == (6.0, 1.75)
    assert (got[2].temp_c, got[2].rain_mm) == (0.0, 0.0)
    assert (got[3].temp_c, got[4].temp_c, got[4].fetch_id) == (0.0, 0.0, None)
    assert (got[5].temp_c, got[5].fetch_id) == (9.0, 6)
    audit = {r.week: r for r in wx.weather_payload_audit(payloads).collect()}
    assert [audit[w].outcome for w in range(1, 6)] == ["ok", "empty", "malformed", "failed", "ok"]
    assert (audit[5].n_fetches, audit[5].n_ok, audit[1].n_hours) == (2, 2, 3)


def test_fold_and_holdout_arithmetic(spark):
    weeks = spark.createDataFrame(
        [("global", None, None, dt.date(2020, 1, 6) + dt.timedelta(weeks=i), i, 103) for i in range(103)],
        "level string, category string, neighbourhood string, week_start date, position int, n bigint")
    tests = {}
    for r in hier.expanding_folds(weeks).filter("role = 'test'").collect():
        tests.setdefault(r.fold, []).append(r.position)
    assert {k: (min(v), max(v)) for k, v in tests.items()} == {0: (23, 42), 1: (43, 62), 2: (63, 82),
                                                             3: (83, 102)}
    trains = hier.expanding_folds(weeks).filter("role = 'train' AND fold = 0")
    assert trains.agg(F.max("position")).first()[0] == 22
    first_valid = hier.holdout_split(weeks).filter("is_validation").agg(F.min("position")).first()[0]
    assert first_valid == 82


@pytest.mark.parametrize("n_rows,status", [(100, "skipped"), (101, "trained")])
def test_minimum_history(spark, n_rows, status):
    slices = spark.createDataFrame([("global", None, None, n_rows)],
                                   "level string, category string, neighbourhood string, n_rows bigint")
    assert hier.minimum_history_check(slices).first()["status"] == status


def test_metrics_examples(spark):
    preds = spark.createDataFrame([("c", "n", float(y), float(p)) for y, p in
                                   [(10, 12), (20, 18), (30, 33), (40, 21)]],
                                  "category string, neighbourhood string, y double, yhat double")
    m = ev.error_metrics(preds).filter("category IS NOT NULL").first()
    assert math.isclose(m.rmse, 9.721111, abs_tol=1e-6) and math.isclose(m.mape, 0.21875)
    c = ev.interval_coverage(preds).filter("category IS NOT NULL").first()
    assert math.isclose(c.half_width, 9.790117, abs_tol=1e-6) and c.coverage == 0.75


def test_baselines(spark):
    rows = [(dt.date(2024, 1, 15), 7), (dt.date(2024, 12, 23), 9), (dt.date(2025, 1, 6), 10),
            (dt.date(2025, 1, 13), 20)]
    features = spark.createDataFrame([("c", "n", d, v) for d, v in rows],
                                     "category string, neighbourhood string, week_start date, volume bigint")
    assert ev.naive_baseline(features).filter("category IS NOT NULL").first()["naive"] == 15
    sn = ev.seasonal_naive_baseline(features).filter("category IS NOT NULL").first()
    assert (sn.target_week, sn.target_year, sn.seasonal_naive) == (52, 2024, 9)
    latest = ev.seasonal_naive_baseline(features, anchor="latest").filter("category IS NOT NULL").first()
    assert latest.seasonal_naive == 7


@pytest.mark.parametrize("volumes,prev,delta,pct", [
    ([10, 10, 10, 10, 20], 12, 66.67, "+67"),
    ([30, 30, 30, 30, 15], 27, -44.44, "-44"),
    ([37, 38, 38, 38, 49], 40, 22.5, "+22"),
    ([14, 14, 14, 15, 18], 15, 20, None),
    ([2, 2, 2, 2, 10], 3.6, 177.78, None),
])
def test_alerts(spark, volumes, prev, delta, pct):
    start = dt.date(2025, 1, 6)
    features = spark.createDataFrame(
        [(start + dt.timedelta(weeks=i), "graffiti", "North", v) for i, v in enumerate(volumes)],
        "week_start date, category string, neighbourhood string, volume bigint")
    recent = rep.recent_change(rep.trailing_period_rows(features)).first()
    assert math.isclose(recent.prev, prev) and math.isclose(recent.delta, delta, abs_tol=0.01)
    lines = rep.alert_messages(rep.change_alerts(rep.recent_change(rep.trailing_period_rows(features))))
    messages = [r.message for r in lines.collect()]
    if pct is None:
        assert messages == [rep.NO_ALERTS_MESSAGE]
    else:
        marker = rep.MARKER_UP if delta > 0 else rep.MARKER_DOWN
        assert messages == [f"{marker} graffiti {pct}% em North vs 4 semanas: clima seco?"]


def test_ragged_export_file(spark):
    # Made-up export file with a ragged row, a quoted ';' and a missing token.
    text = [
        " Service Request Type ;Local Area;Service request open timestamp;Closed;Address;Latitude;Longitude",
        "Lamp repair;North;2025-01-06T09:00:00-08:00;2025-01-08;1 A St;49.28;-123.12",
        'Lamp on the bridge;South;2024-12-30T10:00:00Z;;"2 B St; rear";49.21;-123.10',
        "Street light out;South;2024-01-02T10:00:00Z",
        "NA;North;2025-01-07T08:00:00Z;;;;",
        "",
        "Bulky item;North;2025-01-07T08:00:00Z;;;;;extra",
    ]
    lines = spark.createDataFrame([(i, "f.csv", i + 1, t) for i, t in enumerate(text)], EXPORT_LINES)
    got = {r.line_no: r for r in exports.scan_export_files(lines).collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert got[3].address == "2 B St; rear" and got[3].latitude == 49.21
    assert got[4].closed_date is None and got[4].service_type == "Street light out"
    assert got[5].service_type is None
    audit = exports.audit_export_headers(lines).first()
    assert audit.n_columns == 7 and audit.n_lines == 7 and audit.columns[0] == " Service Request Type "
    aliases = {r.position: r.standard_name for r in exports.resolve_header_aliases(lines).collect()}
    assert [aliases[i] for i in range(7)] == ["service_type", "neighbourhood", "opened_date",
                                             "closed_date", "address", "latitude", "longitude"]
