"""The request-to-features chain, as reusable DataFrame steps.

landed rows -> current row per request -> required-field check -> parsed open
instant -> calendar parts + category -> weekly volumes -> features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.operators import requests as req
from urbanpulse.operators import volumes as vol
from urbanpulse.operators import weather as wx
from urbanpulse.operators.dates import calendar_parts, parse_open_timestamps
from urbanpulse.operators.taxonomy import category_expr


def valid_current_requests(requests: DataFrame) -> DataFrame:
    """Current row of every request whose current row passes the field check."""
    columns = ["request_id", "snapshot_ts", *req.REQUIRED_FIELDS]
    return req.current_rows(requests, columns).filter(req.is_valid())


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Valid current requests with a supported open time, as ``opened_ts``."""
    return parse_open_timestamps(valid_current_requests(requests))


def request_events(requests: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per parsed current request with calendar parts and category."""
    parsed = parsed_requests(requests)
    return calendar_parts(parsed).withColumn("category", category_expr("service_type", rules))


def weekly_from_requests(requests: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    return vol.weekly_volumes(request_events(requests, rules))


def features_from_weekly(weekly: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Range-checked weekly rows with 4-week average, outlier flag and weather."""
    kept = vol.passing_feature_ranges(weekly)
    smoothed = vol.add_outlier_flag(vol.add_moving_average(kept))
    enriched = wx.attach_weather(smoothed, weather)
    return enriched.select(
        "year", "week", "week_start", "category", "neighbourhood", "volume",
        "moving_avg_4w", "rain_mm", "temp_c", "is_outlier",
    )


def features_from_tables(requests: DataFrame, rules: list[tuple[str, str]],
                         payloads: DataFrame | None) -> DataFrame:
    weather = wx.weekly_weather(payloads) if payloads is not None else None
    return features_from_weekly(weekly_from_requests(requests, rules), weather)


def weekly_from_normalized(normalized: DataFrame, rejected: DataFrame) -> DataFrame:
    """Weekly volumes from the normalize job's output tables.

    A request counts only when its latest export row is valid, exactly as when
    counting from the landed rows: the latest export per request is taken
    over the valid and the rejected rows together.
    """
    keys = (normalized.select("request_id", "snapshot_ts", F.lit(True).alias("valid"))
            .unionByName(rejected.select("request_id", "snapshot_ts", F.lit(False).alias("valid"))))
    latest = (keys.groupBy("request_id")
              .agg(F.max_by("valid", "snapshot_ts").alias("valid"),
                   F.max("snapshot_ts").alias("snapshot_ts"))
              .filter("valid").drop("valid"))
    current = normalized.join(latest, ["request_id", "snapshot_ts"], "left_semi").dropDuplicates(
        ["request_id"])
    events = calendar_parts(parse_open_timestamps(current))
    return vol.weekly_volumes(events)
