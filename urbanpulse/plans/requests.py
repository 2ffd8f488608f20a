"""Queries over the landed request exports: current state, fills, categories,
required-field checks, parsed open times and weekly volumes.

Every function takes a session and the folder holding the landed tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import requests as req
from urbanpulse.operators import volumes as vol
from urbanpulse.operators.taxonomy import categorize, collect_rules
from urbanpulse.plans import chain
from urbanpulse.plans.sql import (
    CURRENT_CTE,
    EVENTS_CTE,
    VALID_CONDITION,
    WEEKLY_CTE,
    category,
    filled,
)
from urbanpulse.session import configure
from urbanpulse.sources.tables import read_table


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "service_requests")


def load_rules(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    return collect_rules(read_table(spark, root, "taxonomy_rules"))


# --- landed rows -------------------------------------------------------------

def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct landed row."""
    return req.dedupe_exact_rows(load_requests(spark, root))


DEDUPE_EXACT_ROWS_SQL = """
SELECT DISTINCT request_id, snapshot_ts, source_file, service_type, status, neighbourhood,
  opened_date, closed_date, updated_date, address, latitude, longitude, channel, description
FROM service_requests"""


CURRENT_REQUESTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT request_id, snapshot_ts, first_snapshot_ts, n_exports, source_file, service_type, status,
  neighbourhood, opened_date, closed_date, updated_date, address, latitude, longitude, channel,
  description
FROM current"""


def current_requests_as_of(spark: SparkSession, root: str,
                           as_of: dt.datetime = req.DEFAULT_AS_OF) -> DataFrame:
    """Request state as it stood at an export time (default 2024-01-01 UTC)."""
    return req.current_requests_as_of(load_requests(spark, root), as_of)


CURRENT_REQUESTS_AS_OF_SQL = """
SELECT request_id, snapshot_ts, status, neighbourhood, service_type, opened_date, closed_date,
  updated_date
FROM service_requests
WHERE snapshot_ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY snapshot_ts DESC) = 1"""


def fill_unknown_fields(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with missing text values replaced by 'Unknown'."""
    filled_rows = req.fill_unknown_fields(load_requests(spark, root))
    return filled_rows.select("request_id", "snapshot_ts", "service_type", "neighbourhood",
                              "opened_date", "closed_date", "address", "latitude", "longitude")


FILL_UNKNOWN_FIELDS_SQL = f"""
SELECT request_id, snapshot_ts, {filled('service_type')} AS service_type,
  {filled('neighbourhood')} AS neighbourhood, {filled('opened_date')} AS opened_date,
  {filled('closed_date')} AS closed_date, {filled('address')} AS address, latitude, longitude
FROM service_requests"""


def categorize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with its keyword category."""
    rows = categorize(load_requests(spark, root), load_rules(spark, root))
    return rows.select("request_id", "snapshot_ts", "service_type", "category")


CATEGORIZE_REQUESTS_SQL = f"""
SELECT request_id, snapshot_ts, service_type, {category('service_type')} AS category
FROM service_requests"""


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per category, largest first, with share and rank."""
    rows = categorize(load_requests(spark, root), load_rules(spark, root))
    return req.category_distribution(rows)


CATEGORY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT {category('service_type')} AS category FROM service_requests),
n AS (SELECT category, count(*)::BIGINT AS n_rows FROM c GROUP BY category)
SELECT category, n_rows, n_rows / sum(n_rows) OVER () AS share,
  CAST(row_number() OVER (ORDER BY n_rows DESC, category) AS INTEGER) AS rank
FROM n"""


def validate_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows missing a request type, neighbourhood or open time."""
    return req.validate_required_fields(load_requests(spark, root))


VALIDATE_REQUIRED_FIELDS_SQL = f"""
WITH v AS (
  SELECT request_id, snapshot_ts, service_type, neighbourhood, opened_date,
    list_filter([
      CASE WHEN {filled('service_type')} = 'Unknown' THEN 'service_type' END,
      CASE WHEN {filled('neighbourhood')} = 'Unknown' THEN 'neighbourhood' END,
      CASE WHEN {filled('opened_date')} = 'Unknown' THEN 'opened_date' END], lambda x: x IS NOT NULL)
      AS violations
  FROM service_requests
)
SELECT request_id, snapshot_ts, service_type, neighbourhood, opened_date, violations,
  CAST(len(violations) AS INTEGER) AS n_violations
FROM v WHERE len(violations) > 0"""


QUARANTINE_COUNTS_SQL = f"""
SELECT source_file, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE {VALID_CONDITION})::BIGINT AS n_valid,
  count(*) FILTER (WHERE NOT ({VALID_CONDITION}))::BIGINT AS n_rejected,
  count(*) FILTER (WHERE NOT ({VALID_CONDITION})) / count(*) AS rejected_share
FROM service_requests GROUP BY source_file"""


NORMALIZED_REQUESTS_SQL = f"""
SELECT request_id, snapshot_ts, source_file, {filled('service_type')} AS service_type,
  {filled('neighbourhood')} AS neighbourhood, {filled('opened_date')} AS opened_date,
  {filled('closed_date')} AS closed_date, {filled('address')} AS address, latitude, longitude,
  {category('service_type')} AS category, status, updated_date, channel, description
FROM service_requests WHERE {VALID_CONDITION}"""


# --- parsed current requests ---------------------------------------------------

def parse_open_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """UTC open instant of each valid current request with a supported open time."""
    parsed = chain.parsed_requests(load_requests(spark, root))
    return parsed.select("request_id", "opened_date", "opened_ts")


PARSE_OPEN_TIMESTAMPS_SQL = f"""
WITH {EVENTS_CTE}
SELECT request_id, opened_date, opened_ts FROM parsed"""


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """ISO week parts, calendar year and month, weekday and week start per request."""
    events = chain.request_events(load_requests(spark, root), load_rules(spark, root))
    return events.select("request_id", "opened_ts", "year", "week", "cal_year", "month",
                         "dayofweek", "week_start")


CALENDAR_PARTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT request_id, opened_ts, year, week, cal_year, month, dayofweek, week_start FROM events"""


def weekly_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Current valid requests per ISO week, category and neighbourhood."""
    return chain.weekly_from_requests(load_requests(spark, root), load_rules(spark, root))


WEEKLY_VOLUMES_SQL = f"""
WITH {WEEKLY_CTE}
SELECT year, week, week_start, category, neighbourhood, volume FROM weekly"""


def weekly_volumes_calendar_year(spark: SparkSession, root: str) -> DataFrame:
    """Weekly counts keyed by calendar year and ISO week."""
    events = chain.request_events(load_requests(spark, root), load_rules(spark, root))
    return vol.weekly_volumes_calendar_year(events)


WEEKLY_VOLUMES_CALENDAR_YEAR_SQL = f"""
WITH {EVENTS_CTE}
SELECT cal_year AS year, week, category, neighbourhood, count(*)::BIGINT AS volume
FROM events GROUP BY ALL"""


def moving_average_4w(spark: SparkSession, root: str) -> DataFrame:
    """Each weekly row with the mean of it and up to three earlier rows of its series."""
    weekly = weekly_volumes(spark, root)
    return vol.add_moving_average(weekly).select(
        "year", "week", "category", "neighbourhood", "volume", "moving_avg_4w")


MOVING_AVERAGE_4W_SQL = f"""
WITH {WEEKLY_CTE}
SELECT year, week, category, neighbourhood, volume,
  avg(volume) OVER (PARTITION BY category, neighbourhood ORDER BY year, week
                    ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_4w
FROM weekly"""


def outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rows flagged when more than three population deviations from the series mean."""
    weekly = weekly_volumes(spark, root)
    return vol.add_outlier_flag(weekly).select(
        "year", "week", "category", "neighbourhood", "volume", "is_outlier")


OUTLIER_FLAGS_SQL = f"""
WITH {WEEKLY_CTE},
s AS (
  SELECT *, count(*) OVER w AS n, sum(volume) OVER w AS s, sum(volume * volume) OVER w AS q
  FROM weekly WINDOW w AS (PARTITION BY category, neighbourhood)
)
SELECT year, week, category, neighbourhood, volume,
  (CAST(n AS HUGEINT) * q - CAST(s AS HUGEINT) * s) > 0
  AND (CAST(n AS HUGEINT) * volume - s) * (CAST(n AS HUGEINT) * volume - s)
      > 9 * (CAST(n AS HUGEINT) * q - CAST(s AS HUGEINT) * s) AS is_outlier
FROM s"""


def late_arrivals(spark: SparkSession, root: str, late_days: float = 8.0) -> DataFrame:
    """Per open week: requests, late requests (first export > 8 days after opening)."""
    parsed = chain.parsed_requests(load_requests(spark, root))
    lag = ((F.unix_micros("first_snapshot_ts") - F.unix_micros("opened_ts")) / 86_400_000_000.0)
    return (parsed.withColumn("lag_days", lag)
            .withColumn("week_start", F.trunc(F.to_date("opened_ts"), "week"))
            .groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("lag_days") > late_days).alias("n_late"),
                 F.max("lag_days").alias("max_lag_days"))
            .withColumn("late_share", F.col("n_late") / F.col("n_requests"))
            .select("week_start", "n_requests", "n_late", "late_share", "max_lag_days"))


LATE_ARRIVALS_SQL = f"""
WITH {EVENTS_CTE},
l AS (
  SELECT week_start,
    (epoch_us(first_snapshot_ts) - epoch_us(opened_ts)) / 86400000000.0 AS lag_days
  FROM events
)
SELECT week_start, count(*)::BIGINT AS n_requests,
  count(*) FILTER (WHERE lag_days > 8)::BIGINT AS n_late,
  count(*) FILTER (WHERE lag_days > 8) / count(*) AS late_share,
  max(lag_days) AS max_lag_days
FROM l GROUP BY week_start"""
