"""Declared schemas of the input and stage tables (no inferred types)."""

from __future__ import annotations

from pyspark.sql import types as T

SERVICE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("opened_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
    T.StructField("updated_date", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("description", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

TAXONOMY_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("category", T.StringType()),
])

LOCAL_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("centroid_lat", T.DoubleType()),
    T.StructField("centroid_lon", T.DoubleType()),
    T.StructField("land_km2", T.DoubleType()),
])

BUDGET_LINES = T.StructType([
    T.StructField("budget_id", T.LongType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("department", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("budget", T.DecimalType(18, 2)),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

INPUT_TABLES = {
    "service_requests": SERVICE_REQUESTS,
    "export_lines": EXPORT_LINES,
    "weather_payloads": WEATHER_PAYLOADS,
    "taxonomy_rules": TAXONOMY_RULES,
    "local_areas": LOCAL_AREAS,
    "budget_lines": BUDGET_LINES,
}

# Normalized requests: standard columns, filled markers and the category.
NORMALIZED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("opened_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_date", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Weekly features, the input of every model.
FEATURES = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("volume", T.LongType()),
    T.StructField("moving_avg_4w", T.DoubleType()),
    T.StructField("rain_mm", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("is_outlier", T.BooleanType()),
])

METRICS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mape", T.DoubleType()),
    T.StructField("coverage", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])
