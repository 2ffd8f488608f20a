"""The features job and the weather queries.

weekly volumes -> range check (rejects set aside) -> 4-week average and
outlier flag over the kept rows -> weekly weather by ISO week -> features
table written partitioned by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import first_monday_week_start, iso_week_monday
from urbanpulse.operators import volumes as vol
from urbanpulse.operators import weather as wx
from urbanpulse.plans import chain
from urbanpulse.plans.requests import load_requests, load_rules
from urbanpulse.plans.sql import WEEKLY_CTE
from urbanpulse.schemas import FEATURES
from urbanpulse.session import new_run_dir
from urbanpulse.sources import store
from urbanpulse.sources.tables import read_table


def load_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_payloads")


def features_from_tables(spark: SparkSession, root: str, with_weather: bool = True) -> DataFrame:
    """The features rows computed from the landed tables (not written).

    The weekly table is small next to the requests (weeks x categories x
    neighbourhoods) and every report and model query reads it several times
    (table-wide anchors, category lists, per-slice passes), so it is persisted.
    """
    payloads = load_payloads(spark, root) if with_weather else None
    features = chain.features_from_tables(load_requests(spark, root), load_rules(spark, root), payloads)
    return features.persist()


# --- weather -------------------------------------------------------------------

def weekly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and rain total per ISO week from the stored responses."""
    return wx.weekly_weather(load_payloads(spark, root))


WEATHER_CTE = """
wx_rows AS (SELECT DISTINCT * FROM weather_payloads),
wx_weeks AS (
  SELECT year, week, count(DISTINCT fetch_id)::BIGINT AS n_fetches,
    count(DISTINCT fetch_id) FILTER (WHERE status = 200)::BIGINT AS n_ok
  FROM wx_rows GROUP BY year, week
),
wx_chosen AS (
  SELECT year, week, fetch_id, payload,
    coalesce(payload IS NOT NULL AND json_valid(payload), false) AS is_valid_text
  FROM wx_rows WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY year, week ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
wx_json AS (
  SELECT year, week, json_type(CAST(payload AS JSON)) = 'OBJECT' AS is_object,
    CAST(payload AS JSON) -> '$.hourly' AS hourly_json
  FROM wx_chosen WHERE is_valid_text
),
wx_parsed AS (
  SELECT c.year, c.week, c.fetch_id, c.is_valid_text AS is_json,
    CASE WHEN j.is_object AND json_type(j.hourly_json) = 'ARRAY'
      THEN CAST(j.hourly_json AS JSON[]) END AS hourly
  FROM wx_chosen c LEFT JOIN wx_json j USING (year, week)
),
wx_hours AS (SELECT year, week, unnest(hourly) AS h FROM wx_parsed),
wx_hour_stats AS (
  SELECT year, week, avg(CAST(h ->> 'temp' AS DOUBLE)) AS temp,
    sum(coalesce(CAST(h -> 'rain' ->> '1h' AS DOUBLE), 0)) AS rain
  FROM wx_hours GROUP BY year, week
),
weather AS (
  SELECT w.year, w.week, c.fetch_id, coalesce(s.temp, 0.0) AS temp_c, coalesce(s.rain, 0.0) AS rain_mm,
    CASE WHEN w.n_ok = 0 THEN 'failed' WHEN NOT c.is_json THEN 'malformed'
         WHEN c.hourly IS NULL OR len(c.hourly) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    w.n_fetches, w.n_ok, coalesce(len(c.hourly), 0) AS n_hours_all
  FROM wx_weeks w LEFT JOIN wx_parsed c USING (year, week) LEFT JOIN wx_hour_stats s USING (year, week)
)"""

WEEKLY_WEATHER_SQL = f"""
WITH {WEATHER_CTE}
SELECT year, week, fetch_id, temp_c, rain_mm FROM weather"""


def weather_payload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per week: fetch counts and whether the chosen stored weather is usable."""
    return wx.weather_payload_audit(load_payloads(spark, root))


WEATHER_PAYLOAD_AUDIT_SQL = f"""
WITH {WEATHER_CTE}
SELECT year, week, n_fetches, n_ok, outcome,
  CAST(CASE WHEN outcome = 'ok' THEN n_hours_all ELSE 0 END AS INTEGER) AS n_hours
FROM weather"""


def weather_enrichment(spark: SparkSession, root: str, no_weather: bool = False) -> DataFrame:
    """Weekly volume rows with the week's rain and temperature (0.0 when none)."""
    weekly = chain.weekly_from_requests(load_requests(spark, root), load_rules(spark, root))
    weather = None if no_weather else wx.weekly_weather(load_payloads(spark, root))
    return wx.attach_weather(weekly, weather).select(
        "year", "week", "category", "neighbourhood", "volume", "rain_mm", "temp_c")


WEATHER_ENRICHMENT_SQL = f"""
WITH {WEEKLY_CTE}, {WEATHER_CTE}
SELECT v.year, v.week, v.category, v.neighbourhood, v.volume,
  coalesce(w.rain_mm, 0.0) AS rain_mm, coalesce(w.temp_c, 0.0) AS temp_c
FROM weekly v LEFT JOIN weather w USING (year, week)"""


# --- features ----------------------------------------------------------------

def validate_feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rows outside the feature ranges, with their failures."""
    weekly = chain.weekly_from_requests(load_requests(spark, root), load_rules(spark, root))
    return vol.validate_feature_ranges(weekly)


FEATURE_VIOLATIONS_SQL = f"""
WITH {WEEKLY_CTE},
f AS (
  SELECT year, week, category, neighbourhood, volume,
    list_filter([
      CASE WHEN year NOT BETWEEN 2000 AND 2100 THEN 'year' END,
      CASE WHEN week NOT BETWEEN 1 AND 53 THEN 'week' END,
      CASE WHEN category IS NULL OR category = '' THEN 'category' END,
      CASE WHEN neighbourhood IS NULL OR neighbourhood = '' THEN 'neighbourhood' END,
      CASE WHEN NOT volume > 0 THEN 'volume' END], lambda x: x IS NOT NULL) AS violations
  FROM weekly
)
SELECT * FROM f WHERE len(violations) > 0"""


FEATURES_CTE = f"""{WEEKLY_CTE}, {WEATHER_CTE},
kept AS (
  SELECT * FROM weekly
  WHERE year BETWEEN 2000 AND 2100 AND week BETWEEN 1 AND 53
    AND category IS NOT NULL AND category <> '' AND neighbourhood IS NOT NULL
    AND neighbourhood <> '' AND volume > 0
),
series_stats AS (
  SELECT *,
    avg(volume) OVER (PARTITION BY category, neighbourhood ORDER BY year, week
                      ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_4w,
    count(*) OVER s AS n_, sum(volume) OVER s AS s_, sum(volume * volume) OVER s AS q_
  FROM kept WINDOW s AS (PARTITION BY category, neighbourhood)
),
features AS (
  SELECT k.year, k.week, k.week_start, k.category, k.neighbourhood, k.volume, k.moving_avg_4w,
    coalesce(w.rain_mm, 0.0) AS rain_mm, coalesce(w.temp_c, 0.0) AS temp_c,
    (CAST(n_ AS HUGEINT) * q_ - CAST(s_ AS HUGEINT) * s_) > 0
    AND (CAST(n_ AS HUGEINT) * volume - s_) * (CAST(n_ AS HUGEINT) * volume - s_)
        > 9 * (CAST(n_ AS HUGEINT) * q_ - CAST(s_ AS HUGEINT) * s_) AS is_outlier
  FROM series_stats k LEFT JOIN weather w USING (year, week)
)"""

BUILD_WEEKLY_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features"""

FLAGSHIP_WEEKLY_VOLUMES_SQL = f"""
WITH {FEATURES_CTE}
SELECT year, week, week_start, category, neighbourhood, volume, moving_avg_4w, is_outlier
FROM features"""


def features_job(weekly: DataFrame, weather: DataFrame | None, out_dir: str,
                 on_invalid: str = "quarantine") -> DataFrame:
    """Check, smooth, flag and enrich the weekly rows; write features by year.

    Rows failing the ranges go to ``features_rejected``; with
    ``on_invalid="raise"`` any failing row stops the job before anything is
    written. Returns the features table read back under its declared schema.
    """
    flagged = vol.feature_range_violations(weekly).persist()
    bad = flagged.filter(F.size("violations") > 0)
    if on_invalid == "raise":
        n_bad = bad.count()
        if n_bad:
            flagged.unpersist()
            raise ValueError(f"{n_bad} weekly rows break the feature ranges")
    store.write_table(bad.select("year", "week", "category", "neighbourhood", "volume",
                                 "violations"), f"{out_dir}/features_rejected")
    features = chain.features_from_weekly(flagged.drop("violations"), weather)
    store.write_table(features, f"{out_dir}/features", partition_by=["year"])
    flagged.unpersist()
    return store.read_table(flagged.sparkSession, f"{out_dir}/features", schema=FEATURES).select(
        *FEATURES.fieldNames())


def build_weekly_features(spark: SparkSession, root: str) -> DataFrame:
    """Run the features job over the landed tables and return the written table."""
    weekly = chain.weekly_from_requests(load_requests(spark, root), load_rules(spark, root))
    weather = wx.weekly_weather(load_payloads(spark, root))
    return features_job(weekly, weather, new_run_dir(spark, "features"))


def flagship_weekly_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Weekly volume per category and neighbourhood with 4-week average and outlier flag."""
    features = features_from_tables(spark, root, with_weather=False)
    return features.select("year", "week", "week_start", "category", "neighbourhood", "volume",
                           "moving_avg_4w", "is_outlier")


def weeks_without_weather(spark: SparkSession, root: str) -> DataFrame:
    """Feature weeks with zero-filled weather and why, for re-fetching."""
    features = features_from_tables(spark, root)
    audit = wx.weather_payload_audit(load_payloads(spark, root))
    return wx.weeks_without_weather(features, audit)


WEEKS_WITHOUT_WEATHER_SQL = f"""
WITH {FEATURES_CTE}
SELECT f.year, f.week, f.week_start, coalesce(w.outcome, 'absent') AS outcome, count(*)::BIGINT AS n_rows
FROM features f LEFT JOIN weather w USING (year, week)
WHERE coalesce(w.outcome, 'absent') <> 'ok'
GROUP BY ALL"""


def week_start_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Monday of every weekly key under ISO and first-Monday numbering."""
    weekly = chain.weekly_from_requests(load_requests(spark, root), load_rules(spark, root))
    keys = weekly.select("year", "week").distinct()
    return (keys.withColumns({"iso_week_start": iso_week_monday("year", "week"),
                              "w_week_start": first_monday_week_start("year", "week")})
            .withColumn("differs", F.col("iso_week_start") != F.col("w_week_start")))


WEEK_START_CONVERSION_SQL = f"""
WITH {WEEKLY_CTE},
k AS (SELECT DISTINCT year, week FROM weekly),
d AS (
  SELECT year, week,
    CAST(date_trunc('week', make_date(year, 1, 4)) + INTERVAL (7 * (week - 1)) DAY AS DATE) AS iso_week_start,
    CAST(make_date(year, 1, 1) + INTERVAL ((7 - (isodow(make_date(year, 1, 1)) - 1)) % 7) DAY
         + INTERVAL (7 * (week - 1)) DAY AS DATE) AS w_week_start
  FROM k
)
SELECT year, week, iso_week_start, w_week_start, iso_week_start <> w_week_start AS differs FROM d"""
