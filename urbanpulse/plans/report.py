"""The report job: top neighbourhoods, heat points and change alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.operators import report as rep
from urbanpulse.operators import sketches
from urbanpulse.plans.features import FEATURES_CTE, features_from_tables
from urbanpulse.session import new_run_dir
from urbanpulse.sources import store
from urbanpulse.sources.tables import read_table


def top_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """The ten neighbourhoods with the largest all-time request volume."""
    return rep.top_neighbourhoods(features_from_tables(spark, root))


TOP_NEIGHBOURHOODS_SQL = f"""
WITH {FEATURES_CTE},
t AS (SELECT neighbourhood, sum(volume)::BIGINT AS request_count FROM features GROUP BY neighbourhood)
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, neighbourhood) - 1 AS INTEGER) AS rank,
  neighbourhood, request_count
FROM t ORDER BY request_count DESC, neighbourhood LIMIT 10"""


def heat_points(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder map points for the top neighbourhoods, weighted by volume."""
    return rep.heat_points(top_neighbourhoods(spark, root))


HEAT_POINTS_SQL = f"""
WITH top AS ({TOP_NEIGHBOURHOODS_SQL})
SELECT rank, neighbourhood, 49.246 + 0.01 * (rank - 5) AS lat, -123.116 + 0.01 * (rank - 5) AS lon,
  request_count AS weight
FROM top"""


def heat_points_by_centroid(spark: SparkSession, root: str) -> DataFrame:
    """The top neighbourhoods placed at their area centroids."""
    return rep.heat_points_by_centroid(top_neighbourhoods(spark, root),
                                       read_table(spark, root, "local_areas"))


HEAT_POINTS_BY_CENTROID_SQL = f"""
WITH top AS ({TOP_NEIGHBOURHOODS_SQL})
SELECT t.rank, t.neighbourhood, a.centroid_lat AS lat, a.centroid_lon AS lon, t.request_count AS weight
FROM top t LEFT JOIN local_areas a ON a.name = t.neighbourhood"""


def trailing_period_rows(spark: SparkSession, root: str, span_weeks: int = 4) -> DataFrame:
    """Feature rows of the latest week and the four weeks before it."""
    return rep.trailing_period_rows(features_from_tables(spark, root), span_weeks)


TRAILING_CTE = f"""{FEATURES_CTE},
last_week AS (SELECT max(week_start) AS l FROM features),
recent_rows AS (
  SELECT week_start, category, neighbourhood, volume, week_start = l AS is_latest, l
  FROM features, last_week WHERE week_start >= l - INTERVAL 28 DAY
)"""

TRAILING_PERIOD_ROWS_SQL = f"""
WITH {TRAILING_CTE}
SELECT week_start, category, neighbourhood, volume, is_latest FROM recent_rows"""


def recent_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest weekly volume per pair against its trailing five-week mean."""
    return rep.recent_change(rep.trailing_period_rows(features_from_tables(spark, root)))


RECENT_CTE = f"""{TRAILING_CTE},
grid AS (
  SELECT c.category, n.neighbourhood
  FROM (SELECT DISTINCT category FROM recent_rows WHERE is_latest) c,
       (SELECT DISTINCT neighbourhood FROM recent_rows WHERE is_latest) n
),
pair_stats AS (
  SELECT category, neighbourhood, sum(CASE WHEN is_latest THEN volume END) AS cur,
    avg(volume) AS prev
  FROM recent_rows GROUP BY category, neighbourhood
),
recent AS (
  SELECT g.category, g.neighbourhood, coalesce(s.cur, 0)::BIGINT AS cur, s.prev,
    CASE WHEN s.prev > 0 THEN (coalesce(s.cur, 0) - s.prev) / s.prev * 100 END AS delta
  FROM grid g LEFT JOIN pair_stats s USING (category, neighbourhood)
)"""

RECENT_CHANGE_SQL = f"""
WITH {RECENT_CTE}
SELECT * FROM recent"""


def change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose latest week moved more than 20% with more than ten requests."""
    return rep.change_alerts(rep.observed_change(
        rep.trailing_period_rows(features_from_tables(spark, root))))


ALERTS_CTE = f"""{RECENT_CTE},
alerts AS (
  SELECT *, CASE WHEN delta > 0 THEN 'up' ELSE 'down' END AS direction
  FROM recent WHERE delta IS NOT NULL AND abs(delta) > 20 AND cur > 10
)"""

CHANGE_ALERTS_SQL = f"""
WITH {ALERTS_CTE}
SELECT * FROM alerts"""


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Report lines for the alerts, or one no-change line."""
    return rep.alert_messages(change_alerts(spark, root))


ALERT_MESSAGES_SQL = f"""
WITH {ALERTS_CTE},
lines AS (
  SELECT category, neighbourhood, delta, direction,
    (CASE WHEN direction = 'up' THEN '\U0001F53A' ELSE '\U0001F53B' END) || ' ' || category || ' '
      || printf('%+d', CAST(round_even(delta, 0) AS BIGINT)) || '% em ' || neighbourhood
      || ' vs 4 semanas: '
      || (CASE WHEN lower(category) = 'graffiti' THEN 'clima seco?' ELSE 'atenção!' END) AS message
  FROM alerts
)
SELECT * FROM lines
UNION ALL
SELECT NULL, NULL, NULL, NULL, 'ℹ️ Nenhuma variação significativa detectada nas últimas semanas.'
WHERE (SELECT count(*) FROM alerts) = 0"""


def report_job(features: DataFrame, out_dir: str) -> DataFrame:
    """Write the top-neighbourhood, heat-point and alert tables and the report table."""
    top = rep.top_neighbourhoods(features)
    store.write_table(top, f"{out_dir}/top_neighbourhoods")
    top = store.read_table(features.sparkSession, f"{out_dir}/top_neighbourhoods")
    heat = rep.heat_points(top)
    store.write_table(heat, f"{out_dir}/heat_points")
    messages = rep.alert_messages(rep.change_alerts(rep.observed_change(
        rep.trailing_period_rows(features))))
    store.write_table(messages, f"{out_dir}/alerts")
    spark = features.sparkSession
    table = rep.report_table(top, store.read_table(spark, f"{out_dir}/heat_points"),
                             store.read_table(spark, f"{out_dir}/alerts"))
    store.write_table(table, f"{out_dir}/report")
    return store.read_table(spark, f"{out_dir}/report")


def build_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the report job over features computed from the landed tables."""
    return report_job(features_from_tables(spark, root), new_run_dir(spark, "report"))


def approx_top_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest neighbourhoods from a bounded-memory heavy-hitter summary."""
    return sketches.approx_top_k(features_from_tables(spark, root), "neighbourhood", "volume", k=10)
