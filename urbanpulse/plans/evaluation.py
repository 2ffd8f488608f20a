"""Accuracy of the reproducible lagged-average forecast, and the baselines.

The lagged-average forecast (each week predicted by the previous week's
4-week average) needs no fitting, so every metric here has an exact
reference; the same operators score the fitted models in
:mod:`urbanpulse.plans.forecasting`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.operators import evaluation as ev
from urbanpulse.plans.features import FEATURES_CTE, features_from_tables
from urbanpulse.schemas import METRICS
from urbanpulse.session import new_run_dir


def lagged_average_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row but each series' first, with last week's average as forecast."""
    return ev.lagged_average_predictions(features_from_tables(spark, root))


PREDICTIONS_CTE = f"""{FEATURES_CTE},
lagged AS (
  SELECT category, neighbourhood, week_start, CAST(volume AS DOUBLE) AS y,
    lag(moving_avg_4w) OVER (PARTITION BY category, neighbourhood ORDER BY year, week) AS yhat
  FROM features
),
preds AS (
  SELECT *, 1.28 * coalesce(stddev_pop(yhat) OVER (PARTITION BY category, neighbourhood), 0) AS half
  FROM lagged WHERE yhat IS NOT NULL
)"""

LAGGED_AVERAGE_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT category, neighbourhood, week_start, y, yhat, yhat - half AS lower, yhat + half AS upper
FROM preds"""


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and MAPE of the lagged-average forecast per series and overall."""
    return ev.error_metrics(ev.lagged_average_predictions(features_from_tables(spark, root)))


METRICS_CTE = f"""{PREDICTIONS_CTE},
metrics AS (
  SELECT category, neighbourhood, count(*)::BIGINT AS n,
    sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
    avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape
  FROM preds GROUP BY GROUPING SETS ((category, neighbourhood), ())
)"""

FORECAST_ERROR_METRICS_SQL = f"""
WITH {METRICS_CTE}
SELECT * FROM metrics"""


def prediction_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of actuals inside the lagged-average 80% interval, per series and overall."""
    return ev.interval_coverage(ev.lagged_average_predictions(features_from_tables(spark, root)))


COVERAGE_CTE = f"""{METRICS_CTE},
hw_all AS (SELECT 1.28 * stddev_pop(yhat) AS hw FROM preds),
cov_rows AS (
  SELECT p.*, 1.28 * stddev_pop(yhat) OVER (PARTITION BY category, neighbourhood) AS hw_s, a.hw AS hw_a
  FROM preds p, hw_all a
),
coverage AS (
  SELECT category, neighbourhood, 1.28 * stddev_pop(yhat) AS half_width,
    CASE WHEN grouping(category, neighbourhood) = 0
      THEN avg(CASE WHEN y BETWEEN yhat - hw_s AND yhat + hw_s THEN 1.0 ELSE 0.0 END)
      ELSE avg(CASE WHEN y BETWEEN yhat - hw_a AND yhat + hw_a THEN 1.0 ELSE 0.0 END) END AS coverage
  FROM cov_rows GROUP BY GROUPING SETS ((category, neighbourhood), ())
)"""

PREDICTION_INTERVAL_COVERAGE_SQL = f"""
WITH {COVERAGE_CTE}
SELECT * FROM coverage"""


def gated_metrics(features: DataFrame, max_mape: float = 1.0) -> DataFrame:
    preds = ev.lagged_average_predictions(features)
    return ev.accuracy_gate(ev.error_metrics(preds), ev.interval_coverage(preds), max_mape=max_mape)


def accuracy_gate(spark: SparkSession, root: str, max_mape: float = 1.0) -> DataFrame:
    """Metrics per series and overall with the publish gate (numbers, MAPE < 1)."""
    return gated_metrics(features_from_tables(spark, root), max_mape)


ACCURACY_GATE_SQL = f"""
WITH {COVERAGE_CTE}
SELECT m.category, m.neighbourhood, m.rmse, m.mape, c.coverage,
  coalesce(m.rmse IS NOT NULL AND NOT isnan(m.rmse) AND m.mape IS NOT NULL AND NOT isnan(m.mape)
    AND c.coverage IS NOT NULL AND NOT isnan(c.coverage) AND m.mape < 1.0, false) AS passed
FROM metrics m JOIN coverage c
  ON m.category IS NOT DISTINCT FROM c.category AND m.neighbourhood IS NOT DISTINCT FROM c.neighbourhood"""


def naive_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Mean volume of each series' last two weeks (rows within 7 days of its latest)."""
    return ev.naive_baseline(features_from_tables(spark, root))


NAIVE_BASELINE_SQL = f"""
WITH {FEATURES_CTE},
r AS (
  SELECT *, max(week_start) OVER (PARTITION BY category, neighbourhood) AS ls,
    max(week_start) OVER () AS la
  FROM features
)
SELECT category, neighbourhood, max(week_start) AS last_week,
  CASE WHEN grouping(category, neighbourhood) = 0
    THEN avg(CASE WHEN week_start >= ls - INTERVAL 7 DAY THEN volume END)
    ELSE avg(CASE WHEN week_start >= la - INTERVAL 7 DAY THEN volume END) END AS naive
FROM r GROUP BY GROUPING SETS ((category, neighbourhood), ())"""


def seasonal_naive_baseline(spark: SparkSession, root: str, anchor: str = "max_week") -> DataFrame:
    """Mean volume in the matching ISO week of the previous year per series and overall."""
    return ev.seasonal_naive_baseline(features_from_tables(spark, root), anchor=anchor)


SEASONAL_NAIVE_BASELINE_SQL = f"""
WITH {FEATURES_CTE},
r AS (
  SELECT *, week(week_start) AS wk, year(week_start) AS yr,
    max(week(week_start)) OVER (PARTITION BY category, neighbourhood) AS tws,
    max(week(week_start)) OVER () AS twa,
    max(year(week_start)) OVER (PARTITION BY category, neighbourhood) - 1 AS tys,
    max(year(week_start)) OVER () - 1 AS tya
  FROM features
)
SELECT category, neighbourhood,
  CAST(CASE WHEN grouping(category, neighbourhood) = 0 THEN any_value(tws) ELSE any_value(twa) END AS INTEGER) AS target_week,
  CAST(CASE WHEN grouping(category, neighbourhood) = 0 THEN any_value(tys) ELSE any_value(tya) END AS INTEGER) AS target_year,
  CASE WHEN grouping(category, neighbourhood) = 0
    THEN avg(CASE WHEN wk = tws AND yr = tys THEN volume END)
    ELSE avg(CASE WHEN wk = twa AND yr = tya THEN volume END) END AS seasonal_naive
FROM r GROUP BY GROUPING SETS ((category, neighbourhood), ())"""


def backtest_lagged_average(spark: SparkSession, root: str) -> DataFrame:
    """Four expanding-fold errors of the lagged-average forecast per long series."""
    return ev.backtest_lagged_average(features_from_tables(spark, root))


BACKTEST_LAGGED_AVERAGE_SQL = f"""
WITH {FEATURES_CTE},
pos AS (
  SELECT *, CAST(volume AS DOUBLE) AS y,
    lag(moving_avg_4w) OVER (PARTITION BY category, neighbourhood ORDER BY year, week) AS yhat,
    count(*) OVER (PARTITION BY category, neighbourhood) AS n_rows
  FROM features
),
predicted AS (
  SELECT *, row_number() OVER (PARTITION BY category, neighbourhood ORDER BY week_start) - 1 AS position,
    count(*) OVER (PARTITION BY category, neighbourhood) AS n
  FROM pos WHERE n_rows > 100 AND yhat IS NOT NULL
),
f AS (
  SELECT *, n // 5 AS t FROM predicted
),
tests AS (
  SELECT *, CAST((position - (n - 4 * t)) // t AS INTEGER) AS fold
  FROM f WHERE t > 0 AND position >= n - 4 * t AND yhat IS NOT NULL
),
tw AS (
  SELECT *, 1.28 * stddev_pop(yhat) OVER (PARTITION BY category, neighbourhood, fold) AS hw FROM tests
),
per_fold AS (
  SELECT category, neighbourhood, fold, count(*)::BIGINT AS n_test,
    sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
    avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
    avg(CASE WHEN y BETWEEN yhat - hw AND yhat + hw THEN 1.0 ELSE 0.0 END) AS coverage
  FROM tw GROUP BY category, neighbourhood, fold
)
SELECT * FROM per_fold
UNION ALL
SELECT category, neighbourhood, NULL, sum(n_test)::BIGINT, avg(rmse), avg(mape), avg(coverage)
FROM per_fold GROUP BY category, neighbourhood"""


def metrics_roundtrip(metrics: DataFrame, folder: str) -> DataFrame:
    """Write metrics as JSON lines and read them back under the declared schema."""
    metrics.select(*METRICS.fieldNames()).write.mode("errorifexists").json(folder)
    return metrics.sparkSession.read.schema(METRICS).json(folder)


def metrics_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The gated metrics after a JSON write and a schema-declared read."""
    gated = gated_metrics(features_from_tables(spark, root))
    return metrics_roundtrip(gated, new_run_dir(spark, "metrics-json"))


METRICS_JSON_ROUNDTRIP_SQL = ACCURACY_GATE_SQL

