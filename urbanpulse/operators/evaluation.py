"""Forecast accuracy: error metrics, interval coverage, gates and baselines.

Metrics are grouped by optional keys; with ``overall=True`` one extra row with
null keys covers all rows together (a grouping set, computed in the same
aggregation as the per-group rows). The reproducible lagged-average
forecast (last week's 4-week average) gives every metric an exact reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.operators.volumes import SERIES_KEYS

# z-value of a two-sided 80% normal interval, as the forecasts use it.
INTERVAL_Z = 1.28
# Smallest divisor of the percentage error (machine epsilon of a double).
MAPE_EPSILON = 2.0 ** -52


def lagged_average_predictions(features: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Each row but the first of its series, forecast by the previous row's average."""
    order = Window.partitionBy(*keys).orderBy("year", "week")
    series = Window.partitionBy(*keys)
    preds = (features
             .withColumn("yhat", F.lag("moving_avg_4w", 1).over(order))
             .filter(F.col("yhat").isNotNull())
             .withColumn("half", INTERVAL_Z * F.stddev_pop("yhat").over(series)))
    return preds.select(
        *keys, "week_start", F.col("volume").cast("double").alias("y"), "yhat",
        (F.col("yhat") - F.col("half")).alias("lower"),
        (F.col("yhat") + F.col("half")).alias("upper"))


def squared_error() -> Column:
    return F.pow(F.col("y") - F.col("yhat"), 2)


def abs_pct_error() -> Column:
    return F.abs(F.col("y") - F.col("yhat")) / F.greatest(F.abs(F.col("y")), F.lit(MAPE_EPSILON))


def _grouped(df: DataFrame, keys: list[str], overall: bool):
    if overall:
        return df.groupingSets([list(keys), []], *keys)
    return df.groupBy(*keys)


def error_metrics(preds: DataFrame, keys: list[str] = SERIES_KEYS, overall: bool = True) -> DataFrame:
    """Row count, RMSE and MAPE (a fraction) per group, plus the overall row."""
    return _grouped(preds, keys, overall).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(squared_error())).alias("rmse"),
        F.avg(abs_pct_error()).alias("mape"))


def interval_coverage(preds: DataFrame, keys: list[str] = SERIES_KEYS,
                      overall: bool = True) -> DataFrame:
    """Half width (1.28 population deviations of yhat) and coverage per group.

    Each group's coverage uses its own width: the series' width for a series
    row, the width over all rows for the overall row.
    """
    series = Window.partitionBy(*keys)
    everything = preds.select(F.stddev_pop("yhat")).scalar()
    hw_series = INTERVAL_Z * F.stddev_pop("yhat").over(series)
    hw_all = INTERVAL_Z * everything
    y, yhat = F.col("y"), F.col("yhat")
    rows = preds.select(
        *keys, "y", "yhat",
        ((y >= yhat - hw_series) & (y <= yhat + hw_series)).cast("double").alias("in_series"),
        ((y >= yhat - hw_all) & (y <= yhat + hw_all)).cast("double").alias("in_all"))
    agg = _grouped(rows, keys, overall).agg(
        (INTERVAL_Z * F.stddev_pop("yhat")).alias("half_width"),
        F.avg("in_series").alias("cov_series"),
        F.avg("in_all").alias("cov_all"),
        F.grouping_id().alias("gid") if overall else F.lit(0).alias("gid"))
    return agg.select(*keys, "half_width",
                      F.when(F.col("gid") == 0, F.col("cov_series"))
                      .otherwise(F.col("cov_all")).alias("coverage"))


def _number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def accuracy_gate(metrics: DataFrame, coverage: DataFrame, keys: list[str] = SERIES_KEYS,
                  max_mape: float = 1.0) -> DataFrame:
    """rmse, mape, coverage per group and whether they may be published."""
    cond = None
    for k in keys:
        c = metrics[k].eqNullSafe(coverage[k])
        cond = c if cond is None else cond & c
    joined = metrics.join(coverage, cond, "full")
    out = joined.select(
        *[F.coalesce(metrics[k], coverage[k]).alias(k) for k in keys],
        metrics["rmse"], metrics["mape"], coverage["coverage"])
    return out.withColumn("passed", gate_condition(max_mape))


def gate_condition(max_mape: float = 1.0) -> Column:
    rmse, mape, cov = F.col("rmse"), F.col("mape"), F.col("coverage")
    return F.coalesce(_number(rmse) & _number(mape) & _number(cov) & (mape < max_mape), F.lit(False))


def naive_baseline(features: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Mean volume of the rows within 7 days of each group's latest week."""
    series = Window.partitionBy(*keys)
    last_all = features.select(F.max("week_start")).scalar()
    rows = features.withColumns({"last_series": F.max("week_start").over(series),
                                 "last_all": last_all})
    v = F.col("volume").cast("double")
    agg = rows.groupingSets([list(keys), []], *keys).agg(
        F.max("week_start").alias("last_week"),
        F.avg(F.when(F.col("week_start") >= F.date_sub("last_series", 7), v)).alias("naive_series"),
        F.avg(F.when(F.col("week_start") >= F.date_sub("last_all", 7), v)).alias("naive_all"),
        F.grouping_id().alias("gid"))
    return agg.select(*keys, "last_week",
                      F.when(F.col("gid") == 0, F.col("naive_series"))
                      .otherwise(F.col("naive_all")).alias("naive"))


def seasonal_naive_baseline(features: DataFrame, keys: list[str] = SERIES_KEYS,
                            anchor: str = "max_week") -> DataFrame:
    """Mean volume in the target ISO week of the previous calendar year.

    ``anchor="max_week"`` targets the highest ISO week number found in the
    group (whatever its year); ``"latest"`` the ISO week of its latest row.
    """
    series = Window.partitionBy(*keys)
    ws = F.col("week_start")
    wk = F.weekofyear(ws)
    yr = F.year(ws)
    if anchor == "max_week":
        week_s, week_a = F.max(wk).over(series), features.select(F.max(F.weekofyear("week_start"))).scalar()
    elif anchor == "latest":
        week_s = F.weekofyear(F.max(ws).over(series))
        week_a = features.select(F.weekofyear(F.max("week_start"))).scalar()
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    year_s = F.max(yr).over(series) - 1
    year_a = features.select(F.max(F.year("week_start")) - 1).scalar()
    rows = features.withColumns({"tw_s": week_s, "tw_a": week_a, "ty_s": year_s, "ty_a": year_a})
    v = F.col("volume").cast("double")
    agg = rows.groupingSets([list(keys), []], *keys).agg(
        F.first("tw_s").alias("tw_s"), F.first("tw_a").alias("tw_a"),
        F.first("ty_s").alias("ty_s"), F.first("ty_a").alias("ty_a"),
        F.avg(F.when((wk == F.col("tw_s")) & (yr == F.col("ty_s")), v)).alias("sn_s"),
        F.avg(F.when((wk == F.col("tw_a")) & (yr == F.col("ty_a")), v)).alias("sn_a"),
        F.grouping_id().alias("gid"))
    series_row = F.col("gid") == 0
    return agg.select(
        *keys,
        F.when(series_row, F.col("tw_s")).otherwise(F.col("tw_a")).cast("int").alias("target_week"),
        F.when(series_row, F.col("ty_s")).otherwise(F.col("ty_a")).cast("int").alias("target_year"),
        F.when(series_row, F.col("sn_s")).otherwise(F.col("sn_a")).alias("seasonal_naive"))


def fold_positions(df: DataFrame, keys: list[str], order: str = "week_start",
                   n_folds: int = 4) -> DataFrame:
    """Adds ``position`` (0-based in ``order``), ``n`` and the test ``fold``.

    With t = n div (n_folds + 1), fold k tests positions n-(n_folds-k)*t
    through n-(n_folds-1-k)*t-1; ``fold`` is null for positions no fold tests.
    """
    w_order = Window.partitionBy(*keys).orderBy(order)
    w_all = Window.partitionBy(*keys)
    pos = F.row_number().over(w_order) - 1
    n = F.count(F.lit(1)).over(w_all)
    t = F.floor(F.col("n") / (n_folds + 1))
    first = F.col("n") - n_folds * t
    fold = F.when((t > 0) & (F.col("position") >= first),
                  F.floor((F.col("position") - first) / t))
    return (df.withColumn("position", pos.cast("int")).withColumn("n", n)
            .withColumn("fold", fold.cast("int")))


def fold_metrics(tests: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, fold): n_test, rmse, mape and coverage of yhat +- 1.28 sd(yhat)."""
    fold_keys = [*keys, "fold"]
    w = Window.partitionBy(*fold_keys)
    hw = INTERVAL_Z * F.stddev_pop("yhat").over(w)
    y, yhat = F.col("y"), F.col("yhat")
    rows = tests.withColumn("inside", ((y >= yhat - hw) & (y <= yhat + hw)).cast("double"))
    return rows.groupBy(*fold_keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(squared_error())).alias("rmse"),
        F.avg(abs_pct_error()).alias("mape"),
        F.avg("inside").alias("coverage"))


def with_mean_row(per_fold: DataFrame, keys: list[str]) -> DataFrame:
    """Per-fold rows plus a fold-null row with unweighted means (n_test summed)."""
    means = per_fold.groupBy(*keys).agg(
        F.lit(None).cast("int").alias("fold"),
        F.sum("n_test").alias("n_test"),
        F.avg("rmse").alias("rmse"), F.avg("mape").alias("mape"),
        F.avg("coverage").alias("coverage"))
    return per_fold.unionByName(means)


def backtest_lagged_average(features: DataFrame, keys: list[str] = SERIES_KEYS,
                            min_rows: int = 100) -> DataFrame:
    """Four expanding folds per series with more than ``min_rows`` feature rows.

    The folds divide the rows that have a forecast, which a series' first row has not.
    """
    series = Window.partitionBy(*keys)
    forecast = (features
                .withColumn("yhat", F.lag("moving_avg_4w", 1).over(series.orderBy("year", "week")))
                .withColumn("n_rows", F.count(F.lit(1)).over(series))
                .filter((F.col("n_rows") > min_rows) & F.col("yhat").isNotNull()))
    tests = (fold_positions(forecast, keys).filter(F.col("fold").isNotNull())
             .withColumn("y", F.col("volume").cast("double")))
    return with_mean_row(fold_metrics(tests, keys), keys).select(
        *keys, "fold", "n_test", "rmse", "mape", "coverage")
