"""Forecasts of weeks that have not happened yet, and the choice of a model.

Coming weeks are forecast as totals: a slice's weekly sum over its series, not a
typical cell of it. Their rain is not known, so the usual rain of the season is
assumed.

Models are compared on equal terms: each one predicts the test weeks of every
expanding fold from the fold's training weeks alone, and all are scored on the
same rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.operators import additive
from urbanpulse.operators import forecast as fc
from urbanpulse.operators.evaluation import INTERVAL_Z, abs_pct_error, squared_error
from urbanpulse.operators.hierarchy import MIN_ROWS, SLICE_KEYS

#: Weeks after which the season returns, close to a year and a whole number.
SEASON_WEEKS = 52

#: Forecast models in the order that settles ties.
MODELS = ["additive", "trees", "naive", "seasonal_naive"]


def coming_weeks(features: DataFrame, horizon: int = 4) -> DataFrame:
    """``step``, ``week_start`` and assumed ``rain_mm`` of the weeks after the latest one.

    The rain is the mean of the same week in earlier years; without any, the mean of all weeks.
    """
    weeks = features.groupBy("week_start").agg(F.max("rain_mm").alias("rain_mm"))
    last = weeks.agg(F.max("week_start").alias("last"), F.avg("rain_mm").alias("usual"))
    coming = last.select("usual", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.lit(horizon)), lambda k: F.date_add("last", 7 * k))).alias("at", "week_start"))
    past = weeks.select(F.col("week_start").alias("past"), F.col("rain_mm").alias("past_rain"))
    days = F.datediff("week_start", "past")
    same_season = (days > 0) & (days % (7 * SEASON_WEEKS) == 0)
    return (coming.join(past, same_season, "left")  # both sides have at most one row per week
            .groupBy((F.col("at") + 1).alias("step"), "week_start")
            .agg(F.coalesce(F.avg("past_rain"), F.first("usual"), F.lit(0.0)).alias("rain_mm")))


TOTALS_MODEL = f"{fc.KEY_SCHEMA}, n_weeks long, spread double, {additive.MODEL_FIELDS}"


def _fit_totals(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("days")
    model = additive.fit_weeks(weeks, additive.DEFAULT_PRIOR_SCALE)
    spread = None
    if model is not None:
        fitted = additive.predict_weeks(model, weeks["days"].to_numpy(float), weeks["rain"].to_numpy(float))
        spread = float(np.std(weeks["sum_y"].to_numpy(float) - fitted))
    return pd.DataFrame([{**{k: weeks[k].iloc[0] for k in SLICE_KEYS}, "n_weeks": len(weeks),
                          "spread": spread, **additive.model_record(model)}])


def forecast_totals(totals: DataFrame, coming: DataFrame, min_weeks: int = MIN_ROWS) -> DataFrame:
    """Forecast each slice's weekly total for the ``coming`` weeks, with an 80% interval.

    ``totals`` has one row per slice and week. Slices with ``min_weeks`` rows or fewer are
    left out. ``sigma`` is the population deviation of the past errors. A fit task holds one
    row per week of its slice.
    """
    y = F.col("volume_sum").cast("double")
    weeks = totals.select(
        *SLICE_KEYS, F.datediff("week_start", F.lit("1970-01-01").cast("date")).alias("days"),
        F.lit(1).alias("n"), y.alias("sum_y"), (y * y).alias("sum_y2"), F.col("rain_mm").alias("rain"),
        F.count(F.lit(1)).over(Window.partitionBy(*SLICE_KEYS)).alias("n_weeks"))
    long_enough = weeks.filter(F.col("n_weeks") > min_weeks).drop("n_weeks")
    models = fc.spread_groups(long_enough).groupBy(*SLICE_KEYS).applyInPandas(_fit_totals, TOTALS_MODEL)
    ahead = F.sort_array(F.collect_list(F.struct("week_start", "rain_mm")))  # as long as the horizon
    weeks_ahead = coming.agg(ahead.alias("ahead"))
    each = models.withColumn("week", F.explode(weeks_ahead.scalar()))
    half = INTERVAL_Z * F.col("sigma")
    return (each.withColumn("yhat", additive.yhat_expr(F.col("week.week_start"), F.col("week.rain_mm")))
            .withColumn("sigma", F.col("spread"))
            .select(*SLICE_KEYS, "week.week_start", "n_weeks", "yhat", (F.col("yhat") - half).alias("lower"),
                    (F.col("yhat") + half).alias("upper"), "sigma"))


def fold_baselines(stats: DataFrame, n_folds: int = fc.N_FOLDS) -> DataFrame:
    """The naive and seasonal naive forecast of each slice and fold, as of the fold's start.

    ``stats`` has one row per slice and week (see ``week_stats``). ``naive`` is the mean volume
    of the rows within seven days of the last training week, ``seasonal_naive`` that of the
    highest ISO week number seen, in the year before the last.
    """
    t = F.floor(F.col("n_weeks") / (n_folds + 1))
    start = F.col("n_weeks") - (n_folds - F.col("fold")) * t
    train = (stats.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
             .filter((t > 0) & (F.col("position") < start)))
    group = Window.partitionBy(*SLICE_KEYS, "fold")
    week, year = F.weekofyear("week_start"), F.year("week_start")
    marked = train.select(
        *SLICE_KEYS, "fold", "n", "sum_y",
        (F.col("week_start") >= F.date_sub(F.max("week_start").over(group), 7)).alias("is_last"),
        ((week == F.max(week).over(group)) & (year == F.max(year).over(group) - 1)).alias("is_season"))

    def mean(of: str):
        return F.sum(F.when(F.col(of), F.col("sum_y"))) / F.sum(F.when(F.col(of), F.col("n")))

    return marked.groupBy(*SLICE_KEYS, "fold").agg(
        mean("is_last").alias("naive"), mean("is_season").alias("seasonal_naive"))


def compare_models(tests: DataFrame, slices: DataFrame, models: list[str] = MODELS) -> DataFrame:
    """Errors of every model per slice, the one with the least ``rmse`` marked ``selected``.

    ``tests`` has a row per slice, fold and test row: the actual ``y`` and one prediction column
    per model. A model's errors are the means over the folds, null if it leaves a row without a
    prediction. Slices without test rows have null errors and no selected model.
    """
    errors = [F.struct(F.lit(place).alias("place"), F.lit(model).alias("model"), F.col(model).alias("yhat"))
              for place, model in enumerate(models)]
    scored = tests.select(*SLICE_KEYS, "fold", "y", F.inline(F.array(*errors)))
    complete = F.count("yhat") == F.count(F.lit(1))
    per_fold = scored.groupBy(*SLICE_KEYS, "place", "model", "fold").agg(
        F.count(F.lit(1)).alias("n_test"), complete.alias("complete"),
        F.sqrt(F.avg(squared_error())).alias("rmse"), F.avg(abs_pct_error()).alias("mape"))
    per_model = per_fold.groupBy(*SLICE_KEYS, "place", "model").agg(
        F.sum("n_test").alias("n_test"),
        *[F.when(F.every("complete"), F.avg(m)).alias(m) for m in ("rmse", "mape")])
    every = slices.select(*SLICE_KEYS, F.inline(F.array(*[
        F.struct(F.lit(place).alias("place"), F.lit(model).alias("model")) for place, model in enumerate(models)])))
    found = fc.null_safe_join(every, per_model.drop("place"), "left", extra=["model"])
    best = F.row_number().over(Window.partitionBy(*SLICE_KEYS).orderBy(F.asc_nulls_last("rmse"), "place"))
    return found.withColumn("selected", (best == 1) & F.col("rmse").isNotNull()).select(
        *SLICE_KEYS, "model", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "rmse", "mape", "selected")


def with_predictions(tests: DataFrame, additive_models: DataFrame, tree_cells: DataFrame,
                     baselines: DataFrame) -> DataFrame:
    """Test rows with the prediction of each model in :data:`MODELS`, null where it has none."""
    joined = reduce(lambda rows, step: fc.null_safe_join(rows, step[0], "left", extra=step[1]), [
        (tree_cells.withColumnRenamed("yhat", "trees"), ["fold", *fc.CELL_COLS]),
        (baselines, ["fold"]),
        (additive_models, ["fold"]),
    ], tests)
    return joined.withColumn("additive", additive.yhat_expr(F.col("week_start"), F.col("rain_mm"))).select(
        *SLICE_KEYS, "fold", F.col("label").cast("double").alias("y"), *MODELS)
