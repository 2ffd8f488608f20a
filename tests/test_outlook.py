"""Forecasts of coming weeks and the choice of a model, on invented weekly series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import evaluation as ev
from urbanpulse.operators import forecast as fc
from urbanpulse.operators import hierarchy as hier
from urbanpulse.operators import outlook
from urbanpulse.plans import outlook as jobs
from urbanpulse.plans.forecasting import TrainingInputs

KEYS = hier.SLICE_KEYS
FIRST = dt.date(2021, 1, 4)


def rain_of(week: int) -> float:
    return 10 + 8 * math.sin(2 * math.pi * week / 52)


def weekly_features(spark, volumes: dict[tuple[str, str], list[int]]):
    """Feature rows of the given series, one volume per week from FIRST on; 0 leaves the week out."""
    rows = []
    for (category, area), series in volumes.items():
        for k, volume in enumerate(series):
            if volume:
                start = FIRST + dt.timedelta(weeks=k)
                year, week, _ = start.isocalendar()
                past = [v for v in series[max(k - 3, 0):k + 1] if v]
                rows.append((year, week, start, category, area, volume, sum(past) / len(past), rain_of(k)))
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "year int, week int, week_start date, category string, "
                                 "neighbourhood string, volume long, moving_avg_4w double, rain_mm double")


def forecasts(features, horizon=4):
    found = outlook.forecast_totals(hier.hierarchy_weekly_totals(features), outlook.coming_weeks(features, horizon))
    return {(*[row[k] for k in KEYS], row.week_start): row for row in found.collect()}


def test_coming_totals_follow_trend_and_season(spark):
    def volume(k, base):
        return round(base + k / 4 + 20 * math.sin(2 * math.pi * k / 52.18))

    features = weekly_features(spark, {
        ("Roads", "North"): [volume(k, 60) for k in range(220)],
        ("Roads", "South"): [volume(k, 90) for k in range(220)],
        ("Trees", "North"): [5] * 100,  # too short to be forecast on its own
    })
    found = forecasts(features, horizon=6)
    starts = [FIRST + dt.timedelta(weeks=k) for k in range(220, 226)]
    assert {key[-1] for key in found} == set(starts)
    assert ("category", "Trees", None, starts[0]) not in found
    for k, start in enumerate(starts, 220):
        row = found["category", "Roads", None, start]
        assert row.yhat == pytest.approx(volume(k, 60) + volume(k, 90), rel=0.05)
        assert row.n_weeks == 220
        assert row.upper - row.yhat == pytest.approx(1.28 * row.sigma)


def test_sigma_is_the_deviation_of_past_errors(spark, sf0001):
    got = jobs.forecast_coming_weeks(spark, sf0001)
    totals = hier.hierarchy_weekly_totals(jobs.features_from_tables(spark, sf0001))
    spread = fc.null_safe_join(got, totals.groupBy(*KEYS).agg(
        F.stddev_pop("volume_sum").alias("all"), F.count(F.lit(1)).alias("weeks"))).collect()
    assert spread and len(spread) == got.count()
    assert all(row.sigma <= row["all"] * (1 + 1e-9) and row.weeks == row.n_weeks > 100 for row in spread)
    assert all(n == 1 for (n,) in got.groupBy(*KEYS).agg(F.count_distinct("sigma")).select(F.last("count(DISTINCT sigma)")).collect())


def test_assumed_rain_is_that_of_the_season(spark):
    features = weekly_features(spark, {("Roads", "North"): [3] * 110})
    rain = {row.step: row.rain_mm for row in outlook.coming_weeks(features, 3).collect()}
    assert rain == pytest.approx({k: np.mean([rain_of(109 + k - 52), rain_of(109 + k - 104)]) for k in (1, 2, 3)})
    short = weekly_features(spark, {("Roads", "North"): [3] * 10})
    assert outlook.coming_weeks(short, 1).first().rain_mm == pytest.approx(np.mean([rain_of(k) for k in range(10)]))


@pytest.fixture(scope="module")
def inputs(spark):
    draw = random.Random(3)
    return TrainingInputs(weekly_features(spark, {
        (category, area): [draw.choice([0, 3, 5, 8, 9 + k // 20]) for k in range(230)]
        for category in ("Roads", "Trees") for area in ("North", "South")}))


def test_baselines_use_training_weeks_only(spark, inputs):
    """Each fold's baselines equal those of a table that ends where the fold's test weeks begin."""
    found = {(*[row[k] for k in KEYS], row.fold): row for row in outlook.fold_baselines(inputs.stats).collect()}
    for fold in range(4):
        start = inputs.stats.filter("level = 'global'").filter(
            F.col("position") == F.col("n_weeks") - (4 - fold) * F.floor(F.col("n_weeks") / 5)).first().week_start
        past = inputs.features.filter(F.col("week_start") < F.lit(start))
        row = found["global", None, None, fold]
        assert row.naive == ev.naive_baseline(past).filter("category IS NULL").first().naive
        assert row.seasonal_naive == ev.seasonal_naive_baseline(past).filter("category IS NULL").first().seasonal_naive


def test_later_weeks_do_not_change_an_earlier_fold(spark, inputs):
    last = inputs.stats.agg(F.max("week_start")).first()[0] - dt.timedelta(weeks=60)
    changed = TrainingInputs(inputs.features.withColumns({
        c: F.when(F.col("week_start") > F.lit(last), F.col(c) * 50 + 7).otherwise(F.col(c)).cast(t)
        for c, t in (("volume", "long"), ("moving_avg_4w", "double"), ("rain_mm", "double"))}))

    def first_fold(of):
        found = fc.fold_predictions_trees(of.cells()).filter("fold = 0").collect()
        return sorted(map(str, found))

    assert first_fold(inputs) and first_fold(inputs) == first_fold(changed)


def test_best_model_is_selected(spark):
    tests = spark.createDataFrame([
        ("global", None, None, 0, 10.0, 11.0, 11.0, 12.0, None),
        ("global", None, None, 0, 10.0, 9.0, 9.0, 12.0, 10.0),
        ("global", None, None, 1, 0.0, 3.0, -3.0, 0.0, 0.0),
    ], "level string, category string, neighbourhood string, fold int, y double, additive double, trees double, "
       "naive double, seasonal_naive double")
    slices = spark.createDataFrame([("global", None, None), ("category", "Roads", None)],
                                   "level string, category string, neighbourhood string")
    found = {(row.level, row.model): row for row in outlook.compare_models(tests, slices).collect()}
    errors = {m: (found["global", m].rmse, found["global", m].selected) for m in outlook.MODELS}
    assert errors == {"additive": (2.0, False), "trees": (2.0, False), "naive": (1.0, True), "seasonal_naive": (None, False)}
    assert all(found["global", m].n_test == 3 for m in outlook.MODELS)
    assert all(found["category", m].n_test == 0 and not found["category", m].selected for m in outlook.MODELS)
    tie = {row.model: row.selected for row in outlook.compare_models(
        tests.withColumn("naive", F.lit(None).cast("double")), slices).filter("level = 'global'").collect()}
    assert tie == {"additive": True, "trees": False, "naive": False, "seasonal_naive": False}


def test_models_are_scored_on_the_same_rows(spark, sf0001):
    rows = jobs.choose_forecast_model(spark, sf0001).toPandas()
    per_slice = rows.groupby(KEYS, dropna=False)
    assert (per_slice.model.count() == 4).all() and (per_slice.n_test.nunique() == 1).all()
    assert (per_slice.selected.sum() == per_slice.rmse.count().clip(upper=1)).all()
    best = rows.groupby(KEYS, dropna=False).rmse.transform("min")
    assert (rows.rmse[rows.selected] == best[rows.selected]).all()
