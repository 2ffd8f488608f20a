"""The jobs that look ahead: forecasts of the coming weeks, and which model to trust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import forecast as fc
from urbanpulse.operators import hierarchy as hier
from urbanpulse.operators import outlook
from urbanpulse.plans.features import features_from_tables
from urbanpulse.plans.forecasting import TrainingInputs, check_training_schema
from urbanpulse.session import new_run_dir
from urbanpulse.sources import store


def forecast_coming_weeks(spark: SparkSession, root: str, horizon: int = 4) -> DataFrame:
    """Total requests expected in the coming weeks, for every slice with enough weeks.

    The forecasts are stored as a table before they are returned.
    """
    features = features_from_tables(spark, root)
    check_training_schema(features)
    forecasts = outlook.forecast_totals(
        hier.hierarchy_weekly_totals(features), outlook.coming_weeks(features, horizon))
    table = f"{new_run_dir(spark, 'outlook')}/forecasts"
    store.write_table(forecasts, table)
    return store.read_table(spark, table)


def choose_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Backtest errors of both models and both baselines per trained slice, the best one selected."""
    inputs = TrainingInputs(features_from_tables(spark, root))
    check_training_schema(inputs.features)
    tests = outlook.with_predictions(
        inputs.tree_rows("test"), fc.fold_models_additive(inputs.stats),
        fc.fold_predictions_trees(inputs.cells()), outlook.fold_baselines(inputs.stats))
    return outlook.compare_models(tests, inputs.status.filter(F.col("status") == "trained"))
