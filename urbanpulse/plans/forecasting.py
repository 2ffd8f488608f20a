"""The training and evaluation jobs, and the model queries.

Training: features -> slices and their status -> per-slice tuning (trend prior
for the additive model, trees and learning rate for boosting) -> refit on all
rows -> model table keyed by slice. Evaluation: score every trained slice's
rows with its stored model, compute in-sample error, MAPE and coverage, gate
them, and publish the metrics only when every slice passes.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import additive
from urbanpulse.operators import evaluation as ev
from urbanpulse.operators import forecast as fc
from urbanpulse.operators import hierarchy as hier
from urbanpulse.operators.evaluation import INTERVAL_Z
from urbanpulse.operators.hierarchy import SLICE_KEYS
from urbanpulse.plans.features import features_from_tables
from urbanpulse.session import new_run_dir
from urbanpulse.sources import store

log = logging.getLogger(__name__)


class TrainingInputs:
    """The slice-level inputs every model job shares, computed once and persisted."""

    def __init__(self, features: DataFrame, min_rows: int = hier.MIN_ROWS):
        self.features = features
        self.status = fc.slice_status(features, min_rows).persist()
        self.rows = fc.trained_rows(features, self.status)
        self.stats = fc.week_stats(self.rows).persist()
        self._tree_rows = None
        self._cells = None

    def series(self) -> DataFrame:
        return self.rows.select(*SLICE_KEYS, F.col("week_start").alias("ds"),
                                F.col("volume").cast("double").alias("y"), "rain_mm")

    def tree_rows(self, role: str) -> DataFrame:
        """Binned feature-matrix rows of the trained slices in one role: all, train or test."""
        if self._tree_rows is None:
            rows = fc.trained_rows(hier.feature_matrix(self.features), self.status)
            self._tree_rows = fc.binned(fc.fold_rows(rows, self.stats)).persist()
        return self._tree_rows.filter(F.col("role") == role)

    def cells(self) -> DataFrame:
        if self._cells is None:
            self.tree_rows("all")
            self._cells = fc.tree_cells(self._tree_rows).persist()
        return self._cells


def _inputs(spark: SparkSession, root: str) -> TrainingInputs:
    return TrainingInputs(features_from_tables(spark, root))


# --- fits ----------------------------------------------------------------------------

def fit_additive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every trainable slice fitted with the default trend prior, with in-sample predictions."""
    inputs = _inputs(spark, root)
    models = fc.spread_groups(inputs.stats).groupBy(*SLICE_KEYS).applyInPandas(
        _fit_default, _DEFAULT_SCHEMA)
    scored = fc.score_additive(inputs.series(), models)
    return scored.select(*SLICE_KEYS, "ds", "y", "yhat", "lower", "upper")


_DEFAULT_SCHEMA = f"{fc.KEY_SCHEMA}, {additive.MODEL_FIELDS}"


def _fit_default(pdf: pd.DataFrame) -> pd.DataFrame:
    keys = {k: pdf[k].iloc[0] for k in SLICE_KEYS}
    model = additive.fit_weeks(pdf, additive.DEFAULT_PRIOR_SCALE)
    return pd.DataFrame([{**keys, **additive.model_record(model)}])


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Every trainable slice fitted with its best boosting setting, with predictions."""
    inputs = _inputs(spark, root)
    cells = inputs.cells()
    grid = fc.grid_search_trees(cells)
    preds = fc.cell_predictions(cells, grid.filter("selected"))
    scored = fc.null_safe_join(inputs.tree_rows("all"), preds, extra=["fold", *fc.CELL_COLS])
    return scored.select(*SLICE_KEYS, "week_start", F.col("label").cast("double").alias("y"), "yhat")


def tune_trend_prior(spark: SparkSession, root: str) -> DataFrame:
    """Holdout RMSE of each trend prior scale per trainable slice, the best selected."""
    tuned = fc.tune_additive(_inputs(spark, root).stats)
    return tuned.select(*SLICE_KEYS, "grid_pos", "prior_scale", "n_validation", "validation_rmse",
                        "selected")


def grid_search_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Mean expanding-fold RMSE of each boosting setting per trainable slice, the best selected."""
    grid = fc.grid_search_trees(_inputs(spark, root).cells())
    return grid.select(*SLICE_KEYS, "grid_pos", "n_trees", "learning_rate", "mean_fold_rmse",
                       "selected")


# --- training job ------------------------------------------------------------------

def check_training_schema(features: DataFrame) -> None:
    """Fail when a field that the models need is absent or unreadable."""
    hier.validate_training_schema(features.withColumn("dayofweek", F.weekday("week_start")), strict=True)


def training_job(inputs: TrainingInputs, out_dir: str, model_type: str = "additive",
                 strict: bool = False) -> DataFrame:
    """Tune and refit one model per slice; write the model table keyed by slice.

    Fails before any fit when a field that the models need is absent or unreadable.
    """
    check_training_schema(inputs.features)
    if strict:
        skipped = inputs.status.filter(F.col("status") == "skipped").count()
        if skipped:
            raise ValueError(f"{skipped} slices have too little history to train")
    if model_type == "additive":
        tuned = fc.tune_additive(inputs.stats)
    elif model_type == "trees":
        tuned = fc.grid_search_trees(inputs.cells())
    else:
        raise ValueError(f"unknown model type {model_type!r}")
    store.write_table(fc.model_table(inputs.status, tuned, model_type), f"{out_dir}/models")
    return store.read_table(inputs.features.sparkSession, f"{out_dir}/models")


MODEL_TABLE_COLUMNS = [*SLICE_KEYS, "slice_name", "model_type", "status", "n_rows", "params",
                       "validation_rmse"]


def train_hierarchical_forecasts(spark: SparkSession, root: str, model_type: str = "additive") -> DataFrame:
    """Run the training job; one row per slice of the hierarchy."""
    models = training_job(_inputs(spark, root), new_run_dir(spark, "training"), model_type)
    return models.select(*MODEL_TABLE_COLUMNS)


def train_tree_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The training job with the boosted-tree model: grid-searched settings and
    the stored forest per slice."""
    return train_hierarchical_forecasts(spark, root, model_type="trees")


# --- scoring and evaluation ------------------------------------------------------------

def score_with_models(inputs: TrainingInputs, models: DataFrame) -> DataFrame:
    """Every row of each trained slice predicted by the slice's own stored model."""
    trained = models.filter(F.col("status") == "trained")
    if models.select("model_type").first()["model_type"] == "trees":
        cells = inputs.cells()
        preds = fc.cell_predictions(cells, trained)
        scored = fc.null_safe_join(inputs.tree_rows("all"), preds, extra=["fold", *fc.CELL_COLS])
        # One deviation per slice, by partial aggregation: the city-wide slice
        # holds a quarter of the rows and must not be windowed in one task.
        spread = scored.groupBy(*SLICE_KEYS).agg(
            (INTERVAL_Z * F.stddev_pop("yhat")).alias("half"))
        return (fc.null_safe_join(scored, spread)
                .select(*SLICE_KEYS, F.col("week_start").alias("ds"),
                        F.col("label").cast("double").alias("y"), "yhat",
                        (F.col("yhat") - F.col("half")).alias("lower"),
                        (F.col("yhat") + F.col("half")).alias("upper")))
    scored = fc.score_additive(inputs.series(), trained.select(*SLICE_KEYS, *fc.MODEL_COLUMNS))
    return scored.select(*SLICE_KEYS, "ds", "y", "yhat", "lower", "upper")


def score_forecasts(spark: SparkSession, root: str, model_type: str = "additive") -> DataFrame:
    """Train, store, reload and score every trained slice's rows."""
    inputs = _inputs(spark, root)
    models = training_job(inputs, new_run_dir(spark, "scoring"), model_type)
    return score_with_models(inputs, models)


def slice_metrics(scored: DataFrame, max_mape: float = 1.0) -> DataFrame:
    """In-sample rmse, MAPE and coverage per slice with the publish gate; NaN as null."""
    inside = ((F.col("y") >= F.col("lower")) & (F.col("y") <= F.col("upper"))).cast("double")
    metrics = scored.groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(ev.squared_error())).alias("rmse"),
        F.avg(ev.abs_pct_error()).alias("mape"),
        F.avg(inside).alias("coverage"))
    nan_to_null = {c: F.when(~F.isnan(c), F.col(c)) for c in ("rmse", "mape", "coverage")}
    return metrics.withColumns(nan_to_null).withColumn("passed", ev.gate_condition(max_mape))


def evaluation_job(inputs: TrainingInputs, models: DataFrame, out_dir: str,
                   fail_on_gate: bool = True) -> DataFrame:
    """Write actual-versus-predicted rows; publish metrics only when every slice passes."""
    spark = inputs.features.sparkSession
    store.write_table(score_with_models(inputs, models), f"{out_dir}/predictions")
    scored = store.read_table(spark, f"{out_dir}/predictions")
    metrics = slice_metrics(scored).persist()  # one row per slice
    failed = [r["slice_name"] for r in
              metrics.filter(~F.col("passed")).select(hier.slice_name().alias("slice_name")).collect()]
    naive = ev.naive_baseline(inputs.features).filter(F.col("category").isNull()).first()
    seasonal = ev.seasonal_naive_baseline(inputs.features).filter(F.col("category").isNull()).first()
    log.info("baselines: naive %s, seasonal naive %s",
             naive["naive"] if naive else None, seasonal["seasonal_naive"] if seasonal else None)
    if failed and fail_on_gate:
        raise ValueError(f"{len(failed)} slices fail the accuracy gate, metrics not published: "
                         + ", ".join(sorted(failed)))
    if not failed:
        store.write_table(metrics, f"{out_dir}/metrics", fmt="json")
    return metrics


def evaluate_forecasts(spark: SparkSession, root: str, model_type: str = "additive") -> DataFrame:
    """In-sample accuracy per trained slice and whether it passes the gate."""
    inputs = _inputs(spark, root)
    out_dir = new_run_dir(spark, "evaluation")
    models = training_job(inputs, out_dir, model_type)
    metrics = evaluation_job(inputs, models, out_dir, fail_on_gate=False)
    return metrics.select(*SLICE_KEYS, "n_rows", "rmse", "mape", "coverage", "passed")


def evaluate_tree_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The evaluation job with the boosted-tree model: the interval is the
    prediction plus or minus 1.28 population deviations of the slice's predictions."""
    return evaluate_forecasts(spark, root, model_type="trees")


def save_and_reload_models(spark: SparkSession, root: str) -> DataFrame:
    """Score with the trained models, reload the stored table in a new read, score again, compare."""
    inputs = _inputs(spark, root)
    out_dir = new_run_dir(spark, "reload")
    models = fc.model_table(inputs.status, fc.tune_additive(inputs.stats), "additive").persist()
    store.write_table(models, f"{out_dir}/models")
    reloaded = store.read_table(spark, f"{out_dir}/models")
    outputs = ["yhat", "lower", "upper"]

    def scored(rows: DataFrame, by: DataFrame) -> DataFrame:
        return fc.score_additive(rows, by.filter(F.col("status") == "trained").select(*SLICE_KEYS, *fc.MODEL_COLUMNS))

    rows = inputs.series()
    first = scored(rows, models).select(*rows.columns, *[F.col(c).alias(f"first_{c}") for c in outputs])
    differences = [F.abs(F.col(c) - F.col(f"first_{c}")) for c in outputs]
    per_slice = scored(first, reloaded).groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("n_scored"), F.max(F.greatest(*differences)).alias("max_abs_diff"))
    return per_slice.withColumn("identical", F.col("max_abs_diff") == 0.0)


# --- backtests ---------------------------------------------------------------------

def backtest_scores(inputs: TrainingInputs, level: str | None = None) -> DataFrame:
    """Test rows of every fold of every trained slice, or those of one level, scored by that fold's refit."""
    stats = inputs.stats if level is None else inputs.stats.filter(F.col("level") == level)
    fold_models = fc.fold_models_additive(stats)
    positions = stats.select(*SLICE_KEYS, "week_start", "position", "n_weeks")
    rows = fc.null_safe_join(inputs.series().withColumnRenamed("ds", "week_start"), positions,
                             extra=["week_start"])
    tests = (rows.withColumn("fold", fc.fold_of(F.col("position"), F.col("n_weeks")))
             .filter(F.col("fold").isNotNull())
             .withColumnRenamed("week_start", "ds"))
    return _score_folds(tests, fold_models)


def _score_folds(tests: DataFrame, fold_models: DataFrame) -> DataFrame:
    joined = fc.null_safe_join(tests, fold_models, extra=["fold"])
    yhat = additive.yhat_expr(F.col("ds"), F.col("rain_mm"))
    half = F.lit(INTERVAL_Z) * F.col("sigma")
    return (joined.withColumn("yhat", yhat)
            .withColumn("lower", F.col("yhat") - half)
            .withColumn("upper", F.col("yhat") + half))


def backtest_global_model(spark: SparkSession, root: str) -> DataFrame:
    """Four expanding folds of the city-wide slice: per-fold errors and their mean."""
    inputs = _inputs(spark, root)
    per_fold = fc.fold_errors(backtest_scores(inputs, "global"), ["fold"])
    mean = fc.mean_over_folds(per_fold, []).withColumn("fold", F.lit(None).cast("int"))
    return per_fold.unionByName(mean.select(*per_fold.columns))


def backtest_all_slices(spark: SparkSession, root: str) -> DataFrame:
    """Mean four-fold backtest errors of every trainable slice."""
    inputs = _inputs(spark, root)
    per_fold = fc.fold_errors(backtest_scores(inputs), [*SLICE_KEYS, "fold"])
    return fc.mean_over_folds(per_fold, SLICE_KEYS)


def backtest_tree_scores(inputs: TrainingInputs) -> DataFrame:
    """Test rows of every fold of every trained slice, scored by that fold's
    default-parameter tree refit. Trees carry no interval of their own, so
    ``lower`` and ``upper`` are null."""
    preds = fc.fold_predictions_trees(inputs.cells())
    scored = fc.null_safe_join(inputs.tree_rows("test"), preds, extra=["fold", *fc.CELL_COLS])
    none = F.lit(None).cast("double")
    return scored.select(*SLICE_KEYS, "fold", F.col("week_start").alias("ds"),
                         F.col("label").cast("double").alias("y"), "yhat",
                         none.alias("lower"), none.alias("upper"))


def backtest_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Mean four-fold backtest errors of the default boosted-tree model per
    trainable slice; coverage is null since the trees give no interval."""
    per_fold = fc.fold_errors(backtest_tree_scores(_inputs(spark, root)), [*SLICE_KEYS, "fold"])
    return fc.mean_over_folds(per_fold, SLICE_KEYS)
