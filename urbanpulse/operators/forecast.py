"""Training, tuning, scoring and backtesting of per-slice forecasts.

Python runs only inside grouped fits, on bounded inputs: the additive model
sees one row per week of a slice and the tree model one row per occupied
feature cell. Everything per row (joining rows to their model, predicting,
intervals, metrics) is a JVM expression or aggregation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.operators import additive, trees
from urbanpulse.operators.evaluation import INTERVAL_Z, abs_pct_error, squared_error
from urbanpulse.operators.hierarchy import (
    SLICE_KEYS,
    explode_slices,
    hierarchy_slices,
    minimum_history_check,
    slice_join_condition,
    slice_name,
)

PRIOR_GRID = [0.01, 0.1, 0.5]
TREE_GRID = [(50, 0.01), (50, 0.1), (100, 0.01), (100, 0.1)]
N_FOLDS = 4
HOLDOUT_SHARE = 0.8
MA_BINS = 64
RAIN_BINS = 32

KEY_SCHEMA = "level string, category string, neighbourhood string"


def spread_groups(df: DataFrame) -> DataFrame:
    """Hash-partition by slice so grouped fits run in parallel.

    The per-slice inputs are small, so adaptive execution would coalesce
    their shuffle into very few tasks and fit every slice in one Python
    worker; an explicit partition count keeps one task per core or more.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *SLICE_KEYS)


def _keys_of(pdf: pd.DataFrame) -> dict:
    return {k: pdf[k].iloc[0] for k in SLICE_KEYS}


def null_safe_join(left: DataFrame, right: DataFrame, how: str = "inner",
                   extra: list[str] | None = None) -> DataFrame:
    """Join on the slice keys (nulls equal) and any ``extra`` keys; keeps the left keys."""
    keys = [*SLICE_KEYS, *(extra or [])]
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"]) if k in ("category", "neighbourhood") else left[k] == r[f"_r_{k}"]
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


# --- slice inputs ------------------------------------------------------------------

def slice_status(features: DataFrame, min_rows: int = 100) -> DataFrame:
    slices = hierarchy_slices(features)
    status = minimum_history_check(slices, min_rows)
    return null_safe_join(slices.select(*SLICE_KEYS, "slice_name"), status)


def trained_rows(features: DataFrame, status: DataFrame) -> DataFrame:
    rows = explode_slices(features)
    trained = status.filter(F.col("status") == "trained").select(*SLICE_KEYS)
    return rows.join(trained, slice_join_condition(rows, trained), "left_semi")


def week_stats(rows: DataFrame) -> DataFrame:
    """Per slice and week: pooled row count, target sums, rain and the week's position."""
    by_slice = Window.partitionBy(*SLICE_KEYS)
    y = F.col("volume").cast("double")
    return (rows.groupBy(*SLICE_KEYS, "week_start")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sum_y"), F.sum(y * y).alias("sum_y2"),
                 F.max("rain_mm").alias("rain"))
            .withColumn("days", F.datediff("week_start", F.lit("1970-01-01").cast("date")))
            .withColumn("position", F.row_number().over(by_slice.orderBy("week_start")) - 1)
            .withColumn("n_weeks", F.count(F.lit(1)).over(by_slice)))


def fold_of(position, n_weeks, n_folds: int = N_FOLDS):
    t = F.floor(n_weeks / (n_folds + 1))
    first = n_weeks - n_folds * t
    return F.when((t > 0) & (position >= first), F.floor((position - first) / t)).cast("int")


# --- additive model ----------------------------------------------------------------

MODEL_COLUMNS = ["t0", "scale_days", "changepoints", "hinge", "fourier", "intercept", "slope",
                 "rain_coef", "rain_mean", "rain_std", "sigma"]

TUNE_SCHEMA = (f"{KEY_SCHEMA}, grid_pos int, prior_scale double, n_validation bigint, "
               f"validation_rmse double, selected boolean, {additive.MODEL_FIELDS}")


def _tune_additive(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("days")
    keys = _keys_of(pdf)
    split = int(math.floor(HOLDOUT_SHARE * len(pdf)))
    train, valid = pdf.iloc[:split], pdf.iloc[split:]
    scores = []
    for prior in PRIOR_GRID:
        model = additive.fit_weeks(train, prior)
        if model is None or valid["n"].sum() == 0:
            scores.append(None)
            continue
        sse, cnt = additive.row_sse(model, valid)
        scores.append(math.sqrt(sse / cnt))
    ranked = [(s, g) for g, s in enumerate(scores) if s is not None and np.isfinite(s)]
    chosen = min(ranked)[1] if ranked else None
    final = additive.fit_weeks(pdf, PRIOR_GRID[chosen]) if chosen is not None else None
    out = []
    for g, prior in enumerate(PRIOR_GRID):
        rec = {**keys, "grid_pos": g, "prior_scale": prior, "n_validation": int(valid["n"].sum()),
               "validation_rmse": scores[g], "selected": g == chosen}
        rec.update(additive.model_record(final if g == chosen else None))
        out.append(rec)
    return pd.DataFrame(out)


def tune_additive(stats: DataFrame) -> DataFrame:
    """Score each prior scale on the holdout weeks and refit the best on all weeks."""
    return spread_groups(stats).groupBy(*SLICE_KEYS).applyInPandas(_tune_additive, TUNE_SCHEMA)


FOLD_MODEL_SCHEMA = f"{KEY_SCHEMA}, fold int, {additive.MODEL_FIELDS}"


def _fold_additive(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("days")
    keys = _keys_of(pdf)
    n = len(pdf)
    t = n // (N_FOLDS + 1)
    out = []
    for k in range(N_FOLDS if t > 0 else 0):
        start = n - (N_FOLDS - k) * t
        model = additive.fit_weeks(pdf.iloc[:start], additive.DEFAULT_PRIOR_SCALE)
        out.append({**keys, "fold": k, **additive.model_record(model)})
    return pd.DataFrame(out, columns=[*SLICE_KEYS, "fold", *MODEL_COLUMNS])


def fold_models_additive(stats: DataFrame) -> DataFrame:
    """One default-prior model per slice and fold, fitted on the fold's train weeks only."""
    return spread_groups(stats).groupBy(*SLICE_KEYS).applyInPandas(_fold_additive, FOLD_MODEL_SCHEMA)


def score_additive(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows (level, category, neighbourhood, ds, y, rain_mm) scored by their slice's model."""
    joined = null_safe_join(rows, models)
    yhat = additive.yhat_expr(F.col("ds"), F.col("rain_mm"))
    half = F.lit(INTERVAL_Z) * F.col("sigma")
    return (joined.withColumn("yhat", yhat)
            .withColumn("lower", F.col("yhat") - half)
            .withColumn("upper", F.col("yhat") + half))


# --- tree model --------------------------------------------------------------------

CELL_COLS = ["b_ma", "b_rain", "dayofweek"]


def fold_rows(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Each row once for every fold that trains on or tests it, and once for all weeks.

    ``rows`` are feature-matrix rows exploded into slices; ``positions`` gives each
    (slice, week) its 0-based position and the slice's week count. ``role`` is
    ``train`` or ``test``, or ``all`` with fold -1.
    """
    with_pos = null_safe_join(rows, positions.select(*SLICE_KEYS, "week_start", "position", "n_weeks"),
                              "inner", extra=["week_start"])
    t = F.floor(F.col("n_weeks") / (N_FOLDS + 1))
    exploded = with_pos.withColumn("fold", F.explode(F.sequence(F.lit(-1), F.lit(N_FOLDS - 1))))
    start = F.col("n_weeks") - (N_FOLDS - F.col("fold")) * t
    role = (F.when(F.col("fold") < 0, "all")
            .when((F.col("position") >= start) & (F.col("position") < start + t), "test")
            .when(F.col("position") < start, "train"))
    keep = F.col("role").isNotNull() & ((t > 0) | (F.col("fold") < 0))
    return exploded.withColumn("role", role).filter(keep).drop("position", "n_weeks")


def binned(rows: DataFrame) -> DataFrame:
    """Adds ``b_ma`` and ``b_rain``, the bins of the lagged average and of rain.

    The edges are exact quantiles of the rows that the slice's fold trains on, so
    later weeks never shape an earlier fold's model.
    """
    def quantiles(column: str, bins: int):
        trained = F.when(F.col("role") != "test", F.col(column))
        return F.array_distinct(F.percentile(trained, [k / bins for k in range(1, bins)]))

    edges = rows.groupBy(*SLICE_KEYS, "fold").agg(
        quantiles("moving_avg_lag1", MA_BINS).alias("ma_edges"), quantiles("rain_mm", RAIN_BINS).alias("rain_edges"))

    def bucket(column: str, cuts: str):
        return F.size(F.filter(cuts, lambda edge: edge < F.col(column)))

    return null_safe_join(rows, edges, extra=["fold"]).withColumns({
        "b_ma": bucket("moving_avg_lag1", "ma_edges"), "b_rain": bucket("rain_mm", "rain_edges"),
    }).drop("ma_edges", "rain_edges")


def tree_cells(rows: DataFrame) -> DataFrame:
    """Binned fold rows as weighted cells: one per fold, role and feature vector of a slice."""
    y = F.col("label").cast("double")
    return (rows.groupBy(*SLICE_KEYS, "fold", "role", *CELL_COLS)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sum_y"), F.sum(y * y).alias("sum_y2")))


GRID_SCHEMA = (f"{KEY_SCHEMA}, grid_pos int, n_trees int, learning_rate double, "
               f"mean_fold_rmse double, selected boolean, model string")


def _cell_arrays(pdf):
    return (pdf[CELL_COLS].to_numpy(float), pdf["n"].to_numpy(float), pdf["sum_y"].to_numpy(float),
            pdf["sum_y2"].to_numpy(float))


def _grid_trees(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(CELL_COLS)  # sums of doubles depend on the order
    keys = _keys_of(pdf)
    fold_rmse: dict[int, list[float]] = {g: [] for g in range(len(TREE_GRID))}
    rates = sorted({lr for _, lr in TREE_GRID})
    for k in range(N_FOLDS):
        tr = pdf[(pdf["fold"] == k) & (pdf["role"] == "train")]
        te = pdf[(pdf["fold"] == k) & (pdf["role"] == "test")]
        if len(tr) == 0 or len(te) == 0:
            continue
        X, n, s, _ = _cell_arrays(tr)
        Xt, nt, st, qt = _cell_arrays(te)
        for lr in rates:
            stages = sorted({nt_ for nt_, r in TREE_GRID if r == lr})
            preds = trees.staged_predictions(X, n, s, Xt, stages, lr)
            for g, (n_trees, r) in enumerate(TREE_GRID):
                if r == lr:
                    p = preds[n_trees]
                    sse = float(np.sum(qt - 2 * p * st + nt * p ** 2))
                    fold_rmse[g].append(math.sqrt(max(sse, 0.0) / nt.sum()))
    scores = [float(np.mean(v)) if len(v) == N_FOLDS else None for g, v in fold_rmse.items()]
    ranked = [(sc, g) for g, sc in enumerate(scores) if sc is not None]
    chosen = min(ranked)[1] if ranked else None
    final = None
    if chosen is not None:
        X, n, s, _ = _cell_arrays(pdf[pdf["role"] == "all"])
        final = trees.dumps(trees.fit(X, n, s, *TREE_GRID[chosen]))
    return pd.DataFrame([{**keys, "grid_pos": g, "n_trees": n_trees, "learning_rate": lr,
                          "mean_fold_rmse": scores[g], "selected": g == chosen,
                          "model": final if g == chosen else None}
                         for g, (n_trees, lr) in enumerate(TREE_GRID)])


def grid_search_trees(cells: DataFrame) -> DataFrame:
    return spread_groups(cells).groupBy(*SLICE_KEYS).applyInPandas(_grid_trees, GRID_SCHEMA)


CELL_PRED_SCHEMA = f"{KEY_SCHEMA}, fold int, b_ma int, b_rain int, dayofweek int, yhat double"


def _fold_trees(pdf: pd.DataFrame) -> pd.DataFrame:
    """Default-parameter refits per fold; predictions for that fold's test cells."""
    pdf = pdf.sort_values(CELL_COLS)
    keys = _keys_of(pdf)
    out = []
    for k in range(N_FOLDS):
        tr = pdf[(pdf["fold"] == k) & (pdf["role"] == "train")]
        te = pdf[(pdf["fold"] == k) & (pdf["role"] == "test")]
        if len(tr) == 0 or len(te) == 0:
            continue
        X, n, s, _ = _cell_arrays(tr)
        model = trees.fit(X, n, s)
        preds = te[CELL_COLS].astype(int).reset_index(drop=True)
        preds["yhat"] = trees.predict(model, te[CELL_COLS].to_numpy(float))
        preds["fold"] = k
        out.append(preds.assign(**keys))
    columns = [*SLICE_KEYS, "fold", *CELL_COLS, "yhat"]
    return pd.concat(out, ignore_index=True)[columns] if out else pd.DataFrame(columns=columns)


def fold_predictions_trees(cells: DataFrame) -> DataFrame:
    return spread_groups(cells).groupBy(*SLICE_KEYS).applyInPandas(_fold_trees, CELL_PRED_SCHEMA)


def _predict_cells(cells: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if cells.empty or model.empty or model["model"].iloc[0] is None:
        return pd.DataFrame(columns=[*SLICE_KEYS, "fold", *CELL_COLS, "yhat"])
    keys = _keys_of(cells)
    p = trees.predict(trees.loads(model["model"].iloc[0]), cells[CELL_COLS].to_numpy(float))
    return pd.DataFrame({**{k: [v] * len(cells) for k, v in keys.items()},
                         "fold": [-1] * len(cells), "b_ma": cells["b_ma"].astype(int),
                         "b_rain": cells["b_rain"].astype(int),
                         "dayofweek": cells["dayofweek"].astype(int), "yhat": p})


def cell_predictions(cells: DataFrame, models: DataFrame) -> DataFrame:
    """Predictions of each slice's stored tree model for the slice's cells.

    The cells and the model table are co-grouped by slice, so each group
    receives its stored forest once rather than once per cell.
    """
    distinct_cells = spread_groups(
        cells.filter(F.col("role") == "all").select(*SLICE_KEYS, *CELL_COLS))
    stored = spread_groups(models.select(*SLICE_KEYS, "model"))
    return (distinct_cells.groupBy(*SLICE_KEYS).cogroup(stored.groupBy(*SLICE_KEYS))
            .applyInPandas(_predict_cells, CELL_PRED_SCHEMA))


# --- metrics -------------------------------------------------------------------------

def fold_errors(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n_test, rmse, mape and coverage of the rows' own interval."""
    inside = ((F.col("y") >= F.col("lower")) & (F.col("y") <= F.col("upper"))).cast("double")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(squared_error())).alias("rmse"),
        F.avg(abs_pct_error()).alias("mape"),
        F.avg(inside).alias("coverage"))


def mean_over_folds(per_fold: DataFrame, keys: list[str]) -> DataFrame:
    return per_fold.groupBy(*keys).agg(
        F.sum("n_test").alias("n_test"), F.avg("rmse").alias("rmse"),
        F.avg("mape").alias("mape"), F.avg("coverage").alias("coverage"))


def params_json(model_type: str):
    if model_type == "additive":
        return F.to_json(F.struct(F.col("prior_scale").alias("changepoint_prior_scale")))
    return F.to_json(F.struct(F.col("n_trees").alias("n_estimators"),
                              F.col("learning_rate").alias("learning_rate")))


def model_table(status: DataFrame, tuned: DataFrame, model_type: str) -> DataFrame:
    """One row per slice: status, row count, chosen parameters and the stored model."""
    chosen = tuned.filter("selected")
    score = "validation_rmse" if model_type == "additive" else "mean_fold_rmse"
    stored = MODEL_COLUMNS if model_type == "additive" else ["model"]
    chosen = chosen.select(*SLICE_KEYS, params_json(model_type).alias("params"),
                           F.col(score).alias("validation_rmse"), *stored)
    out = null_safe_join(status, chosen, "left")
    return out.select(*SLICE_KEYS, slice_name().alias("slice_name"), F.lit(model_type).alias("model_type"),
                      "status", "n_rows", "params", "validation_rmse", *stored)

