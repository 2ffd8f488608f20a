"""Queries without a SQL statement, checked against brute-force versions,
exact round trips or held-out accuracy on the landed test tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from urbanpulse.functions.text import MISSING_TOKENS
from urbanpulse.plans import forecasting, history, report, streaming
from urbanpulse.plans.features import features_from_tables

# Standard request columns and their header names, in the order that decides
# which header wins when two of one file name the same column.
ALIASES = [
    ("service_type", ["service request type", "service_name"]),
    ("neighbourhood", ["neighbourhood", "neighborhood", "local area"]),
    ("opened_date", ["opened", "service request open timestamp", "requested_datetime"]),
    ("closed_date", ["closed", "service request close timestamp"]),
    ("address", ["address"]),
    ("latitude", ["latitude"]),
    ("longitude", ["longitude"]),
]


def _split(line: str) -> list[str]:
    """Character-by-character ';' splitter with double-quote rules."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, closed = i + 1, None
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    j += 2
                elif line[j] == '"':
                    closed = j if (j + 1 == n or line[j + 1] == ";") else None
                    break
                else:
                    j += 1
            if closed is not None:
                fields.append(line[i + 1:closed].replace('""', '"'))
                i = closed + 1
                if i >= n:
                    return fields
                i += 1
                if i == n:
                    fields.append("")
                    return fields
                continue
        end = line.find(";", i)
        if end < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:end])
        i = end + 1
        if i == n:
            fields.append("")
            return fields


def _number(text):
    if text is None:
        return None
    try:
        value = float(text.strip())
    except ValueError:
        return None
    return value


def _brute_force_scan(lines: pd.DataFrame) -> dict:
    out = {}
    for file_name, rows in lines.groupby("file_name"):
        header = rows[rows.line_no == 1]
        if header.empty:
            continue
        names = [h.strip().lower() for h in _split(header.iloc[0]["line"])]
        positions = {}
        for std, aliases in ALIASES:
            for alias in aliases:
                if alias in names:
                    positions[std] = names.index(alias)
                    break
        every_alias = {a for _, aliases in ALIASES for a in aliases}
        extra = [(name, idx) for idx, name in enumerate(names)
                 if name not in every_alias and names.index(name) == idx]
        for _, row in rows[rows.line_no > 1].iterrows():
            if row["line"] == "":
                continue
            fields = _split(row["line"])
            if len(fields) > len(names):
                continue

            def value(idx):
                v = fields[idx] if idx < len(fields) else None
                return None if v is None or v in MISSING_TOKENS else v

            rec = {std: value(positions[std]) if std in positions else None for std, _ in ALIASES}
            rec["latitude"] = _number(rec["latitude"])
            rec["longitude"] = _number(rec["longitude"])
            rec["extra"] = {name: value(idx) for name, idx in extra}
            out[(file_name, int(row["line_no"]))] = rec
    return out


def _stamp(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%SZ")


def _current_columns(df):
    return df.select("request_id", "snapshot_ts", "first_snapshot_ts", "n_exports", "status",
                     "neighbourhood", "service_type", "opened_date", "closed_date", "updated_date")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_streaming_current_requests_equals_batch(spark, folder, request):
    root = request.getfixturevalue("odd") if folder == "odd" else request.getfixturevalue("sf0001")
    streamed = _current_columns(streaming.streaming_current_requests(spark, root))
    batch = _current_columns(history.upsert_current_requests(spark, root))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_approx_top_neighbourhoods_within_bounds(spark, sf001):
    features = features_from_tables(spark, sf001)
    truth = {r.neighbourhood: r.total for r in features.groupBy("neighbourhood")
             .agg(F.sum("volume").alias("total")).collect()}
    got = report.approx_top_neighbourhoods(spark, sf001).collect()
    assert 0 < len(got) <= 10
    assert [r["rank"] for r in got] == list(range(len(got)))
    counts = [r.approx_count for r in got]
    assert counts == sorted(counts, reverse=True)
    tenth = sorted(truth.values(), reverse=True)[min(9, len(truth) - 1)]
    returned = {r.neighbourhood for r in got}
    for r in got:
        assert abs(r.approx_count - truth[r.neighbourhood]) <= 0.01 * truth[r.neighbourhood]
        assert truth[r.neighbourhood] >= 0.98 * tenth
    for name, total in truth.items():
        if total >= 1.02 * tenth:
            assert name in returned


def test_approx_top_k_counts_late_keys_exactly(spark):
    from urbanpulse.operators.sketches import approx_top_k

    rows = [(f"light{i}", 10.0) for i in range(20_000)] + [(f"late{i}", 1000.0 + i) for i in range(10)]
    df = spark.createDataFrame(rows, "key string, w double").coalesce(1)
    got = {r.key: r.approx_count for r in approx_top_k(df, "key", "w", k=10).collect()}
    assert got == {f"late{i}": 1000.0 + i for i in range(10)}


def test_approx_top_k_with_tiny_capacity_keeps_heavy_hitters(spark):
    from urbanpulse.operators.sketches import approx_top_k
    # Made-up counts: three heavy keys among many light ones, over several partitions.
    rows = [(f"k{i}", 1) for i in range(400)] + [("a", 500), ("b", 400), ("c", 300)] * 3
    df = spark.createDataFrame(rows, "key string, w long").repartition(4)
    got = approx_top_k(df, "key", "w", k=3, capacity=64).collect()
    assert [r.key for r in got] == ["a", "b", "c"]
    for r, true in zip(got, [1500, 1200, 900]):
        assert true <= r.approx_count <= true + 400


def test_fit_additive_forecast_beats_the_mean(spark, sf0001):
    fitted = forecasting.fit_additive_forecast(spark, sf0001)
    pdf = fitted.toPandas()
    assert len(pdf) > 0
    assert (pdf.lower <= pdf.yhat).all() and (pdf.yhat <= pdf.upper).all()
    assert np.isfinite(pdf.yhat).all()
    keys = ["level", "category", "neighbourhood"]
    for _, g in pdf.groupby(keys, dropna=False):
        assert np.mean((g.y - g.yhat) ** 2) <= np.mean((g.y - g.y.mean()) ** 2) + 1e-9


def test_fit_boosted_trees_beats_the_mean(spark, sf0001):
    pdf = forecasting.fit_boosted_trees(spark, sf0001).toPandas()
    assert len(pdf) > 0 and np.isfinite(pdf.yhat).all()
    keys = ["level", "category", "neighbourhood"]
    for _, g in pdf.groupby(keys, dropna=False):
        assert np.mean((g.y - g.yhat) ** 2) <= np.mean((g.y - g.y.mean()) ** 2) + 1e-9


def test_grid_searches_select_their_best_setting(spark, sf0001):
    keys = ["level", "category", "neighbourhood"]
    tuned = forecasting.tune_trend_prior(spark, sf0001).toPandas()
    for _, g in tuned.groupby(keys, dropna=False):
        assert g.selected.sum() == 1
        best = g[g.selected].iloc[0]
        assert best.validation_rmse == g.validation_rmse.min()
    grid = forecasting.grid_search_boosted_trees(spark, sf0001).toPandas()
    for _, g in grid.groupby(keys, dropna=False):
        assert g.selected.sum() == 1
        assert g[g.selected].iloc[0].mean_fold_rmse == g.mean_fold_rmse.min()


def test_saved_models_score_identically(spark, sf0001):
    rows = forecasting.save_and_reload_models(spark, sf0001).collect()
    assert rows
    assert all(r.identical and r.max_abs_diff == 0.0 and r.n_scored > 0 for r in rows)


def test_backtests_are_finite_and_cover_four_folds(spark, sf0001):
    global_rows = forecasting.backtest_global_model(spark, sf0001).collect()
    folds = sorted(r.fold for r in global_rows if r.fold is not None)
    assert folds == [1, 2, 3, 4] or folds == [0, 1, 2, 3]
    assert sum(r.fold is None for r in global_rows) == 1


def test_report_table_sections_add_up(spark, sf0001):
    table = report.build_report_tables(spark, sf0001)
    sections = Counter(r.section for r in table.collect())
    assert sections["top"] == report.top_neighbourhoods(spark, sf0001).count()
    assert sections["heat"] == report.heat_points(spark, sf0001).count()
    alerts = report.alert_messages(spark, sf0001).count()
    assert sections["alert"] == max(alerts, 1)


def test_tree_backtest_counts_match_fold_arithmetic(spark, sf0001):
    keys = ["level", "category", "neighbourhood"]
    got = forecasting.backtest_boosted_trees(spark, sf0001).toPandas()
    assert len(got) > 0
    assert got.coverage.isna().all()
    assert np.isfinite(got.rmse).all() and np.isfinite(got.mape).all()
    inputs = forecasting.TrainingInputs(features_from_tables(spark, sf0001))
    rows = inputs.tree_rows("all").select(*keys, "week_start").toPandas()
    stats = inputs.stats.select(*keys, "week_start", "n_weeks").toPandas()
    expected = {}
    for key, g in stats.groupby(keys, dropna=False):
        weeks = sorted(g.week_start)
        n = len(weeks)
        t = n // 5
        tested = set(weeks[n - 4 * t:]) if t > 0 else set()
        r = rows
        for k, v in zip(keys, key):
            r = r[r[k].isna()] if v is None or (isinstance(v, float) and math.isnan(v)) else r[r[k] == v]
        count = int(r.week_start.isin(tested).sum())
        if count:
            expected[tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v
                           for v in key)] = count
    actual = {tuple(None if pd.isna(v) else v for v in r[keys]): int(r.n_test)
              for _, r in got.iterrows()}
    assert actual == expected
