"""The training, scoring, evaluation and directory jobs against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from urbanpulse.operators.hierarchy import SLICE_KEYS
from urbanpulse.plans import forecasting


def key(row) -> tuple:
    return tuple(row[c] for c in SLICE_KEYS)


def test_metrics_match_the_scored_rows(spark, sf0001):
    scored = defaultdict(list)
    for row in forecasting.score_forecasts(spark, sf0001).collect():
        assert row.lower <= row.yhat <= row.upper
        scored[key(row)].append(row)
    metrics = {key(m): m for m in forecasting.evaluate_forecasts(spark, sf0001).collect()}
    assert metrics.keys() == scored.keys()
    for name, rows in scored.items():
        m, n = metrics[name], len(rows)
        assert m.n_rows == n
        assert m.rmse == pytest.approx(math.sqrt(sum((r.y - r.yhat) ** 2 for r in rows) / n))
        assert m.mape == pytest.approx(sum(abs(r.y - r.yhat) / r.y for r in rows) / n)
        assert m.coverage == pytest.approx(sum(r.lower <= r.y <= r.upper for r in rows) / n)
        assert m.passed == (m.mape < 1.0)


def test_backtest_of_all_slices_holds_the_global_one(spark, sf0001):
    every = {key(r): r for r in forecasting.backtest_all_slices(spark, sf0001).collect()}
    (mean,) = forecasting.backtest_global_model(spark, sf0001).filter("fold IS NULL").collect()
    city = every["global", None, None]
    assert (city.rmse, city.mape) == pytest.approx((mean.rmse, mean.mape))
