"""The stored current-requests table: merges in any order, repeated merges, and what they rewrite."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import requests as req
from urbanpulse.operators.areas import exact_medians
from urbanpulse.operators.history import version_history
from urbanpulse.plans.requests import load_requests
from urbanpulse.sources import store
from urbanpulse.sources.current_table import CurrentRequests


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def exports(spark, sf0001):
    """The landed rows in five groups of whole exports, and all of them."""
    landed = load_requests(spark, sf0001).persist()
    group = F.pmod(F.xxhash64("snapshot_ts"), F.lit(5))
    return [landed.filter(group == k) for k in range(5)], landed


def test_merges_in_any_order_equal_one_pass(spark, exports, tmp_path):
    groups, landed = exports
    want = rows(req.upsert_current_requests(landed))
    order = [*range(5), 2]
    random.Random(4).shuffle(order)
    table = CurrentRequests(spark, str(tmp_path / "any-order"), n_parts=3)
    for k in order:
        table.merge(groups[k])
    assert rows(table.read()) == want
    table.merge(landed)  # once more changes nothing
    assert rows(table.read()) == want
    assert CurrentRequests(spark, str(tmp_path / "any-order"), n_parts=99).n_parts == 3


def test_only_touched_parts_are_rewritten(spark, exports, tmp_path):
    _, landed = exports
    table = CurrentRequests(spark, str(tmp_path / "parts"), n_parts=8)
    assert table.merge(landed) == list(range(8))
    before = table._published()["parts"]
    one = landed.limit(1).persist()
    assert len(table.merge(one)) == 1
    after = table._published()["parts"]
    assert sum(before[k] != after[k] for k in before) == 1
    assert table.merge(landed.limit(0)) == []


def test_unfinished_merge_is_invisible(spark, exports, tmp_path):
    groups, _ = exports
    path = str(tmp_path / "stopped")
    table = CurrentRequests(spark, path, n_parts=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(groups[0])
    want = rows(table.read())
    with pytest.MonkeyPatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped before publishing")
        patch.setattr(store, "write_marker", stop)
        with pytest.raises(RuntimeError):
            table.merge(groups[1])
    assert rows(CurrentRequests(spark, path).read()) == want


def test_versions_hold_the_state_at_any_time(spark, exports):
    _, landed = exports
    history = version_history(landed).persist()
    times = [row[0] for row in landed.select("snapshot_ts").distinct().orderBy("snapshot_ts").collect()]
    columns = ["request_id", "status", "neighbourhood", "service_type", "opened_date", "closed_date", "updated_date"]
    for moment in times[:: len(times) // 4]:
        held = history.filter((F.col("valid_from") <= F.lit(moment))
                              & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
        assert rows(held.select(*columns)) == rows(req.current_requests_as_of(landed, moment).select(*columns))


def test_returning_values_start_a_new_version(spark, sf0001):
    """Invented exports of one request; nulls equal each other."""
    schema = load_requests(spark, sf0001).schema
    states = [("Open", None), ("Open", None), ("Closed", "x"), ("Open", None)]
    data = [{**dict.fromkeys(schema.names), "request_id": 1, "source_file": str(k), "status": status,
             "description": note, "snapshot_ts": dt.datetime(2024, 1, 1 + k)}
            for k, (status, note) in enumerate(states)]
    found = version_history(spark.createDataFrame(data + data[:1], schema)).orderBy("version").collect()
    assert [(r.version, r.n_exports, r.changed) for r in found] == [
        (1, 2, []), (2, 1, ["status", "description"]), (3, 1, ["status", "description"])]


def test_medians_are_exact(spark):
    draw = random.Random(6)
    data = [(key, draw.randrange(span)) for key, span, n in ((1, 5, 999), (2, 10**6, 500), (None, 50, 7), (4, 9, 1))
            for _ in range(n)]
    got = exact_medians(spark.createDataFrame(data, "key long, value long"), "key", "value", width=10)
    want = {key: statistics.median(v for k, v in data if k == key) for key in (1, 2, None, 4)}
    assert {row.key: row.median for row in got.collect()} == want
