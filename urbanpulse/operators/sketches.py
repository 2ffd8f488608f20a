"""Bounded-memory heavy hitters (weighted Space-Saving summaries).

Each partition keeps at most ``capacity`` counters (Metwally, Agrawal and El
Abbadi, "Efficient computation of frequent and top-k elements in data
streams", 2005). A key's counter over-estimates its weight by at most the
smallest counter value at the time it was admitted; when a partition holds
no more distinct keys than counters, its summary is exact. Partition
summaries only name candidates, whose weights are then summed exactly. A key
above ``1 / capacity`` of the total weight is above that share in at least one
partition, so it is always a candidate.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest weight of a key left out, as a share of a k-th of the total.
MAX_ERROR = 0.01


def _space_saving(batches, key: str, weight: str, capacity: int):
    counters: dict = {}
    errors: dict = {}
    for pdf in batches:
        # Combine the batch first so the counter update runs once per key.
        grouped = pdf.groupby(key, dropna=False, sort=False)[weight].sum()
        for k, w in grouped.items():
            w = float(w)
            if k in counters:
                counters[k] += w
            elif len(counters) < capacity:
                counters[k] = w
                errors[k] = 0.0
            else:
                victim = min(counters, key=counters.__getitem__)
                floor = counters.pop(victim)
                errors.pop(victim)
                counters[k] = floor + w
                errors[k] = floor
    if counters:
        yield pd.DataFrame({key: list(counters.keys()),
                            "estimate": list(counters.values()),
                            "error": [errors[k] for k in counters]})


def approx_top_k(df: DataFrame, key: str, weight: str, k: int = 10,
                 capacity: int | None = None) -> DataFrame:
    """Top ``k`` keys by summed ``weight``; rank 0-based.

    The counts are exact. Only keys of at most ``1 / capacity`` of the total weight
    can be left out; by default that is ``MAX_ERROR`` of a k-th of the total.
    """
    capacity = capacity or math.ceil(k / MAX_ERROR)
    schema = f"{key} string, estimate double, error double"
    rows = df.select(F.col(key).cast("string").alias(key), F.col(weight).cast("double").alias(weight))
    summaries = rows.mapInPandas(lambda it: _space_saving(it, key, weight, capacity), schema)
    candidates = summaries.select(F.col(key).alias("_candidate")).distinct()
    merged = (rows.join(candidates, F.col(key).eqNullSafe(F.col("_candidate")), "left_semi")
              .groupBy(key).agg(F.sum(weight).alias("approx_count")))
    order = [F.col("approx_count").desc(), F.col(key).asc()]
    top = merged.orderBy(*order).limit(k)
    # ``top`` has at most k rows.
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"),
                      key, "approx_count")

