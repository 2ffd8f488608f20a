"""Weekly volume series and their per-series features.

A series is one (category, neighbourhood). The weekly table is small next to
the request rows (weeks x categories x neighbourhoods), so the windows below
shuffle only pre-aggregated rows; both window operators share one
partitioning by the series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ["category", "neighbourhood"]
WEEK_KEYS = ["year", "week", "category", "neighbourhood"]


def weekly_volumes(events: DataFrame) -> DataFrame:
    """Requests per (ISO year, ISO week, category, neighbourhood); no zero rows.

    ``events`` holds one row per request with ``year``, ``week``,
    ``week_start``, ``category`` and ``neighbourhood``.
    """
    return (events.groupBy("year", "week", "week_start", "category", "neighbourhood")
            .agg(F.count(F.lit(1)).alias("volume"))
            .select("year", "week", "week_start", "category", "neighbourhood", "volume"))


def weekly_volumes_calendar_year(events: DataFrame) -> DataFrame:
    """The same count keyed by calendar year and ISO week (year-end weeks merge)."""
    return (events.groupBy(F.col("cal_year").alias("year"), "week", "category", "neighbourhood")
            .agg(F.count(F.lit(1)).alias("volume")))


def _series_order(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("year", "week")


def add_moving_average(weekly: DataFrame, keys: list[str] = SERIES_KEYS,
                       rows: int = 4, target: str = "moving_avg_4w") -> DataFrame:
    """Mean volume of the row and up to ``rows - 1`` earlier rows of its series."""
    w = _series_order(keys).rowsBetween(-(rows - 1), 0)
    return weekly.withColumn(target, F.avg(F.col("volume").cast("double")).over(w))


def add_outlier_flag(weekly: DataFrame, keys: list[str] = SERIES_KEYS,
                     threshold: int = 3, target: str = "is_outlier") -> DataFrame:
    """Flags |volume - mean| > threshold * population deviation, decided exactly.

    With n rows, sum S and sum of squares Q the test is
    ``(n*v - S)^2 > t^2 * (n*Q - S^2)`` in decimal arithmetic, so a z-score of
    exactly 3 is never flagged by rounding. A constant series (zero deviation,
    where the divisor becomes 1) is never flagged.
    """
    w = Window.partitionBy(*keys)
    dec = "decimal(38,0)"
    v = F.col("volume").cast(dec)
    n = F.count(F.lit(1)).over(w).cast(dec)
    s = F.sum(v).over(w)
    q = F.sum(v * v).over(w)
    spread = n * q - s * s
    dev = n * v - s
    flag = (spread > 0) & (dev * dev > F.lit(threshold * threshold).cast(dec) * spread)
    return weekly.withColumn(target, flag)


def feature_range_violations(weekly: DataFrame, min_year: int = 2000, max_year: int = 2100,
                             min_week: int = 1, max_week: int = 53) -> DataFrame:
    """Adds ``violations``: year, week, category, neighbourhood, volume failures."""
    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")
    checks = [
        F.when(~F.col("year").between(min_year, max_year) | F.col("year").isNull(), F.lit("year")),
        F.when(~F.col("week").between(min_week, max_week) | F.col("week").isNull(), F.lit("week")),
        F.when(empty("category"), F.lit("category")),
        F.when(empty("neighbourhood"), F.lit("neighbourhood")),
        F.when(~(F.col("volume") > 0) | F.col("volume").isNull(), F.lit("volume")),
    ]
    return weekly.withColumn("violations", F.array_compact(F.array(*checks)))


def validate_feature_ranges(weekly: DataFrame, **bounds) -> DataFrame:
    """The weekly rows that break a feature range, with their failures."""
    flagged = feature_range_violations(weekly, **bounds)
    return (flagged.filter(F.size("violations") > 0)
            .select("year", "week", "category", "neighbourhood", "volume", "violations"))


def passing_feature_ranges(weekly: DataFrame, **bounds) -> DataFrame:
    flagged = feature_range_violations(weekly, **bounds)
    return flagged.filter(F.size("violations") == 0).drop("violations")
