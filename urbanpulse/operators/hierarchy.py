"""The four-level forecasting hierarchy and the splits used to tune and test.

Levels: ``global`` (every row), ``neighbourhood``, ``category`` and
``category_neighbourhood``; key columns a level omits are null. Upper levels
pool their member rows rather than summing them. Every feature row is
exploded into its four slice keys and aggregated once; the hot global slice
is reduced by partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import first_monday_week_start
from urbanpulse.operators.report import category_grid
from urbanpulse.operators.volumes import SERIES_KEYS

LEVELS = ["global", "neighbourhood", "category", "category_neighbourhood"]
SLICE_KEYS = ["level", "category", "neighbourhood"]
MIN_ROWS = 100


def slice_name() -> Column:
    lvl, c, n = F.col("level"), F.col("category"), F.col("neighbourhood")
    return (F.when(lvl == "global", F.lit("global"))
            .when(lvl == "neighbourhood", F.concat(F.lit("neigh_"), n))
            .when(lvl == "category", F.concat(F.lit("cat_"), c))
            .otherwise(F.concat(c, F.lit("_"), n)))


def explode_slices(features: DataFrame) -> DataFrame:
    """Each feature row once per level it belongs to, with that level's keys."""
    none = F.lit(None).cast("string")
    c, n = F.col("category"), F.col("neighbourhood")
    keys = F.array(
        F.struct(F.lit("global").alias("level"), none.alias("category"), none.alias("neighbourhood")),
        F.struct(F.lit("neighbourhood").alias("level"), none.alias("category"), n.alias("neighbourhood")),
        F.struct(F.lit("category").alias("level"), c.alias("category"), none.alias("neighbourhood")),
        F.struct(F.lit("category_neighbourhood").alias("level"), c.alias("category"),
                 n.alias("neighbourhood")),
    )
    others = [x for x in features.columns if x not in SERIES_KEYS]
    return (features.select(F.explode(keys).alias("slice"), *others)
            .select("slice.*", *others))


def slice_join_condition(left: DataFrame, right: DataFrame) -> Column:
    return ((left["level"] == right["level"])
            & left["category"].eqNullSafe(right["category"])
            & left["neighbourhood"].eqNullSafe(right["neighbourhood"]))


def hierarchy_slices(features: DataFrame) -> DataFrame:
    """Every slice with its pooled row count, distinct weeks and total volume.

    The pair level covers every category with every neighbourhood, pairs with
    no rows included (zero counts).
    """
    sized = (explode_slices(features).groupBy(*SLICE_KEYS)
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct("week_start").alias("n_weeks"),
                  F.sum("volume").alias("total_volume")))
    empty_pairs = (category_grid(features.select("neighbourhood").distinct(), features)
                   .withColumn("level", F.lit("category_neighbourhood")))
    pairs = empty_pairs.join(sized.filter(F.col("level") == "category_neighbourhood"),
                             SLICE_KEYS, "left_anti")
    zeros = pairs.select("level", "category", "neighbourhood",
                         F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_weeks"),
                         F.lit(0).cast("long").alias("total_volume"))
    return (sized.unionByName(zeros)
            .select(*SLICE_KEYS, slice_name().alias("slice_name"), "n_rows", "n_weeks",
                    "total_volume"))


def key_grid(features: DataFrame) -> DataFrame:
    """Every category with every neighbourhood, with the pair's feature-row count."""
    counts = features.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = category_grid(features.select("neighbourhood").distinct(), features)
    return (grid.join(counts, SERIES_KEYS, "left")
            .select("category", "neighbourhood",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
            .withColumn("has_rows", F.col("n_rows") > 0))


def minimum_history_check(slices: DataFrame, min_rows: int = MIN_ROWS,
                          strict: bool = False) -> DataFrame:
    """'trained' when a slice has more than ``min_rows`` rows, else 'skipped'."""
    out = slices.select(*SLICE_KEYS, "n_rows",
                        F.when(F.col("n_rows") > min_rows, "trained").otherwise("skipped")
                        .alias("status"))
    if strict:
        skipped = out.filter(F.col("status") == "skipped").count()
        if skipped:
            raise ValueError(f"{skipped} slices have too little history to train")
    return out


def trained_slices(features: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    return (minimum_history_check(hierarchy_slices(features), min_rows)
            .filter(F.col("status") == "trained").select(*SLICE_KEYS))


def hierarchy_weekly_totals(features: DataFrame) -> DataFrame:
    """Summed weekly volume per slice: the input of a summed (not pooled) forecast."""
    return (explode_slices(features).groupBy(*SLICE_KEYS, "week_start")
            .agg(F.sum("volume").alias("volume_sum"),
                 F.count(F.lit(1)).alias("n_series"),
                 F.max("rain_mm").alias("rain_mm")))


def slice_filter(features: DataFrame, category: str | None = "Road Repair",
                 neighbourhood: str | None = None) -> DataFrame:
    """Rows equal to the given category and neighbourhood; empty means no filter."""
    out = features
    if category:
        out = out.filter(F.col("category") == F.lit(category))
    if neighbourhood:
        out = out.filter(F.col("neighbourhood") == F.lit(neighbourhood))
    return out


def slice_rows(features: DataFrame, slices: DataFrame) -> DataFrame:
    """Feature rows of the given slices (pooled levels repeat a week)."""
    rows = explode_slices(features)
    keys = slices.select(*SLICE_KEYS)
    return rows.join(keys, slice_join_condition(rows, keys), "left_semi")


def series_frame(features: DataFrame, slices: DataFrame, week_basis: str = "iso") -> DataFrame:
    """(ds, y, rain_mm) rows of every given slice; ``week_basis="W"`` dates weeks
    by the first-Monday convention instead of ISO."""
    rows = slice_rows(features, slices)
    ds = F.col("week_start") if week_basis == "iso" else first_monday_week_start("year", "week")
    return rows.select(*SLICE_KEYS, ds.alias("ds"), F.col("volume").cast("double").alias("y"),
                       "rain_mm")


def feature_matrix(features: DataFrame) -> DataFrame:
    """Lagged 4-week average, rain and weekday per row; the first row of a series is dropped."""
    order = Window.partitionBy(*SERIES_KEYS).orderBy("year", "week")
    return (features.withColumn("moving_avg_lag1", F.lag("moving_avg_4w", 1).over(order))
            .filter(F.col("moving_avg_lag1").isNotNull())
            .select("year", "week", "category", "neighbourhood", "moving_avg_lag1", "rain_mm",
                    F.weekday("week_start").cast("int").alias("dayofweek"),
                    F.col("volume").alias("label"), "week_start"))


def slice_weeks(features: DataFrame, slices: DataFrame) -> DataFrame:
    """Distinct weeks of each slice with their 0-based position and the count n."""
    weeks = slice_rows(features, slices).select(*SLICE_KEYS, "week_start").distinct()
    by_slice = Window.partitionBy(*SLICE_KEYS)
    return (weeks.withColumn("position",
                             (F.row_number().over(by_slice.orderBy("week_start")) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(by_slice)))


def expanding_folds(weeks: DataFrame, n_folds: int = 4) -> DataFrame:
    """Train and test weeks of each fold: fold k tests the k-th of the last
    ``n_folds`` blocks of t = n div (n_folds + 1) weeks and trains on all before."""
    t = F.floor(F.col("n") / (n_folds + 1))
    start = F.col("n") - (n_folds - F.col("fold")) * t
    role = (F.when((F.col("position") >= start) & (F.col("position") < start + t), "test")
            .when(F.col("position") < start, "train"))
    return (weeks.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
            .withColumn("role", role)
            .filter(F.col("role").isNotNull() & (t > 0))
            .select(*SLICE_KEYS, F.col("fold").cast("int"), "week_start", "position", "role"))


def holdout_split(weeks: DataFrame, share: float = 0.8) -> DataFrame:
    """Weeks at positions from floor(share * n) on are the validation holdout."""
    return weeks.select(*SLICE_KEYS, "week_start", "position",
                        (F.col("position") >= F.floor(F.col("n") * share)).alias("is_validation"))


# Columns a model needs, with their types, in the order they are reported.
TRAINING_FIELDS = [
    ("year", "int"), ("week", "int"), ("category", "string"), ("neighbourhood", "string"),
    ("volume", "bigint"), ("moving_avg_4w", "double"), ("rain_mm", "double"), ("dayofweek", "int"),
]


def validate_training_schema(training: DataFrame, fields=TRAINING_FIELDS,
                             strict: bool = False) -> DataFrame:
    """One row per required field: present, rows that are null or unreadable, ok."""
    present = set(training.columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, typ in fields:
        if name in present:
            aggs.append(F.count_if(F.col(name).try_cast(typ).isNull()).alias(f"bad_{name}"))
    stats = training.agg(*aggs)
    rows = []
    for pos, (name, typ) in enumerate(fields, start=1):
        bad = F.col(f"bad_{name}") if name in present else F.col("n")
        rows.append(F.struct(F.lit(pos).alias("position"), F.lit(name).alias("field"),
                             F.lit(typ).alias("expected_type"), F.lit(name in present).alias("present"),
                             bad.cast("long").alias("n_bad")))
    out = (stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
           .withColumn("ok", F.col("present") & (F.col("n_bad") == 0)))
    if strict:
        failing = [r["field"] for r in out.filter(~F.col("ok")).collect()]
        if failing:
            raise ValueError(f"training input is not usable: {', '.join(failing)}")
    return out
