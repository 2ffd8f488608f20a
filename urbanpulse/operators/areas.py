"""Public scorecards of local areas: volume, open requests, time to close, density and latest change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import monday_of
from urbanpulse.functions.timeparse import parse_timestamp_text
from urbanpulse.operators.history import opened_in_range

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def exact_medians(values: DataFrame, key: str, value: str, width: int = HOUR) -> DataFrame:
    """The exact median of the whole-number ``value`` per ``key``, as ``median``.

    Counts per range of ``width`` tell in which ranges the middle values lie, and only the values
    of those ranges are sorted. So no task gathers all values of a frequent key.
    """
    ranged = values.select(F.col(key).alias("key"), F.col(value).alias("value"),
                           F.floor(F.col(value) / width).alias("range"))
    one, up_to = Window.partitionBy("key"), Window.partitionBy("key").orderBy("range")
    counts = ranged.groupBy("key", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "key", "range", (F.sum("n").over(up_to) - F.col("n")).alias("before"), "n", F.sum("n").over(one).alias("total"))
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = counts.filter((F.col("before") < upper) & (F.col("before") + F.col("n") >= lower)).select(
        F.col("key").alias("_key"), F.col("range").alias("_range"), "before", lower.alias("lower"), upper.alias("upper"))
    rank = F.row_number().over(Window.partitionBy("key", "range").orderBy("value")) + F.col("before")
    ranked = (ranged.join(middle, F.col("key").eqNullSafe(F.col("_key")) & (F.col("range") == F.col("_range")))
              .withColumn("rank", rank).filter("rank IN (lower, upper)"))
    return ranked.groupBy(F.col("key").alias(key)).agg(F.avg("value").alias("median"))


def area_scorecards(parsed: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per area, and one with null ``area_id`` for requests that lie in none.

    ``parsed`` holds current requests with ``opened_ts``, ``closed_date``, ``status`` and
    ``neighbourhood``. A request belongs to every area of its neighbourhood's name, ignoring case
    and surrounding white space. The areas are a small reference table.
    """
    def plain(name: str):
        return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))

    closed = parse_timestamp_text("closed_date")
    took = F.unix_micros("closed_ts") - F.unix_micros("opened_ts")
    requests = parsed.filter(opened_in_range()).select(
        plain("neighbourhood").alias("plain"), "opened_ts", monday_of(F.to_date("opened_ts")).alias("week"),
        closed.alias("closed_ts"), F.coalesce(F.lower("status") == "closed", F.lit(False)).alias("is_closed"),
    ).withColumn("took", took)
    located = requests.join(areas.select("area_id", plain("name").alias("plain")), "plain", "left")
    last = requests.agg(F.max("week")).scalar()
    counts = located.withColumn("last", last).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("closed_ts").isNull() & ~F.col("is_closed")).alias("n_open"),
        F.count_if(F.col("week") == F.col("last")).alias("cur"),
        (F.count_if((F.col("week") < F.col("last")) & (F.col("week") >= F.date_sub("last", 28))) / 4).alias("prev"))
    medians = exact_medians(located.filter("took >= 0"), "area_id", "took")
    every = areas.select("area_id", "name", "land_km2").unionByName(
        areas.sparkSession.range(1).select(*[F.lit(None).cast(areas.schema[c].dataType).alias(c)
                                             for c in ("area_id", "name", "land_km2")]))
    joined = every
    for part in (counts, medians):
        right = part.withColumnRenamed("area_id", "_id")
        joined = joined.join(right, F.col("area_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    known = joined.fillna(0, ["n_requests", "n_open", "cur", "prev"])
    return known.select(
        "area_id", "name", "n_requests", "n_open", (F.col("median") / DAY).alias("median_days"),
        F.when(F.col("land_km2") > 0, F.col("n_requests") / F.col("land_km2")).alias("per_km2"), "cur", "prev",
        F.when(F.col("prev") > 0, (F.col("cur") - F.col("prev")) / F.col("prev") * 100).alias("change_pct"))
