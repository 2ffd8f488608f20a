"""What happened to requests over time: versions, backlog and the fate of every landed row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import iso_year, monday_of
from urbanpulse.functions.timeparse import parse_timestamp_text
from urbanpulse.operators import requests as req
from urbanpulse.operators import volumes as vol
from urbanpulse.operators.taxonomy import category_expr

#: What a version of a request consists of, in table order.
VERSIONED = [c for c in req.REQUEST_COLUMNS if c not in ("request_id", "snapshot_ts", "source_file")]

FIRST_YEAR, LAST_YEAR = 2000, 2100


def version_history(requests: DataFrame) -> DataFrame:
    """Each run of equal exports of a request as a version with the time span in which it held.

    Values are compared exactly, null equal to null. ``changed`` names the columns that differ
    from the version before. All windows share one shuffle by request.
    """
    exports = requests.dropDuplicates(["request_id", "snapshot_ts"])
    one = Window.partitionBy("request_id")
    in_order = one.orderBy("snapshot_ts")
    before = F.lag(F.struct(*VERSIONED)).over(in_order)
    compared = exports.select(
        "request_id", "snapshot_ts", *VERSIONED, before.alias("before"),
        F.row_number().over(in_order).alias("at"), F.count(F.lit(1)).over(one).alias("last"))
    differs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VERSIONED]))
    changed = F.when(F.col("at") == 1, F.array().cast("array<string>")).otherwise(differs)
    starts = compared.withColumn("changed", changed).filter((F.col("at") == 1) | (F.size("changed") > 0))
    return starts.select(
        "request_id", F.row_number().over(in_order).alias("version"), F.col("snapshot_ts").alias("valid_from"),
        F.lead("snapshot_ts").over(in_order).alias("valid_to"),
        (F.coalesce(F.lead("at").over(in_order), F.col("last") + 1) - F.col("at")).cast("long").alias("n_exports"),
        "changed", *VERSIONED)


def opened_in_range(opened: str = "opened_ts") -> Column:
    return iso_year(F.to_date(opened)).between(FIRST_YEAR, LAST_YEAR)


def weekly_backlog(parsed: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Requests opened, closed and waiting at the end of every week, per category.

    ``parsed`` holds current requests with ``opened_ts``, ``closed_date``, ``status`` and
    ``service_type``. Requests that were closed before they were opened, or at an unknown time,
    are left out. Each category has a row for every week from its first one on. The running
    balance is taken over weekly sums, so its windows hold one row per week.
    """
    closed = parse_timestamp_text("closed_date")
    is_closed = F.coalesce(F.lower("status") == "closed", F.lit(False))
    known = parsed.filter(opened_in_range()).select(
        category_expr("service_type", rules).alias("category"), "opened_ts", closed.alias("closed_ts"),
        is_closed.alias("is_closed")).filter(
        F.when(F.col("closed_ts").isNull(), ~F.col("is_closed")).otherwise(F.col("closed_ts") >= F.col("opened_ts")))
    events = F.array(F.struct(F.col("opened_ts").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                     F.struct(F.col("closed_ts").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    weekly = (known.select("category", F.inline(events)).filter("at IS NOT NULL")
              .groupBy("category", monday_of(F.to_date("at")).alias("week_start"))
              .agg(F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed")))
    opened = F.when(F.col("n_opened") > 0, F.col("week_start"))
    spans = weekly.groupBy("category").agg(F.min(opened).alias("first"), F.max(opened).alias("own_last"))
    latest = spans.agg(F.max("own_last")).scalar()
    weeks = spans.select("category", F.explode(F.sequence("first", latest, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    so_far = Window.partitionBy("category").orderBy("week_start")
    filled = weeks.join(weekly, ["category", "week_start"], "left").fillna(0, ["n_opened", "n_closed"])
    return filled.withColumn("backlog", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far))


OUTCOMES = ["repeated", "superseded", "rejected", "unparsed", "out_of_range", "counted"]


def row_outcomes(requests: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """How many landed rows of each export file met which fate on the way to the weekly volumes.

    Every row has exactly one outcome, the first that holds. Copies are counted before the
    shuffle; then one window per request tells its latest export.
    """
    opened = parse_timestamp_text("opened_date")
    day = F.to_date("opened")
    judged = requests.select(
        "request_id", "snapshot_ts", "source_file", req.is_valid().alias("is_valid"), opened.alias("opened"),
        "neighbourhood", category_expr("service_type", rules).alias("category"))
    cell = judged.withColumns({"year": iso_year(day), "week": F.weekofyear(day), "volume": F.lit(1)})
    flagged = vol.feature_range_violations(cell).select(
        "request_id", "snapshot_ts", "source_file",
        F.when(~F.col("is_valid"), "rejected").when(F.col("opened").isNull(), "unparsed")
        .when(F.size("violations") > 0, "out_of_range").otherwise("counted").alias("outcome"))
    exports = flagged.groupBy("request_id", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("copies"), F.first("source_file").alias("source_file"),
        F.first("outcome").alias("outcome"))  # copies are equal
    latest = F.max("snapshot_ts").over(Window.partitionBy("request_id"))
    final = exports.withColumn("outcome", F.when(F.col("snapshot_ts") < latest, "superseded").otherwise(F.col("outcome")))
    counts = [F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES[1:]]
    return final.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"), F.sum(F.col("copies") - 1).alias("n_repeated"), *counts)
