"""Department budgets from landed budget exports, where a later export of a year replaces an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def budget_scorecard(lines: DataFrame) -> DataFrame:
    """Each department's budget per fiscal year, its restatement and its change on the year before.

    Every fiscal year has its own latest and previous export, since an export need not hold all
    years. ``restated`` compares them, and is null when the year was exported once.
    """
    once = lines.dropDuplicates(["budget_id"])
    per_export = once.groupBy("fiscal_year", "department", "snapshot_ts").agg(
        F.sum("budget").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("n"))
    exports = per_export.select("fiscal_year", "snapshot_ts").distinct().withColumn(
        "age", F.row_number().over(Window.partitionBy("fiscal_year").orderBy(F.desc("snapshot_ts"))))
    dated = per_export.join(exports, ["fiscal_year", "snapshot_ts"])

    def of_export(age: int, value: str):
        return F.sum(F.when(F.col("age") == age, F.col(value)))

    compared = exports.groupBy("fiscal_year").agg(F.max("age").alias("n_exports"))
    current = (dated.groupBy("fiscal_year", "department")
               .agg(of_export(1, "amount").cast(MONEY).alias("budget"), of_export(1, "n").alias("n_lines"),
                    of_export(2, "amount").alias("earlier"))
               .filter("n_lines IS NOT NULL").join(compared, "fiscal_year"))
    year_before = current.select((F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("department").alias("_d"),
                                 F.col("budget").cast("double").alias("b"))
    joined = current.join(year_before, (current["fiscal_year"] == year_before["fiscal_year"])
                          & current["department"].eqNullSafe(year_before["_d"]), "left").drop(year_before["fiscal_year"])
    restated = F.when(F.col("n_exports") > 1, F.col("budget") - F.coalesce("earlier", F.lit(0).cast(MONEY)))
    change = F.when(F.col("b") > 0, (F.col("budget").cast("double") - F.col("b")) / F.col("b") * 100)
    return joined.select("fiscal_year", "department", "budget", F.col("n_lines").cast("long").alias("n_lines"),
                         restated.cast(MONEY).alias("restated"), change.alias("change_pct"))
