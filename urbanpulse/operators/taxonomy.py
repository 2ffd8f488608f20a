"""Ordered keyword rules compiled into one CASE expression.

The rule table is configuration: a handful of keyword-to-category rules. It
is read once on the driver and compiled into a single
``CASE WHEN lower(t) LIKE ... THEN ...`` chain, which runs inside whole-stage
codegen on every executor with no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.text import is_missing

# The category given to a missing or unmatched request type.
OTHER = "Other"


def collect_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """(keyword, category) pairs in ascending priority."""
    rows = rules.select("priority", "keyword", "category").orderBy("priority").collect()
    return [(r["keyword"], r["category"]) for r in rows if r["keyword"] is not None]


def category_expr(service_type: Column | str, rules: list[tuple[str, str]],
                  other: str = OTHER) -> Column:
    """First rule whose lower-cased keyword is a substring of the lower-cased type."""
    st = F.col(service_type) if isinstance(service_type, str) else service_type
    lowered = F.lower(st)
    expr = F.when(is_missing(st), F.lit(other))
    for keyword, category in rules:
        expr = expr.when(lowered.contains(F.lower(F.lit(keyword))), F.lit(category))
    return expr.otherwise(F.lit(other))


def categorize(df: DataFrame, rules: list[tuple[str, str]], source: str = "service_type",
               target: str = "category", other: str = OTHER) -> DataFrame:
    return df.withColumn(target, category_expr(source, rules, other))
