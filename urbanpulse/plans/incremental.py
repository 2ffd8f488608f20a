"""Incremental refresh queries: affected cells per export and the merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.operators import incremental as inc
from urbanpulse.plans.requests import load_requests, load_rules
from urbanpulse.plans.sql import VALID_CONDITION, category, parsed_ts
from urbanpulse.session import new_run_dir


def snapshot_affected_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Per export, the weekly cells whose volume it changes, before and after."""
    cells = inc.row_cells(load_requests(spark, root), load_rules(spark, root))
    return inc.snapshot_affected_weeks(cells)


# Brute force: the weekly table after every export, recomputed from scratch.
SNAPSHOT_AFFECTED_WEEKS_SQL = f"""
WITH snaps AS (
  SELECT s, lag(s) OVER (ORDER BY s) AS prev_s FROM (SELECT DISTINCT snapshot_ts AS s FROM service_requests)
),
state AS (
  SELECT sn.s, r.* FROM snaps sn JOIN service_requests r ON r.snapshot_ts <= sn.s
  QUALIFY row_number() OVER (PARTITION BY sn.s, r.request_id ORDER BY r.snapshot_ts DESC) = 1
),
counted AS (
  SELECT s, {parsed_ts('opened_date')} AS ts, {category('service_type')} AS category, neighbourhood
  FROM state WHERE {VALID_CONDITION}
),
after AS (
  SELECT s, CAST(isoyear(d) AS INTEGER) AS year, CAST(week(d) AS INTEGER) AS week, category,
    neighbourhood, count(*)::BIGINT AS v
  FROM (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS d FROM counted WHERE ts IS NOT NULL)
  GROUP BY ALL
),
before AS (SELECT sn.s, a.year, a.week, a.category, a.neighbourhood, a.v FROM snaps sn JOIN after a ON a.s = sn.prev_s)
SELECT coalesce(a.s, b.s) AS snapshot_ts, coalesce(a.year, b.year) AS year, coalesce(a.week, b.week) AS week,
  coalesce(a.category, b.category) AS category, coalesce(a.neighbourhood, b.neighbourhood) AS neighbourhood,
  coalesce(b.v, 0)::BIGINT AS volume_before, coalesce(a.v, 0)::BIGINT AS volume_after
FROM after a FULL JOIN before b
  ON a.s = b.s AND a.year = b.year AND a.week = b.week AND a.category = b.category
  AND a.neighbourhood = b.neighbourhood
WHERE coalesce(a.v, 0) <> coalesce(b.v, 0)"""


def incremental_job(requests: DataFrame, rules: list[tuple[str, str]], folder: str,
                    exports_per_merge: int | None = None) -> DataFrame:
    """Merge every export not yet merged into the stored table under ``folder``.

    Rerunning after a stop resumes from the last committed export.
    """
    table = inc.IncrementalVolumes(requests.sparkSession, folder, rules)
    return table.merge_all(requests, exports_per_merge)


def incremental_weekly_volumes(spark: SparkSession, root: str) -> DataFrame:
    """The weekly volume table maintained by merging exports in landing order."""
    return incremental_job(load_requests(spark, root), load_rules(spark, root),
                           new_run_dir(spark, "incremental"))
