"""Jobs over the whole request history: stored current rows, versions, backlog, row accounting, budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import areas, budget, history
from urbanpulse.operators import requests as req
from urbanpulse.operators.dates import parse_open_timestamps
from urbanpulse.plans.features import features_from_tables
from urbanpulse.plans.requests import load_requests, load_rules
from urbanpulse.plans.sql import EVENTS_CTE, parsed_ts
from urbanpulse.session import new_run_dir
from urbanpulse.sources import store
from urbanpulse.sources.current_table import CurrentRequests
from urbanpulse.sources.tables import read_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    table = f"{new_run_dir(df.sparkSession, name)}/{name}"
    store.write_table(df, table)
    return store.read_table(df.sparkSession, table)


def upsert_current_requests(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed exports into a new current-requests table and return it.

    Later exports are merged into the same table with ``CurrentRequests.merge``.
    """
    table = CurrentRequests(spark, new_run_dir(spark, "current-requests"))
    table.merge(load_requests(spark, root))
    return table.read()


VERSION_HISTORY_SQL = f"""
WITH exports AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY request_id, snapshot_ts ORDER BY source_file) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS place,
    list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
                            for c in history.VERSIONED)}], lambda x: x IS NOT NULL) AS differs
  FROM exports WINDOW w AS (PARTITION BY request_id ORDER BY snapshot_ts)
),
numbered AS (
  SELECT *, sum(CASE WHEN place = 1 OR len(differs) > 0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY request_id ORDER BY snapshot_ts) AS version
  FROM compared
)
SELECT request_id, CAST(version AS INTEGER) AS version, min(snapshot_ts) AS valid_from,
  lead(min(snapshot_ts)) OVER (PARTITION BY request_id ORDER BY version) AS valid_to, count(*) AS n_exports,
  CASE WHEN version = 1 THEN [] ELSE arg_min(differs, snapshot_ts) END AS changed,
  {", ".join(f"first({c}) AS {c}" for c in history.VERSIONED)}
FROM numbered GROUP BY request_id, version"""


def request_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every request, stored as a table."""
    return _stored(history.version_history(load_requests(spark, root)), "version-history")


def parsed_with_closings(requests: DataFrame) -> DataFrame:
    """Valid current requests with a supported open time, their status and close time."""
    columns = ["request_id", "snapshot_ts", *req.REQUIRED_FIELDS, "status", "closed_date"]
    return parse_open_timestamps(req.current_rows(requests, columns).filter(req.is_valid()))


# Requests opened in ISO years 2000 to 2100, with their close instant.
CLOSINGS_CTE = EVENTS_CTE + f""",
closings AS (
  SELECT *, {parsed_ts('closed_date')} AS closed_ts, coalesce(lower(status) = 'closed', false) AS is_closed
  FROM events WHERE year BETWEEN 2000 AND 2100
)"""

WEEKLY_BACKLOG_SQL = f"""
WITH {CLOSINGS_CTE},
known AS (
  SELECT category, opened_ts, closed_ts, week_start FROM closings
  WHERE CASE WHEN closed_ts IS NULL THEN NOT is_closed ELSE closed_ts >= opened_ts END
),
weeks AS (
  SELECT category, CAST(unnest(generate_series(min(week_start), (SELECT max(week_start) FROM known),
                                               INTERVAL 7 DAYS)) AS DATE) AS week_start
  FROM known GROUP BY category
)
SELECT w.category, w.week_start, count(*) FILTER (k.week_start = w.week_start) AS n_opened,
  count(*) FILTER (CAST(date_trunc('week', timezone('UTC', closed_ts)) AS DATE) = w.week_start) AS n_closed,
  count(*) FILTER (k.week_start <= w.week_start
                   AND (closed_ts IS NULL OR timezone('UTC', closed_ts) >= w.week_start + 7)) AS backlog
FROM weeks w JOIN known k USING (category) GROUP BY w.category, w.week_start"""


def weekly_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Opened, closed and waiting requests per category and week."""
    # Stored, since the backlog reads them several times.
    parsed = _stored(parsed_with_closings(load_requests(spark, root)), "parsed-requests")
    return history.weekly_backlog(parsed, load_rules(spark, root))


ROW_COUNTS_SQL = f"""
WITH {EVENTS_CTE},
once AS (
  SELECT request_id, snapshot_ts, min(source_file) AS source_file, count(*) AS copies,
    snapshot_ts < max(snapshot_ts) OVER (PARTITION BY request_id) AS superseded
  FROM service_requests GROUP BY request_id, snapshot_ts
),
marked AS (
  SELECT source_file, copies, CASE
    WHEN superseded THEN 'superseded'
    WHEN request_id NOT IN (SELECT request_id FROM valid) THEN 'rejected'
    WHEN request_id NOT IN (SELECT request_id FROM parsed) THEN 'unparsed'
    WHEN request_id NOT IN (SELECT request_id FROM events WHERE year BETWEEN 2000 AND 2100) THEN 'out_of_range'
    ELSE 'counted' END AS outcome
  FROM once
)
SELECT source_file, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeated,
  {", ".join(f"count(*) FILTER (outcome = '{o}') AS n_{o}" for o in history.OUTCOMES[1:])}
FROM marked GROUP BY source_file"""


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """The fate of all landed rows per export file; fails when they don't add up to the weekly volumes."""
    found = _stored(history.row_outcomes(load_requests(spark, root), load_rules(spark, root)), "row-outcomes")
    counted = found.agg(F.coalesce(F.sum("n_counted"), F.lit(0))).first()[0]
    volume = features_from_tables(spark, root).agg(F.coalesce(F.sum("volume"), F.lit(0))).first()[0]
    if counted != volume:
        raise ValueError(f"{counted} landed rows should be counted, but the weekly volumes hold {volume}")
    return found


BUDGET_SCORECARD_SQL = """
WITH once AS (SELECT DISTINCT * FROM budget_lines),
exports AS (
  SELECT fiscal_year, snapshot_ts, row_number() OVER (PARTITION BY fiscal_year ORDER BY snapshot_ts DESC) AS age
  FROM (SELECT DISTINCT fiscal_year, snapshot_ts FROM once)
),
sums AS (
  SELECT fiscal_year, department, age, sum(budget) AS budget, count(*) AS n_lines
  FROM once JOIN exports USING (fiscal_year, snapshot_ts) GROUP BY ALL
)
SELECT c.fiscal_year, c.department, c.budget, c.n_lines,
  CASE WHEN c.fiscal_year IN (SELECT fiscal_year FROM exports WHERE age = 2)
    THEN c.budget - coalesce(e.budget, 0) END AS restated,
  CASE WHEN b.budget > 0 THEN (c.budget::DOUBLE - b.budget::DOUBLE) / b.budget::DOUBLE * 100 END AS change_pct
FROM (FROM sums WHERE age = 1) c
LEFT JOIN (FROM sums WHERE age = 2) e
  ON e.fiscal_year = c.fiscal_year AND e.department IS NOT DISTINCT FROM c.department
LEFT JOIN (FROM sums WHERE age = 1) b
  ON b.fiscal_year = c.fiscal_year - 1 AND b.department IS NOT DISTINCT FROM c.department"""


def build_budget_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Budget, restatement and yearly change per department, stored as a table."""
    return _stored(budget.budget_scorecard(read_table(spark, root, "budget_lines")), "budget-scorecard")


AREA_SCORECARDS_SQL = f"""
WITH {CLOSINGS_CTE},
located AS (
  SELECT c.*, a.area_id, date_diff('microseconds', opened_ts, closed_ts) / 86400e6 AS days
  FROM closings c LEFT JOIN local_areas a
    ON lower(regexp_replace(a.name, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(c.neighbourhood, '^\\s+|\\s+$', '', 'g'))
),
last_week AS (SELECT max(week_start) AS last FROM closings),
counts AS (
  SELECT area_id, count(*) AS n_requests, count(*) FILTER (closed_ts IS NULL AND NOT is_closed) AS n_open,
    median(days) FILTER (days >= 0) AS median_days, count(*) FILTER (week_start = last) AS cur,
    count(*) FILTER (week_start < last AND week_start >= last - 28) / 4 AS prev
  FROM located, last_week GROUP BY area_id
),
every AS (SELECT area_id, name, land_km2 FROM local_areas UNION ALL SELECT NULL, NULL, NULL)
SELECT e.area_id, e.name, coalesce(n_requests, 0) AS n_requests, coalesce(n_open, 0) AS n_open, median_days,
  CASE WHEN land_km2 > 0 THEN coalesce(n_requests, 0) / land_km2 END AS per_km2, coalesce(cur, 0) AS cur,
  coalesce(prev, 0) AS prev, CASE WHEN prev > 0 THEN (cur - prev) / prev * 100 END AS change_pct
FROM every e LEFT JOIN counts c ON c.area_id IS NOT DISTINCT FROM e.area_id"""


def build_area_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Volume, open requests, median time to close, density and latest change per area, stored as a table."""
    # Stored, since the scorecards read them several times.
    parsed = _stored(parsed_with_closings(load_requests(spark, root)), "parsed-requests")
    return _stored(areas.area_scorecards(parsed, read_table(spark, root, "local_areas")), "area-scorecards")
