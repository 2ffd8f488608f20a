"""Reference SQL (DuckDB dialect) shared by the per-query reference statements.

Each statement reads the landed tables registered as views under their table
names and states what a query returns. The tests run the Spark query and the
statement over the same small tables and compare the results.
"""

from urbanpulse.functions.text import MISSING_TOKENS
from urbanpulse.functions.timeparse import TIMESTAMP_TEXT_PATTERN

MISSING_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def filled(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR {col} IN {MISSING_LIST} THEN 'Unknown' ELSE {col} END)"


def missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN {MISSING_LIST})"


VALID_CONDITION = (f"{filled('service_type')} <> 'Unknown' AND {filled('neighbourhood')} <> 'Unknown'"
                   f" AND {filled('opened_date')} <> 'Unknown'")

_P = TIMESTAMP_TEXT_PATTERN.replace("'", "''")


def parsed_ts(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '{_P}') THEN try_cast("
        f"regexp_extract({col}, '{_P}', 1) || 'T' || "
        f"coalesce(nullif(regexp_extract({col}, '{_P}', 2), ''), '00:00:00') || '.' || "
        f"left(rpad(regexp_extract({col}, '{_P}', 3), 6, '0'), 6) || "
        f"(CASE WHEN regexp_extract({col}, '{_P}', 4) IN ('', 'Z') THEN '+00:00' "
        f"ELSE regexp_extract({col}, '{_P}', 4) END) AS TIMESTAMPTZ) END)"
    )


def category(col: str) -> str:
    return (
        f"(CASE WHEN {missing(col)} THEN 'Other' ELSE coalesce((SELECT t.category FROM taxonomy_rules t "
        f"WHERE contains(lower({col}), lower(t.keyword)) ORDER BY t.priority LIMIT 1), 'Other') END)"
    )


# Latest row per request with first export time and export count.
CURRENT_CTE = """
latest AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY snapshot_ts DESC) = 1
),
stats AS (
  SELECT request_id, min(snapshot_ts) AS first_snapshot_ts,
         count(DISTINCT snapshot_ts) AS n_exports
  FROM service_requests GROUP BY request_id
),
current AS (
  SELECT l.*, s.first_snapshot_ts, s.n_exports FROM latest l JOIN stats s USING (request_id)
)"""

# Parsed valid current requests with calendar parts and category.
EVENTS_CTE = CURRENT_CTE + f""",
valid AS (SELECT * FROM current WHERE {VALID_CONDITION}),
parsed AS (
  SELECT * FROM (SELECT *, {parsed_ts('opened_date')} AS opened_ts FROM valid)
  WHERE opened_ts IS NOT NULL
),
events AS (
  SELECT *,
    CAST(isoyear(d) AS INTEGER) AS year, CAST(week(d) AS INTEGER) AS week,
    CAST(year(d) AS INTEGER) AS cal_year, CAST(month(d) AS INTEGER) AS month,
    CAST(isodow(d) - 1 AS INTEGER) AS dayofweek,
    CAST(date_trunc('week', d) AS DATE) AS week_start,
    {category('service_type')} AS category
  FROM (SELECT *, CAST(timezone('UTC', opened_ts) AS DATE) AS d FROM parsed)
)"""

WEEKLY_CTE = EVENTS_CTE + """,
weekly AS (
  SELECT year, week, week_start, category, neighbourhood, count(*)::BIGINT AS volume
  FROM events GROUP BY ALL
)"""
