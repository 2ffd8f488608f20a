"""Landed request exports: deduplication, current state, fills, checks.

A request appears once per weekly export it is in, so the landed table holds
several versions of most requests. ``upsert_current_requests`` keeps the
latest version per request with one hash aggregation (partial aggregation
collapses repeats map-side before the shuffle on ``request_id``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions.text import UNKNOWN, fill_unknown

REQUEST_COLUMNS = [
    "request_id", "snapshot_ts", "source_file", "service_type", "status", "neighbourhood",
    "opened_date", "closed_date", "updated_date", "address", "latitude", "longitude",
    "channel", "description",
]

# Text columns that get the 'Unknown' marker when missing.
FILLED_COLUMNS = ["service_type", "neighbourhood", "opened_date", "closed_date", "address"]

# Fields a request must have, in the order violations are listed.
REQUIRED_FIELDS = ["service_type", "neighbourhood", "opened_date"]


def dedupe_exact_rows(requests: DataFrame) -> DataFrame:
    """One row per distinct landed row.

    Rows that agree on (request_id, snapshot_ts) are copies of each other, so
    deduplicating on that key is the same as comparing every column, while
    hashing two columns instead of fourteen.
    """
    return requests.dropDuplicates(["request_id", "snapshot_ts"]).select(*REQUEST_COLUMNS)


def current_rows(requests: DataFrame, columns: list[str] = REQUEST_COLUMNS) -> DataFrame:
    """Values of ``columns`` from each request's latest export, with
    ``first_snapshot_ts`` and ``n_exports``.

    The latest row is picked by one aggregation over a struct of the columns,
    and the optimizer cannot prune fields out of that struct; a job that needs
    a few columns passes only those, so the scan reads and the shuffle moves
    nothing else (the free-text description above all).
    """
    payload = [c for c in columns if c not in ("request_id",)]
    latest = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col("snapshot_ts"))
    agg = (requests.groupBy("request_id")
           .agg(latest.alias("latest"),
                F.min("snapshot_ts").alias("first_snapshot_ts"),
                F.count_distinct("snapshot_ts").alias("n_exports")))
    return agg.select("request_id", "latest.*", "first_snapshot_ts", "n_exports")


def upsert_current_requests(requests: DataFrame) -> DataFrame:
    """Current row per request: every column from its latest export.

    A later export replaces earlier values even with null. ``first_snapshot_ts``
    is the first export the request appeared in and ``n_exports`` the number of
    distinct exports that carried it.
    """
    out = current_rows(requests, REQUEST_COLUMNS)
    return out.select(
        "request_id", "snapshot_ts", "first_snapshot_ts", "n_exports",
        *[c for c in REQUEST_COLUMNS if c not in ("request_id", "snapshot_ts")],
    )


DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def current_requests_as_of(requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current row per request as it stood at ``as_of`` (inclusive)."""
    cols = ["request_id", "snapshot_ts", "status", "neighbourhood", "service_type",
            "opened_date", "closed_date", "updated_date"]
    upto = requests.filter(F.col("snapshot_ts") <= F.lit(as_of))
    payload = [c for c in cols if c != "request_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col("snapshot_ts"))
    return upto.groupBy("request_id").agg(latest.alias("latest")).select("request_id", "latest.*")


def fill_unknown_fields(requests: DataFrame, columns: list[str] = FILLED_COLUMNS) -> DataFrame:
    """Missing text values become 'Unknown'; coordinates stay as they are."""
    return requests.withColumns({c: fill_unknown(c) for c in columns})


def with_violations(filled: DataFrame, fields: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Adds ``violations``: the required fields whose filled value is 'Unknown'."""
    checks = [F.when(F.col(f) == F.lit(UNKNOWN), F.lit(f)) for f in fields]
    return filled.withColumn("violations", F.array_compact(F.array(*checks)))


def validate_required_fields(requests: DataFrame) -> DataFrame:
    """The failing rows, with the list and count of failing fields.

    Other columns are copied as stored (before filling).
    """
    flagged = requests.withColumn(
        "violations",
        F.array_compact(F.array(*[
            F.when(fill_unknown(f) == F.lit(UNKNOWN), F.lit(f)) for f in REQUIRED_FIELDS
        ])),
    )
    return (flagged.filter(F.size("violations") > 0)
            .select("request_id", "snapshot_ts", "service_type", "neighbourhood", "opened_date",
                    "violations", F.size("violations").cast("int").alias("n_violations")))


def is_valid(fields: list[str] = REQUIRED_FIELDS):
    """Column: the row passes the required-field check (on unfilled values)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & (fill_unknown(f) != F.lit(UNKNOWN))
    return cond


def quarantine_counts(requests: DataFrame) -> DataFrame:
    """Rows, valid rows and rejected rows per export file."""
    valid = is_valid()
    return (requests.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(valid).alias("n_valid"),
                 F.count_if(~valid).alias("n_rejected"))
            .withColumn("rejected_share", F.col("n_rejected") / F.col("n_rows")))


def category_distribution(categorized: DataFrame) -> DataFrame:
    """Rows per category, with share and a 1-based rank (largest first)."""
    counts = categorized.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per category: these windows span a table of a few rows.
    everything = Window.partitionBy()
    ranking = Window.orderBy(F.col("n_rows").desc(), F.col("category").asc())
    return (counts
            .withColumn("share", F.col("n_rows") / F.sum("n_rows").over(everything))
            .withColumn("rank", F.row_number().over(ranking).cast("int")))
