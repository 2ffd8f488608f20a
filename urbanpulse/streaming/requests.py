"""Structured Streaming over landed request rows.

Rows may arrive in any order and any split into micro-batches. Progress is
checkpointed by Structured Streaming; state tables are published atomically
per micro-batch (every sub-table of a batch under one commit marker), and
every merge is idempotent (the latest export wins, export sets are distinct
sets), so a micro-batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import incremental as inc
from urbanpulse.operators import report as rep
from urbanpulse.operators.requests import REQUEST_COLUMNS
from urbanpulse.operators.weather import weekly_weather
from urbanpulse.plans import chain
from urbanpulse.schemas import SERVICE_REQUESTS
from urbanpulse.sources import store


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: the folder itself, or for a
    single-file table a glob that matches exactly that file."""
    fs, p = store.filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed request rows read as a stream (a folder of Parquet files or a glob)."""
    reader = spark.readStream.schema(SERVICE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- current requests ------------------------------------------------------------------

_PAYLOAD = [c for c in REQUEST_COLUMNS if c != "request_id"]


def _summarize(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_PAYLOAD), F.col("snapshot_ts"))
    return rows.groupBy("request_id").agg(latest.alias("latest"),
                                          F.min("snapshot_ts").alias("first_snapshot_ts"),
                                          F.collect_set("snapshot_ts").alias("snapshots"))


def upsert_current(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current state after merging a batch: latest export per request, first export, export set."""
    incoming = _summarize(batch)
    if state is None:
        return incoming
    ids = incoming.select("request_id")
    untouched = state.join(ids, "request_id", "left_anti")
    touched = state.join(ids, "request_id", "left_semi").unionByName(incoming)
    merged = touched.groupBy("request_id").agg(
        F.max_by("latest", F.col("latest.snapshot_ts")).alias("latest"),
        F.min("first_snapshot_ts").alias("first_snapshot_ts"),
        F.array_distinct(F.flatten(F.collect_list("snapshots"))).alias("snapshots"))
    return untouched.unionByName(merged)


def current_from_state(state: DataFrame) -> DataFrame:
    return state.select("request_id", "latest.snapshot_ts", "first_snapshot_ts",
                        F.size("snapshots").cast("long").alias("n_exports"),
                        *[f"latest.{c}" for c in _PAYLOAD if c != "snapshot_ts"])


def stream_current_requests(stream: DataFrame, folder: str) -> DataFrame:
    """Keep the current-requests table under ``folder`` up to date from the stream."""
    spark = stream.sparkSession
    table = f"{folder}/state"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        state = store.read_sub_table(spark, table, "current")
        store.write_tables({"current": upsert_current(state, batch)}, table)

    run_until_caught_up(stream, f"{folder}/checkpoint", batch_fn)
    return current_from_state(store.read_sub_table(spark, table, "current"))


# --- weekly volumes ----------------------------------------------------------------------

def request_moves(requests_state: DataFrame | None, batch: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """The requests of a batch with their ``old`` and ``latest`` export and cell; the latest export wins."""
    incoming = inc.latest_cells(batch, rules).select("request_id", F.struct("snapshot_ts", "cell").alias("new"))
    if requests_state is None:
        old = incoming.withColumn("old", F.lit(None).cast(incoming.schema["new"].dataType))
    else:
        prev = requests_state.select("request_id", F.struct("snapshot_ts", "cell").alias("old"))
        old = incoming.join(prev, "request_id", "left")
    newer = F.col("old").isNull() | (F.col("new.snapshot_ts") > F.col("old.snapshot_ts"))
    return old.select("request_id", "old", F.when(newer, F.col("new")).otherwise(F.col("old")).alias("latest"))


def update_volumes(requests_state: DataFrame | None, cells_state: DataFrame | None,
                   decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (request cells, cell volumes) after the moves of a batch; both read the moves."""
    moves = decided.filter(~F.col("latest.cell").eqNullSafe(F.col("old.cell")))
    changes = F.array(F.struct(F.col("latest.cell").alias("c"), F.lit(1).alias("d")),
                      F.struct(F.col("old.cell").alias("c"), F.lit(-1).alias("d")))
    deltas = (moves.select(F.explode(changes).alias("x")).filter(F.col("x.c").isNotNull())
              .select("x.c.*", F.col("x.d").alias("delta"))
              .groupBy(*inc.CELL_KEYS).agg(F.sum("delta").alias("delta")))
    requests_new = decided.select("request_id", "latest.snapshot_ts", "latest.cell")
    if requests_state is not None:
        untouched = requests_state.join(decided.select("request_id"), "request_id", "left_anti")
        requests_new = untouched.unionByName(requests_new)
    if cells_state is None:
        cells_new = deltas.select(*inc.CELL_KEYS, F.col("delta").cast("long").alias("volume"))
    else:
        cells_new = (cells_state.join(deltas, inc.CELL_KEYS, "full")
                     .select(*inc.CELL_KEYS, (F.coalesce("volume", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                             .cast("long").alias("volume")))
    return requests_new, cells_new.filter(F.col("volume") > 0)


def stream_weekly_volumes(stream: DataFrame, folder: str, rules: list[tuple[str, str]],
                          payloads: DataFrame | None = None) -> DataFrame:
    """Keep weekly volumes (and, with ``payloads``, the change alerts) current from the stream."""
    spark = stream.sparkSession
    table = f"{folder}/state"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        requests_state = store.read_sub_table(spark, table, "requests")
        cells_state = store.read_sub_table(spark, table, "cells")
        moves = request_moves(requests_state, batch, rules).persist()
        requests_new, cells_new = update_volumes(requests_state, cells_state, moves)
        # The alerts read the new cells several times (anchors, category grid).
        cells_new = cells_new.persist() if payloads is not None else cells_new
        tables = {"requests": requests_new, "cells": cells_new}
        if payloads is not None:
            tables["alerts"] = alerts_from_weekly(cells_new, payloads)
        store.write_tables(tables, table)
        cells_new.unpersist()
        moves.unpersist()

    run_until_caught_up(stream, f"{folder}/checkpoint", batch_fn)
    return store.read_sub_table(spark, table, "cells")


def alerts_from_weekly(weekly: DataFrame, payloads: DataFrame) -> DataFrame:
    features = chain.features_from_weekly(weekly, weekly_weather(payloads))
    return rep.change_alerts(rep.observed_change(rep.trailing_period_rows(features)))


def stream_change_alerts(stream: DataFrame, folder: str, rules: list[tuple[str, str]],
                         payloads: DataFrame) -> DataFrame:
    """Re-evaluate the change alerts after every micro-batch; returns the final alerts."""
    stream_weekly_volumes(stream, folder, rules, payloads)
    return store.read_sub_table(stream.sparkSession, f"{folder}/state", "alerts")


# --- deduplication -------------------------------------------------------------------------

def stream_dedupe(stream: DataFrame, folder: str) -> DataFrame:
    """Emit each distinct row once, the first time it arrives, into an append-only table.

    Rows agreeing on (request_id, snapshot_ts) are copies, so the seen keys are
    those two columns; the streaming deduplication keeps them in checkpointed
    state and the file sink commits each batch exactly once.
    """
    spark = stream.sparkSession
    out = f"{folder}/deduplicated"
    query = (stream.dropDuplicates(["request_id", "snapshot_ts"])
             .writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SERVICE_REQUESTS).parquet(out)
