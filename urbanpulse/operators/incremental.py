"""Incremental upkeep of the weekly volume table as exports land.

Every landed row puts its request in one weekly cell (ISO year, week,
category, neighbourhood), or in none when the row fails the required-field
check or its open time does not parse. A request counts in the cell of its
latest export, so when an export carries a request again the request leaves
its previous cell (-1) and enters its new one (+1). Those deltas, summed per
(export, cell), are exactly the cells an incremental refresh must rewrite.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import iso_week, iso_year, monday_of
from urbanpulse.functions.timeparse import parse_timestamp_text
from urbanpulse.operators import requests as req
from urbanpulse.operators.taxonomy import category_expr
from urbanpulse.sources import store

CELL_KEYS = ["year", "week", "week_start", "category", "neighbourhood"]


def with_cell(rows: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``request_id``, ``snapshot_ts`` and the weekly cell each row puts its request in (null if none)."""
    # A column of its own, so that the text is parsed once and not for every part of the cell.
    dated = rows.select("request_id", "snapshot_ts", *req.REQUIRED_FIELDS,
                        F.to_date(parse_timestamp_text("opened_date")).alias("day"))
    cell = F.struct(iso_year("day").alias("year"), iso_week("day").alias("week"),
                    monday_of("day").alias("week_start"),
                    category_expr("service_type", rules).alias("category"),
                    F.col("neighbourhood").alias("neighbourhood"))
    counted = req.is_valid() & F.col("day").isNotNull()
    return dated.select("request_id", "snapshot_ts", F.when(counted, cell).alias("cell"))


def row_cells(requests: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Distinct landed rows with the weekly cell each puts its request in (null if none)."""
    return with_cell(requests.dropDuplicates(["request_id", "snapshot_ts"]), rules)


def latest_cells(requests: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Each request with the weekly cell of its latest export, the only row whose cell is worked out."""
    latest = F.max_by(F.struct("snapshot_ts", *req.REQUIRED_FIELDS), "snapshot_ts")
    return with_cell(requests.groupBy("request_id").agg(latest.alias("latest")).select("request_id", "latest.*"), rules)


def cell_deltas(cells: DataFrame) -> DataFrame:
    """Per export and cell, the net change in volume that export causes."""
    by_request = Window.partitionBy("request_id").orderBy("snapshot_ts")
    moves = cells.withColumn("prev_cell", F.lag("cell").over(by_request))
    changes = F.array(F.struct(F.col("cell").alias("c"), F.lit(1).alias("d")),
                      F.struct(F.col("prev_cell").alias("c"), F.lit(-1).alias("d")))
    exploded = (moves.filter(~F.col("cell").eqNullSafe(F.col("prev_cell")))
                .select("snapshot_ts", F.explode(changes).alias("x"))
                .filter(F.col("x.c").isNotNull())
                .select("snapshot_ts", "x.c.*", F.col("x.d").alias("delta")))
    return (exploded.groupBy("snapshot_ts", *CELL_KEYS).agg(F.sum("delta").alias("delta"))
            .filter(F.col("delta") != 0))


def snapshot_affected_weeks(cells: DataFrame) -> DataFrame:
    """Cells whose volume an export changes, with the volume before and after it."""
    deltas = cell_deltas(cells)
    running = Window.partitionBy(*CELL_KEYS).orderBy("snapshot_ts").rowsBetween(
        Window.unboundedPreceding, 0)
    after = F.sum("delta").over(running)
    return deltas.select("snapshot_ts", "year", "week", "category", "neighbourhood",
                         (after - F.col("delta")).cast("long").alias("volume_before"),
                         after.cast("long").alias("volume_after"))


class IncrementalVolumes:
    """A stored weekly volume table kept current by merging exports in landing order.

    The folder holds two append-only logs, both partitioned by merge number
    and attempt: ``cells`` (the volume of every rewritten cell after each export) and
    ``requests`` (the cell each merged request now counts in). A merge
    becomes visible only when its commit marker exists, so a merge stopped
    half way is ignored and simply redone; readers take, per cell and per
    request, the value of the latest committed export. One merge may bring many
    exports: the stored table can still be read as it stood after each of them.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: list[tuple[str, str]]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rules = rules

    # -- commit log ------------------------------------------------------------------
    def _commits(self) -> list[tuple[int, str, int]]:
        """(merge number, attempt, last export merged as epoch microseconds), committed only."""
        out = []
        for name in store.list_names(self.spark, f"{self.folder}/_commits"):
            seq, attempt, last = name.split("_", 2)
            out.append((int(seq), attempt, int(last)))
        return sorted(out)

    def last_merged(self) -> int | None:
        commits = self._commits()
        return commits[-1][2] if commits else None

    def _log(self, name: str, schema: str) -> DataFrame:
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], f"{schema}, merge int, attempt string")
        log = (self.spark.read.schema(f"{schema}, merge int, attempt string")
               .option("basePath", f"{self.folder}/{name}").parquet(f"{self.folder}/{name}"))
        done = F.array(*[F.lit(f"{seq}/{att}") for seq, att, _ in commits])
        return log.filter(F.array_contains(done, F.concat_ws("/", F.col("merge").cast("string"),
                                                             F.col("attempt"))))

    _CELL_SCHEMA = ("year int, week int, week_start date, category string, neighbourhood string, "
                    "snapshot_ts timestamp, volume bigint")
    _REQ_SCHEMA = ("request_id bigint, snapshot_ts timestamp, cell struct<year:int,week:int,"
                   "week_start:date,category:string,neighbourhood:string>")

    def _latest(self, log: DataFrame, keys: list[str]) -> DataFrame:
        cols = [c for c in log.columns if c not in keys and c not in ("merge", "attempt")]
        latest = F.max_by(F.struct(*cols), F.col("snapshot_ts"))
        return log.groupBy(*keys).agg(latest.alias("v")).select(*keys, "v.*")

    def table(self, as_of: dt.datetime | None = None) -> DataFrame:
        """The stored weekly volume table, now or after the export of ``as_of``: all non-empty cells."""
        log = self._log("cells", self._CELL_SCHEMA)
        cells = self._latest(log if as_of is None else log.filter(F.col("snapshot_ts") <= F.lit(as_of)), CELL_KEYS)
        return cells.filter(F.col("volume") > 0).select(*CELL_KEYS, "volume")

    # -- merging ---------------------------------------------------------------------
    def merge(self, export_rows: DataFrame) -> None:
        """Merge the rows of one or more consecutive exports, later than any merged one."""
        commits = self._commits()
        seq = commits[-1][0] + 1 if commits else 0
        attempt = uuid.uuid4().hex[:8]
        new = row_cells(export_rows, self.rules).persist()
        last = new.agg(F.max(F.unix_micros("snapshot_ts"))).first()[0]
        if last is None:
            new.unpersist()
            return
        previous = self._latest(self._log("requests", self._REQ_SCHEMA), ["request_id"])
        previous = previous.join(new.select("request_id").distinct(), "request_id", "left_semi")
        history = previous.select("request_id", "snapshot_ts", "cell").unionByName(new)
        deltas = cell_deltas(history).join(new.select("snapshot_ts").distinct(), "snapshot_ts",
                                           "left_semi")
        so_far = Window.partitionBy(*CELL_KEYS).orderBy("snapshot_ts")
        changed = deltas.withColumn("delta", F.sum("delta").over(so_far))
        current = self.table()
        rewritten = (changed.join(current, CELL_KEYS, "left")
                     .select(*CELL_KEYS, "snapshot_ts", (F.coalesce("volume", F.lit(0)) + F.col("delta"))
                             .cast("long").alias("volume")))
        rewritten.write.parquet(f"{self.folder}/cells/merge={seq}/attempt={attempt}")
        latest_req = new.groupBy("request_id").agg(
            F.max_by(F.struct("snapshot_ts", "cell"), "snapshot_ts").alias("v")).select(
            "request_id", "v.*")
        latest_req.write.parquet(f"{self.folder}/requests/merge={seq}/attempt={attempt}")
        store.write_marker(self.spark, f"{self.folder}/_commits/{seq:08d}_{attempt}_{last}")
        new.unpersist()

    def merge_all(self, requests: DataFrame, exports_per_merge: int | None = None) -> DataFrame:
        """Merge every export not yet merged, in landing order; returns the stored table.

        All of them are merged in one pass over their rows, or so many at a time.
        """
        done = self.last_merged()
        micros = F.unix_micros("snapshot_ts")
        pending = requests if done is None else requests.filter(F.col("snapshot_ts") > F.timestamp_micros(F.lit(done)))
        if exports_per_merge is None:
            self.merge(pending.filter("snapshot_ts IS NOT NULL"))
            return self.table()
        # The export times: one value per landed export, a small list.
        snaps = [r[0] for r in pending.select(micros.alias("t")).distinct().orderBy("t").collect()]
        for i in range(0, len(snaps), exports_per_merge):
            group = snaps[i:i + exports_per_merge]
            # Plain comparisons with the column reach the scan, which skips the other exports.
            self.merge(pending.filter(F.col("snapshot_ts").between(
                F.timestamp_micros(F.lit(group[0])), F.timestamp_micros(F.lit(group[-1])))))
        return self.table()
