"""A stored table with the current row of every request, kept up to date by merging exports.

The table is split by a hash of ``request_id``. A merge writes only the parts that
its rows fall into, each to a new folder, and then publishes a list of the parts'
folders. Readers follow the newest list, so they see all of a merge or none of it,
and folders that no list names any more are retired but not deleted.

Every row keeps the times of its exports. So exports may be merged in any order,
and merging one again changes nothing.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators.requests import REQUEST_COLUMNS
from urbanpulse.schemas import INPUT_TABLES
from urbanpulse.sources import store

PART = "part"


class CurrentRequests:
    """The table at ``path``, with ``n_parts`` parts of about equal size.

    Choose ``n_parts`` for the table's final size, so that a part fits into a few
    files; it is fixed by the first merge.
    """

    def __init__(self, spark: SparkSession, path: str, n_parts: int = 16):
        self.spark, self.path = spark, path.rstrip("/")
        self.n_parts = self._published().get("n_parts", n_parts)

    def _published(self) -> dict:
        newest = store.current_version(self.spark, self.path)
        if newest is None:
            return {}
        return json.loads(store.read_marker(self.spark, f"{self.path}/{store.COMMITTED}/{newest.rsplit('/', 1)[1]}"))

    def merge(self, exports: DataFrame) -> list[int]:
        """Merge rows of one or more exports; returns the numbers of the parts that were rewritten.

        A row is replaced only by one from a later export, with all its values, nulls included.
        """
        part = F.pmod(F.xxhash64("request_id"), F.lit(self.n_parts)).cast("int")
        touched = sorted(row[0] for row in exports.select(part).distinct().collect())  # n_parts at most
        if not touched:
            return []
        published = self._published()
        folders = published.get("parts", {})
        new = exports.select(*REQUEST_COLUMNS, F.array("snapshot_ts").alias("exports"))
        old = [folders[str(k)] for k in touched if str(k) in folders]
        rows = new.unionByName(self._stored(old)) if old else new
        values = F.struct(*[c for c in REQUEST_COLUMNS if c != "request_id"])
        merged = rows.groupBy("request_id").agg(
            F.max_by(values, "snapshot_ts").alias("latest"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("exports")))).alias("exports"))
        name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (merged.select("request_id", "latest.*", "exports", part.alias(PART))
         .write.partitionBy(PART).parquet(f"{self.path}/{name}"))
        folders |= {str(k): f"{name}/{PART}={k}" for k in touched}
        store.write_marker(self.spark, f"{self.path}/{store.COMMITTED}/{name}",
                           json.dumps({"n_parts": self.n_parts, "parts": folders}))
        return touched

    def _stored(self, folders: list[str]) -> DataFrame:
        fields = {field.name: field.dataType.simpleString() for field in INPUT_TABLES["service_requests"]}
        schema = ", ".join([*(f"`{c}` {fields[c]}" for c in REQUEST_COLUMNS), "exports array<timestamp>"])
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """The current row per request, with its first export and the number of its exports."""
        folders = self._published().get("parts")
        if not folders:
            raise FileNotFoundError(f"nothing has been merged into {self.path}")
        others = [c for c in REQUEST_COLUMNS if c not in ("request_id", "snapshot_ts")]
        return self._stored(list(folders.values())).select(
            "request_id", "snapshot_ts", F.array_min("exports").alias("first_snapshot_ts"),
            F.size("exports").cast("long").alias("n_exports"), *others)
