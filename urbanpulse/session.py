"""Session settings and the shared work folder.

All intermediate and published tables of a run live under the folder named by
``spark.checkpoint.dir`` (a shared, cluster-visible location). It is read from
the session; only when it is unset (for example in a local test session) is a
fresh temporary folder chosen and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution
# (runtime coalescing, skew-join splitting, runtime broadcast conversion). Arrow
# batches are bounded by bytes too, so that long rows don't fill a worker's memory.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(app_name: str = "urbanpulse", master: str | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Cluster deployments install the package on every executor; a local
    session started from any folder gets a zip of it through ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_urbanpulse_shipped", False) or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{work_dir(spark)}/urbanpulse/pkg-{uuid.uuid4().hex[:12]}"
    if "://" in target and not target.startswith("file:"):
        return
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "urbanpulse.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._urbanpulse_shipped = True


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        base = tempfile.mkdtemp(prefix="urbanpulse-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the work folder for one run."""
    return f"{work_dir(spark)}/urbanpulse/{name}-{uuid.uuid4().hex[:12]}"
