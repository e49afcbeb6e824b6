"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps, adaptive query execution with
# runtime skew splitting, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hookline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster, pass ``master=None`` and let spark-submit decide; set
    ``spark.checkpoint.dir`` to a shared folder there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for cut lineage and stream state.

    Uses ``spark.checkpoint.dir`` as the cluster names it; only when it is unset
    (local runs and tests) a fresh folder under the system temp directory is taken.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="hookline-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique, not yet existing path below the checkpoint folder for files a
    job writes."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-", dir=base), "out")


def broadcast_if_small(df, most: int = 100_000):
    """Mark ``df`` for broadcast if it has ``most`` rows or fewer; else Spark joins it by a shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def shuffled_for_stream(table, rows):
    """``table``, joined by a shuffle if ``rows`` are a stream. A broadcast would pass the whole table
    through the driver again in every batch, so that traffic would grow with batches times table."""
    return table.hint("merge") if rows.isStreaming else table


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a frame reading it back.

    Used where a result feeds several later jobs: their plans start from the written
    files instead of recomputing the lineage, and a lost executor costs a re-read,
    not a recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
