"""Session settings and the shared scratch location of a job run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (coalescing
# and skew-join splitting), and Arrow for the few pandas boundaries.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "aqilake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the session options that change results (time zone, overwrite mode, repeated keys in JSON)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def scratch_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged writes and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` when set; otherwise the SQL
    warehouse folder, unless that lies on a disk that executors don't share.
    The Spark checkpoint directory is pointed there when it is unset, so
    ``DataFrame.checkpoint()`` works in every job.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    base = context.getConf().get("spark.checkpoint.dir", None) if context else None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        require_shared(base, context.master if context else spark.conf.get("spark.master", "local"))
    base = base.rstrip("/")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{base}/checkpoints")
    return base


def require_shared(folder: str, master: str) -> None:
    """Refuse a folder on the local disk as the default for a cluster's intermediate data."""
    if not master.startswith("local") and (folder.startswith("file:") or "://" not in folder):
        raise ValueError(f"{folder} is on a local disk: set spark.checkpoint.dir to a folder that all executors share")


def new_run_folder(spark: SparkSession, kind: str = "runs") -> str:
    """A fresh folder under the scratch base, unique to one job run."""
    return f"{scratch_base(spark)}/aqilake/{kind}/{uuid.uuid4().hex}"
