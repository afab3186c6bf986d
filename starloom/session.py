"""Session helpers: a Spark session tuned for these jobs and shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for calendar parts, adaptive
# execution for runtime re-planning (partition coalescing, skewed joins,
# broadcast of sides measured small at runtime).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size shuffle partitions by bytes, not by the number of cores: small
    # stages collapse into few tasks, large ones split to the advisory size.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "starloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; the session must name one, since
    a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/starloom-{name}-{uuid.uuid4().hex[:12]}"
