"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job applies to its session.  Duplicate JSON members resolve to
# the last one (as the device firmware intends when it repeats a channel), and
# AQE re-plans joins and splits skewed partitions at run time.
JOB_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; leaves every other setting alone."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "rivulet", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests: UTC, no UI, AQE on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configured_checkpoint_root(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir`` of the cluster, or the context's checkpoint folder; None when neither is set."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs keep streaming checkpoints, staged tables and cut lineage there.  A session that runs on this machine alone
    gets a temporary folder when the setting is absent; on a cluster its executors could not read one, so there the
    setting must be present.
    """
    root = configured_checkpoint_root(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    return use_checkpoint_root(spark, tempfile.mkdtemp(prefix="rivulet-"))


def use_checkpoint_root(spark: SparkSession, path: str) -> str:
    """Name ``path`` as the checkpoint folder when the session has none (local runs and tests)."""
    root = configured_checkpoint_root(spark)
    if root:
        return root
    spark.sparkContext.setCheckpointDir(path)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
