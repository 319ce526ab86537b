"""Session settings the jobs rely on, and the shared folders they write state to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock times without zone, adaptive execution
# (runtime coalescing and skew-join splitting), ANSI arithmetic.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
}


def local_session(app: str = "cartwheel", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and small runs (web UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a cluster it must be configured: a folder on one machine cannot hold
    checkpoints that other executors read back.  In local mode an unset folder is
    replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-ckpt-"))
    return sc.getCheckpointDir()


def state_root(spark: SparkSession) -> str:
    """Folder for durable job state (stream progress, model artefacts): ``cartwheel.state.dir``
    when set, else a ``cartwheel-state`` folder beside the checkpoint folder."""
    configured = spark.conf.get("cartwheel.state.dir", None)
    if configured:
        return configured.rstrip("/")
    # getCheckpointDir() adds a per-application folder; state must outlive the application.
    base = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return base + "/cartwheel-state"


def warehouse_root(spark: SparkSession) -> str:
    """Folder the marts are written under: ``cartwheel.mart.dir`` when set, else the SQL warehouse."""
    configured = spark.conf.get("cartwheel.mart.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:") :]
    return os.path.join(warehouse, "cartwheel") if "://" not in warehouse else warehouse + "/cartwheel"
