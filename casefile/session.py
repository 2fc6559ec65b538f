"""Session helpers: a tuned local session for tests and tools, and the shared
folder used to cut lineage and keep streaming progress."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "casefile") -> SparkSession:
    """Create (or reuse) a session with AQE on and the web UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); it
    is never invented there, because a machine-local folder is not visible to
    other executors. In local mode, where driver and executors share one
    machine, a fresh folder is created when none is configured.
    """
    sc = spark.sparkContext
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables")
    folder = tempfile.mkdtemp(prefix="casefile-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/casefile/{name}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new folder under the shared checkpoint folder and read back, so later
    steps neither recompute it nor depend on the executors that made it."""
    path = scratch_path(table.sparkSession, name)
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
