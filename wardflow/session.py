"""Session helpers: a tuned local session for tests and tools, and the shared
checkpoint folder that stage tables, lineage cuts and streaming state use."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "wardflow", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    AQE is on so joins against small stage tables become broadcasts after a
    runtime size check, and skewed shuffle partitions are split."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("WARDFLOW_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written stage tables.

    It is read from the session (``spark.checkpoint.dir``, or the context's
    checkpoint directory). Only a local session without one gets a fresh
    private folder; a cluster session must name a shared folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if sc.getCheckpointDir() else None
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="wardflow-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    # getCheckpointDir returns a per-application subfolder; keep that one.
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def results_root(spark: SparkSession) -> str:
    """The folder for results that later sessions read: the one that ``spark.checkpoint.dir`` names itself,
    not this application's part of it. A local session without that setting has only its own folder."""
    named = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return (named or checkpoint_root(spark)).rstrip("/")
