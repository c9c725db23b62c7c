"""Session helpers: the shared working folder and a session for command-line runs."""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session's ``spark.checkpoint.dir`` (or a checkpoint folder
    already registered on the context). Only a local session with neither
    set (a local run or a test) gets a fresh local folder, registered so
    later calls in the same session agree; a cluster session must name one.
    """
    sc = spark.sparkContext
    value = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="leadflow-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", value)
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'warehouse', 'ledger')``."""
    return "/".join([shared_dir(spark), *parts])


def local_session(app: str = "leadflow", cores: int | None = None) -> SparkSession:
    """A local session sized like the tests use; clusters build their own."""
    cores = cores or int(os.environ.get("LEADFLOW_CPUS", "8"))
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())
