"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_local_dirs: dict[int, str] = {}


# Bumped whenever the layout of saved tables changes.
LAYOUT_VERSION = "v2"


def build_session(master: str | None = None, app_name: str = "tastegrid",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own; a cluster session
    must name a shared folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = _local_dirs.setdefault(id(spark.sparkContext), tempfile.mkdtemp(prefix="tastegrid-"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd-checkpoints")
    return path.rstrip("/")


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """A stable folder under the shared folder for results derived from ``data_dir``."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    digest = hashlib.md5(os.path.normpath(data_dir).encode()).hexdigest()[:8]
    return f"{shared_dir(spark)}/tastegrid/{LAYOUT_VERSION}/{tag}-{digest}"
