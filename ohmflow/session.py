"""Spark session construction and the shared work area.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That setting is read from the
session; a private temporary folder is created only for local sessions where
it is unset (for example in tests or on a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit this workload: many small files, many small groups.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Instrument files are a few kB each; do not budget 4 MB to open each one.
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ohmflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). Only a local session without that setting gets a fresh
    temporary folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "all executors share")
        root = tempfile.mkdtemp(prefix="ohmflow-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work area for one run."""
    root = checkpoint_root(spark)
    if "://" in root:
        return f"{root.rstrip('/')}/ohmflow/{name}-{uuid.uuid4().hex[:12]}"
    return os.path.join(root, "ohmflow", f"{name}-{uuid.uuid4().hex[:12]}")
