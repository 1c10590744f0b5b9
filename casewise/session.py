"""Where jobs keep their outputs: below the cluster's shared checkpoint folder.

Jobs that must write (Silver, Gold, models, stream checkpoints) write below
``spark.checkpoint.dir``, the shared folder a cluster names for reliable storage.  On a local
master with no such setting a fresh temporary folder is taken, so tests and laptops work; on a
cluster the setting is required, because a machine-local folder would not survive the loss of
an executor.
"""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

_LOCK = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary folder only on a local master."""
    sc = spark.sparkContext
    with _LOCK:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewise-"))
        return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """The folder of published layers, the same for every session of a cluster, so that a later
    run replaces or continues what an earlier one published."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    return (configured or shared_root(spark)).rstrip("/") + "/casewise"


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for this application run: ``<root>/casewise/<application id>/<parts>``."""
    base = shared_root(spark).rstrip("/")
    return "/".join([base, "casewise", spark.sparkContext.applicationId, *parts])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
