"""Session helpers: a configured SparkSession and shared working folders.

Jobs that write intermediate files (count files, report shards, streaming
state) put them under the session's checkpoint directory, which on a cluster
is a shared file system that every executor can reach.  A local folder is only
chosen when the session has none, as in a single-machine run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "lexirank", master: str | None = None, **conf: str) -> SparkSession:
    """A SparkSession with the settings the index jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (running totals, current versions, seen events) can
        # outgrow executor memory; RocksDB keeps it on local disk.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Taken from the context, else from ``spark.checkpoint.dir``.  Only a
    single-machine session (``local`` master) without either gets a fresh
    local folder; on a cluster a missing setting is an error, since executors
    cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a file system shared by all executors")
        configured = tempfile.mkdtemp(prefix="lexirank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path for one job's output under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")
