"""Session helpers: where jobs keep their tables and checkpoints.

Every stored table, staging folder and streaming checkpoint lives under the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at storage every executor can reach (HDFS, S3, ABFS...).  Only a
local session without the setting gets a fresh private folder, which is what
unit tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "cumulus.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch folder of this session.

    Reads ``spark.checkpoint.dir``; falls back to a new private folder only
    for a local master, and registers it as the RDD checkpoint folder so
    ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="cumulus-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder holding stored model tables.

    ``cumulus.warehouse.dir`` wins when set; otherwise a ``cumulus`` folder
    under the shared checkpoint folder.
    """
    try:
        explicit = spark.conf.get(WAREHOUSE_CONF)
    except Exception:
        explicit = None
    if explicit:
        shared_root(spark)
        return explicit.rstrip("/")
    return f"{shared_root(spark)}/cumulus"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a named job inside the warehouse."""
    return f"{warehouse_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings these jobs are tuned for; callers apply what they want."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        # Streaming deduplication and windowed counts keep days of keys in
        # state; RocksDB keeps that state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
