"""Session settings and the shared work location of a job run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of timestamps and adaptive
# query execution (partition coalescing and skew-join splitting at runtime).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# State store of the streaming jobs; transformWithStateInPandas needs RocksDB.
# With changelogs a micro-batch saves what it changed, not its whole state.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_conf(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and enable adaptive execution.

    Jobs call this once; it only sets runtime SQL options, so it is safe on a
    shared session.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory. Raises when neither
    is set: job outputs and streaming checkpoints must live on storage every
    executor can reach, never on a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    return root.rstrip("/")


def run_location(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventlens/{job}/{uuid.uuid4().hex}"
