"""Session settings the jobs rely on, and where durable state goes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Times in the input tables are UTC wall-clock values.
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # records of 48 text columns take some twenty times their Parquet size where a task sorts them
    "spark.sql.files.maxPartitionBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder on shared storage")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/regsnap/{name}-{uuid.uuid4().hex}"
