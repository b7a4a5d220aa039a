"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regsnap.session import scratch_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet and read back, so that lost executors
    cost no recomputation and generated row ids stay as they are."""
    path = scratch_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
