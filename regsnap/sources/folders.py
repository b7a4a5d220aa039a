"""Folders of shared storage, seen through Spark's own file systems."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, at = _at(spark, path)
    return filesystem.exists(at)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """What the folder holds; nothing if there is none."""
    filesystem, at = _at(spark, path)
    return [s.getPath().getName() for s in filesystem.listStatus(at)] if filesystem.exists(at) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has finished."""
    return exists(spark, f"{path}/_SUCCESS")


def arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a task opens a path with, and the path in it."""
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    scheme, rest = path.split(":/", 1)
    return fs.FileSystem.from_uri(f"{scheme}:///{rest}" if not rest.startswith("/") else path)
