"""The raw input tables, read from a folder of Parquet files.

Each reader selects only the columns a job needs, so the Parquet scan
prunes the rest; in particular archive bytes are never read by jobs that
only need archive names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def _utc(df: DataFrame, *names: str) -> DataFrame:
    """Stored times are UTC wall-clock values; expose them as timestamps."""
    return df.withColumns({n: F.col(n).cast("timestamp") for n in names if n in df.columns})


def portal_pages(spark: SparkSession, base_dir: str, with_html: bool = True) -> DataFrame:
    cols = ["page_id", "url", "captured_at", "http_status"] + (["html"] if with_html else [])
    return _utc(read_table(spark, base_dir, "portal_pages", *cols), "captured_at")


def fetch_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _utc(read_table(spark, base_dir, "fetch_attempts"), "started_at", "finished_at")


def landed_archives(spark: SparkSession, base_dir: str, with_content: bool = True, name: str = "landed_archives") -> DataFrame:
    cols = ["path", "href", "landed_at", "length"] + (["content"] if with_content else [])
    return _utc(read_table(spark, base_dir, name, *cols), "landed_at")


def state_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_catalog")


def activity_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_catalog")
