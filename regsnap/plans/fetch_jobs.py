"""Jobs over the fetcher's attempt log (``fetch_attempts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regsnap.operators import fetch_log
from regsnap.plans.inputs import Inputs


def fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested URL: attempts, runs, successes, exhausted runs and its latest error."""
    return fetch_log.fetch_outcomes(Inputs(spark, base_dir).attempts)


def fetch_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch run: URLs tried, landed and given up, retries, time span and bytes landed."""
    return fetch_log.fetch_run_summary(Inputs(spark, base_dir).attempts)


def approx_fetch_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of attempt duration per run."""
    return fetch_log.approx_fetch_duration_quantiles(Inputs(spark, base_dir).attempts)
