"""Fetch-log reports and the hourly landing monitor against their SQL statements."""

import os

import duckdb
import pytest

from regsnap.operators import fetch_log
from regsnap.plans import fetch_jobs
from regsnap.streaming import jobs as streaming


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in ("fetch_attempts", "landed_archives"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall()


def as_set(rows) -> set[tuple]:
    return {tuple(r) for r in rows}


def test_fetch_outcomes(spark, folder):
    got = as_set(fetch_jobs.fetch_outcomes(spark, folder).collect())
    assert got == as_set(duck(folder, fetch_log.FETCH_OUTCOMES_SQL))


def test_fetch_run_summary(spark, folder):
    got = as_set(fetch_jobs.fetch_run_summary(spark, folder).collect())
    assert got == as_set(duck(folder, fetch_log.FETCH_RUN_SUMMARY_SQL))


def test_landings_per_hour(spark, folder):
    got = as_set(streaming.landed_archives_per_hour(spark, folder).collect())
    assert got == as_set(duck(folder, streaming.LANDINGS_PER_HOUR_SQL))


def test_duration_quantiles_within_rank_bounds(spark, folder):
    import math
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT run_id, list(epoch_us(finished_at) - epoch_us(started_at) ORDER BY 1) AS d
        FROM (SELECT * FROM read_parquet('{folder}/fetch_attempts.parquet')
              QUALIFY row_number() OVER (PARTITION BY attempt_id) = 1)
        WHERE finished_at IS NOT NULL GROUP BY run_id""").fetchall()
    exact = {run: sorted(x / 1e6 for x in d) for run, d in rows}
    got = {r["run_id"]: r for r in fetch_jobs.approx_fetch_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for run, values in exact.items():
        n = len(values)
        assert got[run]["n"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            lo = values[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= got[run][col] <= hi


def test_fetch_status_stream(spark, folder):
    got = as_set(streaming.stream_fetch_status(spark, folder).collect())
    assert got == as_set(duck(folder, streaming.FETCH_STATUS_SQL))
