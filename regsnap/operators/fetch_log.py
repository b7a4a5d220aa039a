"""Reports over the fetcher's append-only attempt log.

The log may hold a row twice (identical copies share ``attempt_id``) and
rows out of time order.  Copies are removed first; then every report is a
two-level aggregation - per (href, run) and then per href or per run - so
the results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ATTEMPTS = 3

# The same reports as plain SQL over a ``fetch_attempts`` table (DuckDB dialect),
# stated independently of the DataFrame code as a check of it.
FETCH_OUTCOMES_SQL = """
WITH attempts AS (
    SELECT * FROM fetch_attempts QUALIFY row_number() OVER (PARTITION BY attempt_id) = 1
),
per_run AS (
    SELECT href, run_id, count(*) AS n, count(*) FILTER (WHERE error IS NULL) AS ok
    FROM attempts GROUP BY href, run_id
),
latest AS (
    SELECT href, error AS last_error FROM attempts
    QUALIFY row_number() OVER (PARTITION BY href ORDER BY started_at DESC, attempt_id DESC) = 1
)
SELECT r.href,
       CAST(sum(n) AS BIGINT) AS attempts,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(sum(ok) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE n >= 3 AND ok = 0) AS BIGINT) AS exhausted_runs,
       (SELECT max(started_at) FROM attempts a WHERE a.href = r.href) AS last_started_at,
       any_value(l.last_error) AS last_error,
       sum(ok) > 0 AS landed
FROM per_run r JOIN latest l USING (href)
GROUP BY r.href
"""

FETCH_RUN_SUMMARY_SQL = """
WITH attempts AS (
    SELECT * FROM fetch_attempts QUALIFY row_number() OVER (PARTITION BY attempt_id) = 1
),
per_href AS (
    SELECT run_id, href, count(*) AS n, count(*) FILTER (WHERE error IS NULL) AS ok,
           count(*) FILTER (WHERE attempt > 1) AS retries, min(started_at) AS started_at,
           max(finished_at) AS finished_at, sum(bytes_received) FILTER (WHERE error IS NULL) AS bytes_landed
    FROM attempts GROUP BY run_id, href
)
SELECT run_id,
       CAST(count(*) AS BIGINT) AS hrefs,
       CAST(count(*) FILTER (WHERE ok > 0) AS BIGINT) AS landed_hrefs,
       CAST(count(*) FILTER (WHERE n >= 3 AND ok = 0) AS BIGINT) AS exhausted_hrefs,
       CAST(sum(n) AS BIGINT) AS attempts,
       CAST(sum(retries) AS BIGINT) AS retries,
       min(started_at) AS started_at,
       max(finished_at) AS finished_at,
       CAST(coalesce(sum(bytes_landed), 0) AS BIGINT) AS bytes_landed
FROM per_href GROUP BY run_id
"""


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates(["attempt_id"])


def _per_href_run(attempts: DataFrame) -> DataFrame:
    ok = F.col("error").isNull()
    return (distinct_attempts(attempts).groupBy("href", "run_id")
            .agg(F.count("*").alias("attempts"), F.count_if(ok).alias("successes"),
                 F.count_if(F.col("attempt") > 1).alias("retries"),
                 F.min("started_at").alias("started_at"),
                 F.max("finished_at").alias("finished_at"),
                 F.sum(F.when(ok, F.col("bytes_received"))).alias("bytes_landed"),
                 F.max(F.struct("started_at", "attempt_id", "error")).alias("latest")))


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    per_run = _per_href_run(attempts)
    exhausted = (F.col("attempts") >= MAX_ATTEMPTS) & (F.col("successes") == 0)
    return (per_run.groupBy("href")
            .agg(F.sum("attempts").alias("attempts"), F.count("*").alias("runs"),
                 F.sum("successes").alias("successes"), F.count_if(exhausted).alias("exhausted_runs"),
                 F.max("latest").alias("latest"))
            .select("href", F.col("attempts").cast("long"), F.col("runs").cast("long"),
                    F.col("successes").cast("long"), F.col("exhausted_runs").cast("long"),
                    F.col("latest.started_at").alias("last_started_at"),
                    F.col("latest.error").alias("last_error"),
                    (F.col("successes") > 0).alias("landed")))


def fetch_run_summary(attempts: DataFrame) -> DataFrame:
    per_href = _per_href_run(attempts)
    exhausted = (F.col("attempts") >= MAX_ATTEMPTS) & (F.col("successes") == 0)
    return (per_href.groupBy("run_id")
            .agg(F.count("*").alias("hrefs"), F.count_if(F.col("successes") > 0).alias("landed_hrefs"),
                 F.count_if(exhausted).alias("exhausted_hrefs"), F.sum("attempts").alias("attempts"),
                 F.sum("retries").alias("retries"), F.min("started_at").alias("started_at"),
                 F.max("finished_at").alias("finished_at"),
                 F.coalesce(F.sum("bytes_landed"), F.lit(0)).alias("bytes_landed"))
            .select("run_id", *[F.col(c).cast("long").alias(c) for c in
                                ("hrefs", "landed_hrefs", "exhausted_hrefs", "attempts", "retries")],
                    "started_at", "finished_at", F.col("bytes_landed").cast("long")))


def attempt_durations(attempts: DataFrame) -> DataFrame:
    """Seconds of every finished attempt, with microsecond precision."""
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return (distinct_attempts(attempts).where(F.col("finished_at").isNotNull())
            .select("run_id", seconds.alias("duration")))


def approx_fetch_duration_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of attempt duration per run
    (rank error at most 1/accuracy of the run's attempts)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (attempt_durations(attempts).groupBy("run_id")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("run_id", "n", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"),
                    F.col("q")[2].alias("p99_seconds")))
