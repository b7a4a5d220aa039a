"""Structured Streaming jobs.

Each job reads a raw table as a stream of new files, keeps its progress
and state in a checkpoint, and writes through ``foreachBatch`` in a way
that can be replayed: a micro-batch that runs twice after a failure
produces the same stored result.  Run with ``trigger(availableNow=True)``
they process what is present and stop, so a scheduler can start them
periodically; a restart resumes from the checkpoint.

* :func:`ingest_incremental` loads each newly landed archive exactly once.
* :func:`landed_archives_per_hour` counts landings per hour of event time.
* :func:`stream_fetch_status` keeps the current state of every requested URL.
* :func:`stream_new_releases` alerts on links new since a page's previous capture,
  correcting earlier alerts when captures arrive late.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.operators import links as L
from regsnap.operators import records
from regsnap.operators.period_tables import PeriodTables
from regsnap.session import configure, scratch_dir
from regsnap.sources import archives, tables
from regsnap.sources.folders import exists


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one raw table as a stream: ``<base_dir>/<name>.parquet`` may be
    a folder of files, or a single file watched inside ``base_dir``."""
    path = tables.table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


@dataclass
class StreamPaths:
    checkpoint: str
    output: str


def stream_paths(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> StreamPaths:
    root = scratch_dir(spark, name) if not (checkpoint and output) else None
    return StreamPaths(checkpoint or f"{root}/checkpoint", output or f"{root}/output")


def run_batches(df: DataFrame, handler, paths: StreamPaths, mode: str = "append") -> None:
    query = (df.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# --- incremental load ---------------------------------------------------------------

def stage_new_archives(batch: DataFrame, ledger_dir: str, staging: str, contract: SchemaContract) -> DataFrame:
    """Reads the archives of a micro-batch that the ledger doesn't have through once,
    into a table of their records and statuses.  Of a path that came twice, the
    latest landing counts."""
    spark = batch.sparkSession
    fresh = batch.select("path", "href", F.col("landed_at").cast("timestamp").alias("landed_at"), "length", "content")
    if exists(spark, ledger_dir):
        fresh = fresh.join(spark.read.schema("path string").parquet(ledger_dir), "path", "left_anti")
    latest = fresh.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    picked = fresh.join(F.broadcast(latest), ["path", "landed_at"])        # no more rows than the batch has archives
    staged = archives.read_archives(picked, contract, statuses=True)
    folder = f"{staging}/{uuid.uuid4().hex}"
    staged.write.parquet(folder)
    return spark.read.schema(staged.schema).parquet(folder)


def load_key(statuses: DataFrame) -> str:
    """A name for a set of archives, the same whenever these come again."""
    row = statuses.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("path")), F.lit(0))).first()
    return f"archives-{row[0]}-{row[1]}"


def ingest_incremental(spark: SparkSession, base_dir: str, checkpoint: str | None = None,
                       output: str | None = None, contract: SchemaContract = DENUE,
                       max_files_per_trigger: int | None = 64) -> DataFrame:
    """Load each newly landed archive once into its period table; a ledger keyed
    by path records every archive seen.  Returns stored rows per period table.

    The archives of a micro-batch are one load of the period tables, and are
    recorded in the ledger afterwards.  A replayed batch skips archives that
    the ledger has, and a load that the tables have, so nothing is stored twice."""
    configure(spark)
    paths = stream_paths(spark, "incremental", checkpoint, output)
    ledger_dir = f"{paths.output}/ledger"
    stored = PeriodTables(spark, f"{paths.output}/records", contract)
    stream = table_stream(spark, base_dir, "landed_archives", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch_ts = datetime.now(timezone.utc)
        staged = stage_new_archives(batch, ledger_dir, f"{paths.output}/staged", contract)
        facts = staged.where(F.col("record_no").isNull())
        sound = facts.where("status.error IS NULL").select("path")
        rows = staged.where(F.col("record_no").isNotNull()).join(F.broadcast(sound), "path", "left_semi")
        key = load_key(facts)
        if key.startswith("archives-0-"):
            return
        stored.append(key, lambda: records.conformed_records(rows, batch_ts, contract))
        loaded = F.col("status.error").isNull()
        facts.select("path", "href", "snapshot_period", "snapshot_table", loaded.alias("processed"),
                     F.when(loaded, F.col("status.records")).otherwise(F.lit(0)).cast("long").alias("rows"),
                     "status.error", F.lit(batch_id).cast("long").alias("batch_id"),
                     F.lit(batch_ts).cast("timestamp").alias("loaded_at")).write.mode("append").parquet(ledger_dir)

    run_batches(stream, load, paths)
    return stored.records().groupBy("snapshot_table").agg(F.count("*").alias("rows"))


# --- latest-value tables written from update-mode streams -------------------------------

def _append_versions(batch: DataFrame, batch_id: int, folder: str) -> None:
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(folder)


def latest_versions(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Rows written by an update-mode stream, keeping each key's last written version."""
    versions = spark.read.parquet(folder)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (versions.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .drop("_rank", "batch_id"))


# The final result of the hourly landing monitor as plain SQL over a
# ``landed_archives`` table (DuckDB dialect), as a check of the stream.
LANDINGS_PER_HOUR_SQL = """
SELECT date_trunc('hour', landed_at) AS window_start,
       CAST(count(*) AS BIGINT) AS archives,
       CAST(sum(length) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE length = 0) AS BIGINT) AS empty_archives
FROM landed_archives GROUP BY 1
"""


def landed_archives_per_hour(spark: SparkSession, base_dir: str, checkpoint: str | None = None,
                             output: str | None = None, lateness: str = "400 days",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Archives, bytes and empty files per UTC hour of landing time.

    Hourly tumbling windows on ``landed_at`` with a watermark: each batch
    emits the windows it changed, and windows behind the watermark are
    final and leave the state."""
    configure(spark)
    paths = stream_paths(spark, "landing-hours", checkpoint, output)
    stream = (table_stream(spark, base_dir, "landed_archives", max_files_per_trigger)
              .select("path", F.col("landed_at").cast("timestamp").alias("landed_at"), "length")
              .withWatermark("landed_at", lateness))
    hourly = (stream.groupBy(F.window("landed_at", "1 hour"))
              .agg(F.count("*").alias("archives"), F.sum("length").alias("bytes"),
                   F.count_if(F.col("length") == 0).alias("empty_archives"))
              .select(F.col("window.start").alias("window_start"), "archives", "bytes", "empty_archives"))
    run_batches(hourly, lambda b, i: _append_versions(b, i, paths.output), paths, mode="update")
    if not exists(spark, paths.output):
        return spark.createDataFrame([], "window_start timestamp, archives bigint, bytes bigint, "
                                         "empty_archives bigint")
    return latest_versions(spark, paths.output, ["window_start"]).select(
        "window_start", F.col("archives").cast("long"), F.col("bytes").cast("long"),
        F.col("empty_archives").cast("long"))


# The final result of the fetch-status stream as plain SQL over a
# ``fetch_attempts`` table (DuckDB dialect), as a check of the stream.
FETCH_STATUS_SQL = """
WITH attempts AS (
    SELECT * FROM fetch_attempts QUALIFY row_number() OVER (PARTITION BY attempt_id) = 1
),
latest AS (
    SELECT href, attempt_id, run_id, started_at, error FROM attempts
    QUALIFY row_number() OVER (PARTITION BY href ORDER BY started_at DESC, attempt_id DESC) = 1
)
SELECT l.href, l.attempt_id AS latest_attempt_id, l.run_id AS latest_run_id,
       l.started_at AS latest_started_at, l.error AS latest_error,
       bool_or(a.error IS NULL) AS landed_ever
FROM latest l JOIN attempts a USING (href)
GROUP BY l.href, l.attempt_id, l.run_id, l.started_at, l.error
"""


def stream_fetch_status(spark: SparkSession, base_dir: str, checkpoint: str | None = None,
                        output: str | None = None, max_files_per_trigger: int | None = None,
                        dedupe_horizon: str | None = None) -> DataFrame:
    """Current state of every requested URL from the attempt log as it arrives.

    Copies of an attempt are dropped across the whole stream (state keyed by
    attempt_id); per URL the state keeps the latest attempt by
    (started_at, attempt_id) and whether any attempt succeeded.  Both are
    order-independent, so late rows only win when they are later.

    The copy state grows with the log.  ``dedupe_horizon`` (for example
    ``"30 days"``) bounds it with a watermark on ``started_at``; because the
    per-URL aggregates ignore copies anyway, only rows later than the horizon
    are affected, and those are dropped as too late."""
    configure(spark)
    paths = stream_paths(spark, "fetch-status", checkpoint, output)
    stream = (table_stream(spark, base_dir, "fetch_attempts", max_files_per_trigger)
              .withColumn("started_at", F.col("started_at").cast("timestamp")))
    if dedupe_horizon:
        stream = stream.withWatermark("started_at", dedupe_horizon).dropDuplicatesWithinWatermark(["attempt_id"])
    else:
        stream = stream.dropDuplicates(["attempt_id"])
    status = (stream.groupBy("href")
              .agg(F.max(F.struct("started_at", "attempt_id", "run_id", "error")).alias("latest"),
                   F.max(F.col("error").isNull()).alias("landed_ever"))
              .select("href", F.col("latest.attempt_id").alias("latest_attempt_id"),
                      F.col("latest.run_id").alias("latest_run_id"),
                      F.col("latest.started_at").alias("latest_started_at"),
                      F.col("latest.error").alias("latest_error"), "landed_ever"))
    run_batches(status, lambda b, i: _append_versions(b, i, paths.output), paths, mode="update")
    if not exists(spark, paths.output):
        return spark.createDataFrame([], "href string, latest_attempt_id bigint, latest_run_id bigint, "
                                         "latest_started_at timestamp, latest_error string, "
                                         "landed_ever boolean")
    return latest_versions(spark, paths.output, ["href"])


def stream_new_releases(spark: SparkSession, base_dir: str, checkpoint: str | None = None,
                        output: str | None = None, contract: SchemaContract = DENUE,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for archive links absent from the previous successful capture of the
    same page URL, kept correct when captures arrive late or out of order.

    Every batch appends its captures' archive links to a durable capture
    table; then, for the page URLs the batch touched, the alerts are
    recomputed from that table and replace the URLs' previous alerts
    (dynamic overwrite of their partitions).  A late capture thus also
    corrects the alerts of its successor."""
    configure(spark)
    paths = stream_paths(spark, "new-releases", checkpoint, output)
    captures_dir, alerts_dir = f"{paths.output}/captures", f"{paths.output}/alerts"
    stream = table_stream(spark, base_dir, "portal_pages", max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pages = (batch.withColumn("captured_at", F.col("captured_at").cast("timestamp"))
                 .dropDuplicates(["page_id"]))
        ok = L.successful_captures(pages)
        found = L.archive_links(ok, contract).select("page_id", "abs_href").distinct()
        capture_rows = (ok.select("page_id", "url", "captured_at")
                        .join(found, "page_id", "left")
                        .withColumn("url_key", F.substring(F.sha2("url", 256), 1, 16)))
        capture_rows = capture_rows.withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
        (capture_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("url_key", "batch_id").parquet(captures_dir))
        touched = [r[0] for r in capture_rows.select("url_key").distinct().collect()]
        capture_rows.unpersist()
        if not touched:
            return
        # partition pruning: only the history of the page URLs this batch touched is read
        history = (session.read.parquet(captures_dir).where(F.col("url_key").isin(touched))
                   .drop("batch_id").dropDuplicates(["page_id", "abs_href"]))
        alerts = _alerts_from_captures(history)
        (alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("url_key").parquet(alerts_dir))

    run_batches(stream, update, paths)
    if not exists(spark, alerts_dir):
        return spark.createDataFrame([], "page_id bigint, url string, captured_at timestamp, abs_href string")
    return (spark.read.parquet(alerts_dir).where(F.col("abs_href").isNotNull())
            .select("page_id", "url", "captured_at", "abs_href"))


def _alerts_from_captures(history: DataFrame) -> DataFrame:
    """New links per capture from (page_id, url, captured_at, abs_href) rows of
    successful captures; a capture without alerts keeps one row with NULL abs_href
    so that replacing a URL's partition also clears alerts that no longer hold."""
    chain = history.select("page_id", "url", "url_key", "captured_at").distinct()
    w = Window.partitionBy("url").orderBy("captured_at", "page_id")
    chain = chain.withColumn("previous_page_id", F.lag("page_id").over(w))
    current = history.where(F.col("abs_href").isNotNull()).select("page_id", "abs_href").join(chain, "page_id")
    before = (history.where(F.col("abs_href").isNotNull())
              .select(F.col("page_id").alias("previous_page_id"), "abs_href"))
    new = current.join(before, ["previous_page_id", "abs_href"], "left_anti")
    marker = chain.select("page_id", "url", "captured_at", "url_key", F.lit(None).cast("string").alias("abs_href"))
    return new.select("page_id", "url", "captured_at", "url_key", "abs_href").unionByName(marker)
