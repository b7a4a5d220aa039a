"""The per-link ledger of a load run, its failures, totals and report.

A run's selected links (the manifest) are matched to landed archives by
``fetch_key``; per-archive facts (readable, data member, header, record
count, error) come from reading each archive through once.  All inputs are
one row per link or per archive, so the ledger is a small table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOWNLOAD_FAILED = "Archive was not downloaded: no landed file for %s"


def file_stats(linked: DataFrame, drift: DataFrame) -> DataFrame:
    """One row per selected link.  ``drift`` has per-path unknown_columns and
    missing_required (for archives whose header was read)."""
    joined = linked.join(drift, "path", "left")
    landed = F.col("path").isNotNull()
    processed = landed & F.col("error_stage").isNull()
    empty = F.array().cast("array<string>")
    message = F.when(~landed, F.format_string(DOWNLOAD_FAILED, F.col("fetch_key"))).otherwise(F.col("error"))
    rows = F.when(processed, F.col("records")).otherwise(F.lit(0)).cast("long")
    return joined.select(
        F.col("link_order").cast("int").alias("link_order"),
        F.coalesce("path", "abs_href").alias("source_file"),
        "federation",
        F.when(landed, F.col("snapshot_period")).otherwise(F.lit("unknown")).alias("snapshot_period"),
        processed.alias("processed"),
        rows.alias("total_rows"), rows.alias("written_rows"),
        F.coalesce("missing_required", empty).alias("missing_required_columns"),
        F.coalesce("unknown_columns", empty).alias("unknown_columns"),
        F.when(processed, empty).otherwise(F.array(message)).alias("errors"),
    )


def isolate_failures(linked: DataFrame) -> DataFrame:
    """Selected links that do not load, with the stage that failed and the message."""
    landed = F.col("path").isNotNull()
    stage = F.when(~landed, F.lit("download")).otherwise(F.col("error_stage"))
    message = F.when(~landed, F.format_string(DOWNLOAD_FAILED, F.col("fetch_key"))).otherwise(F.col("error"))
    failed = linked.where(~landed | F.col("error_stage").isNotNull())
    return failed.select(
        F.col("link_order").cast("int").alias("link_order"), "abs_href", stage.alias("stage"),
        message.alias("message"),
        F.concat(F.lit("Failed file "), F.col("abs_href"), F.lit(": "), message).alias("run_message"))


def run_totals(discovered: DataFrame, linked: DataFrame, stats: DataFrame) -> DataFrame:
    """Run-level counts: links discovered (deduplicated, before any federation
    filter or limit) and selected, files expected, downloaded and processed,
    rows read and written.  One aggregation over the three inputs stacked."""
    stacked = (discovered.select(F.lit("d").alias("t"))
               .unionByName(linked.select(F.lit("l").alias("t"),
                                          F.col("path").isNotNull().alias("downloaded")),
                            allowMissingColumns=True)
               .unionByName(stats.select(F.lit("s").alias("t"), "processed", "total_rows", "written_rows"),
                            allowMissingColumns=True))
    t = F.col("t")
    return stacked.agg(
        F.count_if(t == "d").alias("discovered_links"),
        F.count_if(t == "l").alias("selected_links"),
        F.count_if(t == "l").alias("expected_files"),
        F.count_if((t == "l") & F.col("downloaded")).alias("downloaded_files"),
        F.count_if((t == "s") & F.col("processed")).alias("processed_files"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("written_rows"), F.lit(0)).cast("long").alias("written_rows"))


def completeness_ratio(run: DataFrame) -> DataFrame:
    """Processed over expected files, rounded half away from zero to 4 places; 1.0 when none expected."""
    ratio = F.when(F.col("expected_files") == 0, F.lit(1.0)).otherwise(
        F.round(F.col("processed_files") / F.col("expected_files"), 4))
    return run.select("processed_files", "expected_files", ratio.cast("double").alias("completeness_ratio"))


def ratio_of(processed: int, expected: int) -> float:
    """The completeness ratio of two counts, rounded half away from zero to 4 places."""
    from decimal import ROUND_HALF_UP, Decimal
    if expected == 0:
        return 1.0
    return float((Decimal(processed) / Decimal(expected)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def landing_reconciliation(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Links never landed, and landed archives no selected link points to."""
    wanted = manifest.groupBy("fetch_key").agg(F.count("*").alias("links"))
    have = landed.select(F.col("href").alias("fetch_key"), "path")
    both = wanted.join(have, "fetch_key", "full_outer")
    status = (F.when(F.col("links").isNotNull() & F.col("path").isNotNull(), F.lit("landed"))
              .when(F.col("links").isNotNull(), F.lit("not_landed")).otherwise(F.lit("not_linked")))
    return both.select("fetch_key", F.coalesce("links", F.lit(0)).cast("long").alias("links"), "path",
                       status.alias("status"))


def run_report(run: DataFrame, stats: DataFrame, failures: DataFrame, warnings: list[str],
               started_at: datetime, finished_at: datetime) -> DataFrame:
    """One row: totals, start and end times, the ratio, the file reports and
    the errors in link order, with warnings first.  ``run`` is the one-row
    totals; the lists come from one aggregation over stats and failures."""
    totals = run.collect()[0].asDict()
    report_cols = [c for c in stats.columns if c != "link_order"]
    stacked = (stats.select("link_order", F.struct(*report_cols).alias("file"))
               .unionByName(failures.select("link_order", "run_message"), allowMissingColumns=True))
    lists = stacked.agg(
        F.sort_array(F.collect_list(F.when(F.col("file").isNotNull(),
                                           F.struct("link_order", "file")))).alias("files"),
        F.sort_array(F.collect_list(F.when(F.col("run_message").isNotNull(),
                                           F.struct("link_order", "run_message")))).alias("errs"))
    ratio = ratio_of(totals["processed_files"], totals["expected_files"])
    warn = F.array(*[F.lit(w) for w in warnings]).cast("array<string>")
    return lists.select(
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
        *[F.lit(totals[c]).cast("long").alias(c) for c in run.columns],
        F.transform("files", lambda s: s["file"]).alias("file_reports"),
        F.concat(warn, F.transform("errs", lambda s: s["run_message"])).alias("errors"),
        F.lit(ratio).alias("completeness_ratio"))
