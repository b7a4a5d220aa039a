"""Archive-level jobs over the ``landed_archives`` table of a folder:
members, data member, period, routing, headers and release audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators import audits, headers, releases
from regsnap.plans.inputs import Inputs
from regsnap.sources import archives


def list_archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member listing of every archive whose zip directory can be read."""
    inputs = Inputs(spark, base_dir)
    return releases.list_archive_members(archives.inspect_archives(inputs.archives, inputs.contract, members_only=True))


def select_data_member(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive, the CSV member that holds the establishment records."""
    inputs = Inputs(spark, base_dir)
    return releases.select_data_member(archives.inspect_archives(inputs.archives, inputs.contract, members_only=True))


def infer_snapshot_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive, its snapshot period: a year in its name, else the metadata identifier."""
    return Inputs(spark, base_dir).periods


def route_snapshots(spark: SparkSession, base_dir: str, sink_kind: str | None = "table") -> DataFrame:
    """Per archive, the period table it loads into; validates the requested sink kind."""
    return releases.route_snapshots(Inputs(spark, base_dir).periods, sink_kind=sink_kind)


def archive_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw header of every archive's data member, one row per field."""
    return headers.archive_headers(Inputs(spark, base_dir).headers_only)


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw header name with its snake-cased form."""
    layout = Inputs(spark, base_dir).layout()
    return headers.header_table(layout, with_resolution=False)


def resolve_aliases(spark: SparkSession, base_dir: str, fold_accents: bool = False) -> DataFrame:
    """Header names mapped to contract names through the aliases, with clashes settled."""
    return headers.header_table(Inputs(spark, base_dir).layout(fold_accents))


def resolve_aliases_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias resolution with accents folded first, so accented headers find their names."""
    return resolve_aliases(spark, base_dir, fold_accents=True)


def unknown_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive, the sorted header names outside the contract (schema drift)."""
    return headers.unknown_columns(Inputs(spark, base_dir).layout())


def missing_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive, the required contract columns its header lacks."""
    return headers.missing_required(Inputs(spark, base_dir).layout())


def header_layout_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Releases whose resolved header layout differs from the federation's previous release."""
    inputs = Inputs(spark, base_dir)
    meta = inputs.archive_index.select("path", releases.archive_federation(F.col("href")).alias("federation"))
    layout = inputs.layout().withColumn(
        "snapshot_period", releases.snapshot_period_col(F.col("path"), F.col("metadata_line")))
    return headers.layout_changes(layout.join(meta, "path"))


def latest_release_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The release chosen for each federation and period, by the date in its name."""
    return Inputs(spark, base_dir).chosen_releases


def ragged_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive, short, long and multi-line records and the blank lines skipped."""
    inputs = Inputs(spark, base_dir)
    audited = archives.inspect_archives(inputs.archives, inputs.contract, check=True, audit=True)
    return audits.ragged_row_audit(audited)


def null_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive, column and null spelling, how many fields were read as NULL."""
    inputs = Inputs(spark, base_dir)
    raw = archives.scan_zipped_csv(inputs.archives, inputs.contract, keep_null_tokens=True)
    names = headers.header_table(inputs.layout())
    return audits.null_token_counts(raw, names, inputs.contract)


def mojibake_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive, fields that look like UTF-8 read as Latin-1, and byte-order marks."""
    inputs = Inputs(spark, base_dir)
    fields = archives.scan_zipped_csv(inputs.archives, inputs.contract)
    loadable = inputs.inspected.where(F.col("error_stage").isNull())
    return audits.mojibake_values(fields, loadable)


def release_size_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loadable release's size against the federation's previous release."""
    return releases.release_size_changes(Inputs(spark, base_dir).archive_facts)
