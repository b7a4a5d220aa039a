"""Inputs of one job run over a folder of raw tables.

A job reads the raw tables once and derives the shared intermediate
DataFrames (per-archive facts, resolved headers, conformed records) from
them.  Per-archive facts are small - one row per archive - and are
cached so the several branches of a job that use them read the archive
bytes once.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.operators import headers, records, releases
from regsnap.session import configure, scratch_dir
from regsnap.sources import archives, tables

# Load time stamped on records when a run does not give one: a fixed value
# keeps reruns of the bundled jobs reproducible.
DEFAULT_RUN_TS = datetime(2026, 7, 1, tzinfo=timezone.utc)


class Inputs:
    def __init__(self, spark: SparkSession, base_dir: str, contract: SchemaContract = DENUE,
                 run_ts: datetime = DEFAULT_RUN_TS, landed: str = "landed_archives"):
        self.spark = configure(spark)
        self.base_dir = base_dir
        self.contract = contract
        self.run_ts = run_ts
        self.landed = landed                    # the table of archives

    # raw tables -------------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        return tables.portal_pages(self.spark, self.base_dir)

    @cached_property
    def attempts(self) -> DataFrame:
        return tables.fetch_attempts(self.spark, self.base_dir)

    @cached_property
    def archives(self) -> DataFrame:
        return tables.landed_archives(self.spark, self.base_dir, name=self.landed)

    @cached_property
    def archive_index(self) -> DataFrame:
        """Landed archives without their bytes."""
        return tables.landed_archives(self.spark, self.base_dir, with_content=False, name=self.landed)

    @cached_property
    def states(self) -> DataFrame:
        return tables.state_catalog(self.spark, self.base_dir)

    @cached_property
    def activities(self) -> DataFrame:
        return tables.activity_catalog(self.spark, self.base_dir)

    # per-archive facts --------------------------------------------------------
    @cached_property
    def headers_only(self) -> DataFrame:
        """Members, metadata line, data member and header; members are not read through."""
        return archives.inspect_archives(self.archives, self.contract, check=False).cache()

    @cached_property
    def periods(self) -> DataFrame:
        """``path`` and ``snapshot_period`` of every archive.  Only those whose names have no year are opened."""
        named = releases.named_period_col(F.col("path"), self.contract)
        by_name = self.archive_index.select("path", named.alias("snapshot_period"))
        others = self.archives.where(named.isNull())
        known = by_name.where(F.col("snapshot_period").isNotNull())
        if not self.archive_index.where(named.isNull()).limit(1).count():
            return known
        return known.unionByName(releases.infer_snapshot_period(
            archives.inspect_archives(others, self.contract, check=False), self.contract))

    @cached_property
    def routed(self) -> DataFrame:
        """``path``, ``snapshot_period`` and ``snapshot_table`` of every archive."""
        return releases.route_snapshots(self.periods, self.contract)

    @cached_property
    def inspected(self) -> DataFrame:
        """Per-archive facts after reading every data member through: path, href, period,
        table, names of the header, record count, and why an archive can't load."""
        facts = archives.inspect_archives(self.archives, self.contract, check=True)
        period = releases.snapshot_period_col(F.col("path"), F.col("metadata_line"), self.contract)
        return headers.with_layout(facts, self.contract).select(
            "path", "readable", "data_member", "header", "resolved_names", "final_names", "error_stage", "error", "records",
            "metadata_line", period.alias("snapshot_period"), releases.table_slug_col(period, self.contract.table_prefix).alias("snapshot_table")
        ).join(self.archive_index.select("path", "href"), "path").cache()

    def layout(self, fold_accents: bool = False) -> DataFrame:
        return headers.resolve_layout(self.headers_only, self.contract, fold_accents)

    @cached_property
    def archive_facts(self) -> DataFrame:
        """Per archive: path, href, landed_at, length, snapshot period, table,
        federation, and whether and why it does not load."""
        return (self.archive_index.join(self.inspected.drop("href"), "path")
                .withColumn("federation", releases.archive_federation(F.col("href"), self.contract))
                .withColumn("processed", F.col("error_stage").isNull()))

    # records ------------------------------------------------------------------
    def scanned(self, fold_accents: bool = False) -> DataFrame:
        return archives.scan_conformed(self.archives, self.contract, fold_accents)

    @cached_property
    def conformed(self) -> DataFrame:
        """The 48 contract columns of every record, plus record_no and snapshot_table."""
        return records.conformed_records(self.scanned(), self.run_ts, self.contract)

    @cached_property
    def union(self) -> DataFrame:
        return records.union_snapshots(self.conformed, self.contract)

    @cached_property
    def chosen_releases(self) -> DataFrame:
        processed = self.archive_facts.where("processed").select(
            "path", "federation", "snapshot_period", "landed_at")
        return releases.latest_release_per_period(processed)

    # yearly releases ----------------------------------------------------------
    @cached_property
    def _read_once(self) -> tuple[DataFrame, DataFrame]:
        """Records of the archives that may belong to a year, and the release
        chosen for each federation and year.

        Which release counts depends on whether its archive can be read to its
        end.  So each archive is parsed once, its records are kept under the
        checkpoint folder, and the choice is made among them.  Archives whose
        names tell another kind of period are left out unread."""
        named = releases.named_period_col(F.col("path"), self.contract)
        picked = self.archives.where(named.isNull() | named.rlike(releases.YEAR))
        target = scratch_dir(self.spark, "yearly")
        (archives.read_archives(picked, self.contract, statuses=True)
         .drop("metadata_line", "extras", "source_extra_json").write.parquet(f"{target}/read"))
        read = self.spark.read.parquet(f"{target}/read")
        sound = read.where("record_no IS NULL AND status.error_stage IS NULL").select("path", "federation", "snapshot_period")
        processed = sound.join(self.archive_index.select("path", "landed_at"), "path")
        releases.year_periods(releases.latest_release_per_period(processed)).coalesce(1).write.parquet(f"{target}/chosen")
        return read.where("record_no IS NOT NULL"), self.spark.read.parquet(f"{target}/chosen")

    @property
    def yearly_releases(self) -> DataFrame:
        """The chosen release of each federation and year period: a small table."""
        return self._read_once[1]

    @property
    def yearly(self) -> DataFrame:
        """Records of these releases with an id: source columns, period, federation, file and number."""
        read, chosen = self._read_once
        lineage = records.lineage_columns(read, self.run_ts, self.contract)
        return (read.join(F.broadcast(chosen.select("path")), "path", "left_semi").where(F.col("id").isNotNull())
                .select(*self.contract.source_columns, *[lineage[c].alias(c) for c in ("snapshot_period", "source_file", "federation")], "record_no"))
