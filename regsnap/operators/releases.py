"""Archive-level facts: members, data member, snapshot period, routing and
the choice of one release per federation and period.

All of these work on one row per archive (the output of
:func:`regsnap.sources.archives.inspect_archives` or the landed-archive
table without its bytes), so they stay small whatever the record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.functions import urls
from regsnap.functions.names import table_slug_col

SINK_KINDS = ("table", "parquet")


def list_archive_members(inspected: DataFrame) -> DataFrame:
    """One row per member of every readable archive, in directory order."""
    return (inspected.where("readable")
            .select("path", F.explode("members").alias("m"))
            .select("path", "m.member_pos", "m.member_name", "m.uncompressed_size"))


def select_data_member(inspected: DataFrame) -> DataFrame:
    return inspected.select("path", "readable", "data_member")


def named_period_col(path: Column, contract: SchemaContract = DENUE) -> Column:
    """Year in the file name, or NULL."""
    return F.nullif(F.regexp_extract(urls.file_name(path), contract.period_pattern, 1), F.lit(""))


def snapshot_period_col(path: Column, metadata_line: Column, contract: SchemaContract = DENUE) -> Column:
    """Year in the file name, else the metadata identifier, else ``unknown``.

    The metadata branch is only evaluated for names without a year."""
    line = F.substring_index(metadata_line, "\n", 1)
    ident = F.regexp_replace(F.replace(line, F.lit(contract.metadata_prefix), F.lit("")),
                             r"^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$", "")
    from_meta = F.lower(F.translate(ident, ".-", "__"))
    return F.coalesce(named_period_col(path, contract), from_meta, F.lit("unknown"))


def infer_snapshot_period(inspected: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    return inspected.select(
        "path", snapshot_period_col(F.col("path"), F.col("metadata_line"), contract).alias("snapshot_period"))


def check_sink_kind(kind: str) -> str:
    """Trimmed, case-insensitive sink kind; anything else is an error."""
    normalized = (kind or "").strip().lower()
    if normalized not in SINK_KINDS:
        raise ValueError(f"Unsupported storage backend: {kind}")
    return normalized


def route_snapshots(periods: DataFrame, contract: SchemaContract = DENUE,
                    sink_kind: str | None = None) -> DataFrame:
    """Target table of each archive: ``denue_<period slug>``."""
    if sink_kind is not None:
        check_sink_kind(sink_kind)
    return periods.select("path", "snapshot_period",
                          table_slug_col(F.col("snapshot_period"), contract.table_prefix)
                          .alias("snapshot_table"))


def archive_federation(href: Column, contract: SchemaContract = DENUE) -> Column:
    return F.coalesce(urls.federation_code(href, contract.federation_pattern), F.lit("unknown"))


def release_date_col(path: Column) -> Column:
    """Release date from the file name: ``_DDMMYYYY_csv.zip``, ``_YYYY_MM_csv.zip`` or ``_YYYY_csv.zip``."""
    name = urls.file_name(path)
    ddmmyyyy = F.regexp_extract(name, r"(?i)_([0-9]{8})_csv\.zip$", 1)
    yyyy_mm = F.regexp_extract(name, r"(?i)_([0-9]{4}_[0-9]{2})_csv\.zip$", 1)
    yyyy = F.regexp_extract(name, r"(?i)_([0-9]{4})_csv\.zip$", 1)
    return (F.when(ddmmyyyy != "", F.try_to_date(ddmmyyyy, "ddMMyyyy"))
            .when(yyyy_mm != "", F.try_to_date(F.concat(yyyy_mm, F.lit("_01")), "yyyy_MM_dd"))
            .when(yyyy != "", F.try_to_date(F.concat(yyyy, F.lit("0101")), "yyyyMMdd")))


def latest_release_per_period(processed: DataFrame) -> DataFrame:
    """One release per (federation, snapshot_period): the greatest release
    date (NULL lowest), then latest landing, then greatest path.

    ``processed`` has one row per loadable archive with path, federation,
    snapshot_period and landed_at."""
    dated = processed.withColumn("release_date", release_date_col(F.col("path")))
    rank = F.struct(F.col("release_date").isNotNull().alias("has_date"), "release_date",
                    "landed_at", "path")
    return (dated.groupBy("federation", "snapshot_period")
            .agg(F.count("*").alias("releases"),
                 F.max_by(F.struct("path", "release_date"), rank).alias("chosen"))
            .select("federation", "snapshot_period", "releases", "chosen.path", "chosen.release_date"))


#: A period that is a whole year.
YEAR = r"^[0-9]{4}\z"


def year_periods(df: DataFrame) -> DataFrame:
    return df.where(F.col("snapshot_period").rlike(YEAR))


def release_size_changes(facts: DataFrame) -> DataFrame:
    """Per federation, every loadable release with its record count and bytes
    next to the previous release's (ordered by period, then path), and the
    ratio of the two counts, to catch truncated or doubled publications.

    ``facts`` has one row per archive: path, federation, snapshot_period,
    length, records and processed."""
    from pyspark.sql import Window
    w = Window.partitionBy("federation").orderBy("snapshot_period", "path")
    ok = facts.where("processed").select("federation", "snapshot_period", "path", "records", "length")
    prev = (ok.withColumn("previous_path", F.lag("path").over(w))
            .withColumn("previous_records", F.lag("records").over(w))
            .withColumn("previous_length", F.lag("length").over(w)))
    ratio = F.when(F.col("previous_records") > 0, F.col("records") / F.col("previous_records"))
    return prev.select("federation", "snapshot_period", "path", F.col("records").cast("long"),
                       F.col("length").alias("bytes"), "previous_path",
                       F.col("previous_records").cast("long"), F.col("previous_length").alias("previous_bytes"),
                       ratio.alias("records_ratio"))
