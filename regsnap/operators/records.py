"""Conformed records: the 48-column layout every stored snapshot shares.

:func:`regsnap.sources.archives.scan_conformed` places each archive's
values under the contract's source columns.  The operators here add the
JSON of unrecognised columns and the lineage columns (period, source
file, federation, schema version, load time), all as native expressions
evaluated row by row without a shuffle.  The per-archive facts they need
(path, href, metadata line) travel with the rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.operators.headers import resolve_names
from regsnap.operators.releases import archive_federation, snapshot_period_col
from regsnap.functions.names import table_slug_col


def format_run_ts(run_ts: datetime) -> str:
    """One load time per run, as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc).isoformat(timespec="microseconds")


def conform_schema(scanned: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """path, record_no and the source columns in contract order, as strings."""
    return scanned.select("path", "record_no", *[F.col(c).cast("string") for c in contract.source_columns])


def extras_json(extras: Column, source_extra_json: Column) -> Column:
    """JSON object of a record's unrecognised columns (NULL written as ``""``);
    NULL when the archive has none, unless the source carries its own
    ``raw_extra_json`` column, which then passes through."""
    filled = F.transform_values(extras, lambda k, v: F.coalesce(v, F.lit("")))
    return F.when(extras.isNotNull(), F.to_json(filled)).otherwise(source_extra_json)


def pack_extras(scanned: DataFrame) -> DataFrame:
    return scanned.select("path", "record_no",
                          extras_json(F.col("extras"), F.col("source_extra_json")).alias("raw_extra_json"))


def lineage_columns(scanned: DataFrame, run_ts: datetime, contract: SchemaContract = DENUE) -> dict[str, Column]:
    """Period, source file, federation, schema version and load time of each record.
    Scanned archives carry their period and federation already (computed once per
    archive); other inputs derive them from path, href and metadata line."""
    have = set(scanned.columns)
    period = (F.col("snapshot_period") if "snapshot_period" in have
              else snapshot_period_col(F.col("path"), F.col("metadata_line"), contract))
    federation = F.col("federation") if "federation" in have else archive_federation(F.col("href"), contract)
    return {
        "snapshot_period": period,
        "source_file": F.col("path"),
        "federation": federation,
        "schema_version": F.lit(contract.schema_version),
        "extraction_ts": F.lit(format_run_ts(run_ts)),
    }


def stamp_lineage(scanned: DataFrame, run_ts: datetime, contract: SchemaContract = DENUE) -> DataFrame:
    """path, record_no and the lineage columns of each record."""
    cols = lineage_columns(scanned, run_ts, contract)
    return scanned.select("path", "record_no", *[v.alias(k) for k, v in cols.items()])


def conformed_records(scanned: DataFrame, run_ts: datetime, contract: SchemaContract = DENUE,
                      keep_keys: bool = True) -> DataFrame:
    """The 48 contract columns of every record; with ``keep_keys`` also
    ``record_no`` and ``snapshot_table`` for ordering and routing."""
    lineage = lineage_columns(scanned, run_ts, contract)
    cols = [F.col(c).cast("string").alias(c) for c in contract.source_columns]
    cols += [lineage[c].alias(c) for c in contract.lineage_columns if c != "raw_extra_json"]
    cols.append(extras_json(F.col("extras"), F.col("source_extra_json")).alias("raw_extra_json"))
    table = (F.col("snapshot_table") if "snapshot_table" in scanned.columns
             else table_slug_col(lineage["snapshot_period"], contract.table_prefix))
    out = scanned.select(*cols, "record_no", table.alias("snapshot_table"))
    return out if keep_keys else out.select(*contract.columns)


def union_snapshots(conformed: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """All conformed records in contract order; duplicates stay."""
    return conformed.select(*contract.columns)


def conform_frame(df: DataFrame, snapshot_period: str, source_file: str, federation: str,
                  run_ts: datetime, contract: SchemaContract = DENUE,
                  fold_accents: bool = False) -> tuple[DataFrame, list[str], list[str]]:
    """Lay out any DataFrame of source records by the contract.

    Its column names are resolved like an archive header (snake case,
    aliases, leftmost wins); values are cast to text.  Returns the 48-column
    frame, the required columns it lacks, and its sorted unknown columns."""
    resolved_names, final = resolve_names(df.sparkSession, df.columns, contract, fold_accents)
    position = {name: pos for pos, name in enumerate(final)}
    known = set(contract.columns)
    extras = [pos for pos, name in enumerate(final) if name not in known]
    src = [F.col(f"`{c}`") for c in df.columns]
    cols = [(src[position[c]].cast("string") if c in position else F.lit(None).cast("string")).alias(c)
            for c in contract.source_columns]
    lineage = {"snapshot_period": F.lit(snapshot_period), "source_file": F.lit(source_file),
               "federation": F.lit(federation), "schema_version": F.lit(contract.schema_version),
               "extraction_ts": F.lit(format_run_ts(run_ts))}
    cols += [lineage[c].alias(c) for c in contract.lineage_columns if c != "raw_extra_json"]
    if extras:
        packed = F.to_json(F.create_map(*[x for p in extras for x in
                                          (F.lit(final[p]), F.coalesce(src[p].cast("string"), F.lit("")))]))
    elif "raw_extra_json" in position:
        packed = src[position["raw_extra_json"]].cast("string")
    else:
        packed = F.lit(None).cast("string")
    cols.append(packed.alias("raw_extra_json"))
    missing = sorted(set(contract.required) - set(resolved_names))
    unknown = sorted({final[p] for p in extras})
    return df.select(*cols), missing, unknown


def union_frames(frames: list[DataFrame], contract: SchemaContract = DENUE) -> DataFrame:
    """UNION ALL of record DataFrames of different layouts, by column name,
    padding absent contract columns with NULL."""
    padded = []
    for df in frames:
        cols = [F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string").alias(c)
                for c in contract.columns]
        padded.append(df.select(*cols))
    out = padded[0]
    for df in padded[1:]:
        out = out.unionByName(df)
    return out
