"""Release-level data audits: null spellings, mis-decoded text and ragged records.

These read the raw scanned fields (``path, record_no, fields``) and the
per-archive facts, and reduce them per archive with array expressions and
map-side combined aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract

# A Latin-1 reading of a UTF-8 two- or three-byte sequence.
MOJIBAKE = r"[Â-ß][\u0080-¿]|[à-ï][\u0080-¿]{2}"
BOM_AS_LATIN1 = "ï»¿"


def null_token_counts(raw_fields: DataFrame, header_names: DataFrame,
                      contract: SchemaContract = DENUE) -> DataFrame:
    """Per (path, final_name, token): fields whose whole text is a null spelling.

    ``raw_fields`` are scanned fields with null spellings kept (padding is
    NULL and never counts); ``header_names`` maps (path, pos) to final_name."""
    tokens = list(contract.null_tokens)
    counts = (raw_fields.select("path", F.posexplode("fields").alias("pos", "token"))
              .where(F.col("token").isin(tokens))
              .groupBy("path", "pos", "token").agg(F.count("*").alias("occurrences")))
    return (counts.join(header_names.select("path", "pos", "final_name"), ["path", "pos"])
            .select("path", "final_name", "token", "occurrences"))


def mojibake_values(fields: DataFrame, loadable: DataFrame) -> DataFrame:
    """Per loadable archive: non-NULL fields, fields that look like UTF-8 read
    as Latin-1, whether the header starts with a byte-order mark."""
    per_record = fields.select(
        "path",
        F.size(F.filter("fields", lambda x: x.isNotNull())).alias("v"),
        F.size(F.filter("fields", lambda x: x.rlike(MOJIBAKE))).alias("s"))
    counts = per_record.groupBy("path").agg(F.sum("v").alias("values"), F.sum("s").alias("suspect_values"))
    bom = F.coalesce(F.element_at("header", 1).startswith(BOM_AS_LATIN1), F.lit(False))
    out = (loadable.select("path", bom.alias("bom"))
           .join(counts, "path", "left")
           .select("path", F.coalesce("values", F.lit(0)).cast("long").alias("values"),
                   F.coalesce("suspect_values", F.lit(0)).cast("long").alias("suspect_values"), "bom"))
    return out.withColumn("likely_utf8", F.col("bom") | (F.col("suspect_values") > 0))


def ragged_row_audit(audited: DataFrame) -> DataFrame:
    """Per archive with a data member: records, short, long, multi-line records
    and empty lines skipped after the header."""
    cols = ["records", "short_records", "long_records", "blank_lines", "multiline_records"]
    return (audited.where(F.col("data_member").isNotNull())
            .select("path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))
