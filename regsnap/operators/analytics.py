"""Reports over conformed records: counts per release, state, sector,
municipality and staff range, hierarchical roll-ups, sketches and samples.

Every report is a grouped aggregation that Spark combines map-side before
shuffling, so a state or code holding a large share of all records is
pre-aggregated in every task rather than gathered in one.  Distinct counts
are planned by Spark as a two-level aggregation keyed by the counted value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract


def sector_col(codigo_act: Column) -> Column:
    """First two characters of the activity code; NULL if shorter."""
    return F.when(F.length(codigo_act) >= 2, F.substring(codigo_act, 1, 2))


def establishments_by_entity(records: DataFrame) -> DataFrame:
    return (records.groupBy("snapshot_period", "cve_ent")
            .agg(F.count("*").alias("records"), F.count_distinct("id").alias("establishments")))


def establishments_by_sector(records: DataFrame) -> DataFrame:
    return (records.withColumn("sector", sector_col(F.col("codigo_act")))
            .groupBy("snapshot_period", "sector")
            .agg(F.count("*").alias("records"), F.count_distinct("id").alias("establishments")))


def staff_stratum_mix(records: DataFrame) -> DataFrame:
    counts = records.groupBy("snapshot_period", "cve_ent", "per_ocu").agg(F.count("*").alias("records"))
    total = F.sum("records").over(Window.partitionBy("snapshot_period", "cve_ent"))
    return counts.withColumn("share", F.col("records") / total)


def top_municipalities(records: DataFrame, top: int = 5) -> DataFrame:
    """Top ``top`` municipalities by distinct establishments per period and state."""
    base = records.where(F.col("cve_ent").isNotNull() & F.col("cve_mun").isNotNull()
                         & F.col("id").isNotNull())
    keys = ["snapshot_period", "cve_ent", "cve_mun"]
    counts = base.groupBy(*keys).agg(F.count_distinct("id").alias("establishments"))
    names = (base.where(F.col("municipio").isNotNull())
             .groupBy(*keys, "municipio").agg(F.count("*").alias("n"))
             .groupBy(*keys)
             .agg(F.min(F.struct((-F.col("n")).alias("neg"), "municipio"))["municipio"].alias("municipio")))
    w = Window.partitionBy("snapshot_period", "cve_ent").orderBy(F.desc("establishments"), "cve_mun")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return (ranked.join(names, keys, "left")
            .select("snapshot_period", "cve_ent", "rank", "cve_mun", "municipio", "establishments"))


def establishments_rollup(records: DataFrame) -> DataFrame:
    """Distinct establishments per period at municipality, state and national level."""
    base = records.where(F.col("id").isNotNull())
    rolled = (base.rollup("snapshot_period", "cve_ent", "cve_mun")
              .agg(F.count("*").alias("records"), F.count_distinct("id").alias("establishments"),
                   F.grouping("snapshot_period").alias("g_period"),
                   F.grouping("cve_ent").alias("g_ent"), F.grouping("cve_mun").alias("g_mun")))
    level = (F.when(F.col("g_ent") == 1, F.lit("total"))
             .when(F.col("g_mun") == 1, F.lit("state")).otherwise(F.lit("municipality")))
    return (rolled.where(F.col("g_period") == 0)
            .select("snapshot_period", level.alias("level"), "cve_ent", "cve_mun", "records",
                    "establishments"))


def approx_distinct_ids(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per period and state."""
    return (records.where(F.col("id").isNotNull())
            .groupBy("snapshot_period", "cve_ent")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("establishments_estimate")))


def approx_top_activities(records: DataFrame, top: int = 10) -> DataFrame:
    """Ten most frequent activity codes per period.  Codes are few (a fixed
    classification), so their counts are aggregated exactly map-side and the
    estimate carries no error."""
    counts = (records.where(F.col("codigo_act").isNotNull())
              .groupBy("snapshot_period", "codigo_act").agg(F.count("*").cast("double").alias("records_estimate")))
    w = Window.partitionBy("snapshot_period").orderBy(F.desc("records_estimate"), "codigo_act")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("snapshot_period", "codigo_act", "rank", "records_estimate"))


def stratified_sample(records: DataFrame, seed: int = 42, fraction: float = 0.01,
                      key_cols: tuple[str, ...] = ("source_file", "record_no"),
                      contract: SchemaContract = DENUE) -> DataFrame:
    """Keep each record independently with probability ``fraction``.

    The draw is a hash of the seed and the record's identity (its file and
    position), so the same seed gives the same rows however the data is
    partitioned, and every stratum is sampled at the same rate."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))
    return records.where(u < fraction).select(*contract.columns)


COORD = r"^-?[0-9]+(\.[0-9]+)?\z"
LAT_BOX, LON_BOX = (14.0, 33.0), (-119.0, -86.0)


def _in_box(lat: Column, lon: Column) -> Column:
    return lat.between(*LAT_BOX) & lon.between(*LON_BOX)


def coordinate_class(lat_text: Column, lon_text: Column) -> Column:
    lat, lon = lat_text.cast("double"), lon_text.cast("double")
    return (F.when(lat_text.isNull() | lon_text.isNull(), F.lit("missing"))
            .when(~lat_text.rlike(COORD) | ~lon_text.rlike(COORD), F.lit("unparsable"))
            .when(_in_box(lat, lon), F.lit("ok"))
            .when(_in_box(lon, lat), F.lit("swapped"))
            .when(_in_box(lat, -lon), F.lit("sign"))
            .otherwise(F.lit("out_of_range")))


def coordinate_quality(records: DataFrame) -> DataFrame:
    return (records.withColumn("class", coordinate_class(F.col("latitud"), F.col("longitud")))
            .groupBy("snapshot_period", "class").agg(F.count("*").alias("records")))


def key_conflicts(records: DataFrame) -> DataFrame:
    base = records.where(F.col("id").isNotNull() & F.col("clee").isNotNull())
    by_id = (base.groupBy("snapshot_period", "id").agg(F.count_distinct("clee").alias("others"))
             .where("others > 1").select("snapshot_period", F.lit("id").alias("kind"),
                                         F.col("id").alias("value"), "others"))
    by_key = (base.groupBy("snapshot_period", "clee").agg(F.count_distinct("id").alias("others"))
              .where("others > 1").select("snapshot_period", F.lit("clee").alias("kind"),
                                          F.col("clee").alias("value"), "others"))
    return by_id.unionByName(by_key)


def row_digest(row: Column) -> Column:
    """SHA-256 of a struct of text columns; NULL and the empty text differ."""
    return F.unhex(F.sha2(F.to_json(row, {"ignoreNullFields": "true"}), 256))


def period_duplicate_ids(records: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Ids stored more than once in a period table, and whether the copies agree.
    Copies are compared by the digest of their columns, which is all of them that is shuffled."""
    row = row_digest(F.struct(*contract.source_columns))
    return (records.where(F.col("id").isNotNull()).select("snapshot_table", "id", "source_file", row.alias("row"))
            .groupBy("snapshot_table", "id")
            .agg(F.count("*").alias("records"), F.count_distinct("source_file").alias("source_files"),
                 F.min("row").alias("lo"), F.max("row").alias("hi"))
            .where("records > 1")
            .select("snapshot_table", "id", "records", "source_files",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def expected_codes(federation: Column) -> Column:
    """State codes a federation covers: itself, every code of a range, or none."""
    start = F.regexp_extract(federation, r"^([0-9]{1,2})-", 1).cast("int")
    end = F.regexp_extract(federation, r"-([0-9]{1,2})$", 1).cast("int")
    span = F.transform(F.sequence(start, end), lambda x: F.lpad(x.cast("string"), 2, "0"))
    return (F.when(federation.rlike(r"^[0-9]{2}\z"), F.array(federation))
            .when(federation.rlike(r"^[0-9]{1,2}-[0-9]{1,2}\z") & (start <= end), span)
            .otherwise(F.array().cast("array<string>")))


def _trim(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def entity_code_mismatch(records: DataFrame, states: DataFrame) -> DataFrame:
    """Records whose state code is not their federation's, or whose state name is not the catalog's.
    The state catalog is a fixed list of 32 rows and is broadcast."""
    catalog = states.select("cve_ent", F.col("entidad").alias("catalog_entidad"))
    joined = records.join(F.broadcast(catalog), "cve_ent", "left")
    code_bad = F.col("cve_ent").isNull() | ~F.array_contains(expected_codes(F.col("federation")), F.col("cve_ent"))
    name_bad = (F.col("entidad").isNull() | F.col("catalog_entidad").isNull()
                | (F.upper(_trim(F.col("entidad"))) != F.upper(F.col("catalog_entidad"))))
    return (joined.groupBy("snapshot_period", "federation")
            .agg(F.count("*").alias("records"),
                 F.count_if(F.coalesce(code_bad, F.lit(True))).alias("code_mismatches"),
                 F.count_if(name_bad).alias("name_mismatches")))


def unknown_activity_codes(records: DataFrame, activities: DataFrame) -> DataFrame:
    """Codes absent from the activity catalog (a fixed list, broadcast)."""
    catalog = activities.select("codigo_act")
    return (records.join(F.broadcast(catalog), "codigo_act", "left_anti")
            .groupBy("snapshot_period", "codigo_act").agg(F.count("*").alias("records")))


def activity_label_drift(records: DataFrame, activities: DataFrame) -> DataFrame:
    catalog = activities.select("codigo_act", F.col("nombre_act").alias("title"))
    pairs = (records.where(F.col("codigo_act").isNotNull() & F.col("nombre_act").isNotNull())
             .groupBy("codigo_act", "nombre_act")
             .agg(F.count("*").alias("records"), F.min("snapshot_period").alias("first_period"),
                  F.max("snapshot_period").alias("last_period")))
    exact = F.coalesce(F.col("nombre_act") == F.col("title"), F.lit(False))
    folded = F.coalesce(F.upper(_trim(F.col("nombre_act"))) == F.upper(_trim(F.col("title"))), F.lit(False))
    return (pairs.join(F.broadcast(catalog), "codigo_act", "left")
            .select("codigo_act", "nombre_act", "records", "first_period", "last_period",
                    exact.alias("matches_catalog"), folded.alias("matches_folded")))


def geo_label_drift(records: DataFrame) -> DataFrame:
    labels = (records.where(F.col("cve_ent").isNotNull() & F.col("cve_mun").isNotNull()
                            & F.col("municipio").isNotNull())
              .groupBy("cve_ent", "cve_mun", "municipio")
              .agg(F.count("*").alias("records"), F.min("snapshot_period").alias("first_period"),
                   F.max("snapshot_period").alias("last_period")))
    return labels.withColumn("labels", F.count("*").over(Window.partitionBy("cve_ent", "cve_mun")))


def column_fill_rates(records: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Share of non-NULL values of every source column per period."""
    aggs = [F.count("*").alias("records")] + [F.count(c).alias(c) for c in contract.source_columns]
    wide = records.groupBy("snapshot_period").agg(*aggs)
    long = wide.unpivot(["snapshot_period", "records"], list(contract.source_columns),
                        "column_name", "filled")
    return long.select("snapshot_period", "column_name", "records", "filled",
                       (F.col("filled") / F.col("records")).alias("fill_ratio"))


def extras_keys_by_period(records: DataFrame) -> DataFrame:
    parsed = F.from_json("raw_extra_json", "map<string,string>")
    return (records.where(F.col("raw_extra_json").isNotNull())
            .select("snapshot_period", F.explode(parsed).alias("extra_key", "v"))
            .groupBy("snapshot_period", "extra_key")
            .agg(F.count("*").alias("records"),
                 F.count_if(F.coalesce(F.col("v") != "", F.lit(True))).alias("non_empty")))


# Whole-value formats of coded columns: ASCII digits of a fixed count.
CODE_FORMATS = {
    "cve_ent": r"^[0-9]{2}\z",
    "cve_mun": r"^[0-9]{3}\z",
    "cve_loc": r"^[0-9]{4}\z",
    "manzana": r"^[0-9]{3}\z",
    "cod_postal": r"^[0-9]{5}\z",
    "codigo_act": r"^[0-9]{6}\z",
    "telefono": r"^[0-9]{10}\z",
    "ageb": r"^[0-9]{3}[0-9A-Z]\z",
    "fecha_alta": r"^[0-9]{4} [0-9]{2}\z",
}


def code_format_audit(records: DataFrame) -> DataFrame:
    aggs = []
    for name, pattern in CODE_FORMATS.items():
        aggs += [F.count(name).alias(f"{name}__checked"),
                 F.count_if(~F.col(name).rlike(pattern)).alias(f"{name}__failed")]
    wide = records.groupBy("snapshot_period").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__checked").alias("checked"),
                 F.col(f"{n}__failed").alias("failed")) for n in CODE_FORMATS]))
    return wide.select("snapshot_period", stacked.alias("s")).select(
        "snapshot_period", "s.column_name", "s.checked", "s.failed")
