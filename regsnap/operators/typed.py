"""Typed values of registry records, with what could not be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.operators.analytics import coordinate_class

CHECKED = ("codigo_act", "cve_ent", "fecha_alta", "latitud", "longitud", "per_ocu")


def repaired(text: Column) -> Column:
    """Text in which UTF-8 was read as Latin-1 is read anew, and each run of blanks
    becomes one space.  Blank text is null."""
    wide = (F.octet_length(text) != F.char_length(text)) & text.rlike(r"\A[\x{00}-\x{FF}]*\z")
    as_utf8 = F.try_validate_utf8(F.encode(F.when(wide, text), "ISO-8859-1").cast("string"))
    single = F.regexp_replace(F.coalesce(as_utf8, text), r"[ \t\r\n]+", " ")
    return F.nullif(F.trim(single), F.lit(""))


def typed_registry(registry: DataFrame, states: DataFrame) -> DataFrame:
    """One row per establishment of ``registry``: name, activity, state, position,
    month of registration and range of staff, each null if its text fits no
    rule, and ``unusable``, the source columns whose text gave nothing."""
    clean = registry.select("id", *[repaired(F.col(c)).alias(c) for c in ("nom_estab", *CHECKED)],
                            *[F.col(c).isNotNull().alias(f"has_{c}") for c in CHECKED])
    names = states.select("cve_ent", F.col("entidad").alias("state"))          # 32 rows
    clean = clean.join(F.broadcast(names), "cve_ent", "left")
    lat, lon = (F.replace(F.col(c), F.lit(","), F.lit(".")) for c in ("latitud", "longitud"))
    clean = clean.withColumn("lat", lat).withColumn("lon", lon).withColumn("class", coordinate_class(F.col("lat"), F.col("lon")))
    y, x, kind = F.col("lat").try_cast("double"), F.col("lon").try_cast("double"), F.col("class")
    code = F.regexp_replace("codigo_act", r"\.0$", "")
    month = F.when(F.col("fecha_alta").rlike(r"\A[0-9]{4} [0-9]{2}\z"), F.try_to_date(F.concat("fecha_alta", F.lit(" 01")), "yyyy MM dd"))

    def staff(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("per_ocu", pattern, group), F.lit("")).try_cast("int")

    between, above = r"\A([0-9]+) a ([0-9]+) personas\z", r"\A([0-9]+) y más personas\z"
    typed = clean.select(
        "id", F.col("nom_estab").alias("name"), F.when(code.rlike(r"\A[0-9]{6}\z"), code).alias("activity_code"), "state",
        F.when(kind.isin("ok", "sign"), y).when(kind == "swapped", x).alias("latitude"),
        F.when(kind == "ok", x).when(kind == "swapped", y).when(kind == "sign", -x).alias("longitude"),
        month.alias("registered"), F.coalesce(staff(between, 1), staff(above, 1)).alias("staff_min"), staff(between, 2).alias("staff_max"),
        *[f"has_{c}" for c in CHECKED])
    gives = dict(zip(CHECKED, ("activity_code", "state", "registered", "latitude", "longitude", "staff_min")))
    unusable = F.array_compact(F.array(*[F.when(F.col(f"has_{c}") & F.col(v).isNull(), F.lit(c)) for c, v in gives.items()]))
    return typed.select("id", "name", "activity_code", "state", "latitude", "longitude", "registered", "staff_min", "staff_max", unusable.alias("unusable"))
