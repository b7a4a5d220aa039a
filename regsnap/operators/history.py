"""Establishments through time: yearly comparisons, cohorts, the current
registry and slowly changing history.

Inputs are the records of the release chosen for each federation and
year (``yearly``: conformed records with ``record_no`` and non-NULL ids)
and the list of (federation, period) pairs that have a chosen release.
Comparisons between consecutive years are written as windows over one
establishment's few yearly rows, or as joins keyed by (federation, id):
shuffles spread by id, never one federation in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.operators.analytics import row_digest, sector_col

TRACKED = ("nom_estab", "codigo_act", "per_ocu", "tipo_vial", "nom_vial", "numero_ext",
           "cod_postal", "latitud", "longitud")


def period_chain(periods: DataFrame) -> DataFrame:
    """(federation, snapshot_period, previous_period, next_period) of each
    federation's year periods.  One row per release; a small table."""
    w = Window.partitionBy("federation").orderBy("snapshot_period")
    return (periods.select("federation", "snapshot_period").distinct()
            .withColumn("previous_period", F.lag("snapshot_period").over(w))
            .withColumn("next_period", F.lead("snapshot_period").over(w)))


def one_record_per_period(yearly: DataFrame, keys: tuple[str, ...] = ("federation", "snapshot_period", "id"),
                          cols: tuple[str, ...] = DENUE.source_columns) -> DataFrame:
    """Per key, the record greatest by (source_file, record_no)."""
    payload = F.struct(*[c for c in cols if c not in keys])
    order = F.struct("source_file", "record_no")
    picked = yearly.groupBy(*keys).agg(F.max_by(payload, order).alias("r"))
    return picked.select(*keys, "r.*")


def sector_growth(yearly: DataFrame, chain: DataFrame) -> DataFrame:
    counts = (yearly.withColumn("sector", sector_col(F.col("codigo_act")))
              .groupBy("federation", "sector", "snapshot_period")
              .agg(F.count_distinct("id").alias("establishments")))
    current = counts.join(F.broadcast(chain.select("federation", "snapshot_period", "previous_period")),
                          ["federation", "snapshot_period"], "left")
    before = counts.select(F.col("federation").alias("b_fed"), F.col("sector").alias("b_sector"),
                           F.col("snapshot_period").alias("b_period"), F.col("establishments").alias("before"))
    # a NULL sector is a group of its own, so sectors are matched null-safely
    on = ((current["federation"] == before["b_fed"]) & current["sector"].eqNullSafe(before["b_sector"])
          & (current["previous_period"] == before["b_period"]))
    joined = current.join(before, on, "left")
    prev = F.when(F.col("previous_period").isNotNull(), F.coalesce("before", F.lit(0)))
    return joined.select(
        "federation", "sector", "snapshot_period", "establishments", "previous_period",
        prev.cast("long").alias("previous_establishments"),
    ).withColumn("growth", F.when(F.col("previous_establishments") > 0,
                                  F.col("establishments") / F.col("previous_establishments") - 1))


def births_and_closures(yearly: DataFrame, chain: DataFrame) -> DataFrame:
    """Per federation and year after its first: ids born, closed and persisting."""
    present = yearly.select("federation", "snapshot_period", "id").distinct()
    links = chain.select("federation", "snapshot_period", "previous_period", "next_period")
    w = Window.partitionBy("federation", "id").orderBy("snapshot_period")
    seen = (present.join(F.broadcast(links), ["federation", "snapshot_period"])
            .withColumn("last_seen", F.lag("snapshot_period").over(w))
            .withColumn("next_seen", F.lead("snapshot_period").over(w)))
    persisting = F.col("last_seen").isNotNull() & (F.col("last_seen") == F.col("previous_period"))
    here = (seen.where(F.col("previous_period").isNotNull())
            .groupBy("federation", "snapshot_period")
            .agg(F.count_if(persisting).alias("persisting"), F.count_if(~persisting).alias("births")))
    # an id present in p and absent from the federation's next period closes there
    closed = (seen.where(F.col("next_period").isNotNull()
                         & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_period"))))
              .groupBy("federation", F.col("next_period").alias("snapshot_period"))
              .agg(F.count("*").alias("closures")))
    rows = links.where(F.col("previous_period").isNotNull()).select("federation", "snapshot_period",
                                                                     "previous_period")
    return (rows.join(here, ["federation", "snapshot_period"], "left")
            .join(closed, ["federation", "snapshot_period"], "left")
            .select("federation", "snapshot_period", "previous_period",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("births", "closures", "persisting")]))


def cohort_survival(yearly: DataFrame, chain: DataFrame) -> DataFrame:
    present = yearly.select("federation", "snapshot_period", "id").distinct()
    cohorts = present.groupBy("federation", "id").agg(F.min("snapshot_period").alias("cohort_period"))
    surviving = (present.join(cohorts, ["federation", "id"])
                 .groupBy("federation", "cohort_period", "snapshot_period").agg(F.count("*").alias("surviving")))
    sizes = (surviving.where(F.col("cohort_period") == F.col("snapshot_period"))
             .select("federation", "cohort_period", F.col("surviving").alias("cohort_size")))
    periods = chain.select("federation", "snapshot_period")
    grid = sizes.join(periods, "federation").where(F.col("snapshot_period") >= F.col("cohort_period"))
    return (grid.join(surviving, ["federation", "cohort_period", "snapshot_period"], "left")
            .select("federation", "cohort_period", "snapshot_period", "cohort_size",
                    F.coalesce("surviving", F.lit(0)).cast("long").alias("surviving"))
            .withColumn("share", F.col("surviving") / F.col("cohort_size")))


def attribute_churn(yearly: DataFrame, chain: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Per federation, year and source column: establishments present in both
    consecutive years, and how many changed that column."""
    compared = [c for c in contract.source_columns if c != "id"]
    per_year = one_record_per_period(yearly, cols=contract.source_columns)
    now = per_year.join(F.broadcast(chain.select("federation", "snapshot_period", "previous_period")),
                        ["federation", "snapshot_period"])
    before = per_year.select("federation", "id", F.col("snapshot_period").alias("previous_period"),
                             *[F.col(c).alias(f"{c}__before") for c in compared])
    pairs = now.join(before, ["federation", "previous_period", "id"])
    aggs = [F.count("*").alias("persisting")] + [
        F.count_if(~F.col(c).eqNullSafe(F.col(f"{c}__before"))).alias(c) for c in compared]
    wide = pairs.groupBy("federation", "snapshot_period", "previous_period").agg(*aggs)
    rows = chain.where(F.col("previous_period").isNotNull()).select(
        "federation", "snapshot_period", "previous_period")
    full = rows.join(wide, ["federation", "snapshot_period", "previous_period"], "left")
    long = full.unpivot(["federation", "snapshot_period", "previous_period", "persisting"], compared,
                        "column_name", "changed")
    return long.select("federation", "snapshot_period", "previous_period", "column_name",
                       F.coalesce("persisting", F.lit(0)).cast("long").alias("persisting"),
                       F.coalesce("changed", F.lit(0)).cast("long").alias("changed"))


def current_registry(yearly: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Per id, its record greatest by (snapshot_period, source_file, record_no)."""
    others = [c for c in contract.source_columns if c != "id"]
    payload = F.struct("snapshot_period", "source_file", "federation", *others)
    order = F.struct("snapshot_period", "source_file", "record_no")
    return (yearly.groupBy("id").agg(F.max_by(payload, order).alias("r"))
            .select("id", "r.*"))


def establishment_history(yearly: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """One row per run of successive yearly appearances with unchanged tracked values."""
    per_year = one_record_per_period(yearly, keys=("id", "snapshot_period"), cols=tracked)
    w = Window.partitionBy("id").orderBy("snapshot_period")
    values = F.struct(*tracked)
    changed = F.coalesce(~values.eqNullSafe(F.lag(values).over(w)), F.lit(True))
    versioned = (per_year.withColumn("new", changed.cast("int"))
                 .withColumn("version", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    runs = (versioned.groupBy("id", "version")
            .agg(F.min("snapshot_period").alias("valid_from"), F.max("snapshot_period").alias("valid_to"),
                 F.first(values).alias("v")))
    last = F.max("version").over(Window.partitionBy("id"))
    return runs.select("id", F.col("version").cast("int").alias("version"), "valid_from", "valid_to",
                       (F.col("version") == last).alias("is_current"), "v.*")


# --- registry merged period by period ---------------------------------------------

REGISTRY_COLUMNS = ("id", "federation", "status", "first_period", "last_seen_period", "closed_period",
                    "updates")


def period_snapshot(yearly: DataFrame, period: str, contract: SchemaContract = DENUE) -> DataFrame:
    """Records of one period, the last record of a repeated id, with its federation."""
    rows = yearly.where(F.col("snapshot_period") == period)
    payload = F.struct("federation", *[c for c in contract.source_columns if c != "id"])
    order = F.struct("source_file", "record_no")
    return (rows.groupBy("id").agg(F.max_by(payload, order).alias("r")).select("id", "r.*"))


def merge_period(registry: DataFrame, snapshot: DataFrame, period: str, federations: list[str],
                 contract: SchemaContract = DENUE) -> DataFrame:
    """Apply one period: insert new ids, update changed ones, close active ids
    of the merged federations that are absent.  ``registry`` carries the
    registry columns, the digest of the stored source columns and the period
    they are from (``values_period``).  The columns themselves, as ``row``, are
    in that period's version alone, so that a merge moves and writes only new values."""
    src = F.struct(*contract.source_columns)
    incoming = snapshot.select("id", F.col("federation").alias("in_fed"), src.alias("in_row"), row_digest(src).alias("in_digest"))
    joined = registry.drop("row").join(incoming, "id", "full_outer")
    seen = F.col("in_row").isNotNull()
    known = F.col("status").isNotNull()
    changed = known & seen & (F.col("digest") != F.col("in_digest"))
    closes = (known & ~seen & (F.col("status") == "active")
              & F.col("federation").isin(federations))
    p = F.lit(period)
    fresh = ~known | changed
    return joined.select(
        "id",
        F.when(seen, F.col("in_fed")).otherwise(F.col("federation")).alias("federation"),
        F.when(seen, F.lit("active")).when(closes, F.lit("closed")).otherwise(F.col("status")).alias("status"),
        F.when(known, F.col("first_period")).otherwise(p).alias("first_period"),
        F.when(seen, p).otherwise(F.col("last_seen_period")).alias("last_seen_period"),
        F.when(seen, F.lit(None).cast("string")).when(closes, p)
        .otherwise(F.col("closed_period")).alias("closed_period"),
        (F.coalesce(F.col("updates"), F.lit(0)) + changed.cast("int")).cast("int").alias("updates"),
        F.when(seen, F.col("in_digest")).otherwise(F.col("digest")).alias("digest"),
        F.when(fresh, p).otherwise(F.col("values_period")).alias("values_period"),
        F.when(fresh, F.col("in_row")).alias("row"),
    )


def empty_registry(spark, contract: SchemaContract = DENUE) -> DataFrame:
    row_type = ", ".join(f"{c}: string" for c in contract.source_columns)
    schema = ("id string, federation string, status string, first_period string, "
              f"last_seen_period string, closed_period string, updates int, digest binary, values_period string, row struct<{row_type}>")
    return spark.createDataFrame([], schema)


def release_changes(yearly: DataFrame, chain: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """For each federation's latest year period and the one before it: one row
    per establishment present in both and per source field whose value
    changed, with the old and new values (NULL and text differ)."""
    compared = [c for c in contract.source_columns if c != "id"]
    latest = (chain.where(F.col("next_period").isNull() & F.col("previous_period").isNotNull())
              .select("federation", "snapshot_period", "previous_period"))
    per_year = one_record_per_period(yearly, cols=contract.source_columns)
    now = per_year.join(F.broadcast(latest), ["federation", "snapshot_period"])
    before = per_year.select("federation", "id", F.col("snapshot_period").alias("previous_period"),
                             *[F.col(c).alias(f"{c}__before") for c in compared])
    pairs = now.join(before, ["federation", "previous_period", "id"])
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__before").alias("previous_value"),
                                F.col(c).alias("value")) for c in compared])
    changed = F.filter(fields, lambda f: ~f["previous_value"].eqNullSafe(f["value"]))
    return (pairs.select("federation", "snapshot_period", "previous_period", "id", F.explode(changed).alias("f"))
            .select("federation", "snapshot_period", "previous_period", "id", "f.column_name",
                    "f.previous_value", "f.value"))
