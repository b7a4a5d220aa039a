"""Record-level jobs: scanning, conforming and reports over conformed records.

The records are read straight from the landed archives, so each job sees
every release; in a deployment the same operators run over the stored
period tables, which hold the same 48 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators import analytics as A
from regsnap.operators import history as H
from regsnap.operators import records as R
from regsnap.operators.closure_risk import closure_risk as risk
from regsnap.operators.closure_risk import yearly_panel
from regsnap.operators.proximity import nearby_competitors as near
from regsnap.operators.typed import typed_registry as typed
from regsnap.plans.inputs import Inputs
from regsnap.session import scratch_dir
from regsnap.sources import archives
from regsnap.sources.folders import exists


def scan_zipped_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every loadable archive as text fields aligned to its own header."""
    inputs = Inputs(spark, base_dir)
    return archives.scan_zipped_csv(inputs.archives, inputs.contract)


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record laid out as the contract's 42 source columns."""
    return R.conform_schema(Inputs(spark, base_dir).scanned())


def pack_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's unrecognised columns as one JSON object."""
    return R.pack_extras(Inputs(spark, base_dir).scanned())


def stamp_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's period, source file, federation, schema version and load time."""
    inputs = Inputs(spark, base_dir)
    return R.stamp_lineage(inputs.scanned(), inputs.run_ts, inputs.contract)


def union_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conformed records of all landed archives in the 48-column layout."""
    return Inputs(spark, base_dir).union


def establishments_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct establishments per period and state."""
    return A.establishments_by_entity(Inputs(spark, base_dir).conformed)


def establishments_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct establishments per period and economic sector."""
    return A.establishments_by_sector(Inputs(spark, base_dir).conformed)


def staff_stratum_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of records in each staff-size range per period and state."""
    return A.staff_stratum_mix(Inputs(spark, base_dir).conformed)


def top_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five municipalities with most establishments per period and state."""
    return A.top_municipalities(Inputs(spark, base_dir).conformed)


def establishments_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct establishments per period at municipality, state and national level."""
    return A.establishments_rollup(Inputs(spark, base_dir).conformed)


def approx_distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct establishments per period and state (HyperLogLog)."""
    return A.approx_distinct_ids(Inputs(spark, base_dir).conformed)


def approx_top_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent activity codes per period."""
    return A.approx_top_activities(Inputs(spark, base_dir).conformed)


def stratified_sample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return A.stratified_sample(Inputs(spark, base_dir).conformed, seed=seed)


def coordinate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per period and coordinate class: usable, missing, unparsable,
    swapped, sign-flipped or out of range."""
    return A.coordinate_quality(Inputs(spark, base_dir).conformed)


def key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids with several statistical keys, and keys shared by several ids, per period."""
    return A.key_conflicts(Inputs(spark, base_dir).conformed)


def period_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids stored more than once in a period table, and whether the copies agree."""
    return A.period_duplicate_ids(Inputs(spark, base_dir).conformed)


def entity_code_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period and federation, records whose state code or name disagrees with file or catalog."""
    inputs = Inputs(spark, base_dir)
    return A.entity_code_mismatch(inputs.conformed, inputs.states)


def unknown_activity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity codes absent from the catalog, per period, with their record counts."""
    inputs = Inputs(spark, base_dir)
    return A.unknown_activity_codes(inputs.conformed, inputs.activities)


def activity_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of each activity code's label, and whether it matches the catalog."""
    inputs = Inputs(spark, base_dir)
    return A.activity_label_drift(inputs.conformed, inputs.activities)


def geo_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality names used for each state and municipality code over time."""
    return A.geo_label_drift(Inputs(spark, base_dir).conformed)


def column_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of non-NULL values of every source column per period."""
    return A.column_fill_rates(Inputs(spark, base_dir).conformed)


def extras_keys_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrecognised source columns found in the packed extras, per period."""
    return A.extras_keys_by_period(Inputs(spark, base_dir).conformed)


def code_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period and coded column, values that break the code's digit format."""
    return A.code_format_audit(Inputs(spark, base_dir).conformed)


# --- through time ---------------------------------------------------------------------

def _chain(inputs: Inputs) -> DataFrame:
    """Year periods with a chosen release, per federation: at most one row per
    federation and year, so it is broadcast to the record-level joins."""
    return H.period_chain(inputs.yearly_releases)


def sector_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of distinct establishments per federation and sector between yearly releases."""
    inputs = Inputs(spark, base_dir)
    return H.sector_growth(inputs.yearly, _chain(inputs))


def births_and_closures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments born, closed and persisting between a federation's yearly releases."""
    inputs = Inputs(spark, base_dir)
    return H.births_and_closures(inputs.yearly, _chain(inputs))


def cohort_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many establishments first seen in a year are still listed in each later year."""
    inputs = Inputs(spark, base_dir)
    return H.cohort_survival(inputs.yearly, _chain(inputs))


def attribute_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per federation, year and field, establishments present in both years and how many changed it."""
    inputs = Inputs(spark, base_dir)
    return H.attribute_churn(inputs.yearly, _chain(inputs), inputs.contract)


def release_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field changes between each federation's two latest yearly releases."""
    inputs = Inputs(spark, base_dir)
    return H.release_changes(inputs.yearly, _chain(inputs), inputs.contract)


def current_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent record of every establishment across the yearly releases."""
    inputs = Inputs(spark, base_dir)
    return H.current_registry(inputs.yearly, inputs.contract)


def nearby_competitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every establishment still listed, the others of its activity within 500 metres."""
    inputs = Inputs(spark, base_dir)
    newest = inputs.yearly_releases.groupBy("federation").agg(F.max("snapshot_period").alias("snapshot_period"))
    listed = H.current_registry(inputs.yearly, inputs.contract)
    return near(listed.join(F.broadcast(newest), ["federation", "snapshot_period"], "left_semi"))


def closure_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely establishments are to be gone from their state's next yearly
    release, learned from the panel of past ones."""
    inputs = Inputs(spark, base_dir, landed="landed_revisions")
    target = scratch_dir(spark, "closure-panel")
    yearly_panel(inputs.yearly, _chain(inputs)).write.parquet(target)
    return risk(spark.read.parquet(target))


def typed_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current establishments with repaired text and typed values."""
    inputs = Inputs(spark, base_dir)
    return typed(H.current_registry(inputs.yearly, inputs.contract), inputs.states)


def establishment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of each establishment: runs of years with unchanged tracked fields."""
    inputs = Inputs(spark, base_dir)
    return H.establishment_history(inputs.yearly)


_APPLIED = "snapshot_period string, version int, paths array<string>"


def upsert_current_registry(spark: SparkSession, base_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Merge the yearly snapshots into a registry table, one period at a time
    in ascending order.

    Each merged version is written to ``registry_dir`` (a fresh folder under
    the checkpoint folder by default) as ``v<n>``; ``applied`` records its
    period and the releases merged.  A version holds the source columns of the
    establishments that are new or changed in it.  A later run keeps the versions whose
    releases are still the chosen ones and merges what comes after them.  A
    release that lands late, or replaces another, so takes the registry back to
    the version before its period; without news, nothing is merged."""
    inputs = Inputs(spark, base_dir)
    root = (registry_dir or scratch_dir(spark, "registry")).rstrip("/")
    applied_dir = f"{root}/applied"
    applied = []
    if exists(spark, applied_dir):
        applied = spark.read.schema(_APPLIED).parquet(applied_dir).orderBy("version").collect()
    version = applied[-1]["version"] if applied else -1
    current: list = []                          # the merges that the latest version builds on
    for merge in applied:
        current = [m for m in current if m["snapshot_period"] < merge["snapshot_period"]] + [merge]
    # the periods and their releases: one row per year period
    plan = (inputs.yearly_releases
            .groupBy("snapshot_period").agg(F.sort_array(F.collect_set("federation")).alias("feds"),
                                            F.sort_array(F.collect_set("path")).alias("paths"))
            .orderBy("snapshot_period").collect())
    kept = 0
    while kept < min(len(plan), len(current)) and all(
            plan[kept][c] == current[kept][c] for c in ("snapshot_period", "paths")):
        kept += 1
    registry = (spark.read.parquet(f"{root}/v{current[kept - 1]['version']:04d}") if kept
                else H.empty_registry(spark, inputs.contract))
    if "digest" not in registry.columns:        # a version that still holds the source columns of every establishment
        registry = registry.withColumns({"digest": H.row_digest(F.col("row")), "values_period": F.lit(current[kept - 1]["snapshot_period"])})
    todo = plan[kept:]
    for row in todo:
        period, feds = row["snapshot_period"], list(row["feds"])
        version += 1
        snapshot = H.period_snapshot(inputs.yearly, period, inputs.contract)
        merged = H.merge_period(registry, snapshot, period, feds, inputs.contract)
        target = f"{root}/v{version:04d}"
        merged.write.mode("overwrite").parquet(target)
        spark.createDataFrame([(period, version, row["paths"])], _APPLIED) \
            .write.mode("append").parquet(applied_dir)
        registry = spark.read.parquet(target)
    return registry.select(*H.REGISTRY_COLUMNS)


def link_establishments_across_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that denote one establishment re-registered under a new id."""
    from regsnap.operators.components import link_establishments_across_ids as link
    return link(Inputs(spark, base_dir).conformed)


def dense_zone_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commercial zones per period: connected clusters of dense grid cells."""
    from regsnap.operators.components import dense_zone_components as zones
    return zones(Inputs(spark, base_dir).conformed)


def activity_sector_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector predicted from the establishment name for held-out records."""
    from regsnap.operators.classifier import activity_sector_classifier as classify
    return classify(Inputs(spark, base_dir).conformed)
