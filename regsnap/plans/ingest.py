"""The batch load: captured portal pages and landed archives to per-period
tables, a per-link ledger and a run report.

A run

1. validates its options before reading anything;
2. discovers and selects links, and writes the manifest with the batch of
   each link; batches are bounded by the bytes of their archives;
3. loads the batches, as many at once as fit the bytes of one load: reads their
   archives through once and stages what they give: their records, and one row
   each on what was found or why it can't load;
4. publishes the staged records of sound archives as one load of the period
   tables, which readers see whole or not at all;
5. writes the ledger (file stats) and the JSON run report.

A restarted run with the same ``run_id`` and ``state_dir`` goes on with the
first batch that is not published, and so ends exactly as one
uninterrupted run.  Failed archives are recorded with their stage and message
and publish nothing; the run goes on.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.operators import headers, ledger, links, records, sinks
from regsnap.operators.fetch import fetch_archives
from regsnap.operators.period_tables import PeriodTables
from regsnap.operators.releases import check_sink_kind
from regsnap.plans.inputs import DEFAULT_RUN_TS, Inputs
from regsnap.session import scratch_dir
from regsnap.sources import archives
from regsnap.sources.folders import exists, is_complete

BADGE_WARNING = "Discovered link count did not match page badge_denue"


class StoppedRun(RuntimeError):
    """Raised when a run stops after ``max_batches`` batches; rerun with the same run_id to finish."""


@dataclass
class IngestOptions:
    # "parquet" leaves the period tables as files, "table" also names them in the session's catalog
    sink_kind: str = "table"
    federation_filter: str | None = None
    max_files: int | None = None
    run_ts: datetime = DEFAULT_RUN_TS
    run_id: str | None = None
    # location of the period tables
    target: str | None = None
    # view over the records of all period tables
    table: str = "registry_records"
    # ledger, manifest, staged records and report
    state_dir: str | None = None
    # archive bytes of a load, and of a batch unless it is a number of links
    batch_bytes: int = 64 << 30
    batch_links: int | None = None
    max_batches: int | None = None
    contract: SchemaContract = field(default_factory=lambda: DENUE)


@dataclass
class IngestResult:
    tables: DataFrame
    file_stats: DataFrame
    failures: DataFrame
    totals: DataFrame
    report: DataFrame
    run_id: str
    target: str
    state_dir: str
    stored: PeriodTables
    links: DataFrame


def _validate(opts: IngestOptions) -> str:
    kind = check_sink_kind(opts.sink_kind)
    if opts.max_files is not None and opts.max_files < 0:
        raise ValueError(f"max_files must not be negative: {opts.max_files}")
    if opts.batch_links is not None and opts.batch_links <= 0:
        raise ValueError("batch_links must be positive")
    return kind


def _written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that an earlier start of the run completed under ``path``, or else
    a new one.  What a stopped write left behind is passed over."""
    attempt = 0
    while exists(spark, f"{path}/{attempt}") and not is_complete(spark, f"{path}/{attempt}"):
        attempt += 1
    if not exists(spark, f"{path}/{attempt}"):
        made = make()
        made.write.parquet(f"{path}/{attempt}")
        return spark.read.schema(made.schema).parquet(f"{path}/{attempt}")
    return spark.read.parquet(f"{path}/{attempt}")


def _in_batches(manifest: DataFrame, index: DataFrame, opts: IngestOptions) -> DataFrame:
    """``manifest`` with the ``batch`` of each link, by the running sum of archive bytes."""
    sizes = index.groupBy(F.col("href").alias("fetch_key")).agg(F.sum("length").alias("length"))
    before = Window.orderBy("link_order").rowsBetween(Window.unboundedPreceding, 0)
    batch = (F.floor(F.col("link_order") / opts.batch_links) if opts.batch_links
             else F.floor(F.sum(F.coalesce("length", F.lit(0))).over(before) / opts.batch_bytes))
    return manifest.join(sizes, "fetch_key", "left").withColumn("batch", batch.cast("int"))


def _published(stored: PeriodTables, run_id: str) -> dict[int, int]:
    """First and last batch of each load of the run that the store has."""
    keys = [re.fullmatch(rf"{re.escape(run_id)}-(\d+)(?:\.\.(\d+))?", e["key"]) for e in stored.entries()]
    return {int(k[1]): int(k[2] or k[1]) for k in keys if k}


def plan_loads(sizes: dict[int, int], published: dict[int, int], most: int) -> list[tuple[int, int]]:
    """First and last batch of every load: the published ones as they are, and
    waiting batches together as long as their archives have at most ``most`` bytes.
    A load reads through the whole table of archives, so their number must not grow with the links."""
    loads: list[tuple[int, int]] = []
    room = -1
    for batch, size in sorted(sizes.items()):
        if loads and batch <= loads[-1][1]:
            continue
        if batch in published:
            loads.append((batch, published[batch]))
            room = -1
        elif size <= room:
            loads[-1] = (loads[-1][0], batch)
            room -= size
        else:
            loads.append((batch, batch))
            room = most - size
    return loads


def staged_records(staged: DataFrame, links_of: DataFrame, run_ts: datetime, contract: SchemaContract = DENUE) -> DataFrame:
    """Conformed records of the archives that ``staged`` says are sound, once for
    each of the links that point to them."""
    sound = staged.where("status.records IS NOT NULL AND status.error IS NULL").select("path", F.col("href").alias("fetch_key"))
    loads = sound.join(links_of.select("fetch_key"), "fetch_key").groupBy("path").agg(F.count("*").alias("times"))
    rows = staged.where(F.col("record_no").isNotNull()).join(F.broadcast(loads), "path")
    again = F.when(F.col("times") > 1, F.sequence(F.lit(1), F.col("times"))).otherwise(F.array(F.lit(1).cast("long")))
    return records.conformed_records(rows.withColumn("time", F.explode(again)), run_ts, contract)


def ingest(spark: SparkSession, base_dir: str, opts: IngestOptions | None = None,
           landed: Callable[[DataFrame], DataFrame] | None = None) -> IngestResult:
    """Runs a load.  ``landed`` gives the archives for a manifest of links: rows of
    ``path, href, landed_at, length`` with ``content``, or without it for files at
    those paths; by default these are the table ``landed_archives``."""
    opts = opts or IngestOptions()
    kind = _validate(opts)
    started = datetime.now(timezone.utc)
    run_id = opts.run_id or sinks.new_run_id()
    state = opts.state_dir or scratch_dir(spark, f"ingest-{run_id}")
    inputs = Inputs(spark, base_dir, opts.contract, opts.run_ts)
    stored = PeriodTables(spark, opts.target or f"{state}/records", opts.contract)

    # archive links of the captures, one small table: shared by the manifest, the discovered count and the badge check
    found = _written_once(spark, f"{state}/links", lambda: links.archive_links(inputs.pages, opts.contract))
    selected = links.discover_links(inputs.pages, opts.contract, federation_filter=opts.federation_filter,
                                    max_files=opts.max_files, found=found)
    if landed:
        selected = _written_once(spark, f"{state}/selected", lambda selected=selected: selected)
    source = landed(selected) if landed else inputs.archives
    index = source.drop("content")
    manifest = _written_once(spark, f"{state}/manifest", lambda: _in_batches(selected, index, opts))
    discovered = links.dedupe_links(found)
    badge = links.reconcile_link_count(inputs.pages, opts.contract, found=found)
    warnings = [BADGE_WARNING] if badge.where(~F.col("matches")).limit(1).count() else []

    statuses = []
    sizes = dict(sorted((r[0], r[1]) for r in manifest.groupBy("batch").agg(F.coalesce(F.sum("length"), F.lit(0))).collect()))
    wanted = dict(list(sizes.items())[:opts.max_batches])
    for first, last in plan_loads(wanted, _published(stored, run_id), opts.batch_bytes):
        batch = first if first == last else f"{first}..{last}"
        own = manifest.where(F.col("batch").between(first, last)).drop("length")
        picked = source.join(F.broadcast(own.select(F.col("fetch_key").alias("href")).distinct()), "href", "left_semi")
        staged = _written_once(spark, f"{state}/staged-{batch}", lambda: archives.read_archives(picked, opts.contract, statuses=True))
        # an archive's records lie together in the staged files, so they need no shuffle on their way to its table
        stored.append(f"{run_id}-{batch}", lambda: staged_records(staged, own, opts.run_ts, opts.contract), spread=False)
        statuses.append(own.join(_facts(staged), "fetch_key", "left"))
    if len(wanted) < len(sizes):
        raise StoppedRun(f"run {run_id} stopped after {len(wanted)} batch(es); rerun to continue")
    if not statuses:
        nothing = archives.read_archives(source.limit(0), opts.contract, statuses=True)
        statuses.append(manifest.drop("length").join(_facts(nothing), "fetch_key", "left"))
    linked = statuses[0]
    for more in statuses[1:]:
        linked = linked.unionByName(more)
    linked = _written_once(spark, f"{state}/linked", lambda: linked)
    if kind == "table":
        stored.create_views()
        stored.records().createOrReplaceTempView(opts.table)

    stats = _written_once(spark, f"{state}/file_stats", lambda: _stats(linked, opts.contract))
    failures = ledger.isolate_failures(linked)
    run = ledger.run_totals(discovered, linked, stats)
    report = _written_once(spark, f"{state}/report_rows", lambda: ledger.run_report(
        run, stats, failures, warnings, started, datetime.now(timezone.utc)))
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{state}/report")
    written = stored.records(f"{run_id}-").groupBy("snapshot_table").agg(F.count("*").alias("rows"))
    return IngestResult(written, stats, failures, run, report, run_id, stored.location, state, stored, manifest)


def _facts(staged: DataFrame) -> DataFrame:
    """What reading them through has shown of the archives, one row each."""
    return staged.where(F.col("record_no").isNull()).select(
        F.col("href").alias("fetch_key"), "path", "snapshot_period", "snapshot_table", "status.*")


def _stats(linked: DataFrame, contract: SchemaContract) -> DataFrame:
    layout = linked.where(F.col("final_names").isNotNull()).select("path", "resolved_names", "final_names").dropDuplicates(["path"])
    drift = headers.unknown_columns(layout, contract).join(headers.missing_required(layout, contract), "path")
    return ledger.file_stats(linked, drift)


# --- jobs of (spark, base_dir) -------------------------------------------------------------

EXAMPLE_SELECTED = dict(federation_filter="15, 09", max_files=40, sink_kind=" Parquet ")


def ingest_snapshots(spark: SparkSession, base_dir: str, sink_kind: str = "table") -> DataFrame:
    """Whole load into an empty target; rows written per period table."""
    return ingest(spark, base_dir, IngestOptions(sink_kind=sink_kind, table=_fresh_table())).tables


def ingest_selected(spark: SparkSession, base_dir: str, federation_filter: str | None = "15, 09",
                    max_files: int | None = 40, sink_kind: str = " Parquet ") -> DataFrame:
    """The load with user options: federation filter, file limit and sink kind."""
    opts = IngestOptions(sink_kind=sink_kind, federation_filter=federation_filter, max_files=max_files,
                         table=_fresh_table())
    return ingest(spark, base_dir, opts).tables


def resume_interrupted_ingest(spark: SparkSession, base_dir: str, batch_links: int = 4) -> DataFrame:
    """A load stopped after its first batch and started again with the same run id and target."""
    run_id = sinks.new_run_id()
    state = scratch_dir(spark, f"resume-{run_id}")
    opts = IngestOptions(sink_kind="parquet", run_id=run_id, state_dir=state, batch_links=batch_links,
                         max_batches=1)
    try:
        ingest(spark, base_dir, opts)
    except StoppedRun:
        pass
    opts.max_batches = None
    result = ingest(spark, base_dir, opts)
    return result.stored.records().groupBy("snapshot_table").agg(F.count("*").alias("rows"))


def reload_period(spark: SparkSession, base_dir: str, snapshot_table: str = "denue_2019",
                  folder: str | None = None, repeats: int = 2) -> DataFrame:
    """Rebuild one period table from its landed archives, replacing only its rows.
    Only the archives of that period are parsed."""
    inputs = Inputs(spark, base_dir)
    stored = PeriodTables(spark, folder or scratch_dir(spark, "reload"), inputs.contract)
    own = inputs.routed.where(F.col("snapshot_table") == snapshot_table).select("path")
    picked = inputs.archives.join(F.broadcast(own), "path", "left_semi")
    routed = records.conformed_records(archives.scan_conformed(picked, inputs.contract), inputs.run_ts, inputs.contract)
    for _ in range(repeats):
        stored.replace(snapshot_table, routed)
    counts = stored.records().where(F.col("snapshot_table") == snapshot_table).agg(F.count("*").alias("rows"))
    return counts.select(F.lit(snapshot_table).alias("snapshot_table"), F.col("rows"))


def _fresh_table() -> str:
    return f"registry_records_{sinks.new_run_id()}"


def _selected_manifest(inputs: Inputs) -> DataFrame:
    return links.discover_links(inputs.pages, inputs.contract)


def _linked(inputs: Inputs) -> DataFrame:
    """The default selection of links, with what reading their archives through shows."""
    facts = inputs.inspected.withColumnRenamed("href", "fetch_key")
    return _selected_manifest(inputs).join(facts, "fetch_key", "left").cache()


def file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-link ledger of the default selection: landing, period, rows, drift and errors."""
    inputs = Inputs(spark, base_dir)
    return _stats(_linked(inputs), inputs.contract)


def isolate_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected links that do not load, with the stage that failed and the message."""
    return ledger.isolate_failures(_linked(Inputs(spark, base_dir)))


def _totals(inputs: Inputs) -> DataFrame:
    linked = _linked(inputs)
    return ledger.run_totals(links.deduped_archive_links(inputs.pages), linked, _stats(linked, inputs.contract))


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-level link, file and row counts of the default selection."""
    return _totals(Inputs(spark, base_dir))


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report of a whole load: totals, times, completeness, and the files and errors in link order."""
    return ingest(spark, base_dir, IngestOptions(sink_kind="parquet")).report


def completeness_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of expected files processed, as the run report states it."""
    return ledger.completeness_ratio(_totals(Inputs(spark, base_dir)))


def landing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected links never landed, and landed archives no selected link points to."""
    inputs = Inputs(spark, base_dir)
    return ledger.landing_reconciliation(_selected_manifest(inputs), inputs.archive_index)


def append_parquet(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Append every conformed record to a Parquet folder, by period table."""
    inputs = Inputs(spark, base_dir)
    folder = folder or scratch_dir(spark, "append-parquet")
    return sinks.append_parquet(inputs.conformed, folder, inputs.contract)


def append_table(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Append every conformed record to a catalog table, by period table, with a view per period."""
    inputs = Inputs(spark, base_dir)
    name = table or _fresh_table()
    location = scratch_dir(spark, name)
    return sinks.append_table(inputs.conformed, name, location, inputs.contract)


def fetch_selected(spark: SparkSession, base_dir: str, mirror: DataFrame | None = None,
                   landing_root: str | None = None) -> DataFrame:
    """Download the archive of every distinct selected link; one row per link with its outcome.

    ``mirror(fetch_key, url)`` names where else a link's archive is; links that
    it lacks have none there."""
    manifest = links.discover_links(Inputs(spark, base_dir).pages)
    return fetch_archives(manifest, landing_root or scratch_dir(spark, "landing"), mirror=mirror)


def fetch_and_ingest(spark: SparkSession, base_dir: str, mirror: DataFrame | None = None,
                     opts: IngestOptions | None = None, landing_root: str | None = None) -> IngestResult:
    """Download the archives of the selected links and load those same files."""
    opts = opts or IngestOptions(sink_kind="parquet")
    root = landing_root or scratch_dir(spark, "landing")

    def landed(manifest: DataFrame) -> DataFrame:
        fetched = fetch_archives(manifest, root, mirror=mirror)
        return fetched.where(F.col("path").isNotNull()).select(
            "path", F.col("fetch_key").alias("href"), "landed_at", F.col("bytes").alias("length"))

    return ingest(spark, base_dir, opts, landed)


def link_outcomes(result: IngestResult) -> DataFrame:
    """One row per selected link of a load: whether its archive landed and loaded, and if not, why."""
    failed = result.failures.select("link_order", "abs_href", "stage", F.col("message").alias("error"))
    manifest = result.links.select(F.col("link_order").cast("int").alias("link_order"), "abs_href")
    return manifest.join(result.file_stats, "link_order").join(failed.drop("abs_href"), "link_order", "left").select(
        "link_order", "abs_href", F.coalesce(F.col("stage") != "download", F.lit(True)).alias("landed"),
        "snapshot_period", "processed", "written_rows", "error")


def durable_period_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two registries in stores of their own, one of all states and one of state 15, as
    a session that has loaded neither finds them: rows, establishments and files of each table."""
    root = scratch_dir(spark, "registries")
    for name, states in (("national", None), ("state_15", "15")):
        ingest(spark, base_dir, IngestOptions(sink_kind="parquet", federation_filter=states, target=f"{root}/{name}"))
    return table_summary(spark.newSession(), {name: f"{root}/{name}" for name in ("national", "state_15")})


def table_summary(spark: SparkSession, stores: dict[str, str]) -> DataFrame:
    """Stored rows, distinct establishments and source files of every period table of some stores."""
    counts = []
    for registry, location in stores.items():
        stored = PeriodTables(spark, location)
        counts.append(stored.records().groupBy(F.lit(registry).alias("registry"), "snapshot_table").agg(
            F.count("*").alias("rows"), F.countDistinct("id").alias("establishments"), F.countDistinct("source_file").alias("source_files")))
    return reduce(DataFrame.unionByName, counts)
