"""A stored registry of establishments that new releases are folded into.

Archives arrive in any order, and a release may replace an earlier one of the
same state and period.  Each archive is read once: what it lists (the last
record of every id) is stored.  A refresh then finds which releases count now
and did not before, or no longer do, and works out anew only the ids that these
list.  An id whose release was replaced falls back to its next most recent
record, or leaves the registry.

A refresh is a folder with the archives it read, what they list and the entries
it changed.  It counts once its mark in ``applied`` is complete, so one that
stops midway is simply done again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.operators.releases import latest_release_per_period, year_periods
from regsnap.session import configure
from regsnap.sources import archives
from regsnap.sources.folders import is_complete, names_in
from regsnap.streaming.jobs import run_batches, stream_paths, table_stream

_RELEASES = "path string, federation string, snapshot_period string, landed_at timestamp, processed boolean"
_LISTED = "id string, snapshot_period string, source_file string, federation string, nom_estab string, codigo_act string"
_ENTRIES = f"id string, refresh long, found struct<{_LISTED.removeprefix('id string, ').replace(' string', ':string')}>"


class StoredRegistry:
    def __init__(self, spark: SparkSession, root: str, contract: SchemaContract = DENUE):
        self.spark, self.root, self.contract = spark, root.rstrip("/"), contract

    def _applied(self) -> list[int]:
        marks = (int(n) for n in names_in(self.spark, f"{self.root}/applied") if n.isdigit())
        return sorted(n for n in marks if is_complete(self.spark, f"{self.root}/applied/{n}"))

    def _read(self, part: str, schema: str) -> DataFrame:
        """One part of all refreshes that count."""
        marks = [f"{self.root}/applied/{n}" for n in self._applied()]
        if not marks:
            return self.spark.createDataFrame([], schema)
        folders = [r[0] for r in self.spark.read.schema("folder string").parquet(*marks).collect()]
        return self.spark.read.schema(schema).parquet(*[f"{f}/{part}" for f in folders])

    def _chosen(self, releases: DataFrame) -> set[str]:
        """Paths of the release that counts for each state and year."""
        return {r["path"] for r in year_periods(latest_release_per_period(releases.where("processed"))).select("path").collect()}

    def refresh(self, landed: DataFrame) -> None:
        """Folds in the archives that no refresh has read yet."""
        spark, folder = self.spark, f"{self.root}/refreshes/{uuid.uuid4().hex}"
        known = self._read("releases", _RELEASES)
        landed = landed.join(known.select("path"), "path", "left_anti").withColumn("landed_at", F.col("landed_at").cast("timestamp"))
        latest = landed.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
        fresh = landed.join(F.broadcast(latest), ["path", "landed_at"])
        columns = ["path", "record_no", "id", "snapshot_period", "federation", "nom_estab", "codigo_act", "status"]
        archives.read_archives(fresh, self.contract, statuses=True).select(*columns).write.parquet(f"{folder}/read")
        read = spark.read.parquet(f"{folder}/read")
        facts = read.where("record_no IS NULL").join(F.broadcast(latest), "path").select(
            "path", "federation", "snapshot_period", "landed_at", F.col("status.error").isNull().alias("processed"))
        facts.coalesce(1).write.parquet(f"{folder}/releases")
        facts = spark.read.schema(_RELEASES).parquet(f"{folder}/releases")
        if not facts.limit(1).count():
            return
        sound = facts.where("processed").select("path")
        last = F.max_by(F.struct("snapshot_period", F.col("path").alias("source_file"), "federation", "nom_estab", "codigo_act"), "record_no")
        listed = (read.where("record_no IS NOT NULL AND id IS NOT NULL").join(F.broadcast(sound), "path", "left_semi")
                  .groupBy("path", "id").agg(last.alias("r")).select("id", "r.*"))
        listed.write.parquet(f"{folder}/listed")
        listed = self._read("listed", _LISTED).unionByName(spark.read.schema(_LISTED).parquet(f"{folder}/listed"))

        before, now = self._chosen(known), self._chosen(known.unionByName(facts))
        counts = spark.createDataFrame([(p, p in now, (p in now) != (p in before)) for p in sorted(before | now)],
                                       "source_file string, counts boolean, changed boolean")
        marked = listed.join(F.broadcast(counts), "source_file")             # a row for each release: small
        ids = marked.where("changed").select("id").distinct()
        found = F.max_by(F.struct("snapshot_period", "source_file", "federation", "nom_estab", "codigo_act"),
                         F.struct("snapshot_period", "source_file"))
        entries = ids.join(marked.where("counts").join(ids, "id", "left_semi").groupBy("id").agg(found.alias("found")), "id", "left")
        n = max((int(m) for m in names_in(spark, f"{self.root}/applied") if m.isdigit()), default=0) + 1
        entries.select("id", F.lit(n).cast("long").alias("refresh"), "found").write.parquet(f"{folder}/entries")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.parquet(f"{self.root}/applied/{n}")

    def registry(self) -> DataFrame:
        """The most recent record of every id, and whether it is in its state's latest year (``open``)."""
        entries = self._read("entries", _ENTRIES).groupBy("id").agg(F.max_by(F.struct("found"), "refresh").alias("last"))
        chosen = year_periods(latest_release_per_period(self._read("releases", _RELEASES).where("processed")))
        newest = chosen.groupBy("federation").agg(F.max("snapshot_period").alias("newest"))
        current = entries.where("last.found IS NOT NULL").select("id", "last.found.*")
        return current.join(F.broadcast(newest), "federation").select(
            "id", "snapshot_period", "source_file", "federation", "nom_estab", "codigo_act",
            (F.col("snapshot_period") == F.col("newest")).alias("open"))


def refresh_registry(spark: SparkSession, base_dir: str, checkpoint: str | None = None, output: str | None = None,
                     max_files_per_trigger: int | None = 64) -> DataFrame:
    """Folds newly landed archives into the stored registry and returns it."""
    configure(spark)
    paths = stream_paths(spark, "registry", checkpoint, output)
    stream = table_stream(spark, base_dir, "landed_archives", max_files_per_trigger)
    run_batches(stream, lambda batch, _: StoredRegistry(batch.sparkSession, paths.output).refresh(batch), paths)
    return StoredRegistry(spark, paths.output).registry()
