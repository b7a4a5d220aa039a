"""Period tables that outlive the session that loaded them.

A store is a folder.  Each load writes its records to a folder of its own::

    <location>/data/load=<n>/snapshot_table=<name>/*.parquet

and then adds a version, a small table of the folders that make up each period
table::

    <location>/versions/<n>

Readers take the latest complete version.  So they see a load whole or not at
all, a table can be rebuilt or merged while it is read, and a write that stops
midway leaves nothing but files that no version names.  No file is ever
changed or removed.  Every load has a key; one whose key a version has is not
loaded again.  A store has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regsnap.contract import DENUE, SchemaContract
from regsnap.sources.folders import is_complete, names_in

_ENTRY = "key string, snapshot_table string, folder string"
FILE_BYTES = 100_000_000          # a merged table has one file for each so many bytes


class PeriodTables:
    """The period tables stored at ``location``, which is created by the first load."""

    def __init__(self, spark: SparkSession, location: str, contract: SchemaContract = DENUE):
        self.spark, self.location, self.contract = spark, location.rstrip("/"), contract
        self.schema = T.StructType([T.StructField(c, T.StringType()) for c in (*contract.columns, "snapshot_table", "load")])

    # versions -----------------------------------------------------------------
    def _versions(self) -> list[int]:
        return sorted(int(n) for n in names_in(self.spark, f"{self.location}/versions") if n.isdigit())

    def entries(self) -> list:
        """The folders of the latest complete version: ``key, snapshot_table, folder``."""
        for n in reversed(self._versions()):
            if is_complete(self.spark, f"{self.location}/versions/{n}"):
                return self.spark.read.schema(_ENTRY).parquet(f"{self.location}/versions/{n}").collect()
        return []

    def _commit(self, entries: list) -> None:
        n = max(self._versions(), default=0) + 1
        rows = self.spark.createDataFrame([tuple(e) for e in entries], _ENTRY)
        rows.coalesce(1).write.parquet(f"{self.location}/versions/{n}")

    # writing ------------------------------------------------------------------
    def _write(self, key: str, records: DataFrame, spread: bool = True) -> list[tuple]:
        """New folders with the records, which no version names yet.  With ``spread``,
        a table's records come together in files of a good size."""
        load = uuid.uuid4().hex
        path = f"{self.location}/data/load={load}"
        rows = records.select(*[F.col(c).cast("string") for c in (*self.contract.columns, "snapshot_table")])
        rows = rows.hint("rebalance", "snapshot_table") if spread else rows
        rows.write.partitionBy("snapshot_table").parquet(path)
        found = [n for n in names_in(self.spark, path) if n.startswith("snapshot_table=")]
        return [(key, n.split("=", 1)[1], f"{path}/{n}") for n in found]

    def has_load(self, key: str) -> bool:
        return any(e["key"] == key for e in self.entries())

    def append(self, key: str, make: Callable[[], DataFrame], spread: bool = True) -> None:
        """Adds the records of a load: the contract's columns and ``snapshot_table``.
        ``make`` is not called if the store has the load already.  Without ``spread``,
        every partition of the records writes files of its own."""
        entries = self.entries()
        if not any(e["key"] == key for e in entries):
            # a load without records is known by an entry without a table
            self._commit([*entries, *(self._write(key, make(), spread) or [(key, None, None)])])

    def replace(self, snapshot_table: str, records: DataFrame) -> None:
        """Puts ``records`` in the place of one table's; all other tables stay as they are."""
        key = f"replace-{uuid.uuid4().hex}"
        new = self._write(key, records.where(F.col("snapshot_table") == snapshot_table))
        self._change({snapshot_table}, new)

    def _change(self, tables: set[str], new: list[tuple]) -> None:
        """A version with ``new`` folders for some tables.  Keys of earlier loads stay known."""
        old = self.entries()
        keys = {e["key"] for e in old if e["snapshot_table"] in tables}
        kept = [tuple(e) for e in old if e["snapshot_table"] not in tables]
        self._commit([*kept, *new, *((k, None, None) for k in sorted(keys - {e[0] for e in [*kept, *new]}))])

    # reading ------------------------------------------------------------------
    def names(self) -> list[str]:
        return sorted({e["snapshot_table"] for e in self.entries() if e["snapshot_table"]})

    def _read(self, entries: list) -> DataFrame:
        folders = [e["folder"] for e in entries if e["folder"]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.location}/data").parquet(*folders)

    def records(self, key_prefix: str = "") -> DataFrame:
        """Records of all tables, or of loads whose key begins so, with their ``snapshot_table``."""
        return self._read([e for e in self.entries() if e["key"].startswith(key_prefix)]).drop("load")

    def table(self, name: str) -> DataFrame:
        """One period table: the contract's columns as text, in order."""
        found = [e for e in self.entries() if e["snapshot_table"] == name]
        if not found:
            raise KeyError(f"{self.location} has no table {name}")
        return self._read(found).select(*self.contract.columns)

    def create_views(self, prefix: str = "") -> list[str]:
        """A view in this session for each period table, as it is now."""
        entries = self.entries()
        stored, names = self._read(entries), sorted({e["snapshot_table"] for e in entries if e["snapshot_table"]})
        for name in names:
            stored.where(F.col("snapshot_table") == name).select(*self.contract.columns).createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{name}" for name in names]

    # upkeep -------------------------------------------------------------------
    def sizes(self) -> DataFrame:
        """``snapshot_table``, its ``records``, data ``files`` and their ``bytes``."""
        stored = self._read(self.entries()).select("snapshot_table", "_metadata.file_path", "_metadata.file_size")
        files = stored.groupBy("snapshot_table", "file_path").agg(F.count("*").alias("n"), F.first("file_size").alias("size"))
        return files.groupBy("snapshot_table").agg(F.sum("n").alias("records"), F.count("*").alias("files"), F.sum("size").alias("bytes"))

    def maintain(self) -> DataFrame:
        """Drops repeated loads of an archive and merges small files.

        Of each table and ``source_file`` only the records with the latest
        ``extraction_ts`` stay; records repeated within one load all do.  All
        tables change at once, in a new version.  Returns ``rows_before``,
        ``rows_after``, ``files_before`` and ``files_after`` of each table.
        """
        before = {r["snapshot_table"]: r for r in self.sizes().collect()}
        stored = self._read(self.entries()).drop("load")
        loads = stored.select("snapshot_table", "source_file", "extraction_ts").distinct()        # a row for each load of an archive
        repeated = (loads.groupBy("snapshot_table", "source_file").agg(F.max("extraction_ts").alias("latest"), F.count("*").alias("n"))
                    .where("n > 1").drop("n").cache())
        wanted = {t: -(-r["bytes"] // FILE_BYTES) for t, r in before.items()}
        todo = {r[0] for r in repeated.select("snapshot_table").distinct().collect()}
        todo |= {t for t, r in before.items() if r["files"] > wanted[t]}
        if todo:
            starts = accumulate((wanted[t] for t in sorted(todo)), initial=0)          # files are numbered through all tables
            parts = self.spark.createDataFrame([(t, wanted[t], n) for t, n in zip(sorted(todo), starts)],
                                               "snapshot_table string, parts long, start long")
            rows = self._read([e for e in self.entries() if e["snapshot_table"] in todo]).drop("load")
            latest = F.col("latest").isNull() | F.col("extraction_ts").eqNullSafe(F.col("latest"))
            rows = (rows.join(F.broadcast(repeated), ["snapshot_table", "source_file"], "left").where(latest).join(F.broadcast(parts), "snapshot_table")
                    .withColumn("part", (F.col("start") + F.pmod(F.xxhash64("id", "source_file", "nom_estab"), "parts")).cast("int")))
            # a task for each file: by hash, several files could meet in one
            rows = rows.repartitionById(sum(wanted[t] for t in todo), F.col("part"))
            self._change(todo, self._write(f"maintain-{uuid.uuid4().hex}", rows, spread=False))
        repeated.unpersist()
        after = {r["snapshot_table"]: r for r in self.sizes().collect()}
        return self.spark.createDataFrame(
            [(t, r["records"], after[t]["records"], r["files"], after[t]["files"]) for t, r in sorted(before.items())],
            "snapshot_table string, rows_before long, rows_after long, files_before long, files_after long")

    def promote_extras(self, aliases: dict[str, str]) -> None:
        """Fills contract columns of stored records from their packed extras.

        ``aliases`` maps names in ``raw_extra_json`` to columns.  A column that is
        null takes the value of its alias, unless that is blank, and the member
        leaves the JSON; an object without members becomes null.  All else stays.
        Only tables with something to fill are written anew.
        """
        stored = self._read(self.entries()).drop("load")
        todo = {r[0] for r in stored.where(_fillable(aliases)).select("snapshot_table").distinct().collect()}
        if todo:
            own = self._read([e for e in self.entries() if e["snapshot_table"] in todo]).drop("load")
            self._change(todo, self._write(f"promote-{uuid.uuid4().hex}", with_promoted(own, aliases)))


def _member(name: str) -> Column:
    return F.element_at(F.from_json("raw_extra_json", "map<string,string>"), name)


def _without(name: str) -> Column:
    return F.map_filter(F.from_json("raw_extra_json", "map<string,string>"), lambda k, v: k != name)


def _fillable(aliases: dict[str, str]) -> Column:
    """Whether a record has an extra value that one of its null columns can take."""
    fits = [F.col(column).isNull() & F.col("raw_extra_json").contains(f'"{name}"') & (_member(name) != "")
            for name, column in aliases.items()]
    return F.coalesce(reduce(Column.__or__, fits), F.lit(False))


def with_promoted(records: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """``records`` with null columns filled from their extras, one alias after another."""
    for name, column in aliases.items():
        takes = _fillable({name: column})
        rest = _without(name)
        left = F.when(F.size(rest) > 0, F.to_json(rest))
        records = records.withColumns({column: F.when(takes, _member(name)).otherwise(F.col(column)),
                                       "raw_extra_json": F.when(takes, left).otherwise(F.col("raw_extra_json"))})
    return records
