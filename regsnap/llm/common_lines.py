"""Removes lines that many documents share, such as menus and licence notes.

How many documents hold each line is kept in sorted runs of line keys.  Each
batch of documents first drops the keys that a run already knows to be common
(a merge anti join), and adds the counts of the rest as a run of its own.
Whenever a level has enough runs, they are merged into one of the next level.
All of it is DataFrame work on 32-character digests; texts are read twice and
only joined with the places of their common lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm.storage import stored
from regsnap.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(lines: Column) -> Column:
    """Each line without blanks at its ends and with A-Z lower-cased."""
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS)))
    # lower() is faster, and changes A-Z alone where all characters are ASCII
    return F.transform(bare, lambda line: F.when(F.octet_length(line) == F.char_length(line), F.lower(line))
                       .otherwise(F.translate(line, _UPPER, _UPPER.lower())))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levels of sorted runs of ``(key, docs)``."""

    def __init__(self, least_docs: int, merge_at: int = 3):
        self.least_docs, self.merge_at = least_docs, merge_at
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("docs").alias("docs"))

    def add(self, batch: DataFrame) -> None:
        """Adds the lines of new documents: ``batch(key)``, once for each document."""
        counts = batch.groupBy("key").agg(F.count("*").alias("docs"))
        for run in self.runs():
            counts = counts.join(run.where(F.col("docs") >= self.least_docs), "key", "left_anti")
        self._put(counts, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("key"), "line-runs"))
        if len(self.levels[level]) == self.merge_at:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._put(merged, level + 1)

    def common(self) -> DataFrame:
        """Keys of lines that are in at least ``least_docs`` documents."""
        return self._merged(self.runs()).where(F.col("docs") >= self.least_docs).select("key")


def drop_common_lines(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", least_docs: int = 10,
                      least_chars: int = 1, batches: int = 4, into: str = "lines",
                      keep: list[str] | None = None, keep_first: bool = False) -> DataFrame:
    """``docs`` with a column ``into``: the number ``n`` of lines of the text,
    ``n_dropped``, and the ``text`` of those that stay.

    A line is dropped everywhere if its key has at least ``least_chars``
    characters and is in at least ``least_docs`` rows; within a row it counts
    once.  Null and empty texts are one empty line.  If all lines go, the text
    is empty.  Repeated rows count as so many documents.

    With ``keep_first``, the document with the least id of those that hold a
    common line keeps it, so that no content leaves the corpus altogether.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    digest = F.transform(line_keys(_lines(F.col(text))), lambda key: F.when(F.char_length(key) >= least_chars, F.md5(key)))
    ids = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")]
    keyed = stored(docs.select(*ids, digest.alias("keys")), "line-keys")
    batch_of = F.pmod(F.xxhash64("id", "text_hash"), F.lit(batches))
    runs = LineRuns(least_docs)
    for k in range(batches):
        own = keyed.where(batch_of == k).select(F.explode(F.array_distinct("keys")).alias("key"))
        runs.add(own.where(F.col("key").isNotNull()))
    held = keyed.select("id", "text_hash", F.posexplode("keys").alias("at", "key")).join(runs.common(), "key", "left_semi")
    if keep_first:
        held = stored(held, "common-lines")
        owner = F.struct("id", "text_hash")
        first = held.groupBy("key").agg(F.min(owner).alias("first"))
        held = held.join(first, "key").where(owner != F.col("first"))
    places = held.groupBy("id", "text_hash").agg(F.collect_set("at").alias("gone"))

    # the lines are a column below the join, so that picking some doesn't split the text each time
    full = docs.select(*columns, F.col(doc_id).alias("__id"), F.xxhash64(text).alias("__hash"), _lines(F.col(text)).alias("__lines"))
    lines, gone = F.col("d.__lines"), F.col("p.gone")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    result = F.struct(
        F.size(lines).cast("long").alias("n"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(gone.isNull(), lines).otherwise(F.transform(left, lambda i: F.get(lines, i))), "\n").alias("text"))
    same = F.col("d.__id").eqNullSafe(F.col("p.id")) & (F.col("d.__hash") == F.col("p.text_hash"))
    return full.alias("d").join(places.alias("p"), same, "left").select(*[F.col(f"d.{c}") for c in columns], result.alias(into))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that ten or more share."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return drop_common_lines(docs, keep=["doc_id"]).select(
        "doc_id", F.col("lines.n").alias("n_lines"), "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
