"""Plain sinks for conformed records: a Parquet folder or a catalog table,
partitioned by period table.

Appends only add files.  What a run appended is the growth of each partition,
counted from the footers of its files.  Partition values are always read back
as strings, through an explicit schema.  For loads that have to survive a
restart, or to be replaced, see :mod:`regsnap.operators.period_tables`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regsnap.contract import DENUE, SchemaContract
from regsnap.sources.folders import exists


def stored_schema(contract: SchemaContract = DENUE) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in (*contract.columns, "snapshot_table")])


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def _stored(records: DataFrame, contract: SchemaContract) -> DataFrame:
    return records.select(*[F.col(c).cast("string") for c in (*contract.columns, "snapshot_table")])


def read_parquet_sink(spark: SparkSession, folder: str, contract: SchemaContract = DENUE) -> DataFrame:
    return spark.read.schema(stored_schema(contract)).parquet(folder)


def _rows(stored: DataFrame) -> dict[str, int]:
    return {r[0]: r[1] for r in stored.groupBy("snapshot_table").count().collect()}


def _growth(before: dict[str, int], after: DataFrame) -> DataFrame:
    """Rows that each period table has gained."""
    gained = [(t, n - before.get(t, 0)) for t, n in sorted(_rows(after).items()) if n > before.get(t, 0)]
    return after.sparkSession.createDataFrame(gained, "snapshot_table string, rows_appended long")


def append_parquet(records: DataFrame, folder: str, contract: SchemaContract = DENUE) -> DataFrame:
    """Append records as new files under ``folder``; returns rows appended per snapshot_table.

    ``records`` carries the 48 contract columns and ``snapshot_table``."""
    spark = records.sparkSession
    before = _rows(read_parquet_sink(spark, folder, contract)) if exists(spark, folder) else {}
    _stored(records, contract).write.mode("append").partitionBy("snapshot_table").parquet(folder)
    return _growth(before, read_parquet_sink(spark, folder, contract))


def append_table(records: DataFrame, table: str, location: str | None = None,
                 contract: SchemaContract = DENUE) -> DataFrame:
    """Append records to catalog table ``table`` (created if absent, partitioned by
    snapshot_table), matching columns by name; then (re)create one view per
    snapshot_table.  Returns rows appended per snapshot_table."""
    spark = records.sparkSession
    stored = _stored(records, contract)
    before = {}
    if spark.catalog.tableExists(table):
        before = _rows(spark.table(table))
        stored.select(*spark.table(table).columns).write.mode("append").insertInto(table)
    else:
        writer = stored.write.mode("append").format("parquet").partitionBy("snapshot_table")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(table)
    refresh_period_views(spark, table, contract)
    return _growth(before, spark.table(table))


def refresh_period_views(spark: SparkSession, table: str, contract: SchemaContract = DENUE) -> list[str]:
    """One temporary view per stored snapshot_table, holding exactly its rows."""
    spark.catalog.refreshTable(table)
    names = [r[0] for r in spark.table(table).select("snapshot_table").distinct().collect()]
    for name in names:
        spark.table(table).where(F.col("snapshot_table") == name).select(*contract.columns).createOrReplaceTempView(name)
    return names
