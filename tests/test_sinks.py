"""Sinks: appends keep earlier rows, views per period, partition values as text."""

import os
import tempfile

import pytest

from regsnap.contract import DENUE
from regsnap.operators import sinks
from regsnap.operators.releases import check_sink_kind


def records(spark, rows):
    cols = ", ".join(f"{c} string" for c in DENUE.columns) + ", snapshot_table string"
    full = [tuple([i] + [None] * 41 + [period, "f.zip", "09", "v1", "t", None, table]) for i, period, table in rows]
    return spark.createDataFrame(full, cols)


def test_parquet_appends_and_reads_partitions_as_text(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sink-"), "records")
    df = records(spark, [("1", "2019", "denue_2019"), ("2", "2019", "denue_2019"), ("3", "0020", "denue_0020")])
    first = {r[0]: r[1] for r in sinks.append_parquet(df, folder).collect()}
    second = {r[0]: r[1] for r in sinks.append_parquet(df, folder).collect()}
    assert first == second == {"denue_2019": 2, "denue_0020": 1}
    stored = sinks.read_parquet_sink(spark, folder)
    assert stored.count() == 6
    assert spark.read.parquet(folder).columns == [*DENUE.columns, "snapshot_table"]
    assert dict(stored.dtypes)["snapshot_table"] == "string"
    assert {r[0] for r in stored.select("snapshot_table").distinct().collect()} == {"denue_2019", "denue_0020"}


def test_catalog_table_appends_by_name_with_period_views(spark):
    table = f"records_{os.getpid()}"
    location = os.path.join(tempfile.mkdtemp(prefix="table-"), table)
    df = records(spark, [("1", "2019", "denue_2019"), ("2", "2020", "denue_2020")])
    sinks.append_table(df, table, location)
    # a frame with the same columns in another order still lands by name
    shuffled = df.select(*reversed(df.columns))
    counts = {r[0]: r[1] for r in sinks.append_table(shuffled, table, location).collect()}
    assert counts == {"denue_2019": 1, "denue_2020": 1}
    assert spark.table(table).count() == 4 and sorted(spark.table(table).columns) == sorted([*DENUE.columns, "snapshot_table"])
    assert spark.table("denue_2019").count() == 2 and spark.table("denue_2019").columns == list(DENUE.columns)
    assert {r["id"] for r in spark.table("denue_2020").collect()} == {"2"}


def test_sink_kind_is_trimmed_and_case_insensitive():
    assert check_sink_kind(" Parquet ") == "parquet" and check_sink_kind("TABLE") == "table"
    with pytest.raises(ValueError):
        check_sink_kind("unknown")
