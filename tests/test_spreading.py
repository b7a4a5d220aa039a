"""What one task holds stays bounded as the archives grow in number, on made-up archives."""

from pyspark.sql import functions as F

from regsnap.contract import DENUE
from regsnap.operators.analytics import period_duplicate_ids
from regsnap.session import configure
from regsnap.sources.archives import TASK_BYTES, spread_archives


def test_archives_are_spread_by_their_bytes(spark):
    rows = [(f"p{i}", "h", TASK_BYTES // 2, bytearray(b"")) for i in range(100)]
    archives = spark.createDataFrame(rows, "path string, href string, length long, content binary").coalesce(1)
    assert spread_archives(archives).rdd.getNumPartitions() == 50
    assert spread_archives(archives.drop("length")).rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism


def test_archives_that_lie_in_one_of_many_partitions_are_spread(spark):
    rows = [(f"p{i}", "h", TASK_BYTES // 2, bytearray(b"")) for i in range(100)]
    together = spark.createDataFrame(rows, "path string, href string, length long, content binary").repartition(60, F.lit(1))
    held = spread_archives(together).groupBy(F.spark_partition_id()).agg(F.sum("length").alias("bytes"))
    assert held.agg(F.max("bytes")).first()[0] <= 4 * TASK_BYTES


def test_stored_records_are_read_in_parts_that_a_task_can_sort(spark, tmp_path):
    for _ in range(8):
        spark.range(1_500_000).selectExpr("xxhash64(id) AS n").coalesce(1).write.mode("append").parquet(str(tmp_path))
    assert configure(spark).read.parquet(str(tmp_path)).rdd.getNumPartitions() >= 8


def test_copies_are_compared_without_moving_their_columns(spark):
    cols = (*DENUE.columns, "snapshot_table")
    rows = [["1" if c == "id" else name if c == "nom_estab" else "t" if c in ("snapshot_table", "source_file") else None for c in cols]
            for name in (None, "")]
    found = period_duplicate_ids(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)))
    assert [tuple(r) for r in found.collect()] == [("t", "1", 2, 1, False)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("nom_estab" in line for line in plan.splitlines() if "Aggregate" in line)
