"""Invariants: results do not depend on partitioning or header order; dedupe is
idempotent; stored rows equal the ledger's written rows."""

from collections import Counter

from pyspark.sql import functions as F

from regsnap.operators import links as L
from regsnap.plans import ingest, record_jobs
from regsnap.plans.inputs import Inputs
from regsnap.sources import archives
from tests import fixtures as fx


def test_scan_does_not_depend_on_partitioning(spark, folder):
    la = Inputs(spark, folder).archives
    def key(r):
        return (r["path"], r["record_no"], tuple(r["fields"]))

    base = Counter(key(r) for r in archives.scan_zipped_csv(la).collect())
    for n in (1, 3, 7):
        again = Counter(key(r) for r in archives.scan_zipped_csv(la.coalesce(1), partitions=n).collect())
        assert again == base


def test_header_order_does_not_change_conformed_records(spark):
    a = "id,nom_estab,codigo_act,cve_ent,entidad,extra\n1,A,461110,09,CDMX,x\n2,B,722511,09,CDMX,\n"
    b = "extra,entidad,cve_ent,codigo_act,nom_estab,id\nx,CDMX,09,461110,A,1\n,CDMX,09,722511,B,2\n"
    folder = fx.write_folder([("2019/denue_09_01012019_csv.zip", "a" * 16, fx.release(a)),
                              ("2019/denue_09_01022019_csv.zip", "b" * 16, fx.release(b))])
    rows = record_jobs.union_snapshots(spark, folder).drop("source_file").collect()
    by_file = Counter(tuple(r) for r in rows)
    assert all(n == 2 for n in by_file.values()) and len(by_file) == 2


def test_dedupe_is_idempotent(spark, folder):
    once = L.deduped_archive_links(Inputs(spark, folder).pages)
    twice = L.dedupe_links(once)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())


def test_stored_rows_equal_ledger_written_rows(spark, folder):
    result = ingest.ingest(spark, folder, ingest.IngestOptions(sink_kind="parquet"))
    written = result.file_stats.agg(F.sum("written_rows")).first()[0] or 0
    assert result.stored.records().count() == written
    assert sum(r["rows"] for r in result.tables.collect()) == written
