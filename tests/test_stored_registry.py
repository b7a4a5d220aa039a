"""The stored registry against the one worked out from all archives at once."""

import os
import random

import pyarrow.parquet as pq
import pytest

from regsnap.operators.releases import year_periods
from regsnap.plans import record_jobs
from regsnap.plans.inputs import Inputs
from regsnap.streaming.registry import StoredRegistry, refresh_registry
from tests import fixtures as fx

HEADER = "id,nom_estab,codigo_act,cve_ent,entidad\n"


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def expected(spark, folder):
    newest = {}
    for r in year_periods(Inputs(spark, folder).chosen_releases).collect():
        newest[r["federation"]] = max(newest.get(r["federation"], ""), r["snapshot_period"])
    return sorted((r["id"], r["snapshot_period"], r["source_file"], r["federation"], r["nom_estab"], r["codigo_act"],
                   newest[r["federation"]] == r["snapshot_period"]) for r in record_jobs.current_registry(spark, folder).collect())


def test_ids_of_a_replaced_release_fall_back_or_leave(spark, tmp_path):
    folder = fx.write_folder([
        ("2019/denue_09_01012019_csv.zip", "a" * 16, fx.release(HEADER + "1,Old,461110,09,C\n")),
        ("2020/denue_09_01012020_csv.zip", "b" * 16, fx.release(HEADER + "1,New,461110,09,C\n2,Gone,461110,09,C\n3,Kept,461110,09,C\n")),
        ("2020/denue_09_01072020_csv.zip", "c" * 16, fx.release(HEADER + "3,Kept,461110,09,C\n3,Last,461110,09,C\n"))])
    landed = Inputs(spark, folder).archives.cache()
    stored = StoredRegistry(spark, str(tmp_path))
    stored.refresh(landed.where("href LIKE '%2019%' OR href LIKE '%01012020%'"))
    assert {(r["id"], r["nom_estab"], r["open"]) for r in stored.registry().collect()} == {
        ("1", "New", True), ("2", "Gone", True), ("3", "Kept", True)}
    # a refresh that stopped before its mark was complete, made up for the test
    os.makedirs(tmp_path / "applied" / "7")
    stored.refresh(landed)
    assert {(r["id"], r["nom_estab"], r["open"]) for r in stored.registry().collect()} == {("1", "Old", False), ("3", "Last", True)}
