"""Histories and period-by-period merges against plain-Python versions."""

import pytest

from regsnap.contract import DENUE
from regsnap.plans import record_jobs


@pytest.fixture(scope="module")
def yearly_cache():
    return {}


def last_per(rows, keys):
    out = {}
    for r in rows:
        k = tuple(r[x] for x in keys)
        if k not in out or (r["source_file"], r["record_no"]) > (out[k]["source_file"], out[k]["record_no"]):
            out[k] = r
    return out


def test_registry_rerun_changes_nothing(spark, data_dir):
    import os
    import tempfile
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="registry-")
    first = {tuple(r) for r in record_jobs.upsert_current_registry(spark, folder, registry_dir=root).collect()}
    versions = sorted(n for n in os.listdir(root) if n.startswith("v"))
    again = {tuple(r) for r in record_jobs.upsert_current_registry(spark, folder, registry_dir=root).collect()}
    assert again == first
    assert sorted(n for n in os.listdir(root) if n.startswith("v")) == versions


def test_registry_versions_hold_only_new_values(spark):
    from regsnap.operators import history as H
    cols = DENUE.source_columns
    def snapshot(names):
        return spark.createDataFrame([[n if c == "nom_estab" else i if c == "id" else None for c in cols] + ["09"] for i, n in names],
                                     ", ".join(f"{c} string" for c in (*cols, "federation")))
    first = H.merge_period(H.empty_registry(spark), snapshot([("1", "A"), ("2", None)]), "2019", ["09"])
    then = {r["id"]: r for r in H.merge_period(first, snapshot([("1", "A"), ("2", ""), ("3", "C")]), "2020", ["09"]).collect()}
    assert {i: (r["updates"], r["values_period"]) for i, r in then.items()} == {"1": (0, "2019"), "2": (1, "2020"), "3": (0, "2020")}
    assert then["1"]["row"] is None and then["2"]["row"]["nom_estab"] == "" and then["3"]["row"]["nom_estab"] == "C"
