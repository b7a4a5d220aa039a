"""Loads with nothing to load, and restarts after a stop in the middle of a write."""

import os

import pytest

from regsnap.plans.ingest import IngestOptions, ingest
from regsnap.operators.sinks import new_run_id


@pytest.mark.parametrize("kind", ["parquet", "table"])
def test_nothing_selected_still_reports(spark, data_dir, kind):
    result = ingest(spark, f"{data_dir}/sf0.001", IngestOptions(sink_kind=kind, max_files=0, table=f"empty_{new_run_id()}"))
    assert result.tables.count() == 0 and result.report.count() == 1


def test_restart_passes_over_unfinished_folders(spark, data_dir, tmp_path):
    for name in ("manifest/0", "staged-0/0", "records/versions/1", "records/data/load=0"):
        os.makedirs(tmp_path / name / "_temporary" / "0")
    opts = IngestOptions(sink_kind="parquet", run_id=new_run_id(), state_dir=str(tmp_path), max_files=2)
    first = {tuple(r) for r in ingest(spark, f"{data_dir}/sf0.001", opts).tables.collect()}
    assert first and first == {tuple(r) for r in ingest(spark, f"{data_dir}/sf0.001", opts).tables.collect()}
