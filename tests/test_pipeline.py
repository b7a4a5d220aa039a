"""End-to-end load over made-up releases: per-period counts, ledger, failures, reruns."""

import json
import os


from regsnap.operators.period_tables import PeriodTables
from regsnap.plans import archive_jobs, ingest, record_jobs
from tests import fixtures as fx

HEADER = "id,nom_estab,codigo_act,cve_ent,entidad\n"


def four_releases() -> str:
    return fx.write_folder([
        ("2019/denue_09_01012019_csv.zip", "a" * 16, fx.release(HEADER + "10,A,461110,09,CDMX\n")),
        ("2020/denue_09_01012020_csv.zip", "b" * 16, fx.release(HEADER + "20,B,722511,09,CDMX\n")),
        ("2020/denue_09_01072020_csv.zip", "c" * 16, fx.release(HEADER + "21,C,722511,09,CDMX\n")),
        ("2021/denue_09_01012021_csv.zip", "d" * 16, fx.release(HEADER + "30,D,541110,09,CDMX\n")),
    ])


def test_one_row_per_release_lands_in_its_period_table(spark):
    folder = four_releases()
    result = ingest.ingest(spark, folder, ingest.IngestOptions(sink_kind="parquet"))
    assert {r["snapshot_table"]: r["rows"] for r in result.tables.collect()} == {
        "denue_2019": 1, "denue_2020": 2, "denue_2021": 1}
    totals = result.totals.first().asDict()
    assert totals["processed_files"] == 4 and totals["written_rows"] == 4
    report_dir = result.state_dir.removeprefix("file:") + "/report"
    report = [json.loads(line) for name in os.listdir(report_dir) if name.endswith(".json")
              for line in open(f"{report_dir}/{name}")]
    assert report[0]["completeness_ratio"] == 1.0 and len(report[0]["file_reports"]) == 4
    # values are text: codes keep their leading zeros
    stored = result.stored.records()
    assert {r["cve_ent"] for r in stored.collect()} == {"09"}


def test_broken_archives_are_recorded_and_publish_nothing(spark):
    # deliberately broken releases, made up for the test: zero bytes, dictionary only, a long record
    folder = fx.write_folder([
        ("2019/denue_09_01012019_csv.zip", "a" * 16, fx.release(HEADER + "10,A,461110,09,CDMX\n")),
        ("2019/denue_15_01012019_csv.zip", "b" * 16, b""),
        ("2019/denue_14_01012019_csv.zip", "c" * 16,
         fx.zip_bytes({"diccionario_de_datos/d.csv": b"x\n"})),
        ("2019/denue_13_01012019_csv.zip", "d" * 16,
         fx.release(HEADER + "1,A,461110,09,CDMX\n2,B,461110,09,CDMX,extra\n", fed="13")),
    ])
    result = ingest.ingest(spark, folder, ingest.IngestOptions(sink_kind="parquet"))
    assert {r["snapshot_table"]: r["rows"] for r in result.tables.collect()} == {"denue_2019": 1}
    stages = {r["abs_href"].rsplit("/", 1)[-1]: (r["stage"], r["message"]) for r in result.failures.collect()}
    assert stages["denue_14_01012019_csv.zip"] == ("open", "No DENUE csv file found in zip")
    assert stages["denue_15_01012019_csv.zip"][0] == "open"
    assert stages["denue_13_01012019_csv.zip"][0] == "read"
    stats = {r["source_file"].rsplit("/", 1)[-1]: r for r in result.file_stats.collect()}
    assert stats["denue_13_01012019_csv.zip"]["written_rows"] == 0
    assert len(stats["denue_13_01012019_csv.zip"]["errors"]) == 1
    assert result.totals.first()["processed_files"] == 1


def test_rerun_appends_again_and_resume_finishes_exactly_once(spark):
    folder = four_releases()
    target = os.path.join(fx.tempfile.mkdtemp(prefix="sink-"), "records")
    for _ in range(2):
        ingest.ingest(spark, folder, ingest.IngestOptions(sink_kind="parquet", target=target))
    assert PeriodTables(spark, target).records().count() == 8
    state = fx.tempfile.mkdtemp(prefix="state-")
    opts = ingest.IngestOptions(sink_kind="parquet", run_id="resumed", state_dir=state, batch_links=1,
                                max_batches=2)
    try:
        ingest.ingest(spark, folder, opts)
    except ingest.StoppedRun:
        pass
    assert PeriodTables(spark, f"{state}/records").records().count() == 2
    opts.max_batches = None
    result = ingest.ingest(spark, folder, opts)
    assert result.stored.records().count() == 4
    assert sorted({e["key"] for e in result.stored.entries()}) == ["resumed-0..1", "resumed-2..3"]


def test_loads_follow_the_bytes_of_archives_not_the_number_of_links():
    sizes = {batch: 10 for batch in range(1000)}
    assert ingest.plan_loads(sizes, {}, 10_000) == [(0, 999)]
    assert ingest.plan_loads(sizes, {0: 0, 1: 4}, 6_000) == [(0, 0), (1, 4), (5, 604), (605, 999)]
    assert ingest.plan_loads({0: 0, 1: 0, 2: 50, 3: 1}, {0: 0}, 20) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_options_are_validated_before_any_work(spark):
    import pytest
    with pytest.raises(ValueError):
        ingest.ingest(spark, "/nonexistent", ingest.IngestOptions(sink_kind="duckdb"))
    with pytest.raises(ValueError):
        ingest.ingest(spark, "/nonexistent", ingest.IngestOptions(sink_kind="parquet", max_files=-1))


def test_headers_drift_and_lineage(spark):
    text = ("ID,Nom_Estab,CodigoDeActividad,Nombre De La Actividad,\"  Tipo  Vial  \",Código Postal,"
            "correo_e,correo_electronico,Cve_Ent\n1,A,461110,Tiendas,CALLE,01234,a@x,b@y,09\n")
    folder = fx.write_folder([("2018/denue_09_01012018_csv.zip", "e" * 16, fx.release(text))])
    names = {r["pos"]: r for r in archive_jobs.resolve_aliases(spark, folder).collect()}
    assert names[3]["resolved_name"] == "nombre_act" and names[4]["snake_name"] == "tipo_vial"
    assert names[5]["snake_name"] == "c_digo_postal" and names[7]["final_name"] == "correoelec__7"
    folded = {r["pos"]: r for r in archive_jobs.resolve_aliases_folded(spark, folder).collect()}
    assert folded[5]["resolved_name"] == "cod_postal"
    missing = archive_jobs.missing_required(spark, folder).first()["missing_required"]
    assert missing == ["entidad"]
    unknown = archive_jobs.unknown_columns(spark, folder).first()["unknown_columns"]
    assert unknown == ["c_digo_postal", "correoelec__7"]
    row = record_jobs.union_snapshots(spark, folder).first()
    assert row["correoelec"] == "a@x" and row["entidad"] is None and row["codigo_act"] == "461110"
    assert json.loads(row["raw_extra_json"]) == {"c_digo_postal": "01234", "correoelec__7": "b@y"}
    assert row["snapshot_period"] == "2018" and row["federation"] == "09"
    assert row["extraction_ts"] == "2026-07-01T00:00:00.000000+00:00"


def test_period_from_metadata_when_the_name_has_no_year(spark):
    folder = fx.write_folder([
        ("2021/denue_09_unknown_csv.zip", "f" * 16,
         fx.release(HEADER + "1,A,461110,09,CDMX\n", meta="Identifier: MEX-REG.DENUE-05\r\nTitle: x\n")),
        ("2005/denue_09_20052016_csv.zip", "0" * 16, fx.release(HEADER + "2,B,461110,09,CDMX\n")),
    ])
    periods = {r["path"].rsplit("/", 1)[-1]: r["snapshot_period"]
               for r in archive_jobs.infer_snapshot_period(spark, folder).collect()}
    assert periods == {"denue_09_unknown_csv.zip": "mex_reg_denue_05", "denue_09_20052016_csv.zip": "2005"}
    tables = {r["snapshot_table"] for r in archive_jobs.route_snapshots(spark, folder).collect()}
    assert tables == {"denue_mex_reg_denue_05", "denue_2005"}
