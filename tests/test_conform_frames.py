"""Conforming plain DataFrames, and the header rules."""

import json
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regsnap.contract import DENUE
from regsnap.functions import names
from regsnap.operators import records, releases
from regsnap.operators.headers import resolve_names

RUN = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_plain_frame_is_laid_out_by_the_contract(spark):
    df = spark.createDataFrame(
        [(1, "A", "123", "09", "CDMX", "x", "Tiendas"), (2, "B", "456", "09", "CDMX", None, "Bares")],
        "id long, nom_estab string, codigo_act string, cve_ent string, entidad string, extra_field string, "
        "`Nombre De La Actividad` string")
    out, missing, unknown = records.conform_frame(df, "2024", "test.csv", "09", RUN)
    assert out.columns == list(DENUE.columns)
    assert missing == [] and unknown == ["extra_field"]
    rows = out.orderBy("id").collect()
    assert [r["id"] for r in rows] == ["1", "2"] and rows[0]["nombre_act"] == "Tiendas"
    assert json.loads(rows[1]["raw_extra_json"]) == {"extra_field": ""}
    assert rows[0]["extraction_ts"] == "2024-01-01T00:00:00.000000+00:00" and rows[0]["schema_version"] == "v1"
    union = records.union_frames([out, spark.createDataFrame([("9",)], "id string")])
    assert union.count() == 3 and union.columns == list(DENUE.columns)


def test_missing_required_columns_still_load(spark):
    df = spark.createDataFrame([("1", "A")], "id string, nom_estab string")
    out, missing, unknown = records.conform_frame(df, "2024", "f.csv", "09", RUN)
    assert missing == ["codigo_act", "cve_ent", "entidad"] and unknown == [] and out.count() == 1
    assert out.first()["raw_extra_json"] is None


HEADERS = st.text(alphabet=st.sampled_from(list("aBc_ 9-/.ñÓéÿ\t")), max_size=12)


def plain_name(header, fold):
    """Character by character, as the header rules say."""
    folded = "".join(dict(zip(names.ACCENTED, names.UNACCENTED)).get(c, c) if fold else c for c in header)
    out = ""
    for c in folded:
        out += c.lower() if c.isascii() and c.isalnum() else "" if out.endswith("_") else "_"
    return out.strip("_")


@settings(max_examples=40, deadline=None)
@given(st.lists(HEADERS, min_size=1, max_size=6), st.booleans())
def test_header_names_follow_the_rules(spark, headers, fold):
    plain = [plain_name(h, fold) for h in headers]
    resolved, final = resolve_names(spark, headers, fold_accents=fold)
    assert resolved == [DENUE.aliases.get(name, name) for name in plain]
    assert final == [f"{name}__{i}" if name in resolved[:i] else name for i, name in enumerate(resolved)]


def test_period_and_table_names(spark):
    df = spark.createDataFrame([
        ("s3a://z/k/denue_09_20032019_csv.zip", None), ("s3a://z/k/denue_09_x_csv.zip", "Identifier: RE-EST.DENUE-2014-12\n"),
        ("s3a://z/k/denue_09_x_csv.zip", "  \n"), ("s3a://z/k/x.zip", None)], "path string, metadata_line string")
    got = [r[0] for r in df.select(releases.snapshot_period_col(F.col("path"), F.col("metadata_line"))).collect()]
    assert got == ["2003", "re_est_denue_2014_12", "", "unknown"]
    tables = [r[0] for r in spark.createDataFrame([("2019",), ("",), ("A.b--C",)], "p string")
              .select(names.table_slug_col(F.col("p"), "denue_")).collect()]
    assert tables == ["denue_2019", "denue_unknown", "denue_a_b_c"]
    hrefs = [("https://x/2015/denue_9_25022015_csv.zip",), ("https://x/DENUE_31-33_2015_csv.zip",), ("https://x/denue.zip",), (None,)]
    feds = spark.createDataFrame(hrefs, "h string").select(releases.archive_federation(F.col("h"))).collect()
    assert [r[0] for r in feds] == ["09", "31-33", "unknown", "unknown"]


def test_lineage_computed_per_archive_agrees_with_column_rules(spark, data_dir):
    import os
    from regsnap.plans import archive_jobs, record_jobs
    for name in ("sf0.001", "sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        routed = {r["path"]: (r["snapshot_period"], r["snapshot_table"])
                  for r in archive_jobs.route_snapshots(spark, folder).collect()}
        stamped = (record_jobs.union_snapshots(spark, folder)
                   .select("source_file", "snapshot_period", "federation").distinct().collect())
        hrefs = {r["path"]: r["href"] for r in spark.read.parquet(f"{folder}/landed_archives.parquet")
                 .select("path", "href").collect()}
        feds = {r["path"]: r["f"] for r in spark.createDataFrame(list(hrefs.items()), "path string, href string")
                .select("path", releases.archive_federation(F.col("href")).alias("f")).collect()}
        for r in stamped:
            assert r["snapshot_period"] == routed[r["source_file"]][0]
            assert r["federation"] == feds[r["source_file"]]
        tables = {r["source_file"]: r["snapshot_table"] for r in record_jobs.union_snapshots(spark, folder)
                  .select("source_file").distinct().join(
                      record_jobs.Inputs(spark, folder).conformed.select("source_file", "snapshot_table").distinct(),
                      "source_file").collect()}
        for path, table in tables.items():
            assert table == routed[path][1]
