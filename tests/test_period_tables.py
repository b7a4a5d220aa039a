"""Stored period tables: whole loads, replacements, upkeep and promoted extras, on made-up records."""

import json

import pytest

from regsnap.contract import DENUE
from regsnap.operators.period_tables import PeriodTables


def records(spark, rows):
    """``rows``: id, table, source file, load time, and other columns by name."""
    cols = [*DENUE.columns, "snapshot_table"]
    full = [{"id": i, "snapshot_table": t, "source_file": f, "extraction_ts": ts, **more} for i, t, f, ts, more in rows]
    return spark.createDataFrame([[r.get(c) for c in cols] for r in full], ", ".join(f"{c} string" for c in cols))


def ids(frame):
    return sorted(r["id"] for r in frame.collect())


@pytest.fixture
def first(spark):
    return records(spark, [("1", "denue_2019", "a", "t1", {}), ("1", "denue_2019", "a", "t1", {}), ("2", "denue_0020", "b", "t1", {})])


def test_a_fresh_session_reads_tables_by_name(spark, tmp_path, first):
    PeriodTables(spark, f"{tmp_path}/national").append("one", lambda: first)
    PeriodTables(spark, f"{tmp_path}/state").append("one", lambda: first.where("id = '2'"))
    other = spark.newSession()
    national, state = PeriodTables(other, f"{tmp_path}/national"), PeriodTables(other, f"{tmp_path}/state")
    assert national.names() == ["denue_0020", "denue_2019"] and state.names() == ["denue_0020"]
    assert national.table("denue_2019").columns == list(DENUE.columns)
    assert {t for _, t in national.table("denue_2019").dtypes} == {"string"}
    assert ids(national.table("denue_2019")) == ["1", "1"] and ids(state.table("denue_0020")) == ["2"]
    state.create_views("state_")
    assert ids(other.table("state_denue_0020")) == ["2"]
    with pytest.raises(KeyError):
        state.table("denue_2019")


def test_a_load_is_stored_once_and_whole(spark, tmp_path, first):
    stored = PeriodTables(spark, str(tmp_path))
    assert stored.records().count() == 0 and stored.names() == []
    stored.append("empty", lambda: first.limit(0))
    stored.append("one", lambda: first)
    stored.append("one", lambda: pytest.fail("known loads are not computed again"))
    stored.append("empty", lambda: pytest.fail("nor are empty ones"))
    with pytest.raises(ZeroDivisionError):
        stored.append("broken", lambda: 1 / 0)
    # a version that was being written when its job stopped, made up for the test
    (tmp_path / "versions" / "9").mkdir()
    assert ids(stored.records()) == ["1", "1", "2"]
    stored.append("two", lambda: first)
    assert stored.records().count() == 6 and stored.records("two").count() == 3


def test_replacing_a_table_leaves_the_others(spark, tmp_path, first):
    stored = PeriodTables(spark, str(tmp_path))
    stored.append("one", lambda: first)
    for _ in range(2):
        stored.replace("denue_2019", records(spark, [("7", "denue_2019", "c", "t2", {}), ("8", "other", "c", "t2", {})]))
    assert ids(stored.table("denue_2019")) == ["7"] and ids(stored.table("denue_0020")) == ["2"]
    assert stored.names() == ["denue_0020", "denue_2019"] and stored.has_load("one")
    stored.replace("denue_2019", first.limit(0))
    assert stored.names() == ["denue_0020"]


def test_upkeep_drops_repeated_loads_and_merges_files(spark, tmp_path, first):
    stored = PeriodTables(spark, str(tmp_path))
    stored.append("one", lambda: first)
    again = records(spark, [("1", "denue_2019", "a", "t2", {}), ("3", "denue_2019", None, "t1", {}), ("4", "denue_2021", "d", None, {})])
    stored.append("two", lambda: again)
    reader = PeriodTables(spark, str(tmp_path)).table("denue_2019")
    got = {r["snapshot_table"]: tuple(r)[1:] for r in stored.maintain().collect()}
    assert got == {"denue_0020": (1, 1, 1, 1), "denue_2019": (4, 2, 2, 1), "denue_2021": (1, 1, 1, 1)}
    assert sorted((r["id"], r["extraction_ts"]) for r in stored.table("denue_2019").collect()) == [("1", "t2"), ("3", "t1")]
    assert reader.count() == 4                # who has opened the table before reads on
    versions = len(list((tmp_path / "versions").iterdir()))
    assert all(r["rows_before"] == r["rows_after"] for r in stored.maintain().collect())
    assert len(list((tmp_path / "versions").iterdir())) == versions
    stored.append("one", lambda: pytest.fail("loads stay known"))


def test_extras_fill_empty_columns(spark, tmp_path):
    def extra(**members):
        return {"raw_extra_json": json.dumps(members)}
    rows = [("1", extra(c_digo_postal="01000")), ("2", extra(c_digo_postal="", x="é\"")), ("3", extra(c_digo_postal="1", x="2")),
            ("4", extra(c_digo_postal="5") | {"cod_postal": "9"}), ("5", {}), ("6", extra(a="b", c_digo_postal2="3")),
            ("7", extra(c_digo_postal="7", municipio_delegaci_n="M"))]
    stored = PeriodTables(spark, str(tmp_path))
    stored.append("one", lambda: records(spark, [(i, f"denue_{i}", "f", "t", more) for i, more in rows]))
    aliases = {"c_digo_postal": "cod_postal", "municipio_delegaci_n": "municipio"}
    stored.promote_extras(aliases)
    got = {r["id"]: (r["cod_postal"], r["municipio"], r["raw_extra_json"] and json.loads(r["raw_extra_json"])) for r in stored.records().collect()}
    assert got == {"1": ("01000", None, None), "2": (None, None, {"c_digo_postal": "", "x": "é\""}), "3": ("1", None, {"x": "2"}),
                   "4": ("9", None, {"c_digo_postal": "5"}), "5": (None, None, None), "6": (None, None, {"a": "b", "c_digo_postal2": "3"}),
                   "7": ("7", "M", None)}
    before = stored.entries()
    stored.promote_extras(aliases)
    assert stored.entries() == before


def test_upkeep_writes_every_file_in_a_task_of_its_own(spark, tmp_path, monkeypatch):
    rows = records(spark, [(str(i), f"denue_{t}", "a", "t1", {}) for t in range(2019, 2023) for i in range(400)])
    stored = PeriodTables(spark, str(tmp_path))
    for key in ("one", "two", "three"):
        stored.append(key, lambda: rows.repartition(8), spread=False)
    size = {r["snapshot_table"]: r["bytes"] for r in stored.sizes().collect()}
    monkeypatch.setattr("regsnap.operators.period_tables.FILE_BYTES", max(size.values()) // 5)
    after = {r["snapshot_table"]: (r["rows_after"], r["files_after"]) for r in stored.maintain().collect()}
    wanted = max(size.values()) // 5
    assert after == {t: (1200, -(-b // wanted)) for t, b in size.items()}
