"""The in-task archive reader against the standard-library CSV reader."""

import csv
import io
import zipfile

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from regsnap.sources import zipped_csv as zc

VALUES = st.sampled_from(["a", "09", "", "NA", "x y", "Peña", "q\"q", "line\nbreak", "c,d", " pad ", "1.0"])


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def encode_rows(rows: list[list[str]], line_end: str) -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    for row in rows:
        if row == ["<blank>"]:
            out.write(line_end)
        else:
            writer.writerow(row)
    return out.getvalue().encode("latin-1")


def plain_records(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    rows = [r for r in csv.reader(io.StringIO(data.decode("latin-1"), newline=""), strict=False) if r]
    header, body = rows[0], rows[1:]
    return header, [r + [None] * (len(header) - len(r)) for r in body]


@st.composite
def members(draw):
    width = draw(st.integers(1, 6))
    header = [f"c{i}" for i in range(width)]
    n = draw(st.integers(0, 40))
    rows = [header]
    for _ in range(n):
        kind = draw(st.sampled_from(["full", "full", "full", "short", "blank"]))
        if kind == "blank":
            rows.append(["<blank>"])
            continue
        k = width if kind == "full" or width == 1 else draw(st.integers(1, width - 1))
        row = draw(st.lists(VALUES, min_size=k, max_size=k))
        if k == 1 and row == [""]:
            row = ["v"]
        rows.append(row)
    return rows, draw(st.sampled_from(["\n", "\r\n", "\r"]))


@settings(max_examples=60, deadline=None)
@given(members(), st.sampled_from([16, 64, 1 << 20]))
def test_reader_matches_standard_library(sample, block_size):
    rows, line_end = sample
    data = encode_rows(rows, line_end)
    zf = zipfile.ZipFile(io.BytesIO(make_zip({"conjunto_de_datos/x.csv": data})))
    header, want = plain_records(data)
    for keep in (0, 1 << 20):
        parsed = zc.parse_member(zf, "conjunto_de_datos/x.csv", keep_bytes=keep, block_size=block_size)
        assert parsed.check.header == header
        got = []
        for start, cols in zc.iter_member_columns(zf, "conjunto_de_datos/x.csv", parsed):
            assert start == len(got)
            got += [list(r) for r in zip(*[c.to_pylist() for c in cols])]
        assert got == want
        assert parsed.check.records == len(want)


def test_long_record_is_counted_and_member_choice_is_code_point_order():
    data = b"id,name\n1,a\n2,b,extra\n3\n"
    zf = zipfile.ZipFile(io.BytesIO(make_zip({"b.csv": data, "Z.csv": data, "diccionario_de_datos/d.csv": b"x"})))
    assert zc.choose_data_member(zf.namelist(), ".csv", "diccionario_de_datos") == "Z.csv"
    check = zc.check_member(zf, "Z.csv")
    assert (check.records, check.short_records, check.long_records) == (3, 1, 1)


def test_unreadable_and_empty_members():
    # zero-byte and truncated archives, made up for the test
    assert zc.open_zip(b"") is None
    assert zc.open_zip(b"PK\x03\x04 truncated") is None
    zf = zipfile.ZipFile(io.BytesIO(make_zip({"a.csv": b""})))
    try:
        zc.check_member(zf, "a.csv")
    except zc.ArchiveError as exc:
        assert exc.stage == "read"
    else:
        raise AssertionError("an empty member has no header")


def test_header_labels_like_a_dataframe_reader():
    assert zc.header_names(["a", "", "a", "a", "b"]) == ["a", "Unnamed: 1", "a.1", "a.2", "b"]


def test_null_spellings_become_null_on_sliced_input():
    col = pa.array(["h", "x", "", "NA", " NA"]).slice(1)
    out = zc.null_tokens_to_null(col, pa.array(["", "NA"]))
    assert out.to_pylist() == ["x", None, None, " NA"]


def test_latin1_bytes_and_bom_are_kept_one_character_per_byte():
    data = "﻿id,nombre\n1,Peña\n".encode("utf-8")
    zf = zipfile.ZipFile(io.BytesIO(make_zip({"a.csv": data})))
    parsed = zc.parse_member(zf, "a.csv")
    assert parsed.check.header[0] == "ï»¿id"
    cols = next(zc.iter_member_columns(zf, "a.csv", parsed))[1]
    assert cols[1].to_pylist() == ["PeÃ±a"]


def corrupt_member_data(content: bytes, member: str) -> bytes:
    """Overwrite the middle of a member's compressed data, keeping the directory readable."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    info = zf.getinfo(member)
    start = info.header_offset + 30 + len(info.filename.encode()) + len(info.extra)
    data = bytearray(content)
    for i in range(start + 2, start + min(info.compress_size, 40)):
        data[i] ^= 0x5A
    return bytes(data)


def test_corrupt_member_data_fails_only_that_archive(spark):
    # archives with damaged compressed data, made up for the test
    body = ("id,nom_estab\n" + "".join(f"{i},name {i}\n" for i in range(2000))).encode()
    good = make_zip({"conjunto_de_datos/a.csv": body, "metadatos/metadatos_denue.txt": b"Identifier: X-1\n"})
    bad_data = corrupt_member_data(good, "conjunto_de_datos/a.csv")
    bad_meta = corrupt_member_data(make_zip({"metadatos/metadatos_denue.txt": b"Identifier: " + b"Y" * 500,
                                             "conjunto_de_datos/a.csv": body}), "metadatos/metadatos_denue.txt")
    from regsnap.sources import archives
    df = spark.createDataFrame([("p/good_csv.zip", "h/denue_09_x_", good), ("p/bad_csv.zip", "h/denue_09_x_", bad_data),
                                ("p/meta_csv.zip", "h/denue_09_x_", bad_meta)],
                               "path string, href string, content binary")
    facts = {r["path"]: r for r in archives.inspect_archives(df).collect()}
    assert facts["p/good_csv.zip"]["error_stage"] is None and facts["p/good_csv.zip"]["records"] == 2000
    assert facts["p/bad_csv.zip"]["error_stage"] == "read"
    assert facts["p/meta_csv.zip"]["metadata_line"] is None and facts["p/meta_csv.zip"]["records"] == 2000
    counts = {r["path"]: r["count"] for r in archives.scan_conformed(df).groupBy("path").count().collect()}
    assert counts == {"p/good_csv.zip": 2000, "p/meta_csv.zip": 2000}
