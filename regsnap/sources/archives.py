"""Landed archives as Spark DataFrames.

``landed_archives`` holds one row per zip file (path, href, landed_at,
length, content).  The functions here run the per-archive reader of
:mod:`regsnap.sources.zipped_csv` in Python workers through ``mapInArrow``:
each task receives Arrow batches of archives, opens every zip from memory
and emits Arrow batches of rows, so only bounded slices of a member are
ever held at once.

An archive is the unit of parallelism: a deflated member cannot be split,
so archives are spread over tasks by path hash, as many tasks as their bytes
ask for.  No record of an archive that fails is ever emitted: a member is read
through once with the vectorised parser to validate it, and streamed a second
time only if it is sound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regsnap.contract import DENUE, SchemaContract
from regsnap.functions.names import table_slug_col
from regsnap.operators.headers import with_layout
from regsnap.operators.releases import archive_federation, snapshot_period_col
from regsnap.sources import zipped_csv as zc
from regsnap.sources.folders import arrow_path

MEMBER = T.StructType([
    T.StructField("member_pos", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("uncompressed_size", T.LongType()),
])

INSPECT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("members", T.ArrayType(MEMBER)),
    T.StructField("metadata_line", T.StringType()),
    T.StructField("data_member", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("error_stage", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("short_records", T.LongType()),
    T.StructField("long_records", T.LongType()),
    T.StructField("multiline_records", T.LongType()),
    T.StructField("blank_lines", T.LongType()),
])

FIELDS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def conformed_scan_schema(contract: SchemaContract) -> T.StructType:
    return T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("href", T.StringType()),
         T.StructField("metadata_line", T.StringType()), T.StructField("snapshot_period", T.StringType()),
         T.StructField("federation", T.StringType()), T.StructField("snapshot_table", T.StringType()),
         T.StructField("record_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in contract.source_columns]
        + [
            T.StructField("extras", T.MapType(T.StringType(), T.StringType())),
            T.StructField("source_extra_json", T.StringType()),
        ]
    )


TASK_BYTES = 8 << 20           # archives of a task; their records take about a hundred times as much in memory


def spread_archives(archives: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give every core archives to read, and no task more than it can hold.
    Archives are hash-spread by path over ``min_partitions`` tasks (by default
    twice the cores, and more where these would get over ``TASK_BYTES`` each).
    How many partitions the input has says nothing about what each holds: a
    Parquet file is read by row groups, and one row group of large archives
    leaves all other partitions of its file empty."""
    spark = archives.sparkSession
    target = min_partitions
    if not target:
        size = F.col("length") if "length" in archives.columns else F.octet_length("content") if "content" in archives.columns else F.lit(0)
        total = archives.agg(F.sum(size)).first()[0] or 0
        target = max(spark.sparkContext.defaultParallelism * 2, -(-total // TASK_BYTES))
    return archives.repartition(target, "path")


def _members_array(members: list[tuple[int, str, int]]) -> list[dict]:
    return [{"member_pos": p, "member_name": n, "uncompressed_size": s} for p, n, s in members]


def _content(batch: pa.RecordBatch, i: int) -> pa.Buffer | pa.NativeFile | None:
    """The bytes of an archive that the row holds, or else the file at its path."""
    if "content" in batch.schema.names:
        return batch.column("content")[i].as_buffer()
    filesystem, inner = arrow_path(batch.column("path")[i].as_py())
    source = filesystem.open_input_file(inner)
    return source if source.size() else None


def _inspect_one(batch: pa.RecordBatch, i: int, contract: SchemaContract, check: bool, audit: bool,
                 members_only: bool) -> dict:
    row = {f.name: None for f in INSPECT_SCHEMA.fields}
    row.update(path=batch.column("path")[i].as_py(), readable=False)
    try:
        return _inspect_archive(row, _content(batch, i), contract, check, audit, members_only)
    except Exception as exc:  # a damaged archive gets a status row; it never fails the job
        return row | {"error_stage": "read" if row["readable"] else "open", "error": str(exc)}


def _inspect_archive(row: dict, content, contract: SchemaContract, check: bool, audit: bool, members_only: bool) -> dict:
    zf = zc.open_zip(content)
    if zf is None:
        return row | {"error_stage": "open", "error": zc.zip_error(content)}
    with zf:
        members = zc.list_members(zf)
        row.update(readable=True, members=_members_array(members))
        member = zc.choose_data_member([m[1] for m in members], contract.data_suffix,
                                       contract.dictionary_marker)
        row["data_member"] = member
        if not members_only:
            row["metadata_line"] = zc.metadata_line(zf, contract.metadata_marker)
        if member is None:
            return row | {"error_stage": "open", "error": contract.missing_member_error}
        if members_only:
            return row
        try:
            # kept also where the member turns out to be damaged further on
            row["header"] = zc.header_names(_read_header(zf, member))
            if not check:
                return row
            facts = zc.audit_member(zf, member) if audit else zc.check_member(zf, member)
        except zc.ArchiveError as exc:
            return row | {"error_stage": exc.stage, "error": exc.message}
        row.update(
            records=facts.records, short_records=facts.short_records, long_records=facts.long_records,
            multiline_records=facts.multiline_records, blank_lines=facts.blank_lines)
        if facts.long_records:
            row.update(error_stage="read", error=_too_long(facts))
    return row


def _too_long(facts: zc.MemberCheck) -> str:
    return (f"Error tokenizing data: {facts.long_records} record(s) have more than "
            f"the {len(facts.header)} fields of the header")


def _read_header(zf, member: str) -> list[str]:
    import csv
    import io
    try:
        with zf.open(member) as raw:
            text = io.TextIOWrapper(raw, encoding="latin-1", newline="")
            for row in csv.reader(text, strict=False):
                if row:
                    return list(row)
    except zc.READ_ERRORS as exc:
        raise zc.ArchiveError("read", str(exc)) from exc
    raise zc.ArchiveError("read", "No columns to parse from file")


def inspect_archives(archives: DataFrame, contract: SchemaContract = DENUE, check: bool = True,
                     audit: bool = False, partitions: int | None = None, members_only: bool = False) -> DataFrame:
    """One row per archive: whether its zip directory reads, its members, the
    metadata line, the chosen data member and its header.  With ``check`` the
    member is read through and its records counted; ``error_stage`` and
    ``error`` then say why an archive cannot load.  ``audit`` also counts the
    empty lines skipped, with the slower line-exact reader.  ``members_only``
    reads the zip directory alone.

    Archives are in the column ``content``; without one, tasks open the file
    at each ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_inspect_one(batch, i, contract, check, audit, members_only) for i in range(batch.num_rows)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(INSPECT_SCHEMA))

    return _picked(archives, partitions, "path").mapInArrow(run, INSPECT_SCHEMA)


def _picked(archives: DataFrame, partitions: int | None, *columns: str) -> DataFrame:
    have = [c for c in ["content"] if c in archives.columns]
    return spread_archives(archives, partitions).select(*columns, *have)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _parse(batch: pa.RecordBatch, i: int, contract: SchemaContract):
    """The open zip, data member and parsed member of an archive that loads;
    raises :class:`zipped_csv.ArchiveError` for any other."""
    try:
        content = _content(batch, i)
        zf = zc.open_zip(content)
        if zf is None:
            raise zc.ArchiveError("open", zc.zip_error(content))
        member = zc.choose_data_member(zf.namelist(), contract.data_suffix, contract.dictionary_marker)
        if member is None:
            raise zc.ArchiveError("open", contract.missing_member_error)
        parsed = zc.parse_member(zf, member)
    except zc.READ_ERRORS as exc:
        raise zc.ArchiveError("read", str(exc)) from exc
    if parsed.check.long_records:
        raise zc.ArchiveError("read", _too_long(parsed.check))
    return zf, member, parsed


def _list_of_rows(columns: list[pa.Array]) -> pa.Array:
    """Row-major list array from equally long column arrays."""
    import numpy as np
    n, k = len(columns[0]), len(columns)
    flat = pa.concat_arrays([c.cast(pa.string()) for c in columns])
    order = (np.arange(k, dtype=np.int64)[None, :] * n + np.arange(n, dtype=np.int64)[:, None])
    values = flat.take(pa.array(order.reshape(-1)))
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, values)


def scan_zipped_csv(archives: DataFrame, contract: SchemaContract = DENUE,
                    keep_null_tokens: bool = False, partitions: int | None = None) -> DataFrame:
    """Data records of every loadable archive: ``path, record_no, fields``.

    ``fields`` holds one text value per header field; null spellings become
    NULL unless ``keep_null_tokens``; short records are padded with NULL.
    Archives whose zip, member or records are broken give no rows."""
    tokens = pa.array(list(contract.null_tokens), pa.string())
    out_schema = _arrow_schema(FIELDS_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                try:
                    zf, member, parsed = _parse(batch, i, contract)
                except zc.ArchiveError:
                    continue
                for start, cols in zc.iter_member_columns(zf, member, parsed):
                    if not keep_null_tokens:
                        cols = [zc.null_tokens_to_null(c, tokens) for c in cols]
                    n = len(cols[0])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([path] * n, pa.string()),
                        pa.array(range(start, start + n), pa.int64()),
                        _list_of_rows(cols),
                    ], schema=out_schema)

    return _picked(archives, partitions, "path").mapInArrow(run, FIELDS_SCHEMA)


STATUS = T.StructType([
    T.StructField("data_member", T.StringType()),
    T.StructField("resolved_names", T.ArrayType(T.StringType())),
    T.StructField("final_names", T.ArrayType(T.StringType())),
    T.StructField("records", T.LongType()),
    T.StructField("error_stage", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _opened(archives: DataFrame, contract: SchemaContract, partitions: int | None) -> DataFrame:
    """``archives`` with the metadata line and header of each; the rest of it is not read."""
    source = _picked(archives, partitions, "path", "href")
    schema = T.StructType([*source.schema.fields, T.StructField("metadata_line", T.StringType()),
                           T.StructField("header", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_inspect_one(batch, i, contract, False, False, False) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r["metadata_line"] for r in rows], pa.string()),
                 pa.array([r["header"] for r in rows], pa.list_(pa.string()))], names=schema.names)

    return source.mapInArrow(run, schema)


def read_archives(archives: DataFrame, contract: SchemaContract = DENUE, fold_accents: bool = False,
                  partitions: int | None = None, statuses: bool = False) -> DataFrame:
    """Records of every loadable archive laid out by the contract, with the
    archive's path, href, metadata line and lineage (snapshot period,
    federation and period table, by the contract's rules) on every row.

    Archives are opened for their headers, Spark resolves these, and the next
    step of the same task parses each data member and places its columns under
    the contract's names; absent columns are NULL.  Columns outside the
    contract go to ``extras`` (name -> text, NULL kept), and a source column
    named ``raw_extra_json`` to ``source_extra_json``.

    With ``statuses``, every archive also gives one row without a
    ``record_no`` whose ``status`` says what was found, or why it can't load.
    Archives are in the column ``content``, or in the files at their paths."""
    tokens = pa.array(list(contract.null_tokens), pa.string())
    schema = conformed_scan_schema(contract)
    if statuses:
        schema = schema.add("status", STATUS)
    out_schema = _arrow_schema(schema)
    known = set(contract.columns)
    extras_type = out_schema.field("extras").type
    of_archive = ["path", "href", "metadata_line", "snapshot_period", "federation", "snapshot_table"]

    def records(batch: pa.RecordBatch, i: int, zf, member: str, parsed: zc.ParsedMember) -> Iterator[pa.RecordBatch]:
        import numpy as np
        final = batch.column("final_names")[i].as_py()
        position = {name: pos for pos, name in enumerate(final)}
        extra_pos = [p for p, name in enumerate(final) if name not in known]
        extra_keys = pa.array([final[p] for p in extra_pos], pa.string())
        raw_json_pos = position.get("raw_extra_json")
        constant = [batch.column(c)[i] for c in of_archive]
        for start, cols in zc.iter_member_columns(zf, member, parsed):
            cols = [zc.null_tokens_to_null(c, tokens) for c in cols]
            n = len(cols[0])
            null_col = pa.nulls(n, pa.string())
            arrays = [pa.repeat(v, n) if v.is_valid else null_col for v in constant]
            arrays.append(pa.array(range(start, start + n), pa.int64()))
            for name in contract.source_columns:
                pos = position.get(name)
                arrays.append(null_col if pos is None else cols[pos])
            if extra_pos:
                k = len(extra_pos)
                keys = pa.concat_arrays([extra_keys] * n) if n else extra_keys.slice(0, 0)
                items = _list_of_rows([cols[p] for p in extra_pos]).flatten()
                offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
                arrays.append(pa.MapArray.from_arrays(offsets, keys, items, type=extras_type))
            else:
                arrays.append(pa.nulls(n, extras_type))
            arrays.append(null_col if raw_json_pos is None else cols[raw_json_pos])
            if statuses:
                arrays.append(pa.nulls(n, out_schema.field("status").type))
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                status = {c: batch.column(c)[i].as_py() for c in ("resolved_names", "final_names")}
                try:
                    zf, member, parsed = _parse(batch, i, contract)
                    status.update(data_member=member, records=parsed.check.records)
                    yield from records(batch, i, zf, member, parsed)
                except zc.ArchiveError as exc:
                    status.update(error_stage=exc.stage, error=exc.message)
                if statuses:
                    row = {c: batch.column(c)[i].as_py() for c in of_archive} | {"status": status}
                    yield pa.RecordBatch.from_pylist([row], schema=out_schema)

    opened = with_layout(_opened(archives, contract, partitions), contract, fold_accents)
    period = snapshot_period_col(F.col("path"), F.col("metadata_line"), contract)
    return opened.select(
        "path", "href", "metadata_line", period.alias("snapshot_period"),
        archive_federation(F.col("href"), contract).alias("federation"),
        table_slug_col(period, contract.table_prefix).alias("snapshot_table"),
        "resolved_names", "final_names", *(c for c in ["content"] if c in archives.columns)).mapInArrow(run, schema)


def scan_conformed(archives: DataFrame, contract: SchemaContract = DENUE, fold_accents: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """The records of :func:`read_archives`."""
    return read_archives(archives, contract, fold_accents, partitions)
