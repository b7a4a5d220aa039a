"""Reading one zipped CSV release inside a Spark task.

Spark's own readers cannot open zip archives, so the bytes of each archive
are handed to these helpers by ``mapInArrow`` (see :mod:`regsnap.sources.archives`).
They list members, pick the data member, read the metadata line and stream
the CSV records as Arrow columns of text, never holding a whole member in
memory.  Everything else - header resolution, conforming, aggregation - is
done by Spark on the rows these helpers produce.

CSV dialect: comma separated, ``"`` quotes with doubled quotes inside,
line breaks allowed inside quotes, CR, LF or CRLF line ends, empty lines
skipped.  The first record is the header.  Bytes decode as Latin-1, one
character per byte, so UTF-8 text and byte-order marks stay visible.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pacsv

csv.field_size_limit(1 << 30)

# Column names pyarrow generates for a header-less read, typed as text.
_MAX_COLUMNS = 4096
_ALL_TEXT = {f"f{i}": pa.string() for i in range(_MAX_COLUMNS)}


# What reading a damaged member can raise: bad CRC, corrupt deflate data,
# truncated data, unsupported compression or encryption.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError, NotImplementedError,
               ValueError, UnicodeDecodeError)


class ArchiveError(Exception):
    """A release that cannot be loaded; ``stage`` says where it failed."""

    def __init__(self, stage: str, message: str):
        super().__init__(message)
        self.stage = stage
        self.message = message


def zip_source(content: bytes | pa.Buffer | pa.NativeFile | None):
    """A seekable reader over archive bytes or an open file; Arrow buffers are read in place, not copied."""
    if isinstance(content, pa.NativeFile):
        return content
    if content is None or len(content) == 0:
        return None
    return pa.BufferReader(content) if isinstance(content, pa.Buffer) else io.BytesIO(content)


def open_zip(content: bytes | pa.Buffer | None) -> zipfile.ZipFile | None:
    """The archive, or None when its central directory cannot be read."""
    source = zip_source(content)
    if source is None:
        return None
    try:
        return zipfile.ZipFile(source)
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError):
        return None


def zip_error(content: bytes | pa.Buffer | None) -> str:
    """Why an archive's central directory cannot be read."""
    source = zip_source(content)
    if source is None:
        return "File is not a zip file"
    try:
        zipfile.ZipFile(source)
    except Exception as exc:  # the reader's own message is what the ledger reports
        return str(exc)
    return "File is not a zip file"


def list_members(zf: zipfile.ZipFile) -> list[tuple[int, str, int]]:
    """(position, stored name, uncompressed size) in directory order."""
    return [(i, info.filename, int(info.file_size)) for i, info in enumerate(zf.infolist())]


def choose_data_member(names: list[str], suffix: str, dictionary_marker: str) -> str | None:
    """Least name, by code point, ending in ``suffix`` and not naming the data dictionary."""
    candidates = [
        n for n in names
        if n.lower().endswith(suffix.lower()) and dictionary_marker.lower() not in n.lower()
    ]
    return min(candidates) if candidates else None


def metadata_line(zf: zipfile.ZipFile, marker: str) -> str | None:
    """First line (up to LF) of the first member whose lower-cased name holds
    ``marker``; None when there is none or it cannot be read."""
    for info in zf.infolist():
        if marker.lower() in info.filename.lower():
            try:
                with zf.open(info) as handle:
                    return handle.readline().decode("latin-1")
            except READ_ERRORS:
                return None
    return None


def header_names(raw: list[str]) -> list[str]:
    """Header as a dataframe reader labels it: a blank name at position i
    becomes ``Unnamed: i`` and the k-th repeat of a name becomes ``name.k``."""
    named = [name if name != "" else f"Unnamed: {i}" for i, name in enumerate(raw)]
    seen: dict[str, int] = {}
    taken = set(named)
    out = []
    for name in named:
        k = seen.get(name, 0)
        if k == 0:
            out.append(name)
        else:
            candidate = f"{name}.{k}"
            while candidate in taken:
                k += 1
                candidate = f"{name}.{k}"
            taken.add(candidate)
            out.append(candidate)
        seen[name] = k + 1
    return out


@dataclass
class MemberCheck:
    """Facts from reading a data member through once."""

    header: list[str] = field(default_factory=list)
    records: int = 0
    short_records: int = 0
    long_records: int = 0
    multiline_records: int = 0
    blank_lines: int | None = None


@dataclass
class ParsedMember:
    """A member read through once by the vectorised parser.

    ``shorts`` are the records with fewer fields than the header, as
    (record_no, fields padded with NULL); the parser leaves them out of
    ``batches``.  ``batches`` (records only, header removed) are kept when the
    member is small enough, so a sound member need not be parsed twice."""

    check: MemberCheck
    shorts: list[tuple[int, list[str | None]]]
    batches: list[pa.RecordBatch] | None
    block_size: int = 1 << 22


def _read_options(block_size: int) -> pacsv.ReadOptions:
    return pacsv.ReadOptions(
        encoding="latin-1", autogenerate_column_names=True, block_size=block_size,
        use_threads=False,
    )


_TEXT_ONLY = pacsv.ConvertOptions(
    column_types=_ALL_TEXT, strings_can_be_null=False, quoted_strings_can_be_null=False,
    null_values=[], true_values=[], false_values=[],
)


def _convert_options() -> pacsv.ConvertOptions:
    return _TEXT_ONLY


def _line_break_rows(batch: pa.RecordBatch) -> int:
    mask = None
    for col in batch.columns:
        hit = pc.or_(pc.match_substring(col, "\n"), pc.match_substring(col, "\r"))
        mask = hit if mask is None else pc.or_(mask, hit)
    return (pc.sum(mask).as_py() or 0) if mask is not None else 0


def _fields_of(text: str) -> list[str]:
    for row in csv.reader(io.StringIO(text, newline=""), strict=False):
        return list(row)
    return []


# A parse block must hold the longest record; larger blocks are tried in turn.
_MAX_BLOCK = 1 << 30


def parse_member(zf: zipfile.ZipFile, member: str, keep_bytes: int = 64 << 20,
                 block_size: int = 1 << 22, count_multiline: bool = False) -> ParsedMember:
    """Read a member through once: header, record counts, ragged records and,
    with ``count_multiline``, records holding a line break.  Raises
    :class:`ArchiveError` when it cannot be parsed."""
    while True:
        try:
            return _parse_member(zf, member, keep_bytes, block_size, count_multiline)
        except _BlockTooSmall:
            if block_size >= _MAX_BLOCK or zf.getinfo(member).file_size < block_size:
                raise ArchiveError("read", "a record is longer than the largest parse block")
            block_size *= 16


class _BlockTooSmall(Exception):
    pass


def _parse_member(zf: zipfile.ZipFile, member: str, keep_bytes: int, block_size: int,
                  count_multiline: bool) -> ParsedMember:
    check = MemberCheck()
    shorts: list[tuple[int, list[str | None]]] = []
    unnumbered = []

    def on_invalid(row) -> str:
        if row.actual_columns > row.expected_columns:
            check.long_records += 1
        elif row.number is None:
            unnumbered.append(row.text)
        else:
            fields = _fields_of(row.text)
            # row numbers count non-empty rows from 1, the header included
            shorts.append((row.number - 2, fields + [None] * (row.expected_columns - len(fields))))
        return "skip"

    parse = pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=on_invalid)
    kept: list[pa.RecordBatch] | None = []
    size = 0
    first = True
    try:
        with zf.open(member) as handle:
            reader = pacsv.open_csv(handle, read_options=_read_options(block_size),
                                    parse_options=parse, convert_options=_convert_options())
            for batch in reader:
                if first and batch.num_rows:
                    check.header = [batch.column(i)[0].as_py() for i in range(batch.num_columns)]
                    batch = batch.slice(1)
                    first = False
                if batch.num_rows == 0:
                    continue
                check.records += batch.num_rows
                if count_multiline:
                    check.multiline_records += _line_break_rows(batch)
                if kept is not None:
                    size += batch.nbytes
                    kept = kept + [batch] if size <= keep_bytes else None
    except pa.ArrowInvalid as exc:
        text = str(exc)
        if "straddling" in text or ("cannot infer number of columns" in text
                                    and zf.getinfo(member).file_size > 0):
            raise _BlockTooSmall() from exc
        if "Empty CSV file" in text:
            raise ArchiveError("read", "No columns to parse from file") from exc
        raise ArchiveError("read", text) from exc
    except READ_ERRORS as exc:
        raise ArchiveError("read", str(exc)) from exc
    if first:
        raise ArchiveError("read", "No columns to parse from file")
    if unnumbered:
        raise ArchiveError("read", "ragged records without a position")
    check.short_records = len(shorts)
    check.records += len(shorts) + check.long_records
    check.multiline_records += sum(1 for _, f in shorts if any(v and ("\n" in v or "\r" in v) for v in f))
    return ParsedMember(check, sorted(shorts), kept, block_size)


def check_member(zf: zipfile.ZipFile, member: str, block_size: int = 1 << 22) -> MemberCheck:
    """Facts of a member read through with the vectorised parser."""
    return parse_member(zf, member, keep_bytes=0, block_size=block_size, count_multiline=True).check


def audit_member(zf: zipfile.ZipFile, member: str) -> MemberCheck:
    """Exact line-level audit with the standard-library reader: also counts the
    empty lines skipped after the header."""
    check = MemberCheck(blank_lines=0)
    try:
        return _audit(zf, member, check)
    except READ_ERRORS as exc:
        raise ArchiveError("read", str(exc)) from exc


def _audit(zf: zipfile.ZipFile, member: str, check: MemberCheck) -> MemberCheck:
    with zf.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="latin-1", newline="")
        width = None
        for row in csv.reader(text, strict=False):
            if not row:
                if width is not None:
                    check.blank_lines += 1
                continue
            if width is None:
                check.header = list(row)
                width = len(row)
                continue
            check.records += 1
            if len(row) < width:
                check.short_records += 1
            elif len(row) > width:
                check.long_records += 1
            if any(("\n" in v) or ("\r" in v) for v in row):
                check.multiline_records += 1
    if width is None:
        raise ArchiveError("read", "No columns to parse from file")
    return check


def iter_member_columns(
    zf: zipfile.ZipFile, member: str, parsed: ParsedMember,
) -> Iterator[tuple[int, list[pa.Array]]]:
    """Data records of a sound member as ``(first_record_no, columns)``, each
    column a text array; short records are put back in place, padded with NULL.

    Uses the batches kept by :func:`parse_member`, or parses the member again
    when it was too large to keep."""
    width = len(parsed.check.header)
    batches = parsed.batches if parsed.batches is not None else _reparse(zf, member, parsed.block_size)
    shorts = deque(parsed.shorts)
    next_no = 0

    def one_row(values: list[str | None]) -> list[pa.Array]:
        return [pa.array([v], pa.string()) for v in values[:width]]

    for batch in batches:
        pieces: list[list[pa.Array]] = []
        first_no, taken = next_no, 0
        while True:
            while shorts and shorts[0][0] == next_no:
                pieces.append(one_row(shorts.popleft()[1]))
                next_no += 1
            if taken >= batch.num_rows:
                break
            room = batch.num_rows - taken
            if shorts:
                if shorts[0][0] < next_no:
                    raise ArchiveError("read", "ragged record positions out of order")
                room = min(room, shorts[0][0] - next_no)
            part = batch.slice(taken, room)
            pieces.append([part.column(i) for i in range(width)])
            taken += room
            next_no += room
        if pieces:
            yield first_no, [pieces[0][i] if len(pieces) == 1 else pa.concat_arrays([p[i] for p in pieces])
                             for i in range(width)]
    while shorts:
        yield next_no, one_row(shorts.popleft()[1])
        next_no += 1


def _reparse(zf: zipfile.ZipFile, member: str, block_size: int) -> Iterator[pa.RecordBatch]:
    parse = pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=lambda row: "skip")
    with zf.open(member) as handle:
        reader = pacsv.open_csv(handle, read_options=_read_options(block_size),
                                parse_options=parse, convert_options=_convert_options())
        first = True
        for batch in reader:
            if first and batch.num_rows:
                batch = batch.slice(1)
                first = False
            if batch.num_rows:
                yield batch


def null_tokens_to_null(column: pa.Array, tokens: pa.Array) -> pa.Array:
    """NULL where the whole field equals one of the null spellings."""
    hit = pc.fill_null(pc.is_in(column, value_set=tokens), False)
    # a null array, not a null scalar: the scalar form corrupts sliced inputs
    return pc.if_else(hit, pa.nulls(len(column), pa.string()), column)
