"""Decoding of delivered files into records of named text fields, in one pass.

A task opens each archive once, walks through its members and reads every one as a
stream by its extension, so memory holds a few thousand records and not a whole source.
Records leave the task as they are read; a source's last row is its status, with the
number of its records or the reason why it can't be read.  Records of a source that
fails late are dropped afterwards (:func:`readable`), so one bad source never stops
the others and never leaves half of its rows.

All formats give the same columns: ``fields`` maps column names to text (timestamps as
``yyyy-MM-dd HH:mm:ss``, with the fraction if there is one), ``types`` to the type that
the source stores.  Every field keeps a name of its own: a repeated name gets the suffix
``.1``, ``.2`` and so on.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.session import ship_with_tasks
from plateia.sources import json_items, sheets
from plateia.sources.drops import LOOSE_FORMATS, MEMBER_FORMATS, member_files, suffix

ship_with_tasks(__name__)
ship_with_tasks(json_items.__name__)
ship_with_tasks(sheets.__name__)

#: Row number, column names, values and stored types of a record.
Record = tuple[int, list[str], list[str | None], list[str]]

_SCHEMA = pa.schema([
    ("source_id", pa.string()), ("format", pa.string()), ("kind", pa.string()), ("row_number", pa.int64()),
    ("names", pa.list_(pa.string())), ("values", pa.list_(pa.string())), ("types", pa.list_(pa.string())),
    ("rows", pa.int64()), ("error", pa.string())])
#: A task hands on its records after so many rows or characters.
_ROWS, _CHARACTERS = 4096, 8_000_000


def unique_names(header: list[str]) -> list[str]:
    """The names, with a suffix for repeats that no other name has."""
    found: list[str] = []
    used: set[str] = set()
    for name in header:
        own, repeat = name, 0
        while own in used or repeat and own in header:
            repeat += 1
            own = f"{name}.{repeat}"
        found.append(own)
        used.add(own)
    return found


def csv_records(stream: io.BufferedIOBase, columns: list[str]) -> Iterator[Record]:
    """``;``-separated ISO-8859-1 text with a header; quoted fields may hold ``;``, doubled quotes and line breaks."""
    csv.field_size_limit(2 ** 31 - 1)
    reader = csv.reader(io.TextIOWrapper(stream, "iso-8859-1", newline=""), delimiter=";", strict=True)
    number, types = 0, []
    try:
        for record in reader:
            if not record or record == [""] and columns:
                continue
            if not columns:
                columns += unique_names(record)
                types = ["string"] * len(columns)
                continue
            if len(record) > len(columns):
                raise csv.Error(f"expected {len(columns)} fields, saw {len(record)}")
            number += 1
            yield number, columns, record + [None] * (len(columns) - len(record)), types
    except csv.Error as error:
        raise ValueError(f"line {reader.line_num}: {error}") from error
    if not columns:
        raise ValueError("no header row")


def json_records(stream: io.BufferedIOBase, columns: list[str]) -> Iterator[Record]:
    """The items of ``{"data": [...]}``; members of nested objects get dotted names such as ``SALA.NOME``."""
    for number, item in enumerate(json_items.items(stream, "data"), 1):
        found = json_items.flat(item)
        names = unique_names([name for name, _ in found])
        yield number, names, [json_items.text(value) for _, value in found], [json_items.kind(value) for _, value in found]


def _type_name(kind: pa.DataType) -> str:
    """Spark's name for an Arrow type."""
    if pa.types.is_timestamp(kind):
        return "timestamp"
    if pa.types.is_date(kind):
        return "date"
    if pa.types.is_integer(kind):
        return {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}[kind.bit_width]
    if pa.types.is_floating(kind):
        return "double" if pa.types.is_float64(kind) else "float"
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        return "string"
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return "array"
    return "boolean" if pa.types.is_boolean(kind) else str(kind)


def _texts(column: pa.Array) -> list[str | None]:
    kind = _type_name(column.type)
    if kind == "timestamp":
        found = pc.strftime(column, format="%Y-%m-%d %H:%M:%S")
        return pc.replace_substring_regex(pc.replace_substring_regex(found, r"(\.\d*[1-9])0+$", r"\1"), r"\.0+$", "").to_pylist()
    if kind in ("string", "date"):
        return column.cast(pa.string()).to_pylist()
    plain = {"array": partial(json.dumps, default=str, ensure_ascii=False), "boolean": lambda x: str(x).lower()}.get(kind, str)
    return [None if value is None else plain(value) for value in column.to_pylist()]


def parquet_records(stream: io.BufferedIOBase, columns: list[str]) -> Iterator[Record]:
    """Every stored row."""
    file = pq.ParquetFile(io.BytesIO(stream.read()))
    columns += unique_names(file.schema_arrow.names)
    types, number = [_type_name(kind) for kind in file.schema_arrow.types], 0
    for batch in file.iter_batches(_ROWS):
        for number, values in enumerate(zip(*map(_texts, batch.columns)), number + 1):
            yield number, columns, list(values), types


def sheet_records(stream: io.BufferedIOBase, columns: list[str]) -> Iterator[Record]:
    """Rows of a workbook's first sheet below its first row, which names the columns; blank cells are left out."""
    names: dict[int, str] = {}
    for number, cells in sheets.first_sheet(stream.read()):
        if not columns:
            columns += unique_names([value for value, _ in cells.values()])
            names = dict(zip(cells, columns))
        elif cells:
            named = [(names.get(place), *cell) for place, cell in cells.items() if place in names]
            yield number, *(list(part) for part in (zip(*named) if named else ((), (), ())))


READERS = {"csv": csv_records, "json": json_records, "parquet": parquet_records, "xlsx": sheet_records}


def _sources(path: str, data: bytes):
    """Id, format and a function that opens each source in a delivered file."""
    if suffix(path) in LOOSE_FORMATS:
        yield path, suffix(path), partial(io.BytesIO, data)
    elif suffix(path) == "zip":
        archive, members = member_files(data)
        for name, member in {member.filename: member for member in members}.items():
            if suffix(name) in MEMBER_FORMATS:
                yield f"{path}!{name}", suffix(name), partial(archive.open, member)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    held = 0

    def taken() -> pa.RecordBatch:
        arrays = [pa.array(column, field.type) for column, field in zip(zip(*rows), _SCHEMA)]
        rows.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=_SCHEMA)

    for batch in batches:
        for path, data, wanted in zip(*(batch[name] for name in ("path", "content", "wanted"))):
            try:
                found = list(_sources(path.as_py(), data.as_py() or b""))
            except (ValueError, OSError, EOFError):
                continue  # the listing of archives reports it
            wanted = wanted.as_py()
            for source, kind, opened in found:
                if wanted is not None and source not in wanted:
                    continue
                count, error, columns = 0, None, []
                try:
                    with opened() as stream:
                        for number, names, values, types in READERS[kind](stream, columns):
                            rows.append((source, kind, "record", number, names, values, types, None, None))
                            count += 1
                            held += sum(len(value) for value in values if value)
                            if len(rows) >= _ROWS or held >= _CHARACTERS:
                                yield taken()
                                held = 0
                except Exception as problem:  # whatever is wrong with one source must not stop the others
                    error = f"unreadable {kind}: {problem or type(problem).__name__}"
                rows.append((source, kind, "status", None, columns, None, None, None if error else count, error))
    if rows:
        yield taken()


def decode(files: DataFrame) -> DataFrame:
    """Records and status of every source in the files.

    ``files`` has ``path`` and ``content``; ``wanted``, if there, lists the ids of the
    sources to read (NULL: all).  Columns: ``source_id, format, kind`` (``record`` or
    ``status``), ``row_number, fields, types, columns`` (a status row's header), ``rows, error``.
    """
    if "wanted" not in files.columns:
        files = files.withColumn("wanted", F.lit(None).cast("array<string>"))
    raw = files.select("path", "content", "wanted").mapInArrow(
        _decode, "source_id string, format string, kind string, row_number bigint, names array<string>, "
                 "values array<string>, types array<string>, rows bigint, error string")
    record = F.col("kind") == "record"
    return raw.select("source_id", "format", "kind", "row_number",
                      F.when(record, F.map_from_arrays("names", "values")).alias("fields"),
                      F.when(record, F.map_from_arrays("names", "types")).alias("types"),
                      F.when(~record, F.col("names")).alias("columns"), "rows", "error")


def status_of(decoded: DataFrame) -> DataFrame:
    """One row per source: ``source_id, format, columns, rows, error``."""
    return decoded.where("kind = 'status'").select("source_id", "format", "columns", "rows", "error")


def readable(decoded: DataFrame) -> DataFrame:
    """Records of the sources that could be read to their end: ``source_id, row_number, fields, types, format``."""
    failed = decoded.where("kind = 'status' and error is not null").select("source_id")
    records = decoded.where("kind = 'record'").select("source_id", "row_number", "fields", "types", "format")
    return records.join(failed, "source_id", "left_anti")
