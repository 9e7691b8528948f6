"""Delivered raw files ("drops") and the members of delivered zip archives.

A drop is a file in the landing area: ``path, modificationTime, length,
content`` -- the columns of Spark's ``binaryFile`` reader, so a landing folder
and a stored listing are read the same way.  Archives cannot be split, so each
archive is expanded by one task (``mapInArrow`` with the standard ``zipfile``
module); members are yielded one by one and never held together.  Spark's
``binaryFile`` reader limits a file to 2 GiB, which bounds one archive.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.session import ship_with_tasks
from plateia.sources.tables import read_table

ship_with_tasks(__name__)

# Extensions that ingestion converts: loose files only when CSV, archive
# members when CSV, JSON, XLSX or Parquet.
LOOSE_FORMATS = ("csv",)
MEMBER_FORMATS = ("csv", "json", "xlsx", "parquet")

MEMBER_SCHEMA = "archive string, member string, size long, content binary, error string"
_ARROW_MEMBER_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("size", pa.int64()),
    ("content", pa.binary()), ("error", pa.string()),
])
# Members are yielded in Arrow batches of at most this many uncompressed bytes.
_BATCH_BYTES = 32 * 1024 * 1024


def read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored listing of delivered files (same columns as ``binaryFile``)."""
    return read_table(spark, data_dir, "drop_files")


def scan_landing(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Every file below a landing folder, as ``path, modificationTime, length, content``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
                 .load(root))


def file_name(path: Column) -> Column:
    """Last ``/``-separated segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def stem(name: Column) -> Column:
    """File name without its last dot and what follows (whole name if it has no dot)."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def extension(name: Column) -> Column:
    """Lower-cased suffix after the last dot of a file name, empty when there is none."""
    return F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))


def suffix(path: str) -> str:
    """:func:`extension` of a path's file name, for use inside tasks."""
    return path.rpartition("/")[2].rpartition(".")[2].lower() if "." in path.rpartition("/")[2] else ""


def member_files(data: bytes) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]:
    """An archive and its file members; ``ValueError`` or ``OSError`` if its directory can't be read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except (zipfile.BadZipFile, EOFError) as error:
        raise ValueError(str(error)) from error
    return archive, [member for member in archive.infolist() if not member.is_dir()]


def is_zip(path: Column) -> Column:
    return F.lower(path).endswith(".zip")


def _expand(with_content: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {f.name: [] for f in _ARROW_MEMBER_SCHEMA}
        held = 0

        def flush():
            nonlocal rows, held
            batch = pa.RecordBatch.from_pydict(rows, schema=_ARROW_MEMBER_SCHEMA)
            rows = {f.name: [] for f in _ARROW_MEMBER_SCHEMA}
            held = 0
            return batch

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                data = contents[i].as_py()
                try:
                    archive, infos = member_files(data or b"")
                except (OSError, ValueError) as exc:
                    for key, value in (("archive", path), ("member", None), ("size", None),
                                       ("content", None), ("error", f"unreadable archive: {exc}")):
                        rows[key].append(value)
                    continue
                for info in infos:
                    body, error = None, None
                    if with_content:
                        try:
                            body = archive.read(info)
                        except Exception as exc:  # damaged, encrypted or in an unsupported compression
                            error = f"unreadable member: {exc}"
                    for key, value in (("archive", path), ("member", info.filename),
                                       ("size", info.file_size), ("content", body), ("error", error)):
                        rows[key].append(value)
                    held += info.file_size if with_content else 0
                    if held >= _BATCH_BYTES:
                        yield flush()
        if rows["archive"]:
            yield flush()

    return run


def expand_archives(files: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per file member of every ``.zip`` file (directories excluded).

    ``files`` has ``path`` and ``content``.  An archive whose directory cannot
    be read gives one row with ``member`` NULL and the reason in ``error``; a
    member that cannot be decompressed gives its row with ``error`` set.
    """
    zips = files.where(is_zip(F.col("path"))).select("path", "content")
    return zips.mapInArrow(_expand(with_content), MEMBER_SCHEMA)


def zip_members(files: DataFrame) -> DataFrame:
    """Readable members of every archive: ``archive, member, size, content``."""
    return (expand_archives(files).where(F.col("member").isNotNull() & F.col("error").isNull())
                                  .select("archive", "member", "size", "content"))


def with_names(df: DataFrame) -> DataFrame:
    """Add ``name``, ``stem`` and ``extension`` from ``member`` (else ``path``)."""
    named = df.withColumn("name", file_name(F.coalesce(F.col("member"), F.col("path"))))
    return named.withColumn("stem", stem(F.col("name"))).withColumn("extension", extension(F.col("name")))


def all_sources(files: DataFrame, expanded: DataFrame) -> DataFrame:
    """Every delivered file and every archive member, with content (NULL if unreadable).

    Columns: ``source_id, path, member, name, stem, extension, content``;
    ``source_id`` is the path, or ``path!member`` for a member.
    """
    content = F.col("content") if "content" in files.columns else F.lit(None).cast("binary")
    loose = files.select(F.col("path").alias("source_id"), "path",
                         F.lit(None).cast("string").alias("member"), content.alias("content"))
    members = (expanded.where(F.col("member").isNotNull())
                       .select(F.concat_ws("!", "archive", "member").alias("source_id"),
                               F.col("archive").alias("path"), "member", "content"))
    return with_names(loose.unionByName(members))


def ingestible(sources: DataFrame) -> DataFrame:
    """Sources that ingestion converts, with ``format`` (the lower-cased extension)."""
    loose = F.col("member").isNull() & F.col("extension").isin(*LOOSE_FORMATS)
    member = F.col("member").isNotNull() & F.col("extension").isin(*MEMBER_FORMATS)
    return sources.where(loose | member).withColumn("format", F.col("extension"))


def failed_archives(expanded: DataFrame) -> DataFrame:
    """Archives whose directory could not be read: ``source_id, format, error``."""
    return (expanded.where(F.col("member").isNull())
                    .select(F.col("archive").alias("source_id"), F.lit("zip").alias("format"), "error"))
