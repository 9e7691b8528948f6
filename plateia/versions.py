"""Write-once storage: versions and attempts instead of overwrites.

Nothing the library stores is ever deleted or overwritten.  A table that is
"replaced" gets a new version folder ``v=<n>``; a write that may be retried
(a replayed micro-batch, a rerun) goes to its own ``attempt=<id>`` folder.
A folder counts only once its ``_SUCCESS`` marker exists, and readers take
the first committed attempt of the highest committed version, so a reader
never sees a half-written table and a retry never disturbs a finished one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PART = re.compile(r"^(v|batch)=(-?\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def _committed(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(hpath))


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    """The first committed ``attempt=`` folder under ``root``."""
    for name in _children(spark, root):
        if name.startswith("attempt=") and _committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def write_attempt(root: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a fresh attempt folder under ``root``."""
    path = f"{root}/attempt={uuid.uuid4().hex[:16]}"
    write(path)
    return path


def numbered(spark: SparkSession, root: str, kind: str = "v") -> dict[int, str]:
    """Committed ``<kind>=<n>`` folders under ``root`` -> the path of their committed attempt."""
    found = {}
    for name in _children(spark, root):
        m = _PART.match(name)
        if m and m.group(1) == kind:
            attempt = committed_attempt(spark, f"{root}/{name}")
            if attempt is not None:
                found[int(m.group(2))] = attempt
    return found


def latest(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest committed version number (below ``before`` when given)."""
    versions = [v for v in numbered(spark, root) if before is None or v < before]
    return max(versions) if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(numbered(spark, root)[version])


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest(spark, root)
    return None if v is None else read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Store ``df`` as version ``version`` (a new attempt; earlier attempts stay)."""
    return write_attempt(f"{root}/v={version}", lambda path: df.write.mode("errorifexists").parquet(path))


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Store one micro-batch's rows under ``batch=<id>`` (a new attempt on every replay)."""
    return write_attempt(f"{root}/batch={batch_id}", lambda path: df.write.mode("errorifexists").parquet(path))


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows of every committed batch (one attempt each), with a ``batch`` column."""
    found = {b: p for b, p in numbered(spark, root, "batch").items() if before is None or b < before}
    if not found:
        return None
    paths = [found[b] for b in sorted(found)]
    return (spark.read.option("basePath", root).option("mergeSchema", "true").parquet(*paths)
                 .drop("attempt"))


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the committed attempt of the latest version, in any format."""
    v = latest(spark, root)
    return None if v is None else numbered(spark, root)[v]


def write_next(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into the attempt folder of the version after the latest one."""
    current = latest(spark, root)
    version = 0 if current is None else current + 1
    return write_attempt(f"{root}/v={version}", write)
