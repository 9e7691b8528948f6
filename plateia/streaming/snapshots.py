"""Versioned snapshot tables: the upsert target of the streaming jobs.

Each micro-batch writes a complete new version of the table, numbered by its
batch id, from the previous committed version and the batch's rows (see
:mod:`plateia.versions`: a replayed batch writes a new attempt of the same
version and readers take one committed attempt, so nothing is overwritten).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateia.versions import latest, read_latest, read_version, write_version

__all__ = ["latest", "read_latest", "read_version", "write_version", "upsert", "replace_keys"]


def upsert(batch: DataFrame, batch_id: int, root: str, empty: DataFrame,
           merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write version ``batch_id`` = ``merge(previous version or empty, batch)``."""
    spark: SparkSession = batch.sparkSession
    prev = latest(spark, root, before=batch_id)
    current = empty if prev is None else read_version(spark, root, prev)
    write_version(merge(current, batch), root, batch_id)


def replace_keys(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: rows of the batch replace the current rows with the same keys.

    Keys are compared NULL-safely: a NULL key (for example the sessions
    without a title) is a group of its own and is replaced like any other.
    The batch is read once: reading a streaming aggregation again would
    update and commit its state again.
    """
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        rows = (current.withColumn("_fresh", F.lit(False))
                       .unionByName(batch.select(*current.columns, F.lit(True).alias("_fresh"))))
        replaced = F.max("_fresh").over(Window.partitionBy(*keys))
        return (rows.withColumn("_replaced", replaced)
                    .where(F.col("_fresh") == F.col("_replaced"))
                    .select(*current.columns))

    return merge
