"""Continuous ingestion of delivered files.

Drops arrive as a stream (a ``binaryFile`` stream over a landing folder, or a
stream of stored listings).  Each micro-batch runs the batch ingestion on its
files: sources the given manifest or an earlier batch recorded as written are
skipped, the rest are decoded, converted, logged and appended to the master
under the batch's id.  A replayed batch (after a stop between writing and
committing) ignores its own earlier log and rewrites the same outputs, so no
source is loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia import versions
from plateia.plans.ingest import REPORT_SCHEMA, ingest

MANIFEST_COLUMNS = ["source_id", "format", "status", "row_count", "error", "loaded_at"]


def own_log(spark: SparkSession, out: str, before: int) -> DataFrame | None:
    """Manifest rows this job wrote in batches before ``before``."""
    log = versions.read_batches(spark, f"{out}/manifest", before=before)
    return None if log is None else log.select(*MANIFEST_COLUMNS)


def run_drop_stream(spark: SparkSession, drops_stream: DataFrame, manifest: DataFrame, out: str,
                    checkpoint: str, on_batch=None) -> DataFrame:
    """Ingest every drop that has arrived; resumable from ``checkpoint``. Returns the report."""
    given = manifest.select(*MANIFEST_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "content")
        mine = own_log(spark, out, batch_id)
        known = given if mine is None else given.unionByName(mine)
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        report = ingest(spark, files, known, out, loaded_at=stamp, batch_id=batch_id)
        versions.write_batch(report, f"{out}/report", batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    query = (drops_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                         .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream_report(spark, out, manifest)


def stream_master(spark: SparkSession, out: str) -> DataFrame | None:
    """Master rows appended by the stream's batches (one committed attempt each)."""
    return versions.read_batches(spark, f"{out}/master_batches")


def stream_report(spark: SparkSession, out: str, manifest: DataFrame) -> DataFrame:
    """One row per source seen by the stream, from the batches' reports.

    A source written by this job in one batch and seen as skipped in a later
    one is reported once, as written; sources skipped because of the given
    manifest stay skipped.
    """
    reports = versions.read_batches(spark, f"{out}/report")
    if reports is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    rank = F.when(F.col("status") == "skipped", F.lit(0)).otherwise(F.lit(1))
    best = (reports.withColumn("_rank", F.struct(rank, F.col("batch")))
                   .groupBy("source_id")
                   .agg(F.max_by(F.struct("format", "status", "row_count", "error"), "_rank").alias("r")))
    return best.select("source_id", "r.format", "r.status", "r.row_count", "r.error")


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Files arriving below a landing folder, as a ``binaryFile`` stream."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)
