"""Running totals over the stream of session reports.

Reports arrive as Parquet files in a landing folder (in any order; late
reports are not dropped, there is no watermark).  A streaming aggregation
keeps the totals in Spark's state store, emits the keys each micro-batch
changed (update mode), and the batch upserts them into a snapshot table.
State is bounded by the number of keys (calendar days, titles), not reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.functions.columns import session_day, whole_audience
from plateia.sources.tables import stream_files
from plateia.streaming import snapshots

DAY_TOTALS_SCHEMA = "day date, audience bigint, sessions bigint"
TITLE_TOTALS_SCHEMA = "title string, audience bigint, sessions bigint, last_report timestamp_ntz"


def report_stream(spark: SparkSession, landing: str, glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Session reports arriving as Parquet files in ``landing`` (schema from the files there)."""
    return stream_files(spark, landing, glob, files_per_batch=files_per_batch)


def daily_totals(reports: DataFrame) -> DataFrame:
    """Audience and sessions per known day, as a streaming aggregation."""
    return (reports.select(session_day("DT_INICIO_EXIBICAO").alias("day"),
                           whole_audience("PUBLICO").alias("audience"))
                   .where(F.col("day").isNotNull())
                   .groupBy("day")
                   .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))


def title_totals(reports: DataFrame) -> DataFrame:
    """Audience, sessions and latest report time per title, as a streaming aggregation."""
    return (reports.select(F.col("TITULO_BRASIL").alias("title"),
                           whole_audience("PUBLICO").alias("audience"),
                           F.col("DT_REGISTRO").cast("timestamp_ntz").alias("reported"))
                   .groupBy("title")
                   .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions"),
                        F.max("reported").alias("last_report")))


def run_upserting(totals: DataFrame, keys: list[str], schema: str, table: str, checkpoint: str,
                  on_batch=None):
    """Run an update-mode aggregation until the files present are consumed.

    Each micro-batch upserts its changed keys into the snapshot table
    ``table``.  The query stops when everything that has arrived is processed;
    a later run resumes from ``checkpoint`` with the files that came since.
    ``on_batch(batch_id)``, when given, is called after a batch is written
    (for progress reporting).
    """
    spark = totals.sparkSession
    empty = spark.createDataFrame([], schema)
    merge = snapshots.replace_keys(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.upsert(batch, batch_id, table, empty, merge)
        if on_batch is not None:
            on_batch(batch_id)

    query = (totals.writeStream.outputMode("update").foreachBatch(write)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest_totals(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current totals: the latest committed snapshot (empty before the first batch)."""
    found = snapshots.read_latest(spark, table)
    return found if found is not None else spark.createDataFrame([], schema)
