"""Streaming upsert of fetched catalogue payloads into the payload cache.

Fetched payloads arrive as Parquet files.  Each micro-batch keeps its valid
payloads and merges them into the latest cache snapshot with the same rule as
the batch merge: a fetch outranks a cached payload and a later fetch outranks
an earlier one, so replaying a batch can never put an older payload back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.functions.columns import is_json_object
from plateia.operators.enrich import valid_payloads
from plateia.sources.tables import stream_files
from plateia.streaming import snapshots

CACHE_SCHEMA = "movie_id bigint, json string, stored_at timestamp_ntz, origin string"


def _best(candidates: DataFrame) -> DataFrame:
    priority = F.when(F.col("origin") == "fetch", F.lit(1)).otherwise(F.lit(0))
    best = (candidates.withColumn("_p", priority).groupBy("movie_id")
                      .agg(F.max_by(F.struct("json", "stored_at", "origin"),
                                    F.struct("_p", "stored_at")).alias("_b")))
    return best.select("movie_id", "_b.json", "_b.stored_at", "_b.origin")


def merge_fetches(current: DataFrame, fetches: DataFrame) -> DataFrame:
    """Cache rows after applying a batch of fetches (invalid payloads ignored)."""
    fresh = fetches.where(is_json_object("json") & F.col("movie_id").isNotNull()).select(
        "movie_id", "json", F.col("fetched_at").cast("timestamp_ntz").alias("stored_at"),
        F.lit("fetch").alias("origin"))
    touched = fresh.select("movie_id").distinct()
    untouched = current.join(touched, "movie_id", "left_anti")
    contested = current.join(touched, "movie_id", "left_semi")
    return untouched.unionByName(_best(contested.unionByName(fresh)))


def initial_cache(cache: DataFrame) -> DataFrame:
    """The valid cached payloads as the first snapshot."""
    return _best(valid_payloads(cache).where(F.col("movie_id").isNotNull()).select(
        "movie_id", "json", F.col("cached_at").cast("timestamp_ntz").alias("stored_at"),
        F.lit("cache").alias("origin")))


def run_cache_upsert(spark: SparkSession, cache: DataFrame, landing: str, table: str, checkpoint: str,
                     glob: str = "*.parquet", files_per_batch: int | None = None, on_batch=None) -> DataFrame:
    """Merge every fetch file that has arrived into the cache snapshots at ``table``.

    The first run seeds version -1 from ``cache``; later runs resume from
    ``checkpoint``.  Returns the latest snapshot.
    """
    if snapshots.latest(spark, table) is None:
        snapshots.write_version(initial_cache(cache), table, -1)
    fetches = stream_files(spark, landing, glob, files_per_batch=files_per_batch)
    empty = spark.createDataFrame([], CACHE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.upsert(batch, batch_id, table, empty, merge_fetches)
        if on_batch is not None:
            on_batch(batch_id)

    query = (fetches.writeStream.foreachBatch(write)
                    .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return snapshots.read_latest(spark, table)
