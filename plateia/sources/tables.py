"""Stored side tables of a data folder, read with their declared schemas.

Declaring the schema spares Spark a footer-inference job per read and pins
the types the operators rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateia.session import is_folder, table_path

# Column types of the side tables next to the session master.
SCHEMAS = {
    "drop_files": "path string, modificationTime timestamp_ntz, length bigint, content binary",
    "ingest_manifest": ("source_id string, format string, status string, row_count bigint, error string, "
                        "loaded_at timestamp_ntz"),
    "title_search": "title string, searched_at timestamp_ntz, results array<struct<id: bigint, popularity: double>>",
    "payload_cache": "movie_id bigint, json string, cached_at timestamp_ntz",
    "payload_fetches": "movie_id bigint, json string, fetched_at timestamp_ntz",
    "state_shapes": "sigla string, geometry string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A side table of ``data_dir`` (its declared schema when known)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_files(spark: SparkSession, landing: str, glob: str = "*.parquet", schema=None,
                 files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``landing`` named by ``glob``, as a stream (by default with the schema they have).

    A ``glob`` that names a folder, as a table stored in several files is,
    streams every file in that folder.
    """
    names = {"pathGlobFilter": glob}
    if is_folder(spark, f"{landing}/{glob}"):
        landing, names = f"{landing}/{glob}", {}
    reader = spark.readStream.schema(schema or spark.read.options(**names).parquet(landing).schema).options(**names)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
