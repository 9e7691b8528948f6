"""Delivered sources as tables of their own, with typed columns.

Sources with the same columns and types share a layout and are written by one job, each
to a folder of its own.  The kind of a column follows from all of its values, so that a
later reader needs no guessing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.plans.ingest import decode_all, known_values, stored_names
from plateia.session import work_path
from plateia.sources import drops

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
WHOLE = r"^\s*[+-]?\d+\s*$"
#: Kinds of the types that JSON, workbook and Parquet values are stored in.
KINDS = {"timestamp": "timestamp", "date": "timestamp", "boolean": "boolean", "array": "array", "string": "text"}


def value_kind(fmt: Column, stored: Column, value: Column) -> Column:
    """Kind of one value: CSV text by what it looks like, all others by their stored type."""
    looks = (F.when(value.rlike(NUMBER), "number").when(F.lower(value).isin("true", "false"), "boolean").otherwise("text"))
    known = F.when(stored.rlike("int|double|float|decimal"), "number")
    for name, kind in KINDS.items():
        known = known.when(stored == name, kind)
    return F.when(value.isNotNull(), F.when(fmt == "csv", looks).otherwise(known.otherwise("text")))


def profile_columns(records: DataFrame, status: DataFrame) -> DataFrame:
    """``source_id, column_name, row_count, filled, kind, total, stored_type`` of every column of sources with rows."""
    cells = (records.select("source_id", "format", F.explode(F.arrays_zip(
        F.map_keys("fields").alias("name"), F.map_values("fields").alias("value"), F.map_values("types").alias("type"))).alias("cell"))
        .select("source_id", "format", "cell.*"))
    value = F.when(~F.col("type").isin("double", "float") | (F.lower("value") != "nan"), F.col("value"))
    cells = cells.withColumn("value", value)
    cells = cells.withColumn("kind", value_kind(F.col("format"), F.col("type"), F.col("value")))
    whole = F.col("value").rlike(WHOLE)
    found = cells.groupBy("source_id", F.col("name").alias("column_name")).agg(
        F.count("value").alias("filled"), F.min("kind").alias("least"), F.max("kind").alias("most"),
        F.min(whole).alias("whole"), F.max(F.length(F.trim("value"))).alias("longest"),
        F.sum(F.when(F.col("kind") == "number", F.trim("value").try_cast("double"))).alias("total"))
    written = status.where("rows > 0 and error is null")
    # A header can name columns without a single value.
    named = written.select("source_id", F.explode("columns").alias("column_name"))
    every = named.unionByName(found.select("source_id", "column_name")).distinct()
    kind = F.when(F.col("least") == F.col("most"), F.col("least")).when(F.col("filled") > 0, "text")
    number = (F.when(F.col("whole") & (F.col("longest") <= 18), "bigint")
               .when(F.col("whole") & (F.col("longest") <= 38), "decimal(38,0)").otherwise("double"))
    stored = (F.when(F.col("kind") == "number", number).when(F.col("kind") == "timestamp", "timestamp_ntz")
               .when(F.col("kind") == "array", "array<string>").when(F.col("kind") == "boolean", "boolean").otherwise("string"))
    return (every.join(found, ["source_id", "column_name"], "left").join(written.select("source_id", "rows"), "source_id")
                 .withColumn("kind", kind)
                 .select("source_id", "column_name", F.col("rows").alias("row_count"), F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
                         "kind", F.when(F.col("kind") == "number", F.col("total")).alias("total"), stored.alias("stored_type")))


def typed(name: str, kind: str) -> Column:
    """A field's values in the type that its column is stored in."""
    value = F.col("fields").getItem(name)
    if kind == "string":
        return value
    return F.from_json(value, kind) if kind.startswith("array") else F.trim(value).try_cast(kind)


def source_key(source_id: Column) -> Column:
    """Folder name of a source."""
    return F.substring(F.sha2(source_id, 256), 1, 20)


def store_typed(records: DataFrame, columns: DataFrame, out: str) -> None:
    """Write each source to ``out/tables/layout=<id>/source_key=<key>``, and the list of columns to ``out/columns``.

    The layouts (names and types, no rows) are listed where the job starts.
    """
    spark = records.sparkSession
    layouts = columns.groupBy("source_id").agg(F.sort_array(F.collect_list(F.struct("column_name", "stored_type"))).alias("columns"))
    layouts = layouts.withColumn("layout", F.substring(F.sha2(F.to_json("columns"), 256), 1, 20))
    columns.join(layouts.select("source_id", "layout"), "source_id").write.parquet(f"{out}/columns")
    dealt = records.join(layouts.select("source_id", "layout"), "source_id").withColumn("source_key", source_key(F.col("source_id")))
    dealt.hint("rebalance", "layout").write.partitionBy("layout").parquet(f"{out}/records")
    for layout, names in layouts.select("layout", "columns").distinct().collect():
        stored = stored_names([name for name, _ in names], ("source_key",))
        rows = spark.read.schema(dealt.drop("layout").schema).parquet(f"{out}/records/layout={layout}")
        (rows.select("source_key", *[typed(name, kind).alias(stored[name], metadata={"name": name}) for name, kind in names])
             .hint("rebalance", "source_key").write.partitionBy("source_key").parquet(f"{out}/tables/layout={layout}"))


def read_source(spark: SparkSession, out: str, source_id: str) -> DataFrame:
    """The table of one source."""
    known = spark.read.parquet(f"{out}/columns").where(F.col("source_id") == source_id)
    layout, key = known.select("layout", source_key(F.col("source_id"))).first()
    return spark.read.parquet(f"{out}/tables/layout={layout}/source_key={key}")


def typed_source_tables_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store every delivered source as a typed table, and list its columns with their kind, fill and total."""
    out = out or work_path(spark, "typed-sources")
    records, status = decode_all(drops.read_drop_files(spark, data_dir))
    records = known_values(records)
    store_typed(records, profile_columns(records, status), out)
    return spark.read.parquet(f"{out}/columns").drop("stored_type", "layout")
