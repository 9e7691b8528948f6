"""Picker lists and period bounds of the dashboard's sidebar.

The sorted lists are dimension-sized (distinct titles, states or cities), not
session-sized: the distinct step runs as a partial + final aggregate.  Their
positions are numbered without gathering the list in one task: the values are
range-partitioned and sorted, each partition numbers its own rows, and a
partition's offset is the count of all rows in the partitions before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateia.functions.columns import period_label
from plateia import versions
from plateia.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, *order) -> DataFrame:
    """Add ``position`` (1-based) in the given total order, distributed.

    Rows are range-partitioned and sorted within partitions, then
    checkpointed so that partition boundaries and row order are fixed.
    ``monotonically_increasing_id`` then holds (partition, row-in-partition);
    the per-partition counts (one row per partition) give each partition's
    offset.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ids = ranged.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright("_id", 33))
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the ranged data: a size bounded by the partition count.
    numbered = ids.join(F.broadcast(offsets), "_part")
    local = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return numbered.withColumn("position", (F.col("_offset") + local + 1).cast("bigint")).drop(
        "_id", "_part", "_offset")


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (NULL once), ascending by code point with NULL
    last, with 1-based ``position``."""
    return number_rows(df.select(column).distinct(), F.col(column).asc_nulls_last())


def distinct_titles(df: DataFrame) -> DataFrame:
    """Every distinct title of the table: ``title, position``."""
    return sorted_distinct(df.select("title"), "title")


def distinct_states(df: DataFrame) -> DataFrame:
    """Every distinct state code of the table: ``state, position``."""
    return sorted_distinct(df.select("state"), "state")


def cities_for_states(df: DataFrame, states: list[str] | tuple[str, ...]) -> DataFrame:
    """Distinct cities of the chosen states: ``city, position``; no states gives no rows."""
    if not states:
        return sorted_distinct(df.select("city").where(F.lit(False)), "city")
    return sorted_distinct(df.where(F.col("state").isin(list(states))).select("city"), "city")


def date_bounds(df: DataFrame) -> DataFrame:
    """First and last day over the whole table: ``min_date, max_date``."""
    return df.agg(F.min("day").alias("min_date"), F.max("day").alias("max_date"))


def default_period(bounds: DataFrame, today: dt.date | str) -> DataFrame:
    """From the first of the month to the earlier of ``today`` and the last day with data."""
    today = dt.date.fromisoformat(str(today)[:10]) if not isinstance(today, dt.date) else today
    end = F.least(F.lit(today), F.col("max_date"))
    end = F.when(F.col("max_date").isNotNull(), end)
    return bounds.select(F.trunc(end, "month").alias("start"), end.alias("end"))


def title_run_periods(df: DataFrame) -> DataFrame:
    """Each title's first and last session day and the period label shown beside it."""
    return (df.groupBy("title")
              .agg(F.min("day").alias("min_date"), F.max("day").alias("max_date"))
              .withColumn("label", period_label("min_date", "max_date")))


def most_shown_title(df: DataFrame) -> DataFrame:
    """One row: the title with the most rows (ties to the smallest by code point)."""
    return (df.where(F.col("title").isNotNull()).groupBy("title").count()
              .orderBy(F.col("count").desc(), F.col("title").asc()).limit(1)
              .select("title"))


# CSV dialect of the stored title dictionary: quotes doubled, NULL as an empty
# field (Spark writes the empty string as "" and reads it back as empty).
_DICTIONARY_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                   "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false"}
DICTIONARY_SCHEMA = "title string, position bigint"


def store_title_dictionary(titles: DataFrame, path: str) -> None:
    """Store the numbered title list as CSV (header ``title,position``) as a new version at ``path``."""
    writer = titles.select("title", "position").write.mode("errorifexists").options(**_DICTIONARY_CSV)
    versions.write_next(titles.sparkSession, path, writer.csv)


def has_title_dictionary(spark, path: str) -> bool:
    return versions.latest(spark, path) is not None


# Marker for a quoted empty field while reading; it cannot occur in a title.
_EMPTY_MARK = "\u0000"


def read_title_dictionary(spark, path: str) -> DataFrame:
    """Read the latest stored title list back, exactly as written (empty title and NULL kept apart)."""
    df = (spark.read.schema(DICTIONARY_SCHEMA).options(**_DICTIONARY_CSV)
               .option("emptyValue", _EMPTY_MARK).csv(versions.latest_path(spark, path)))
    return df.withColumn("title", F.when(F.col("title") == _EMPTY_MARK, F.lit("")).otherwise(F.col("title")))
