"""Per-title analytics over the whole table: summaries, series, runs and curves.

A title can hold a large share of all sessions, so nothing here windows over
raw session rows partitioned by title.  Rows are first aggregated per
(title, day[, state, city]); windows and joins then see at most one row per
calendar day (times states and cities) of a title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateia.operators.rankings import audience_by, top_k_per_group
from plateia.operators.series import daily_audience_sessions, moving_average


def _cell_totals(df: DataFrame) -> DataFrame:
    """Audience and sessions per (title, day, state, city): the pre-aggregate of this module."""
    return (df.groupBy("title", "day", "state", "city")
              .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))


def title_summary(df: DataFrame) -> DataFrame:
    """Run period, audience, sessions, mean per session and spread of every title."""
    cells = _cell_totals(df)
    agg = cells.groupBy("title").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("audience").alias("audience"),
        F.sum("sessions").alias("sessions"),
        F.countDistinct("day").alias("days"),
        F.countDistinct("state").alias("states"),
        F.countDistinct("state", "city").alias("cities"),
    )
    return agg.select("title", "first_day", "last_day", "audience", "sessions",
                      (F.col("audience").cast("double") / F.col("sessions")).alias("avg_audience"),
                      "days", "states", "cities")


def title_daily_series_all(df: DataFrame) -> DataFrame:
    """Audience and sessions per (title, day) with rows."""
    return daily_audience_sessions(df, "title")


def title_top_places_all(df: DataFrame, place: str, k: int = 7) -> DataFrame:
    """Each title's ``k`` places (``state`` or ``city``) with the largest audience."""
    ranked = top_k_per_group(audience_by(df, "title", place), "title", place, "audience", k)
    return ranked.select("title", "rank", place, "audience")


def title_moving_average_all(daily: DataFrame, n: int = 7) -> DataFrame:
    """Seven-row trailing mean of each title's daily audience."""
    return moving_average(daily.select("title", "day", "audience"), n, partition=["title"])


def cumulative_title_audience(daily: DataFrame) -> DataFrame:
    """Running audience of each title by day, and days since its first day."""
    upto = Window.partitionBy("title").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("title")
    return daily.select(
        "title", "day", "audience",
        F.coalesce(F.sum("audience").over(upto), F.lit(0)).cast("bigint").alias("cumulative"),
        F.datediff("day", F.min("day").over(whole)).cast("int").alias("day_number"),
    )


def _with_first_day(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate known-title rows per (title, day, keys) and attach each title's first day."""
    cells = (df.where(F.col("title").isNotNull() & F.col("day").isNotNull())
               .groupBy("title", "day", *keys)
               .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))
    return cells.withColumn("first_day", F.min("day").over(Window.partitionBy("title")))


def title_opening_week(df: DataFrame) -> DataFrame:
    """Audience, sessions and states of each title's first seven calendar days."""
    cells = _with_first_day(df, ["state"])
    opening = cells.where(F.col("day") <= F.date_add("first_day", 6))
    return (opening.groupBy("title", "first_day")
                   .agg(F.sum("audience").alias("opening_audience"),
                        F.sum("sessions").alias("opening_sessions"),
                        F.countDistinct("state").alias("opening_states")))


def title_release_curve(df: DataFrame) -> DataFrame:
    """Audience and sessions per week since each title's first day (week 0 first)."""
    cells = _with_first_day(df, [])
    week = F.floor(F.datediff("day", "first_day") / F.lit(7)).cast("int")
    return (cells.withColumn("week", week).groupBy("title", "week")
                 .agg(F.sum("audience").alias("audience"), F.sum("sessions").alias("sessions")))
