"""Daily series, trailing moving averages and their extremes.

The moving average spans seven *rows* of the daily series, not seven calendar
days: days without sessions are skipped, and nothing before the period is
seen.  Windows run on aggregated series (one row per day, or per title and
day), never on raw sessions; a series is bounded by the number of calendar
days, whatever the number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateia.functions.columns import day_label


def daily_audience(df: DataFrame) -> DataFrame:
    """Total audience per day that has sessions: ``day, audience``."""
    return df.where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("audience").alias("audience"))


def daily_audience_sessions(df: DataFrame, *keys: str) -> DataFrame:
    """Audience and sessions per (keys, day) that has rows."""
    return (df.where(F.col("day").isNotNull())
              .groupBy(*keys, "day")
              .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))


def title_daily_series(df: DataFrame) -> DataFrame:
    """Per day of the (already title-filtered) rows: ``day, audience, sessions, day_label``."""
    return daily_audience_sessions(df).withColumn("day_label", day_label("day"))


def moving_average(series: DataFrame, n: int = 7, partition: list[str] | None = None,
                   value: str = "audience") -> DataFrame:
    """Trailing mean over ``n`` rows in day order, per partition when given.

    NULL unless ``n`` rows exist and all ``n`` values are known; the mean is
    their sum divided by ``n``.
    """
    w = Window.orderBy("day") if not partition else Window.partitionBy(*partition).orderBy("day")
    w = w.rowsBetween(-(n - 1), 0)
    full = (F.count(F.lit(1)).over(w) == n) & (F.count(value).over(w) == n)
    return series.withColumn("moving_avg",
                             F.when(full, F.sum(value).over(w).cast("double") / F.lit(float(n))))


def moving_average_extrema(ma: DataFrame) -> DataFrame:
    """Lowest and highest non-NULL moving average with their days (earliest day on ties).

    One row, or no row when no moving average is known.
    """
    known = ma.where(F.col("moving_avg").isNotNull())
    agg = known.agg(
        F.min("moving_avg").alias("low"),
        F.min_by("day", F.struct(F.col("moving_avg"), F.col("day"))).alias("low_day"),
        F.max("moving_avg").alias("high"),
        F.min_by("day", F.struct(-F.col("moving_avg"), F.col("day"))).alias("high_day"),
    )
    return agg.where(F.col("low").isNotNull())


def moving_average_panel(ma: DataFrame) -> DataFrame:
    """The moving-average series with its lowest and highest days marked and labelled."""
    every = Window.partitionBy()
    known = F.col("moving_avg").isNotNull()
    low_day = F.min_by(F.when(known, F.col("day")),
                       F.when(known, F.struct(F.col("moving_avg"), F.col("day")))).over(every)
    high_day = F.min_by(F.when(known, F.col("day")),
                        F.when(known, F.struct(-F.col("moving_avg"), F.col("day")))).over(every)
    marked = (ma.withColumn("is_low", F.coalesce(F.col("day") == low_day, F.lit(False)))
                .withColumn("is_high", F.coalesce(F.col("day") == high_day, F.lit(False))))
    label = (F.when(F.col("is_low"), F.concat(F.lit("Mín "), F.rint("moving_avg").cast("bigint").cast("string")))
              .when(F.col("is_high"), F.concat(F.lit("Máx "), F.rint("moving_avg").cast("bigint").cast("string"))))
    return marked.withColumn("label", label)
