"""Short-term forecast of daily audience per state.

Model, per state: the recent level (mean daily audience over the last
``level_days``) times a weekday factor (the weekday's mean over the last
``history_days`` relative to the overall mean, shrunk half-way towards 1 to
damp noise), projected ``horizon`` days past the state's last day with data.
Days without sessions count as zero audience.  Everything is an aggregation
over per-(state, day) totals, so the cost grows with states times days, not
with sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.functions.columns import iso_weekday


def daily_audience_forecast(state_daily: DataFrame, history_days: int = 56, horizon: int = 28,
                            level_days: int = 28, weekday_weight: float = 0.5) -> DataFrame:
    """Forecast ``horizon`` days of audience per state: ``state, day, horizon, forecast``.

    ``state_daily`` holds ``state, day, audience`` totals (one row per day with data).
    """
    totals = state_daily.where(F.col("state").isNotNull() & F.col("day").isNotNull())
    last = totals.groupBy("state").agg(F.max("day").alias("last_day"))
    # Every calendar day of each state's history, zero where it had no sessions.
    calendar = last.select("state", "last_day", F.explode(
        F.sequence(F.date_sub("last_day", history_days - 1), F.col("last_day"))).alias("day"))
    history = (calendar.join(totals.select("state", "day", "audience"), ["state", "day"], "left")
                       .withColumn("audience", F.coalesce(F.col("audience"), F.lit(0)).cast("double"))
                       .withColumn("weekday", iso_weekday("day")))
    recent = F.datediff("last_day", "day") < level_days
    levels = history.groupBy("state", "last_day").agg(
        F.avg(F.when(recent, F.col("audience"))).alias("level"),
        F.avg("audience").alias("mean"))
    profile = history.groupBy("state", "weekday").agg(F.avg("audience").alias("weekday_mean"))
    future = levels.select("state", "last_day", "level", "mean",
                           F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    future = (future.withColumn("day", F.date_add("last_day", F.col("horizon")))
                    .withColumn("weekday", iso_weekday("day")))
    joined = future.join(profile, ["state", "weekday"], "left")
    factor = F.coalesce(F.try_divide(F.col("weekday_mean"), F.when(F.col("mean") > 0, F.col("mean"))),
                        F.lit(1.0))
    damped = F.lit(1.0 - weekday_weight) + F.lit(weekday_weight) * factor
    return joined.select("state", "day", F.col("horizon").cast("int").alias("horizon"),
                         (F.col("level") * damped).alias("forecast"))


