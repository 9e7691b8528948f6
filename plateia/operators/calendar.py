"""Calendar views of the session table: per state and day, month, weekday and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.functions.columns import iso_weekday, month_start
from plateia.operators.rankings import top_k_per_group
from plateia.operators.series import daily_audience_sessions


def state_daily_audience(df: DataFrame) -> DataFrame:
    """Audience and sessions per (state, day)."""
    return daily_audience_sessions(df, "state")


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("day").isNotNull()).withColumn("month", month_start("day"))


def monthly_audience_by_state(df: DataFrame) -> DataFrame:
    """Audience, sessions and distinct titles per (state, month)."""
    return (_dated(df).groupBy("state", "month")
                      .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions"),
                           F.countDistinct("title").alias("titles")))


def audience_rollup_state_city(df: DataFrame) -> DataFrame:
    """Audience and sessions per (state, city), per state and overall, in one result.

    ``grouping_id`` tells the levels apart, so a NULL city of the data is never
    mistaken for the per-state subtotal.  The overall row is there even when no
    session is: a row that counts for no session takes part in the rollup.
    """
    nothing = df.sparkSession.range(0, 1, 1, 1).select(F.lit(0).alias("_sessions"))
    rows = df.select("state", "city", "audience", F.lit(1).alias("_sessions")).unionByName(nothing, allowMissingColumns=True)
    agg = (rows.rollup("state", "city")
               .agg(F.sum("audience").alias("audience"), F.sum("_sessions").alias("sessions"),
                    F.grouping_id().alias("_gid"))
               .where((F.col("sessions") > 0) | (F.col("_gid") == 3)))
    level = (F.when(F.col("_gid") == 0, F.lit("city"))
              .when(F.col("_gid") == 1, F.lit("state")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "state", "city", "audience", "sessions")


def monthly_top_titles(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the largest audience in every calendar month."""
    agg = (_dated(df).groupBy("month", "title")
                     .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))
    ranked = top_k_per_group(agg, "month", "title", "audience", k)
    return ranked.select("month", "rank", "title", "audience", "sessions")


def weekday_profile(df: DataFrame) -> DataFrame:
    """Sessions, audience and audience per session by ISO weekday (1 Monday .. 7 Sunday)."""
    agg = (df.where(F.col("day").isNotNull()).groupBy(iso_weekday("day").alias("weekday"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum("audience").alias("audience")))
    return agg.withColumn("avg_audience", F.col("audience").cast("double") / F.col("sessions"))


def year_over_year_monthly(df: DataFrame) -> DataFrame:
    """Monthly audience beside the same month a year earlier, and the growth between them."""
    monthly = _dated(df).groupBy("month").agg(F.sum("audience").alias("audience"))
    prior = monthly.select(F.add_months("month", 12).alias("month"),
                           F.col("audience").alias("prior_audience"))
    joined = monthly.join(prior, "month", "left")
    growth = F.try_divide(F.col("audience").cast("double"),
                          F.when(F.col("prior_audience") != 0, F.col("prior_audience").cast("double"))) - 1
    return joined.select("month", "audience", "prior_audience", growth.alias("growth"))


def late_reports(df: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Sessions, late reports and the largest reporting delay per month.

    ``df`` carries ``day`` and the report time ``reported``; the delay is
    measured from midnight of the session's day.
    """
    delay = F.timestamp_diff("SECOND", F.col("day").cast("timestamp_ntz"),
                             F.col("reported").cast("timestamp_ntz"))
    latest = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(lateness_days))
    rows = _dated(df).withColumn("_delay", delay)
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("reported").cast("timestamp_ntz") > latest, True)).alias("late"),
        F.max("_delay").alias("_max_delay"),
    )
    return agg.select("month", "sessions", "late",
                      (F.col("late").cast("double") / F.col("sessions")).alias("late_share"),
                      F.floor(F.col("_max_delay") / F.lit(86400)).cast("bigint").alias("max_delay_days"))


def national_share_by_year(df: DataFrame, home_country: str = "BRASIL") -> DataFrame:
    """Per calendar year: audience and sessions, and the share of audience of home-country films.

    ``df`` carries ``day``, ``audience`` and ``country`` (the film's country).
    """
    home = F.col("country") == F.lit(home_country)
    agg = (df.where(F.col("day").isNotNull())
             .groupBy(F.year("day").alias("year"))
             .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions"),
                  F.sum(F.when(home, F.col("audience"))).alias("home_audience")))
    share = F.try_divide(F.coalesce(F.col("home_audience"), F.lit(0)).cast("double"),
                         F.when(F.col("audience") != 0, F.col("audience").cast("double")))
    return agg.select("year", "audience", "sessions", F.coalesce("home_audience", F.lit(0)).alias("home_audience"),
                      share.alias("home_share"))


def session_time_profile(df: DataFrame) -> DataFrame:
    """Sessions, audience and audience per session by state and hour of the session start.

    ``df`` carries ``state``, ``audience`` and ``start`` (the raw start text);
    rows whose start has no time of day are left out.
    """
    hour = F.when(F.length("start") == 19, F.substring("start", 12, 2).try_cast("int"))
    agg = (df.where(hour.isNotNull()).groupBy("state", hour.alias("hour"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum("audience").alias("audience")))
    return agg.withColumn("avg_audience", F.col("audience").cast("double") / F.col("sessions"))
