"""Data-quality reports on the raw session master, and its validation split.

Copies of a session are legal (two identical sessions both count); these
reports only measure the feed's defects so a team can assess it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateia.functions.columns import calendar_date, is_readable_start, session_day, whole_audience

START, TITLE, STATE, CITY, AUDIENCE, REPORTED = (
    "DT_INICIO_EXIBICAO", "TITULO_BRASIL", "UF_SALA_COMPLEXO", "MUNICIPIO_SALA_COMPLEXO",
    "PUBLICO", "DT_REGISTRO")

# White space at either end of a text (Unicode white space, not only ASCII).
PADDED_PATTERN = r"(?U)^\s|\s$"
DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _count_if(cond: Column, weight: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("bigint")


def _is_nan(c: Column) -> Column:
    return F.isnan(c)


def _is_infinite(c: Column) -> Column:
    return c.isin(float("inf"), float("-inf"))


def quality_profile(raw: DataFrame, lateness_days: int = 30) -> DataFrame:
    """One row of defect counts over the raw master.

    All measures but the copies come from one pass that shuffles nothing but
    counts; the copies are those of :func:`duplicate_sessions`.
    """
    n = F.lit(1)
    start, title, audience = F.col(START), F.col(TITLE), F.col(AUDIENCE)
    day = calendar_date(start)
    late = F.col(REPORTED).cast("timestamp_ntz") > (
        day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(lateness_days)))
    finite = audience.isNotNull() & ~_is_nan(audience) & ~_is_infinite(audience)
    copies = duplicate_sessions(raw).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    profile = raw.agg(
        F.sum(n).cast("bigint").alias("rows"),
        _count_if(start.isNull(), n).alias("null_day"),
        _count_if(start.rlike(DATE_ONLY_PATTERN), n).alias("date_only_day"),
        _count_if(start.isNotNull() & ~is_readable_start(start), n).alias("bad_day"),
        _count_if(title.isNull(), n).alias("null_title"),
        _count_if(title.rlike(PADDED_PATTERN), n).alias("padded_title"),
        _count_if(F.col(STATE).isNull(), n).alias("null_state"),
        _count_if(F.col(CITY).isNull(), n).alias("null_city"),
        _count_if(audience.isNull() | _is_nan(audience), n).alias("null_audience"),
        _count_if(audience == 0, n).alias("zero_audience"),
        _count_if(finite & (audience != F.floor(audience)), n).alias("fractional_audience"),
        _count_if(audience < 0, n).alias("negative_audience"),
        _count_if(F.coalesce(late, F.lit(False)), n).alias("late_reports"),
    )
    return profile.crossJoin(copies).select(*profile.columns[:-1], "duplicate_rows", "late_reports")


def duplicate_sessions(raw: DataFrame) -> DataFrame:
    """Rows occurring two or more times (all columns equal, NULL equal to NULL), with copies.

    Only rows whose hash occurs again are grouped on all their columns, so that
    tasks hold a number per row of their input and not the row.
    """
    hashed = raw.withColumn("_hash", F.xxhash64(*raw.columns))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_hash")
    return (hashed.join(again.hint("shuffle_hash"), "_hash", "left_semi")
                  .groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") >= 2))


def city_namesakes(raw: DataFrame) -> DataFrame:
    """City names used in two or more states, with those states and all their sessions."""
    pairs = (raw.where(F.col(CITY).isNotNull())
                .groupBy(F.col(CITY).alias("city"), F.col(STATE).alias("state"))
                .agg(F.count(F.lit(1)).alias("n")))
    agg = pairs.groupBy("city").agg(
        F.sort_array(F.collect_set("state")).alias("states"),
        F.sum("n").alias("sessions"))
    return (agg.withColumn("n_states", F.size("states").cast("int"))
               .where(F.col("n_states") >= 2)
               .select("city", "n_states", "states", "sessions"))


def normalized_title(title: Column) -> Column:
    """Title with outer white space removed, inner runs made one space, upper-cased."""
    inner = F.regexp_replace(title, r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(inner, r"^ | $", ""))


def title_variants(raw: DataFrame) -> DataFrame:
    """Titles that differ only in letter case or white space, grouped by normal form."""
    per_title = (raw.where(F.col(TITLE).isNotNull())
                    .groupBy(F.col(TITLE).alias("title")).agg(F.count(F.lit(1)).alias("n")))
    agg = (per_title.groupBy(normalized_title(F.col("title")).alias("norm"))
                    .agg(F.sort_array(F.collect_list("title")).alias("variants"),
                         F.sum("n").alias("sessions")))
    return agg.where(F.size("variants") >= 2)


def rejection_reason(raw: DataFrame) -> Column:
    """'day' for an unreadable session start, else 'audience' for NaN, infinite or
    negative admissions, else NULL (the row passes)."""
    start, audience = F.col(START), F.col(AUDIENCE)
    bad_day = start.isNotNull() & ~is_readable_start(start)
    bad_audience = audience.isNotNull() & (_is_nan(audience) | _is_infinite(audience) | (audience < 0))
    return F.when(bad_day, F.lit("day")).when(bad_audience, F.lit("audience"))


def quarantined(raw: DataFrame) -> DataFrame:
    """Rejected rows with their reason and raw start, title and admissions."""
    return (raw.withColumn("reason", rejection_reason(raw)).where(F.col("reason").isNotNull())
               .select("reason", START, TITLE, F.col(AUDIENCE).cast("double").alias(AUDIENCE)))


def passing_canonical(raw: DataFrame) -> DataFrame:
    """Canonical rows of every row that passes validation."""
    kept = raw.where(rejection_reason(raw).isNull())
    return kept.select(F.col(TITLE).alias("title"), session_day(START).alias("day"),
                       F.col(STATE).alias("state"), F.col(CITY).alias("city"),
                       whole_audience(AUDIENCE).alias("audience"))
