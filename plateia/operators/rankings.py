"""Group-and-rank operators: the dashboard's top-k bar charts and pies.

One helper serves all rankings: aggregate per key (Spark runs a partial
aggregate before the shuffle, so a title holding a tenth of all rows costs one
row per map task), order by the measure with NULLs last, break ties by the key
ascending with NULLs last, keep ``k`` and number them.  ``orderBy().limit(k)``
plans as ``TakeOrderedAndProject``: every map task keeps its own top ``k`` and
only those reach the final merge, so the rank window sees ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateia.functions.columns import round2_half_even


def _order(measure: str, keys: list[str], ascending: bool) -> list[Column]:
    first = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(agg: DataFrame, keys: list[str] | str, measure: str, k: int,
          ascending: bool = False) -> DataFrame:
    """Keep the first ``k`` rows of an aggregate and add ``rank`` (1..k) in front."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = _order(measure, keys, ascending)
    kept = agg.orderBy(*order).limit(k)
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in agg.columns])


def top_k_per_group(agg: DataFrame, group: list[str] | str, keys: list[str] | str,
                    measure: str, k: int, ascending: bool = False) -> DataFrame:
    """Top ``k`` rows of an aggregate within each group, with ``rank`` per group.

    The rank filter is planned as a per-partition group limit before the
    shuffle, so each group contributes at most ``k`` rows per map task.
    """
    group = [group] if isinstance(group, str) else list(group)
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*group).orderBy(*_order(measure, keys, ascending))
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= k))


def audience_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum of audience (NULL when every audience is NULL) per key."""
    return df.groupBy(*keys).agg(F.sum("audience").alias("audience"))


def audience_per_session(df: DataFrame, key: str = "title") -> DataFrame:
    """Sessions and audience per session per key.

    ``avg_audience`` divides the sum of known audiences by *all* sessions, so a
    session with unknown audience lowers the mean (1, NULL, 4 gives 5/3).
    """
    return (df.groupBy(key)
              .agg(F.count(F.lit(1)).alias("sessions"), F.sum("audience").alias("_sum"))
              .select(key, "sessions",
                      (F.col("_sum").cast("double") / F.col("sessions")).alias("avg_audience")))


def top_titles_by_audience(df: DataFrame, k: int = 10) -> DataFrame:
    """Titles with the largest total audience: ``rank, title, audience``."""
    return top_k(audience_by(df, "title"), "title", "audience", k)


def top_titles_by_sessions(df: DataFrame, k: int = 10) -> DataFrame:
    """Titles with the most sessions (rows): ``rank, title, sessions``."""
    agg = df.groupBy("title").agg(F.count(F.lit(1)).alias("sessions"))
    return top_k(agg, "title", "sessions", k)


def top_titles_by_average(df: DataFrame, k: int = 10) -> DataFrame:
    """Titles with the highest audience per session; ranked unrounded, shown to 2 decimals."""
    agg = audience_per_session(df).select("title", "avg_audience")
    ranked = top_k(agg, "title", "avg_audience", k)
    return ranked.select("rank", "title", round2_half_even("avg_audience").alias("avg_audience"))


def bottom_titles_by_average(df: DataFrame, k: int = 5) -> DataFrame:
    """Titles with the lowest audience per session: ``rank, title, sessions, avg_audience``."""
    return top_k(audience_per_session(df), "title", "avg_audience", k, ascending=True)


def top_cities(df: DataFrame, k: int = 5) -> DataFrame:
    """Cities by total audience, grouped by name alone (namesakes merge)."""
    return top_k(audience_by(df, "city"), "city", "audience", k)


def top_states(df: DataFrame, k: int = 7) -> DataFrame:
    """States by total audience."""
    return top_k(audience_by(df, "state"), "state", "audience", k)


def with_share(top: DataFrame, measure: str = "audience") -> DataFrame:
    """Each row's fraction of the rows' combined measure (the pie-chart share).

    Meant for an already limited ranking: the window sees only its ``k`` rows.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return top.withColumn("share", F.try_divide(F.col(measure).cast("double"),
                                                F.when(total != 0, total.cast("double"))))


def top_exhibitors(df: DataFrame, k: int = 10) -> DataFrame:
    """Exhibitor companies by total audience; ``df`` carries an ``exhibitor`` column."""
    agg = (df.groupBy("exhibitor")
             .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))
    return top_k(agg, "exhibitor", "audience", k)


def share_within(df: DataFrame, group: str, key: str) -> DataFrame:
    """Audience per (group, key) and its share of the group's audience.

    The group total is a window over the already aggregated (group, key) rows,
    so it sees one row per key, never raw sessions.
    """
    agg = audience_by(df, group, key)
    total = F.sum("audience").over(Window.partitionBy(group))
    return agg.withColumn("share", F.try_divide(F.col("audience").cast("double"),
                                                F.when(total != 0, total.cast("double"))))


def top_complexes(df: DataFrame, k: int = 10) -> DataFrame:
    """Cinemas (complexes) by total audience: ``rank, complex_id, complex, state, city, audience, sessions``.

    A complex is identified by its registry id; its name and place are taken
    from its rows (the largest value, to be deterministic when a feed spells
    them differently).
    """
    agg = (df.where(F.col("complex_id").isNotNull()).groupBy("complex_id")
             .agg(F.max("complex").alias("complex"), F.max("state").alias("state"),
                  F.max("city").alias("city"), F.sum("audience").alias("audience"),
                  F.count(F.lit(1)).alias("sessions")))
    return top_k(agg, "complex_id", "audience", k)


def exhibitor_title_mix(df: DataFrame, home_country: str = "BRASIL") -> DataFrame:
    """Per exhibitor: audience, home-country audience and share, distinct titles, sessions.

    ``df`` carries ``exhibitor``, ``title``, ``country`` and ``audience``.
    """
    home = F.col("country") == F.lit(home_country)
    agg = df.groupBy("exhibitor").agg(
        F.sum("audience").alias("audience"),
        F.coalesce(F.sum(F.when(home, F.col("audience"))), F.lit(0)).alias("home_audience"),
        F.countDistinct("title").alias("titles"),
        F.count(F.lit(1)).alias("sessions"))
    share = F.try_divide(F.col("home_audience").cast("double"),
                         F.when(F.col("audience") != 0, F.col("audience").cast("double")))
    return agg.select("exhibitor", "audience", "home_audience", share.alias("home_share"), "titles", "sessions")
