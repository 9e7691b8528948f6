"""Whole-page jobs: the overview page for one filter context, and the
drill-down page for every title at once.

Both pages reduce the session rows once.  The filtered rows are reduced to
per-(title, day, state, city) cells with their audience and session counts,
and the cells are checkpointed for this one call: every panel re-aggregates the
same stored cells, so the page costs one scan and one shuffle of the sessions
however many panels it has, and the next call reads the table anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateia.functions.columns import day_label, period_label, round2_half_even
from plateia.operators import enrich
from plateia.operators.filters import FilterContext
from plateia.operators.rankings import top_k, top_k_per_group
from plateia.operators.series import moving_average, moving_average_extrema
from plateia.plans.common import PERIOD_END, PERIOD_START, canonical_rows, period_rows
from plateia.session import ensure_checkpoint_dir
from plateia.sources.tables import read_table

PANEL_SCHEMA = ["panel", "rank", "key", "value", "extra", "label"]


def cells(rows: DataFrame) -> DataFrame:
    """Audience (sum, NULL when all unknown) and sessions per (title, day, state, city)."""
    return (rows.groupBy("title", "day", "state", "city")
                .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))


def shared_cells(rows: DataFrame) -> DataFrame:
    """The cells of ``rows``, checkpointed so that every panel reads the same ones."""
    ensure_checkpoint_dir(rows.sparkSession)
    return cells(rows).checkpoint()


def _by(c: DataFrame, *keys: str) -> DataFrame:
    return c.groupBy(*keys).agg(F.sum("audience").alias("audience"), F.sum("sessions").alias("sessions"))


def _panel(df: DataFrame, name: str, rank: Column | None, key: Column, value: Column,
           extra: Column | None = None, label: Column | None = None) -> DataFrame:
    none = F.lit(None)
    return df.select(F.lit(name).alias("panel"),
                     (rank if rank is not None else none).cast("int").alias("rank"),
                     key.cast("string").alias("key"),
                     value.cast("double").alias("value"),
                     (extra if extra is not None else none).cast("double").alias("extra"),
                     (label if label is not None else none).cast("string").alias("label"))


def overview_panels(c: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every plotted value of the overview page, one row per value."""
    titles = _by(c, "title").withColumn(
        "avg_audience", F.col("audience").cast("double") / F.col("sessions"))
    top_aud = top_k(titles.select("title", "audience"), "title", "audience", 10)
    top_ses = top_k(titles.select("title", "sessions"), "title", "sessions", 10)
    top_avg = top_k(titles.select("title", "avg_audience"), "title", "avg_audience", 10)
    bottom = top_k(titles.select("title", "sessions", "avg_audience"), "title", "avg_audience", 5,
                   ascending=True)
    cities = top_k(_by(c, "city").select("city", "audience"), "city", "audience", 5)
    total = F.sum("audience").over(Window.partitionBy())
    cities = cities.withColumn("share", F.try_divide(F.col("audience").cast("double"),
                                                     F.when(total != 0, total.cast("double"))))
    states = _by(c, "state").select("state", "audience")
    every = Window.partitionBy()
    state_map = (states.withColumn("range_low", F.min("audience").over(every))
                       .withColumn("range_high", F.percentile(F.col("audience").cast("double"),
                                                              F.lit(0.9)).over(every))
                       .join(shapes.select(F.col("sigla").alias("state")), "state", "inner"))
    daily = moving_average(_by(c, "day").where(F.col("day").isNotNull()).select("day", "audience"), 7)
    daily = daily.withColumn("rank", F.row_number().over(Window.orderBy("day")))
    ext = moving_average_extrema(daily.select("day", "moving_avg"))
    extrema = ext.select(F.explode(F.array(
        F.struct(F.lit("low").alias("k"), F.col("low").alias("v"), F.col("low_day").alias("d")),
        F.struct(F.lit("high").alias("k"), F.col("high").alias("v"), F.col("high_day").alias("d")),
    )).alias("e"))
    parts = [
        _panel(top_aud, "top_audience", F.col("rank"), F.col("title"), F.col("audience")),
        _panel(top_ses, "top_sessions", F.col("rank"), F.col("title"), F.col("sessions")),
        _panel(top_avg, "top_average", F.col("rank"), F.col("title"), round2_half_even("avg_audience")),
        _panel(bottom, "bottom_average", F.col("rank"), F.col("title"), F.col("avg_audience"),
               F.col("sessions")),
        _panel(cities, "top_cities", F.col("rank"), F.col("city"), F.col("audience"), F.col("share")),
        _panel(state_map, "state_map", None, F.col("state"), F.col("audience")),
        _panel(daily, "daily", F.col("rank"), F.date_format("day", "yyyy-MM-dd"), F.col("audience"),
               F.col("moving_avg")),
        _panel(extrema, "ma_extrema", None, F.col("e.k"), F.col("e.v"), None,
               F.date_format("e.d", "yyyy-MM-dd")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overview_panels_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                        title: str | None = None, states=(), cities=()) -> DataFrame:
    """All numbers of the overview page for one filter context, in one job."""
    ctx = FilterContext(start, end, title, tuple(states or ()), tuple(cities or ()))
    filtered = ctx.apply(period_rows(spark, data_dir, start, end))
    shapes = read_table(spark, data_dir, "state_shapes")
    return overview_panels(shared_cells(filtered), shapes)


def title_drilldown(c: DataFrame, cards: DataFrame, k: int = 7) -> DataFrame:
    """Drill-down rows of every title: run period, film card, daily series, top places.

    Long format, one row per shown value: ``title, section, rank, key, value,
    extra, label``.  The card is one row whose label is the card as JSON.
    """
    known = c.where(F.col("title").isNotNull())
    daily = _by(known.where(F.col("day").isNotNull()), "title", "day")
    run = daily.groupBy("title").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    states = top_k_per_group(_by(known, "title", "state"), "title", "state", "audience", k)
    places = top_k_per_group(_by(known, "title", "city"), "title", "city", "audience", k)
    daily = daily.withColumn("rank", F.row_number().over(Window.partitionBy("title").orderBy("day")))
    card_json = F.to_json(F.struct("heading", "overview", "vote_average", "vote_count",
                                   "runtime_label", "poster_url"))
    none = F.lit(None)

    def rows(df, section, rank, key, value, extra, label):
        return df.select("title", F.lit(section).alias("section"), rank.cast("int").alias("rank"),
                         key.cast("string").alias("key"), value.cast("double").alias("value"),
                         extra.cast("double").alias("extra"), label.cast("string").alias("label"))

    parts = [
        rows(run, "run", none, F.date_format("first", "yyyy-MM-dd"), none, none,
             period_label("first", "last")),
        rows(cards, "card", none, F.col("movie_id"), F.col("vote_average"), F.col("vote_count"), card_json),
        rows(daily, "daily", F.col("rank"), F.date_format("day", "yyyy-MM-dd"), F.col("audience"),
             F.col("sessions"), day_label("day")),
        rows(states, "top_states", F.col("rank"), F.col("state"), F.col("audience"), none, none),
        rows(places, "top_cities", F.col("rank"), F.col("city"), F.col("audience"), none, none),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def title_drilldown_job(spark: SparkSession, data_dir: str, start=None, end=None,
                        poster_base: str = enrich.DEFAULT_POSTER_BASE) -> DataFrame:
    """The drill-down page of every title at once, over the period; without ``start``, over all dated sessions."""
    from plateia.plans.catalogue import film_cards_job

    rows = (canonical_rows(spark, data_dir).where(F.col("day").isNotNull()) if start is None
            else period_rows(spark, data_dir, start, end))
    c = shared_cells(rows)
    return title_drilldown(c, film_cards_job(spark, data_dir, poster_base))
