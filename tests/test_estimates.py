"""Approximate statistics stay inside their stated error bounds; the forecast
beats a naive baseline on held-out weeks; film groups equal a union-find."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plateia.operators import components, forecast
from plateia.plans import quality
from plateia.session import table_path


def _exact(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "exhibitions")).toPandas()


def test_components_equal_union_find(spark, odd):
    raw = _exact(spark, odd)
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, c in raw[["TITULO_BRASIL", "CPB_ROE"]].dropna().itertuples(index=False):
        parent[find(("t", t))] = find(("c", c))
    titles = set(raw.TITULO_BRASIL.dropna())
    groups: dict = {}
    for t in titles:
        groups.setdefault(find(("t", t)), []).append(t)
    got = quality.film_identity_components_job(spark, odd).toPandas().set_index("title")
    assert set(got.index) == titles
    for members in groups.values():
        root = find(("t", members[0]))
        codes = {c for (k, c) in parent if k == "c" and find(("c", c)) == root}
        for t in members:
            assert got.loc[t].group_title == min(members)
            assert got.loc[t].titles == len(members) and got.loc[t].codes == len(codes)


def test_components_follow_long_chains(spark):
    # Made-up chain t00-c0-t01-c1-...: every title ends in one group.
    n = 40
    edges = spark.createDataFrame([(f"t{i:02d}", f"c{i}") for i in range(n)] +
                                  [(f"t{i + 1:02d}", f"c{i}") for i in range(n - 1)], "title string, code string")
    titles = edges.select("title").distinct().union(spark.createDataFrame([("zz",)], "title string"))
    got = {r["title"]: r for r in components.title_components(titles, edges).collect()}
    assert {got[f"t{i:02d}"]["group_title"] for i in range(n)} == {"t00"}
    assert got["t05"]["titles"] == n and got["t05"]["codes"] == n
    assert (got["zz"]["group_title"], got["zz"]["titles"], got["zz"]["codes"]) == ("zz", 1, 0)


def test_forecast_beats_flat_average_on_held_out_weeks(spark, sf001):
    raw = spark.read.parquet(table_path(sf001, "exhibitions"))
    daily = (raw.select(F.col("UF_SALA_COMPLEXO").alias("state"),
                        F.to_date(F.substring("DT_INICIO_EXIBICAO", 1, 10)).alias("day"),
                        F.rint("PUBLICO").cast("bigint").alias("audience"))
                .where(F.col("state").isNotNull() & F.col("day").isNotNull())
                .groupBy("state", "day").agg(F.sum("audience").alias("audience"))).toPandas()
    daily["day"] = pd.to_datetime(daily["day"])
    # One forecast run covers many cut dates: each (state, cut) is its own series.
    cuts = pd.date_range("2019-03-01", "2024-09-01", freq="61D")
    histories, futures = [], []
    for cut in cuts:
        tag = cut.strftime("%Y-%m-%d")
        h = daily[daily.day <= cut].assign(state=lambda x: x.state + "|" + tag)
        f = daily[(daily.day > cut) & (daily.day <= cut + pd.Timedelta(days=28))]
        histories.append(h)
        futures.append(f.assign(state=lambda x: x.state + "|" + tag))
    history = pd.concat(histories)
    future = pd.concat(futures)
    hist_df = spark.createDataFrame(history.assign(day=history.day.dt.date), "state string, day date, audience bigint")
    pred = forecast.daily_audience_forecast(hist_df, 56, 28).toPandas()
    pred["day"] = pd.to_datetime(pred["day"])
    cut_of = pd.to_datetime(pred.state.str.split("|").str[1])
    pred = pred[pred.day > cut_of]
    truth = pred[["state", "day"]].merge(future, on=["state", "day"], how="left").fillna({"audience": 0})
    recent = history.merge(pd.DataFrame({"state": pred.state.unique()}), on="state")
    recent = recent[recent.day > pd.to_datetime(recent.state.str.split("|").str[1]) - pd.Timedelta(days=56)]
    flat = recent.groupby("state").audience.sum() / 56
    model_err = np.abs(pred.forecast.to_numpy() - truth.audience.to_numpy()).sum()
    flat_err = np.abs(truth.state.map(flat).fillna(0).to_numpy() - truth.audience.to_numpy()).sum()
    assert pred.horizon.between(1, 28).all() and np.isfinite(pred.forecast).all()
    assert (pred.forecast >= 0).all()
    assert model_err <= flat_err
