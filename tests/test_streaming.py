"""Streaming jobs survive stops: files arrive in two waves, one run is cut short
by a failure after it wrote its batch, and the final totals still equal a
batch aggregation of every row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plateia.operators.enrich import merge_payloads
from plateia.plans import catalogue, ingest, streams
from plateia.session import table_path, work_path
from plateia.streaming import payloads, reports


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _local(path: str) -> str:
    """A ``file:`` URI of the local test session as a plain path."""
    return path[len("file:"):] if path.startswith("file:") else path


def _split_by_report_time(raw, folder, parts):
    ordered = raw.withColumn("_bucket", F.ntile(parts).over(
        Window.orderBy(F.col("DT_REGISTRO").asc_nulls_first())))
    for i in range(1, parts + 1):
        ordered.where(F.col("_bucket") == i).drop("_bucket").coalesce(1).write.parquet(f"{folder}/part_{i:02d}")


class Crash(RuntimeError):
    pass


def test_daily_totals_resume_without_double_counting(spark, sf001):
    raw = spark.read.parquet(table_path(sf001, "exhibitions"))
    work = work_path(spark, "test_stream_daily")
    staged = f"{work}/staged"
    _split_by_report_time(raw, staged, 4)
    landing = f"{work}/landing"
    os.makedirs(_local(landing))
    parts = sorted(p for p in os.listdir(_local(staged)) if p.startswith("part_"))

    def deliver(names):
        for name in names:
            folder = _local(f"{staged}/{name}")
            for f in os.listdir(folder):
                if f.endswith(".parquet"):
                    os.link(f"{folder}/{f}", f"{_local(landing)}/{name}-{f}")

    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    deliver(parts[:2])
    stream = reports.report_stream(spark, landing, files_per_batch=1)
    reports.run_upserting(reports.daily_totals(stream), ["day"], reports.DAY_TOTALS_SCHEMA, table, checkpoint)
    deliver(parts[2:])

    def crash(batch_id):
        raise Crash(f"stopped after writing batch {batch_id}")

    stream = reports.report_stream(spark, landing, files_per_batch=1)
    with pytest.raises(Exception):
        reports.run_upserting(reports.daily_totals(stream), ["day"], reports.DAY_TOTALS_SCHEMA, table,
                              checkpoint, on_batch=crash)
    stream = reports.report_stream(spark, landing, files_per_batch=1)
    reports.run_upserting(reports.daily_totals(stream), ["day"], reports.DAY_TOTALS_SCHEMA, table, checkpoint)
    got = reports.latest_totals(spark, table, reports.DAY_TOTALS_SCHEMA)
    expected = (raw.select(F.to_date(F.substring("DT_INICIO_EXIBICAO", 1, 10)).alias("day"),
                           F.rint("PUBLICO").cast("bigint").alias("audience"))
                   .where(F.col("day").isNotNull()).groupBy("day")
                   .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("sessions")))
    assert _rows(got) == _rows(expected)


def test_payload_upsert_equals_batch_merge(spark, odd):
    cache = spark.read.parquet(table_path(odd, "payload_cache"))
    fetches = spark.read.parquet(table_path(odd, "payload_fetches"))
    work = work_path(spark, "test_stream_payloads")
    landing = f"{work}/landing"
    os.makedirs(_local(landing))
    ordered = fetches.withColumn("_half", F.ntile(2).over(Window.orderBy("fetched_at")))
    for half in (2, 1):
        folder = f"{work}/staged_{half}"
        ordered.where(F.col("_half") == half).drop("_half").coalesce(1).write.parquet(folder)
        for f in os.listdir(_local(folder)):
            if f.endswith(".parquet"):
                os.link(f"{_local(folder)}/{f}", f"{_local(landing)}/half{half}-{f}")
    got = payloads.run_cache_upsert(spark, cache, landing, f"{work}/table", f"{work}/checkpoint",
                                    glob="*.parquet", files_per_batch=1)
    assert _rows(got) == _rows(merge_payloads(cache, fetches))


def test_drop_stream_loads_each_source_once(spark, sf001):
    from plateia.plans.ingest import ingest_drops_job, read_manifest
    from plateia.streaming.drops import run_drop_stream, stream_master
    drops_table = spark.read.parquet(table_path(sf001, "drop_files"))
    work = work_path(spark, "test_drop_stream")
    landing = f"{work}/landing"
    os.makedirs(_local(landing))
    ordered = drops_table.withColumn("_part", F.ntile(3).over(Window.orderBy("modificationTime")))
    for part in (1, 2, 3):
        folder = f"{work}/staged_{part}"
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(folder)

    def deliver(part):
        folder = _local(f"{work}/staged_{part}")
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(f"{folder}/{f}", f"{_local(landing)}/wave{part}-{f}")

    manifest = read_manifest(spark, sf001)
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"

    def stream():
        return (spark.readStream.schema(drops_table.schema).option("maxFilesPerTrigger", 1)
                .parquet(landing))

    deliver(1)
    run_drop_stream(spark, stream(), manifest, out, checkpoint)
    deliver(2)

    def crash(batch_id):
        raise Crash(f"stopped after writing batch {batch_id}")

    with pytest.raises(Exception):
        run_drop_stream(spark, stream(), manifest, out, checkpoint, on_batch=crash)
    deliver(3)
    report = run_drop_stream(spark, stream(), manifest, out, checkpoint)
    got = {r["source_id"]: (r["status"], r["row_count"]) for r in report.collect()}
    batch = {r["source_id"]: (r["status"], r["row_count"]) for r in
             ingest_drops_job(spark, sf001, out=f"{work}/batch").collect()}
    assert got == batch
    written = sum(n for status, n in got.values() if status == "written")
    assert stream_master(spark, out).count() == written


def test_landing_stream_ingests_new_files_once(spark):
    from plateia.streaming.drops import landing_stream, run_drop_stream, stream_master
    from tests import drop_fixtures as fx
    work = work_path(spark, "test_landing_stream")
    landing = _local(f"{work}/landing")
    rows = fx.drop_rows()

    def deliver(batch):
        for path, _, _, content in batch:
            target = os.path.join(landing, path.lstrip("/"))
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as fh:
                fh.write(content)

    empty = spark.createDataFrame([], fx.MANIFEST_SCHEMA)
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    deliver(rows[:4])
    first = run_drop_stream(spark, landing_stream(spark, landing, 2), empty, out, checkpoint)
    deliver(rows[4:])
    final = run_drop_stream(spark, landing_stream(spark, landing, 2), empty, out, checkpoint)
    statuses = {r["source_id"].rsplit("/landing/", 1)[-1]: r["status"] for r in final.collect()}
    assert statuses["b1/sessoes_a.csv"] == "written" and statuses["b1/ruim.csv"] == "failed"
    assert statuses["b1/pacote_parcial.zip"] == "failed"
    assert first.count() <= final.count()
    written = sum(r["row_count"] for r in final.collect() if r["status"] == "written")
    assert stream_master(spark, out).count() == written


def test_title_totals_resume_and_equal_batch(spark, sf001):
    raw = spark.read.parquet(table_path(sf001, "exhibitions"))
    work = work_path(spark, "test_stream_titles")
    staged = f"{work}/staged"
    _split_by_report_time(raw, staged, 3)
    landing = f"{work}/landing"
    os.makedirs(_local(landing))
    parts = sorted(p for p in os.listdir(_local(staged)) if p.startswith("part_"))

    def deliver(names):
        for name in names:
            folder = _local(f"{staged}/{name}")
            for f in os.listdir(folder):
                if f.endswith(".parquet"):
                    os.link(f"{folder}/{f}", f"{_local(landing)}/{name}-{f}")

    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    for wave in (parts[:1], parts[1:]):
        deliver(wave)
        stream = reports.report_stream(spark, landing, files_per_batch=1)
        reports.run_upserting(reports.title_totals(stream), ["title"], reports.TITLE_TOTALS_SCHEMA, table, checkpoint)
    got = reports.latest_totals(spark, table, reports.TITLE_TOTALS_SCHEMA)
    expected = (raw.groupBy(F.col("TITULO_BRASIL").alias("title"))
                   .agg(F.sum(F.rint("PUBLICO").cast("bigint")).alias("audience"),
                        F.count(F.lit(1)).alias("sessions"),
                        F.max("DT_REGISTRO").alias("last_report")))
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(got.collect(), key=key) == sorted(expected.collect(), key=key)


def _in_several_files(spark, source, name, *tables):
    """A data folder whose tables are folders of three files each."""
    folder = work_path(spark, name)
    for table in tables:
        spark.read.parquet(table_path(source, table)).repartition(3).write.parquet(table_path(folder, table))
    return folder


def _as_text(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_daily_audience_of_a_table_in_several_files(spark, sf001):
    folder = _in_several_files(spark, sf001, "test_daily_files", "exhibitions")
    got = streams.stream_daily_audience_job(spark, folder)
    assert _as_text(got) == _as_text(streams.stream_daily_audience_job(spark, sf001)) != []


def test_payloads_and_drops_of_tables_in_several_files(spark, sf001):
    tables = ("payload_cache", "payload_fetches", "drop_files", "ingest_manifest")
    folder = _in_several_files(spark, sf001, "test_payload_files", *tables)
    merged = catalogue.payload_cache_merge_job(spark, sf001)
    got = streams.stream_payload_cache_upsert_job(spark, folder)
    assert _as_text(got.select(merged.columns)) == _as_text(merged) != []
    assert _as_text(streams.ingest_drops_stream_job(spark, folder)) == _as_text(ingest.ingest_drops_job(spark, sf001)) != []


def test_title_totals_of_a_table_in_several_files(spark, sf001):
    folder = _in_several_files(spark, sf001, "test_title_files", "exhibitions")
    got = streams.stream_title_totals_job(spark, folder)
    assert _as_text(got) == _as_text(streams.stream_title_totals_job(spark, sf001)) != []


def test_a_batch_updates_the_state_of_each_title_once(spark, sf001):
    work = work_path(spark, "test_state_once")
    stream = reports.report_stream(spark, sf001, "exhibitions.parquet")
    query = reports.run_upserting(reports.title_totals(stream), ["title"], reports.TITLE_TOTALS_SCHEMA,
                                  f"{work}/table", f"{work}/checkpoint")
    updated = sum(state["numRowsUpdated"] for batch in query.recentProgress for state in batch["stateOperators"])
    assert updated == reports.latest_totals(spark, f"{work}/table", reports.TITLE_TOTALS_SCHEMA).count() > 0
