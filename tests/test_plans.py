"""Physical-plan checks: scans read only the needed columns, analytic queries run
without Python, stored months are pruned, and pages never show stale numbers."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import shutil

import pytest
from pyspark.sql import functions as F

from plateia.plans import analytics, catalogue, dashboard, overview, quality
from plateia.session import work_path
from plateia.sources.exhibitions import read_canonical_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(dashboard.top_titles_by_audience_job(spark, sf001))
    assert "ReadSchema: struct<DT_INICIO_EXIBICAO:string,TITULO_BRASIL:string,PUBLICO:double>" in plan


@pytest.mark.parametrize("job", [
    dashboard.top_titles_by_audience_job, dashboard.top_titles_by_average_job, dashboard.moving_average_panel_job,
    dashboard.state_choropleth_job, analytics.title_summary_all_job, analytics.monthly_top_titles_job,
    analytics.title_moving_average_all_job, quality.data_quality_profile_job, overview.overview_panels_job,
])
def test_analytic_queries_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.monthly_top_titles_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [overview.overview_panels_job, overview.title_drilldown_job])
def test_pages_see_files_that_arrive_between_calls(spark, sf001, tmp_path, job):
    for name in os.listdir(sf001):
        if name != "exhibitions.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    sessions = tmp_path / "exhibitions.parquet"
    sessions.mkdir()
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    total = lambda: job(spark, str(tmp_path)).where("panel = 'daily'" if job is overview.overview_panels_job else "section = 'daily'").agg(F.sum("value")).first()[0]
    for copy in (1, 2):
        shutil.copy(os.path.join(sf001, "exhibitions.parquet"), sessions / f"part-{copy}.parquet")
        spark.catalog.refreshByPath(str(sessions))
        if copy == 1:
            before = total()
    assert total() == 2 * before
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_stored_canonical_table_prunes_months(spark, sf001):
    stored = work_path(spark, "test_canonical")
    dashboard.canonical_exhibitions(spark, sf001, out=stored)
    rows = read_canonical_table(spark, stored, (dt.date(2023, 1, 1), dt.date(2023, 12, 31)))
    assert "PartitionFilters: [isnotnull(month" in _plan(rows)
    assert rows.count() == dashboard.filter_period_job(spark, sf001).count()


@pytest.mark.parametrize("job", [
    dashboard.state_choropleth_job, dashboard.title_top_states_job, dashboard.moving_average_panel_job,
    analytics.year_over_year_monthly_job, analytics.title_opening_week_job, analytics.exhibitor_state_share_job,
    overview.overview_panels_job, overview.title_drilldown_job,
    catalogue.film_cards_job, catalogue.payload_cache_merge_job,
])
def test_no_cross_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rows_are_grouped_whole_only_when_their_hash_repeats(spark, sf001):
    plan = _plan(quality.duplicate_sessions_job(spark, sf001))
    grouped = [line for line in plan.splitlines() if line.startswith("Keys [")]
    assert any(line.startswith("Keys [1]: [_hash") for line in grouped)
