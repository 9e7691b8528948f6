"""Every query with a SQL statement agrees with DuckDB running that statement
over the same Parquet tables, on the regular and the irregular table sets."""

from __future__ import annotations

import pytest

from plateia.plans import analytics, catalogue, dashboard, quality, streams
from tests.oracle import assert_same

CASES = [
    (dashboard.canonical_exhibitions, dashboard.CANONICAL_EXHIBITIONS_SQL),
    (dashboard.filter_period_job, dashboard.FILTER_PERIOD_SQL),
    (dashboard.filter_combined_job, dashboard.FILTER_COMBINED_SQL),
    (dashboard.distinct_titles_job, dashboard.DISTINCT_TITLES_SQL),
    (dashboard.distinct_states_job, dashboard.DISTINCT_STATES_SQL),
    (dashboard.cities_for_states_job, dashboard.CITIES_FOR_STATES_SQL),
    (dashboard.date_bounds_job, dashboard.DATE_BOUNDS_SQL),
    (dashboard.default_period_job, dashboard.DEFAULT_PERIOD_SQL),
    (dashboard.title_run_periods_job, dashboard.TITLE_RUN_PERIODS_SQL),
    (dashboard.top_titles_by_audience_job, dashboard.TOP_TITLES_BY_AUDIENCE_SQL),
    (dashboard.top_titles_by_sessions_job, dashboard.TOP_TITLES_BY_SESSIONS_SQL),
    (dashboard.audience_per_session_job, dashboard.AUDIENCE_PER_SESSION_SQL),
    (dashboard.top_titles_by_average_job, dashboard.TOP_TITLES_BY_AVERAGE_SQL),
    (dashboard.bottom_titles_by_average_job, dashboard.BOTTOM_TITLES_BY_AVERAGE_SQL),
    (dashboard.top_cities_job, dashboard.TOP_CITIES_SQL),
    (dashboard.top_cities_share_job, dashboard.TOP_CITIES_SHARE_SQL),
    (dashboard.top_exhibitors_job, dashboard.TOP_EXHIBITORS_SQL),
    (dashboard.title_top_states_job, dashboard.TITLE_TOP_STATES_SQL),
    (dashboard.title_top_cities_job, dashboard.TITLE_TOP_CITIES_SQL),
    (dashboard.title_daily_series_job, dashboard.TITLE_DAILY_SERIES_SQL),
    (dashboard.daily_audience_job, dashboard.DAILY_AUDIENCE_SQL),
    (dashboard.moving_average_7_job, dashboard.MOVING_AVERAGE_7_SQL),
    (dashboard.moving_average_extrema_job, dashboard.MOVING_AVERAGE_EXTREMA_SQL),
    (dashboard.moving_average_panel_job, dashboard.MOVING_AVERAGE_PANEL_SQL),
    (dashboard.audience_by_state_job, dashboard.AUDIENCE_BY_STATE_SQL),
    (dashboard.state_audience_range_job, dashboard.STATE_AUDIENCE_RANGE_SQL),
    (dashboard.state_choropleth_job, dashboard.STATE_CHOROPLETH_SQL),
    (analytics.title_summary_all_job, analytics.TITLE_SUMMARY_ALL_SQL),
    (analytics.title_daily_series_all_job, analytics.TITLE_DAILY_SERIES_ALL_SQL),
    (analytics.title_top_states_all_job, analytics.TITLE_TOP_STATES_ALL_SQL),
    (analytics.title_top_cities_all_job, analytics.TITLE_TOP_CITIES_ALL_SQL),
    (analytics.title_moving_average_all_job, analytics.TITLE_MOVING_AVERAGE_ALL_SQL),
    (analytics.cumulative_title_audience_job, analytics.CUMULATIVE_TITLE_AUDIENCE_SQL),
    (analytics.title_opening_week_job, analytics.TITLE_OPENING_WEEK_SQL),
    (analytics.title_release_curve_job, analytics.TITLE_RELEASE_CURVE_SQL),
    (analytics.state_daily_audience_job, analytics.STATE_DAILY_AUDIENCE_SQL),
    (analytics.monthly_audience_by_state_job, analytics.MONTHLY_AUDIENCE_BY_STATE_SQL),
    (analytics.audience_rollup_state_city_job, analytics.AUDIENCE_ROLLUP_STATE_CITY_SQL),
    (analytics.monthly_top_titles_job, analytics.MONTHLY_TOP_TITLES_SQL),
    (analytics.weekday_profile_job, analytics.WEEKDAY_PROFILE_SQL),
    (analytics.year_over_year_monthly_job, analytics.YEAR_OVER_YEAR_MONTHLY_SQL),
    (analytics.exhibitor_state_share_job, analytics.EXHIBITOR_STATE_SHARE_SQL),
    (analytics.late_reports_job, analytics.LATE_REPORTS_SQL),
    (analytics.national_share_by_year_job, analytics.NATIONAL_SHARE_BY_YEAR_SQL),
    (analytics.top_complexes_job, analytics.TOP_COMPLEXES_SQL),
    (analytics.session_time_profile_job, analytics.SESSION_TIME_PROFILE_SQL),
    (analytics.exhibitor_title_mix_job, analytics.EXHIBITOR_TITLE_MIX_SQL),
    (quality.data_quality_profile_job, quality.DATA_QUALITY_PROFILE_SQL),
    (quality.duplicate_sessions_job, quality.DUPLICATE_SESSIONS_SQL),
    (quality.city_namesakes_job, quality.CITY_NAMESAKES_SQL),
    (quality.title_variants_job, quality.TITLE_VARIANTS_SQL),
    (quality.validate_master_job, quality.VALIDATE_MASTER_SQL),
    (catalogue.match_titles_job, catalogue.MATCH_TITLES_SQL),
    (catalogue.enrich_details_job, catalogue.ENRICH_DETAILS_SQL),
    (catalogue.payload_fetch_worklist_job, catalogue.PAYLOAD_FETCH_WORKLIST_SQL),
    (catalogue.payload_cache_merge_job, catalogue.PAYLOAD_CACHE_MERGE_SQL),
    (streams.stream_daily_audience_job, streams.STREAM_DAILY_AUDIENCE_SQL),
    (streams.stream_title_totals_job, streams.STREAM_TITLE_TOTALS_SQL),
    (streams.stream_payload_cache_upsert_job, catalogue.PAYLOAD_CACHE_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_regular(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_irregular(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
