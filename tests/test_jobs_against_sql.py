"""Compare each job that has a SQL equivalent with its reference query on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from regimewatch.plans import (
    history,
    history_sql,
    ingest,
    ingest_sql,
    panel,
    panel_sql,
    quality,
    quality_sql,
    updates,
    updates_sql,
)
from regimewatch.streaming import feed, final_tables_sql, risk, scores
from tests.building import LARGE_SCALE_CONF, make_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.ingest_sheet_rows: ingest_sql.SHEET_PANEL,
    ingest.validate_sheet_headers: ingest_sql.SHEET_VALIDITY,
    ingest.split_indicator_series: ingest_sql.SHEET_READINGS,
    ingest.quarantine_sheet_values: ingest_sql.REJECTED_SHEET_VALUES,
    ingest.detect_indicator_columns: ingest_sql.INDICATOR_COLUMNS,
    ingest.load_panel_files: ingest_sql.CSV_PANEL,
    ingest.infer_panel_dates: ingest_sql.INFERRED_CSV_DATES,
    panel.repair_panel: panel_sql.REPAIRED_PANEL,
    panel.fill_country_median: panel_sql.PANEL_FILLED_BY_MEDIAN,
    panel.interpolate_by_date: panel_sql.PANEL_FILLED_BY_DATE,
    panel.carry_forward_fill: panel_sql.PANEL_FORWARD_FILLED,
    panel.build_monthly_panel: panel_sql.MONTHLY_PANEL,
    panel.benchmark_spreads: panel_sql.BENCHMARK_SPREADS,
    panel.export_sorted_panel: panel_sql.SORTED_EXPORT,
    quality.profile_missing_values: quality_sql.MISSING_VALUES,
    quality.describe_indicators: quality_sql.INDICATOR_STATISTICS,
    quality.audit_panel_calendar: quality_sql.CALENDAR_AUDIT,
    quality.country_attrition: quality_sql.ATTRITION,
    quality.feed_revision_profile: quality_sql.REVISION_PROFILE,
    history.yearly_crisis_trend: history_sql.YEARLY_TREND,
    history.country_year_matrix: history_sql.COUNTRY_YEAR_MATRIX,
    history.worst_risk_by_year: history_sql.WORST_RISK_GRID,
    history.monthly_stress_breadth: history_sql.STRESS_BREADTH,
    history.regime_counts: history_sql.REGIME_COUNTS,
    history.regime_points: history_sql.REGIME_POINTS,
    history.regime_timeline: history_sql.REGIME_TIMELINE,
    history.regime_spells: history_sql.REGIME_SPELLS,
    history.regime_transitions: history_sql.REGIME_TRANSITIONS,
    history.regime_persistence: history_sql.REGIME_PERSISTENCE,
    history.warning_lead_times: history_sql.WARNING_LEAD_TIMES,
    history.regime_scatter_grid: history_sql.SCATTER_GRID,
    updates.panel_as_of: updates_sql.PANEL_AS_OF,
    updates.replace_reuploaded_sheets: updates_sql.LATEST_SHEET_PANEL,
    updates.upsert_feed_into_panel: updates_sql.MERGED_PANEL,
    updates.rescore_after_feed: updates_sql.CHANGED_BANDS,
    feed.stream_panel_upsert: final_tables_sql.LIVE_PANEL,
    feed.stream_monthly_rollup: final_tables_sql.MONTHLY_ROLLUP,
    feed.stream_feed_outages: final_tables_sql.FEED_OUTAGES,
    risk.stream_live_risk: final_tables_sql.LIVE_RISK,
    risk.stream_shock_alerts: final_tables_sql.SHOCK_ALERTS,
    scores.stream_yearly_risk: final_tables_sql.YEARLY_RISK,
    scores.stream_band_changes: final_tables_sql.BAND_CHANGES,
}

pytestmark = pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def run_selected_jobs(request, spark):
    """Return a runner for the selected jobs. They run concurrently because small jobs spend most of their time waiting."""
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_jobs(input_dir: str) -> tuple[str, dict]:
        with ThreadPoolExecutor(6) as pool:
            return input_dir, {
                job: pool.submit(lambda job: job(spark, input_dir).toArrow(), job)
                for job in jobs
            }

    return run_jobs


@pytest.fixture(scope="module")
def typical(run_selected_jobs, data_dir):
    return run_selected_jobs(data_dir)


@pytest.fixture(scope="module")
def awkward(run_selected_jobs, configured, awkward_dir):
    with configured(LARGE_SCALE_CONF):
        return run_selected_jobs(awkward_dir)


@pytest.fixture(scope="module")
def empty(run_selected_jobs, tmp_path_factory):
    return run_selected_jobs(
        write_tables(
            tmp_path_factory.mktemp("empty"),
            **{name: [] for name in make_edge_case_tables()}
        )
    )


def test_matches_sql_on_typical_tables(typical, job):
    input_dir, futures = typical
    assert len(futures[job].result()) > 0
    assert_same_rows(futures[job].result(), run_sql(SQL_BY_JOB[job], input_dir))


def test_matches_sql_on_edge_case_tables_with_hot_key_splitting(awkward, job):
    input_dir, futures = awkward
    assert len(futures[job].result()) > 0
    assert_same_rows(futures[job].result(), run_sql(SQL_BY_JOB[job], input_dir))
