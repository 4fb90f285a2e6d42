"""Test that streaming jobs converge to the batch result despite out-of-order data and restarts."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from regimewatch.plans.ingest import ingest_workbooks
from regimewatch.schema import INDICATORS
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.tables import stream_table
from regimewatch.streaming import feed, final_tables_sql, risk, scores, workbooks
from regimewatch.streaming.runner import STATE_STORE_DEFAULTS
from tests.building import (
    HEADERS,
    make_edge_case_tables,
    month,
    to_arrow,
    workbook,
    write_workbooks_with_edge_case_names,
    write_tables,
)
from tests.comparing import assert_same_rows, column, run_sql

STREAMS = {
    feed.stream_panel_upsert: ("indicator_feed", final_tables_sql.LIVE_PANEL),
    feed.stream_monthly_rollup: ("indicator_feed", final_tables_sql.MONTHLY_ROLLUP),
    feed.stream_feed_outages: ("indicator_feed", final_tables_sql.FEED_OUTAGES),
    risk.stream_live_risk: ("indicator_feed", final_tables_sql.LIVE_RISK),
    risk.stream_shock_alerts: ("indicator_feed", final_tables_sql.SHOCK_ALERTS),
    scores.stream_band_changes: ("score_history", final_tables_sql.BAND_CHANGES),
    scores.stream_yearly_risk: ("score_history", final_tables_sql.YEARLY_RISK),
}


class IncrementalSource:
    """A source table that is appended to one Parquet file at a time."""

    def __init__(self, base_dir: Path, table_name: str):
        self.data_dir = write_tables(base_dir / "data")
        self.out_dir = str(base_dir / "out")
        self._files = Path(self.data_dir, f"{table_name}.parquet")
        self._files.mkdir()

    def add(self, rows: pa.Table) -> None:
        target_path = self._files / f"{len(list(self._files.iterdir()))}.parquet"
        staging_path = self._files / ".arriving"
        pq.write_table(rows, staging_path)
        staging_path.rename(target_path)

    def add_readings(self, *readings: tuple[str, date, float]) -> None:
        """Append readings for one country, with a received timestamp later than all previous batches."""
        batch_index = len(list(self._files.iterdir()))
        rows = [
            (
                1000 * batch_index + n,
                "Aria",
                *reading,
                datetime(2025, 1, 1 + batch_index),
            )
            for n, reading in enumerate(readings)
        ]
        self.add(to_arrow("indicator_feed", rows))


def crash_after_first_commit(monkeypatch, run_stream) -> None:
    """Fail a stream after a table commits the micro-batch but before the checkpoint records it."""
    original_commit = KeyedTable.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "commit", commit_and_crash)
        run_stream()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_matches_batch_result_with_out_of_order_data_and_crash(
    spark, tmp_path, monkeypatch, job
):
    table_name, sql = STREAMS[job]
    rows = make_edge_case_tables()[table_name]
    source = IncrementalSource(tmp_path, table_name)
    random.Random(1).shuffle(rows)
    midpoint = len(rows) // 2

    for batch_index, batch in enumerate(
        [rows[:midpoint], rows[midpoint:-12], rows[-12:]]
    ):
        source.add(to_arrow(table_name, batch))
        if batch_index == 1:
            crash_after_first_commit(
                monkeypatch, lambda: job(spark, source.data_dir, source.out_dir)
            )
        assert_same_rows(
            job(spark, source.data_dir, source.out_dir), run_sql(sql, source.data_dir)
        )


def test_running_stream_processes_new_files_and_checkpoints_state(spark, tmp_path):
    rows = make_edge_case_tables()["score_history"]
    source = IncrementalSource(tmp_path, "score_history")
    stream_df = stream_table(spark, source.data_dir, "score_history")
    query = scores.start_yearly_risk(
        stream_df, source.out_dir, interval="100 milliseconds"
    )
    try:
        for batch in (rows[::2], rows[1::2]):
            source.add(to_arrow("score_history", batch))
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    table = scores.yearly_risk_table(spark, source.out_dir)
    assert_same_rows(
        table.read(), run_sql(final_tables_sql.YEARLY_RISK, source.data_dir)
    )
    assert any(Path(source.out_dir).rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_invalid_readings_are_quarantined_exactly_once(spark, tmp_path):
    source = IncrementalSource(tmp_path, "indicator_feed")
    source.add_readings(
        ("cds_change", month(0), 1.0),
        ("cds_change", None, 1.0),
        ("CDS_Change", month(0), 2.0),
    )
    feed.stream_panel_upsert(spark, source.data_dir, source.out_dir)
    source.add_readings(("cds_change", month(0), float("nan")))
    assert column(
        feed.stream_panel_upsert(spark, source.data_dir, source.out_dir), "cds_change"
    ) == [1.0]
    reasons = column(feed.rejects_table(spark, source.out_dir).read(), "reason")
    assert reasons == ["no_date", "no_reading", "unknown_indicator"]


@pytest.mark.parametrize(
    "job, before, after",
    [(risk.stream_live_risk, 1, 0), (risk.stream_shock_alerts, 3, 2)],
)
def test_retracts_rows_when_revision_makes_series_constant(
    spark, tmp_path, job, before, after
):
    source = IncrementalSource(tmp_path, "indicator_feed")
    source.add_readings(
        *((name, month(n), float(n == 11)) for name in INDICATORS for n in range(12))
    )
    assert job(spark, source.data_dir, source.out_dir).count() == before
    source.add_readings(("cds_change", month(11), 0.0))
    assert job(spark, source.data_dir, source.out_dir).count() == after


def test_outage_requires_gap_over_62_days_and_is_retracted_by_late_data(
    spark, tmp_path
):
    source = IncrementalSource(tmp_path, "indicator_feed")
    days = [month(0) + timedelta(n) for n in (0, 62, 125)]
    source.add_readings(*(("cds_change", day, 1.0) for day in days))
    (outage,) = feed.stream_feed_outages(
        spark, source.data_dir, source.out_dir
    ).collect()
    assert (outage.silent_from, outage.silent_until) == (days[1], days[2])
    source.add_readings(("cds_change", month(3), 1.0))
    assert feed.stream_feed_outages(spark, source.data_dir, source.out_dir).isEmpty()


def test_opens_outage_for_idle_series_when_another_advances_event_time(spark, tmp_path):
    source = IncrementalSource(tmp_path, "indicator_feed")
    for name, day_offset, n_outages in [
        ("cds_change", 0, 0),
        ("bond_yield_change", 62, 0),
        ("bond_yield_change", 63, 1),
    ]:
        source.add_readings((name, month(0) + timedelta(day_offset), 1.0))
        outages = feed.stream_feed_outages(
            spark, source.data_dir, source.out_dir
        ).collect()
        assert [tuple(row) for row in outages] == [
            ("Aria", "cds_change", month(0), None)
        ] * n_outages


@pytest.mark.parametrize(
    "job, history",
    [
        (scores.stream_band_changes, "seen_scores"),
        (risk.stream_shock_alerts, "winning_readings"),
        (feed.stream_monthly_rollup, "seen_releases"),
    ],
)
def test_small_batch_prunes_unneeded_year_partitions(spark, tmp_path, job, history):
    table_name, sql = STREAMS[job]
    rng = random.Random(2)
    source = IncrementalSource(tmp_path, table_name)

    def make_row(country_id: int, n: int) -> tuple:
        country = f"Land {country_id}"
        row_id = 1000 * country_id + n
        value = rng.random() ** 9
        feed_row = (
            row_id,
            country,
            "cds_change",
            month(n),
            value,
            datetime(2025, 1, 1),
        )
        return (
            feed_row
            if table_name == "indicator_feed"
            else (row_id, month(n), country, 0.0, 0.0, 0.0, value, 0)
        )

    source.add(
        to_arrow(
            table_name,
            [
                make_row(country_id, n)
                for country_id in range(20)
                for n in range(240 if country_id else 24)
            ],
        )
    )
    job(spark, source.data_dir, source.out_dir)
    # The first country has no data after 2011. Corrupt all other year partitions so that reading any of them fails.
    other_year_files = [
        file
        for file in Path(source.out_dir, history).glob("changes/*/*/part-*")
        if "=2011" not in str(file)
    ]
    assert len(other_year_files) >= 19
    for file in other_year_files:
        file.write_bytes(b"spoilt by the test")
    source.add(to_arrow(table_name, [make_row(0, n) for n in range(240, 260)]))
    assert_same_rows(
        job(spark, source.data_dir, source.out_dir), run_sql(sql, source.data_dir)
    )


def test_watch_folder_ingests_each_file_once_regardless_of_name(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = f"{tmp_path}/out"
    n_workbooks = write_workbooks_with_edge_case_names(input_dir)
    workbooks.watch_folder(spark, str(input_dir), out_dir)
    (input_dir / "later.xlsx").write_bytes((input_dir / "_c.xlsx").read_bytes())
    assert column(
        workbooks.watch_folder(spark, str(input_dir), out_dir), "n_panel_rows"
    ) == [0, 0] + [1] * (n_workbooks + 1)


def test_workbooks_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    out_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    content = workbook({"Aria": [HEADERS, [month(0), 1, month(1), 2]], "Notes": []})
    (input_dir / "a.upload-1.xlsx").write_bytes(content)
    (input_dir / "b.upload-2.xlsx").write_bytes(content[:99])
    crash_after_first_commit(
        monkeypatch, lambda: workbooks.watch_folder(spark, str(input_dir), out_dir)
    )
    (input_dir / "a.upload-3.xlsx").write_bytes(content)
    workbooks.watch_folder(spark, str(input_dir), out_dir)
    (input_dir / "c.upload-4.xlsx").write_bytes(b"")

    ingest_log_df = workbooks.watch_folder(spark, str(input_dir), out_dir)
    expected = [
        (1, True, 2, 1, 2),
        (2, False, 0, 0, 0),
        (3, True, 2, 1, 2),
        (4, False, 0, 0, 0),
    ]
    assert sorted(row[:5] for row in ingest_log_df.collect()) == expected
    assert column(
        workbooks.ingested_panel_table(spark, out_dir).read(), "workbook_id"
    ) == [1, 1, 3, 3]


def test_streaming_workbook_ingest_matches_batch_ingest(spark, data_dir, tmp_path):
    workbook_ids = pq.read_table(f"{data_dir}/workbooks.parquet")[
        "workbook_id"
    ].to_pylist()
    for _ in range(2):
        ingest_log_df = workbooks.stream_workbook_ingest(spark, data_dir, str(tmp_path))
        assert column(ingest_log_df, "workbook_id") == sorted(workbook_ids)
    batch_df = ingest_workbooks(spark, data_dir)
    assert_same_rows(
        workbooks.ingested_panel_table(spark, str(tmp_path))
        .read()
        .select(*batch_df.columns),
        batch_df,
    )
