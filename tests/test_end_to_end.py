"""End-to-end tests for training, the workbook pipeline, restarts and the CLI."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from regimewatch import cli
from regimewatch.plans import end_to_end
from regimewatch.plans.ingest import ingest_workbooks
from regimewatch.schema import SHOCKS
from regimewatch.sources.literals import create_local_df
from regimewatch.sources.models import load_model
from regimewatch.sources.workbooks import restore_workbook_uploads
from tests import brute_force
from tests.building import LARGE_SCALE_CONF, HEADERS, month, workbook
from tests.comparing import assert_same_rows

TRAINING_REPORTS = {
    "backtest_metrics",
    "feature_importance.csv",
    "regime_counts",
    "bond_statistics",
}
TRAINING_OUTPUTS = {"model", "scores", "alerts"} | TRAINING_REPORTS


@pytest.fixture
def expected_shocks(spark, folder):
    return brute_force.compute_workbook_shocks(
        ingest_workbooks(spark, folder).toPandas()
    )


@pytest.fixture
def cut_if_awkward(configured, folder, awkward_dir):
    with configured(LARGE_SCALE_CONF if folder == awkward_dir else {}):
        yield


def assert_beats_a_single_gaussian(model, shocks: pd.DataFrame) -> np.ndarray:
    features = (
        shocks[list(SHOCKS)].to_numpy() - model.scaler.mean
    ) / model.scaler.scale
    posteriors, likelihood = brute_force.compute_posteriors(model.mixture, features)
    assert likelihood > brute_force.single_gaussian_likelihood(features) + 0.03
    assert model.mixture.means.sum(axis=1).argmax() == 2
    return posteriors


def get_file_mtimes(folder: Path) -> dict:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def test_run_produces_alerts_and_reports_from_workbooks(
    spark, folder, expected_shocks, cut_if_awkward, tmp_path
):
    alerts = (
        end_to_end.early_warning_run(spark, folder, str(tmp_path))
        .orderBy("country", "series_row")
        .toPandas()
    )
    assert alerts.obs_date.tolist() == expected_shocks.obs_date.tolist()
    assert (
        alerts.series_row.tolist()
        == (expected_shocks.groupby("country").cumcount() + 1).tolist()
    )
    np.testing.assert_allclose(
        alerts[list(SHOCKS)], expected_shocks[list(SHOCKS)], atol=1e-9
    )
    posteriors = assert_beats_a_single_gaussian(
        load_model(spark, f"{tmp_path}/model"), alerts
    )
    np.testing.assert_allclose(alerts.crisis_prob, posteriors[:, 2], atol=1e-9)
    assert set(os.listdir(tmp_path)) >= TRAINING_OUTPUTS | {
        "panel",
        "skipped_sheets",
        "filled_panel",
    }
    assert sorted(os.listdir(tmp_path / "reports")) == [
        "contagion",
        "regime_points",
        "regime_timeline",
        "yearly_trend",
    ]


def test_failed_stage_stops_downstream_stages(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/short.xlsx").write_bytes(
        workbook({"Aria": [HEADERS, [month(0), 1]]})
    )
    with pytest.raises(ValueError, match="no usable row"):
        cli.main(["run", f"{tmp_path}/in", f"{tmp_path}/out"], spark)
    outputs = set(os.listdir(tmp_path / "out"))
    assert "filled_panel" in outputs and not outputs & {"model", "alerts", "reports"}


def test_resumed_run_matches_brute_force(spark, folder, expected_shocks):
    model = load_model(spark, folder)
    expected = expected_shocks
    features = (
        expected[list(SHOCKS)].to_numpy() - model.scaler.mean
    ) / model.scaler.scale
    posteriors = brute_force.compute_posteriors(model.mixture, features)[0]
    expected["p"], expected["regime"] = posteriors[:, 2], posteriors.argmax(axis=1)
    expected["alert"] = expected.groupby("country").regime.shift(-1) == 2
    by_country_year = expected.groupby(
        ["country", expected.obs_date.map(lambda obs_date: obs_date.year)]
    )

    summary = (
        end_to_end.resume_early_warning(spark, folder)
        .toPandas()
        .sort_values(["country", "obs_year"])
    )
    assert summary.n_rows.tolist() == by_country_year.size().tolist()
    assert summary.n_alerts.tolist() == by_country_year.alert.sum().tolist()
    assert (summary.worst_level == "RED").tolist() == (
        by_country_year.p.max() >= 0.5
    ).tolist()
    np.testing.assert_allclose(summary.mean_prob, by_country_year.p.mean(), atol=1e-9)


def test_restart_recomputes_only_incomplete_stages(spark, tiny_dir, tmp_path):
    folder = restore_workbook_uploads(spark, tiny_dir)
    first_run_dir = tmp_path / "run-00001"

    def run_pipeline(**options):
        return end_to_end.resume_from_folder(
            spark, folder, tiny_dir, str(tmp_path), **options
        ).toArrow()

    baseline = run_pipeline()
    initial_mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(run_pipeline(), baseline)
    assert get_file_mtimes(tmp_path) == initial_mtimes

    merged_mtimes = get_file_mtimes(first_run_dir / "merged")
    for stage in ("filled", "alerts"):
        (first_run_dir / stage / "_SUCCESS").unlink()
        next((first_run_dir / stage).glob("part-*")).write_bytes(b"cut off by the test")
    assert_same_rows(run_pipeline(), baseline)
    assert get_file_mtimes(first_run_dir / "merged") == merged_mtimes

    run_pipeline(refresh=True, until="merged")
    assert_same_rows(run_pipeline(), baseline)
    assert (tmp_path / "run-00002/alerts/_SUCCESS").exists()


def test_resume_skips_upstream_stages_when_alerts_are_complete(
    spark, tiny_dir, tmp_path
):
    schema = "country string, obs_date date, crisis_prob double, crisis_alert int"
    create_local_df(spark, [("Aria", month(0), 0.5, 1)], schema).write.parquet(
        f"{tmp_path}/run-00001/alerts"
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    (summary_row,) = end_to_end.resume_early_warning(
        spark, tiny_dir, str(tmp_path)
    ).collect()
    assert tuple(summary_row) == ("Aria", 2010, 1, 0.5, 1, "RED")
    assert get_file_mtimes(tmp_path) == initial_mtimes
