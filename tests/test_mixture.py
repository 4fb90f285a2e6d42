"""Test Gaussian mixture and k-means fitting against reference results and synthetic clusters."""

import numpy as np
import pandas as pd
import pytest

from regimewatch.operators.mixture import (
    FitSettings,
    fit_mixtures,
    kmeans,
    refine_mixture,
)
from regimewatch.operators.regimes import fit_regime_model
from regimewatch.schema import SHOCKS
from regimewatch.sources.literals import create_local_df
from regimewatch.sources.models import load_model, load_models, save_model

CENTRES = np.array([[-6.0, -6, -6], [-6, 0, 3], [8, 8, 8], [6, 3, -3]])


def read_shocks(input_dir):
    return pd.read_parquet(f"{input_dir}/score_history.parquet")[
        list(SHOCKS)
    ].to_numpy()


def make_points_df(spark, points):
    schema = "id int, " + ", ".join(f"{name} double" for name in SHOCKS)
    return create_local_df(
        spark, [(point_id, *point) for point_id, point in enumerate(points)], schema
    )


@pytest.fixture(scope="module")
def planted():
    return np.random.default_rng(1).normal(size=(2000, 3)) + np.repeat(
        CENTRES, 500, axis=0
    )


@pytest.fixture(scope="module")
def archive(data_dir):
    return read_shocks(data_dir)


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark, planted):
    model, fit = fit_regime_model(make_points_df(spark, planted).coalesce(1))
    np.testing.assert_allclose(
        model.mixture.means * model.scaler.scale + model.scaler.mean, CENTRES, atol=0.2
    )
    np.testing.assert_allclose(model.mixture.weights, 0.25, atol=0.01)
    assert fit.n_rows == 2000
    repartitioned_model, _ = fit_regime_model(
        make_points_df(spark, planted).repartition(7)
    )
    np.testing.assert_allclose(
        repartitioned_model.mixture.covariances, model.mixture.covariances, atol=1e-9
    )


@pytest.mark.parametrize(
    "points",
    [[(1.0, 2.0, 3.0)], [(1.0, 2.0, 3.0), (0.0, 2.0, 1.0)] * 50],
    ids=["one", "copies"],
)
def test_degenerate_input_produces_valid_mixture(spark, points):
    model, fit = fit_regime_model(make_points_df(spark, points))
    assert np.isfinite(fit.mean_log_likelihood)
    assert (
        model.mixture.weights > 0
    ).all() and model.mixture.weights.sum() == pytest.approx(1)
    assert np.linalg.eigvalsh(model.mixture.covariances).min() > 0.99e-4


def test_raises_on_empty_input_or_missing_model(spark, data_dir):
    with pytest.raises(ValueError, match="no usable row"):
        fit_regime_model(make_points_df(spark, []))
    with pytest.raises(ValueError, match="no usable row"):
        refine_mixture(
            make_points_df(spark, []), SHOCKS, load_model(spark, data_dir).mixture
        )
    with pytest.raises(LookupError, match="retired"):
        load_model(spark, data_dir, "retired")


def test_save_model_overwrites_only_the_named_model(spark, data_dir, tmp_path):
    models = load_models(spark, data_dir)
    for name, source in [("a", "current"), ("b", "previous"), ("a", "candidate")]:
        save_model(spark, models[source], str(tmp_path), name)
    saved_weights = {
        name: model.mixture.weights.tolist()
        for name, model in load_models(spark, str(tmp_path)).items()
    }
    assert saved_weights["a"] == models["candidate"].mixture.weights.tolist()
    assert saved_weights["b"] == models["previous"].mixture.weights.tolist()


def test_kmeans_assigns_ties_to_first_centre_and_keeps_empty_clusters_unchanged(spark):
    initial_centres = np.array([[1.0, 0, 0], [-1, 0, 0]])
    centres, counts = kmeans(
        make_points_df(spark, [(0.0, 0.0, 0.0)]), SHOCKS, initial_centres
    )
    assert (centres.tolist(), counts.tolist()) == ([[0, 0, 0], [-1, 0, 0]], [1, 0])
    centres, counts = kmeans(make_points_df(spark, []), SHOCKS, initial_centres)
    assert (centres.tolist(), counts.tolist()) == (initial_centres.tolist(), [0, 0])


def test_larger_mixture_recovers_from_poor_initialization(spark, planted, monkeypatch):
    def fake_init_centres(cells, counts, size, random):
        return CENTRES[:size] if size <= 4 else np.zeros((size, 3))

    monkeypatch.setattr(
        "regimewatch.operators.mixture._spread_centres", fake_init_centres
    )
    single_start_settings = FitSettings(n_starts=1)
    fits = fit_mixtures(
        make_points_df(spark, planted).coalesce(1),
        SHOCKS,
        range(1, 7),
        single_start_settings,
    )
    assert np.diff([fit.mean_log_likelihood for fit in fits]).min() > -0.002
