"""Test operators on small inputs with hand-calculated expected results."""

import numpy as np
import pytest

from regimewatch.operators import timelines
from regimewatch.operators.alerts import with_alerts
from regimewatch.operators.mixture import Mixture
from regimewatch.operators.regimes import RegimeModel
from regimewatch.operators.repair import (
    forward_fill,
    fill_median,
    repair_missing_values,
)
from regimewatch.operators.reports import build_worst_risk_grid
from regimewatch.operators.scaling import Scaler, fit_scaler
from regimewatch.operators.series import build_country_series
from regimewatch.sources.literals import create_local_df
from tests.building import make_table_df, make_panel_rows, make_score_rows
from tests.comparing import assert_same_rows, column


def make_panel_series(spark, **values_by_country):
    return build_country_series(
        make_table_df(spark, "indicator_panel", make_panel_rows(values_by_country)),
        "row_id",
    )


def make_score_series(spark, **scores_by_country):
    return build_country_series(
        make_table_df(spark, "score_history", make_score_rows(scores_by_country)),
        "score_id",
    )


def test_repair_interpolates_by_position_and_is_idempotent(spark):
    repaired = repair_missing_values(
        make_panel_series(
            spark, a=[None, 1.0, None, None, 7.0, None], b=[None, None], c=[None, 4.0]
        )
    )
    assert column(repaired.to_frame(), "cds_change", "row_id") == [
        1,
        1,
        3,
        5,
        7,
        7,
        4,
        4,
    ]
    assert_same_rows(repair_missing_values(repaired).to_frame(), repaired.to_frame())


def test_median_and_forward_fills(spark):
    series = make_panel_series(spark, a=[1.0, None, 2.0, 3.0, 10.0], b=[None])
    assert column(fill_median(series.to_frame()), "cds_change", "row_id") == [
        1,
        2.5,
        2,
        3,
        10,
        None,
    ]
    forward_filled_df = forward_fill(series).to_frame()
    assert column(forward_filled_df, "cds_change", "row_id") == [1, 1, 2, 3, 10, None]
    assert column(forward_filled_df, "stalest_days", "row_id") == [0, 31, 0, 0, 0, None]


def test_scaler_uses_population_stddev(spark):
    df = create_local_df(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, constant double"
    )
    scaled_df = fit_scaler(df, ["x", "constant"]).transform(df)
    assert column(scaled_df, "x") == pytest.approx([-1.224745, 0, 1.224745])
    assert column(scaled_df, "constant") == pytest.approx([0, 0, 0])


def test_posteriors_are_numerically_stable_for_outliers(spark):
    mixture = Mixture(
        np.array([0.5, 0.5]), np.array([[0.0], [2.0]]), np.ones((2, 1, 1))
    )
    model = RegimeModel(Scaler(["x"], np.zeros(1), np.ones(1)), mixture)
    scored_df = model.score(
        create_local_df(spark, [(None,), (0.0,), (1.0,), (2.0,), (500.0,)], "x double"),
        crisis_regime=1,
    )
    assert column(scored_df, "crisis_prob", "x") == pytest.approx(
        [None, 0.119203, 0.5, 0.880797, 1]
    )
    assert column(scored_df, "regime", "x") == [None, 0, 0, 1, 1]


def test_alerts_include_smoothed_probability_next_regime_and_risk_level(spark):
    probabilities = [0, 0.1, 0.2, 0.5, 0.7, 0.9, 0.6]
    regimes = [0, 2, 2, 1, 1, 3, 0]
    alerts_df = with_alerts(
        make_score_series(spark, a=list(zip(probabilities, regimes)), b=[(0.4999, 2)])
    ).to_frame()
    assert column(alerts_df, "crisis_prob_smooth", "score_id") == pytest.approx(
        [0, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.4999]
    )
    assert column(alerts_df, "regime_next", "score_id") == [
        2,
        2,
        1,
        1,
        3,
        0,
        None,
        None,
    ]
    assert column(alerts_df, "crisis_alert", "score_id") == [1, 1, 0, 0, 0, 0, 0, 0]
    assert (
        "".join(level[0] for level in column(alerts_df, "risk_level", "score_id"))
        == "GGYRRRRY"
    )


def test_persistence_is_computed_with_and_without_last_row(spark):
    (row,) = timelines.persistence(
        make_score_series(spark, a=[(0.0, regime) for regime in (0, 2, 2, 1)])
    ).collect()
    assert (row.persistence, row.persistence_known) == (0.25, 1 / 3)


def test_missing_years_default_to_green_unless_fill_is_disabled(spark):
    scores_df = make_table_df(
        spark,
        "score_history",
        make_score_rows({"a": [(0.9, 2), (0.1, 0)], "b": [None, None, (0.3, 1)]}, 6),
    )
    assert column(
        build_worst_risk_grid(scores_df), "risk_level", "country", "obs_year"
    ) == ["RED", "GREEN", "GREEN", "YELLOW"]
    assert column(
        build_worst_risk_grid(scores_df, fill=None), "severity", "country", "obs_year"
    ) == [2, None, None, 1]
