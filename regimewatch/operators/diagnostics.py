"""Regime model diagnostics: feature attribution and drift monitoring."""

from pyspark.sql import DataFrame

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.operators.regimes import RegimeModel
from regimewatch.schema import CRISIS_REGIME


def with_shock_contributions(df: DataFrame, model: RegimeModel) -> DataFrame:
    """Score rows and add ``FEATURE_effect``, the drop in ``crisis_prob`` when only that feature is set to its mean.

    ``leading_shock`` is the feature with the largest effect. Ties are broken by feature order.
    """
    features = model.scaler.features
    df = model.score(df)
    for name, mean in zip(features, model.scaler.mean):
        counterfactual = model.score(
            with_sql(df, {"_actual": name, name: f"{mean}D"}),
            "_calmed_prob",
            "_calmed_regime",
        )
        df = with_sql(
            counterfactual,
            {name: "_actual", f"{name}_effect": "crisis_prob - _calmed_prob"},
        )

    effects = [f"round({name}_effect, 9)" for name in features]
    when_clauses = " ".join(
        f"WHEN {effect} THEN '{name}'" for effect, name in zip(effects, features)
    )
    leading_shock_expr = (
        f"CASE array_max(array({', '.join(effects)})) {when_clauses} END"
    )
    return with_sql(df, {"leading_shock": leading_shock_expr}).drop(
        "_actual", "_calmed_prob", "_calmed_regime"
    )


def compute_yearly_fit_metrics(scores: DataFrame, model: RegimeModel) -> DataFrame:
    """Compute the mean log density, predicted crisis rate and agreement with the stored regime for each year.

    A density that declines year over year indicates that the shocks have drifted from the training distribution.
    """
    metrics = alias_columns(
        n_rows="count(*)",
        mean_log_density="avg(log_density)",
        crisis_share=f"avg(int(model_regime = {CRISIS_REGIME}))",
        agreement="avg(int(model_regime = regime))",
    )
    return (
        model.with_posteriors(scores)
        .groupBy(*alias_columns(obs_year="year(obs_date)"))
        .agg(*metrics)
    )
