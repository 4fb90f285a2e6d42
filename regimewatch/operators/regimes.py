"""Fitting and scoring for the regime model: a feature scaler followed by a Gaussian mixture."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from regimewatch.functions.columns import with_sql
from regimewatch.functions.gaussian import weighted_log_density
from regimewatch.operators.mixture import FitSettings, Mixture, MixtureFit, fit_mixtures
from regimewatch.operators.scaling import Scaler, fit_scaler
from regimewatch.schema import CRISIS_REGIME, N_REGIMES, SHOCKS


@dataclass(frozen=True)
class RegimeModel:
    """A fitted regime model. Scoring uses only column expressions, so it needs no shuffle or Python workers."""

    scaler: Scaler
    mixture: Mixture

    def with_posteriors(self, df: DataFrame) -> DataFrame:
        """Add ``prob_0``, ``prob_1``, ..., the mixture's ``log_density`` and the most likely ``model_regime``.

        Uses the log-sum-exp trick to avoid underflow for rows far from every component.
        """
        scaled_cols = [f"_scaled_{name}" for name in self.scaler.features]
        components = zip(
            self.mixture.weights, self.mixture.means, self.mixture.covariances
        )
        log_terms = {
            f"_term_{j}": weighted_log_density(scaled_cols, *component)
            for j, component in enumerate(components)
        }
        densities = {
            f"_density_{j}": f"exp({term} - _largest)"
            for j, term in enumerate(log_terms)
        }
        density_sum = f"({' + '.join(densities)})"
        argmax_cases = " ".join(
            f"WHEN {term} THEN {j}" for j, term in enumerate(log_terms)
        )

        # Check for null features only once. A check at every step makes the generated code too large to JIT-compile.
        df = with_sql(
            self.scaler.transform(df, scaled_cols),
            {name: f"coalesce({name}, 0)" for name in scaled_cols},
        )
        has_null_feature = " OR ".join(
            f"{name} IS NULL" for name in self.scaler.features
        )
        max_log_term = (
            f"if({has_null_feature}, NULL, greatest({', '.join(log_terms)}, NULL))"
        )
        df = with_sql(df.withColumns(log_terms), {"_largest": max_log_term})
        df = with_sql(df, densities)
        df = with_sql(
            df,
            {
                f"prob_{j}": f"{density} / {density_sum}"
                for j, density in enumerate(densities)
            },
        )
        output_exprs = {
            "log_density": f"_largest + ln{density_sum}",
            "model_regime": f"CASE _largest {argmax_cases} END",
        }
        df = with_sql(df, output_exprs)
        return df.drop(*scaled_cols, *log_terms, "_largest", *densities)

    def score(
        self,
        df: DataFrame,
        probability_col: str = "crisis_prob",
        regime_col: str = "regime",
        crisis_regime: int = CRISIS_REGIME,
    ) -> DataFrame:
        """Add columns for the crisis regime's posterior probability and the most likely regime."""
        passthrough_cols = [
            name for name in df.columns if name not in (probability_col, regime_col)
        ]
        score_exprs = [
            f"prob_{crisis_regime} AS {probability_col}",
            f"model_regime AS {regime_col}",
        ]
        return self.with_posteriors(df).selectExpr(*passthrough_cols, *score_exprs)


def fit_regime_model(
    df: DataFrame,
    features: Sequence[str] = SHOCKS,
    n_regimes: int = N_REGIMES,
    settings: FitSettings = FitSettings(),
) -> tuple[RegimeModel, MixtureFit]:
    """Fit a scaler and a mixture on all rows and return the model and fit result. Raises on empty input.

    The fitted component order is arbitrary, so components are sorted from calm to stressed by the sum of their
    means, except that the most stressed one is placed at index ``CRISIS_REGIME``.
    """
    if n_regimes <= CRISIS_REGIME:
        raise ValueError(
            f"Regime {CRISIS_REGIME} is the crisis, so {n_regimes} regimes are too few."
        )
    scaler = fit_scaler(df, features)
    (fit,) = fit_mixtures(scaler.transform(df), features, [n_regimes], settings)
    *order, most_stressed = fit.mixture.means.sum(axis=1).argsort(kind="stable")
    order.insert(CRISIS_REGIME, most_stressed)
    return RegimeModel(scaler, fit.mixture.take(order)), fit
