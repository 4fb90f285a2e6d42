"""NumPy and pandas reference implementations that tests compare the library against."""

import numpy as np
import pandas as pd

from regimewatch.operators.mixture import Mixture
from regimewatch.schema import INDICATOR_BY_ROLE, INDICATORS, SHOCKS


def compute_posteriors(
    mixture: Mixture, points: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each point's posterior probabilities and the mean log density."""
    log_probs = []
    for weight, mean, covariance in zip(
        mixture.weights, mixture.means, mixture.covariances
    ):
        mahalanobis_sq = (
            (points - mean) @ np.linalg.inv(covariance) * (points - mean)
        ).sum(axis=1)
        log_probs.append(
            np.log(weight)
            - (mahalanobis_sq + np.log(np.linalg.det(2 * np.pi * covariance))) / 2
        )
    log_density = np.logaddexp.reduce(log_probs, axis=0)
    return np.exp(log_probs - log_density).T, log_density.mean()


def run_em_step(mixture: Mixture, points: np.ndarray) -> Mixture:
    """Run one expectation-maximisation step and return the updated mixture."""
    responsibilities = compute_posteriors(mixture, points)[0].T
    means = [np.average(points, axis=0, weights=resp) for resp in responsibilities]
    covariances = [
        np.cov(points.T, aweights=resp, bias=True) + 1e-4 * np.eye(3)
        for resp in responsibilities
    ]
    return Mixture(
        responsibilities.mean(axis=1), np.array(means), np.array(covariances)
    )


def single_gaussian_likelihood(points: np.ndarray) -> float:
    return compute_posteriors(
        run_em_step(Mixture(np.ones(1), np.zeros((1, 3)), np.eye(3)[None]), points),
        points,
    )[1]


def compute_workbook_shocks(merged_pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute shocks for a panel merged from workbooks, in series order, and drop rows with any missing shock."""
    sorted_pdf = merged_pdf.sort_values(
        ["country", "obs_date", "workbook_id", *INDICATORS], ignore_index=True
    )
    for role, name in INDICATOR_BY_ROLE.items():
        sorted_pdf[f"{role}_dev"] = sorted_pdf.groupby("country")[name].transform(
            _compute_rolling_shocks
        )
    return sorted_pdf.dropna(subset=list(SHOCKS)).reset_index(drop=True)


def _compute_rolling_shocks(values: pd.Series) -> pd.Series:
    def compute_last_zscore(window: np.ndarray) -> float:
        return (
            (window[-1] - window.mean()) / window.std(ddof=1)
            if window.std(ddof=1) >= 1e-12
            else np.nan
        )

    return (
        values.interpolate(limit_direction="both")
        .rolling(12)
        .apply(compute_last_zscore, raw=True)
    )
