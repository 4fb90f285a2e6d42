"""The multivariate normal density as a column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


def peak_and_whitening(
    weight: float, covariance: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted log density at the mean and the whitening matrix (inverse Cholesky factor of the covariance).

    The triangular whitening matrix reduces the squared Mahalanobis distance to a sum of squares, which is never negative.
    """
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    return (
        np.log(weight)
        + np.log(np.diag(whitening)).sum()
        - len(covariance) * np.log(2 * np.pi) / 2,
        whitening,
    )


def weighted_log_density(
    columns: Sequence[str], weight: float, mean: np.ndarray, covariance: np.ndarray
) -> Column:
    """Compute ``ln(weight * N(x; mean, covariance))``, where ``x`` is the vector of values in ``columns``."""
    log_peak, whitening = peak_and_whitening(weight, covariance)
    whitened_coords = [
        " + ".join(
            [
                f"{-row @ mean}D",
                *(f"{coef}D * {column}" for coef, column in zip(row[: i + 1], columns)),
            ]
        )
        for i, row in enumerate(whitening)
    ]
    squared_distance = " + ".join(f"pow({coord}, 2)" for coord in whitened_coords)
    return expr(f"{log_peak}D - 0.5D * ({squared_distance})")
