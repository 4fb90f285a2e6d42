"""Feature standardisation to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from regimewatch.functions.columns import with_sql
from regimewatch.schema import SHOCKS

# A standard deviation this small relative to the mean is rounding error, so the column is treated as constant.
_CONSTANT_STD_THRESHOLD = 1e-14


@dataclass(frozen=True, eq=False)
class Scaler:
    """A fitted standard scaler with a mean and scale for each feature."""

    features: Sequence[str]
    mean: np.ndarray
    scale: np.ndarray

    def transform(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Write ``(value - mean) / scale`` to ``output_cols``, overwriting the feature columns by default."""
        scaled_exprs = [
            f"({name} - ({m}D)) / {s}D"
            for name, m, s in zip(self.features, self.mean, self.scale)
        ]
        return with_sql(df, dict(zip(output_cols or self.features, scaled_exprs)))


def fit_scaler(df: DataFrame, features: Sequence[str] = SHOCKS) -> Scaler:
    """Fit each feature's mean and population standard deviation. Constant features get scale 1. Raises on empty input.

    MLlib's ``StandardScaler`` uses the sample standard deviation, so its output does not have unit population variance.
    """
    agg_exprs = [
        f"{agg_fn}({name})" for agg_fn in ("avg", "stddev_pop") for name in features
    ]
    n_rows, *stats = df.selectExpr("count(*)", *agg_exprs).collect()[0]
    if n_rows == 0:
        raise ValueError("There is no usable row to fit on.")
    mean, std = np.reshape(stats, (2, -1))
    return Scaler(
        tuple(features),
        mean,
        np.where(std > _CONSTANT_STD_THRESHOLD * np.abs(mean), std, 1.0),
    )
