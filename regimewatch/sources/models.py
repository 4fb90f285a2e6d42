"""Save and load regime models as rows of the ``saved_models`` table, which any job or engine can read."""

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from regimewatch.operators.mixture import Mixture
from regimewatch.operators.regimes import RegimeModel
from regimewatch.operators.scaling import Scaler
from regimewatch.schema import CURRENT_MODEL, SHOCKS, TABLE_SCHEMAS
from regimewatch.sources.literals import create_local_df
from regimewatch.sources.storage import get_overwrite_writer, write_parquet
from regimewatch.sources.tables import read_table


def save_model(
    spark: SparkSession, model: RegimeModel, folder: str, name: str = CURRENT_MODEL
) -> None:
    """Save a model to the folder's ``saved_models`` table, overwriting only the partition for ``name``."""
    scaler, mixture = model.scaler, model.mixture
    covariances = mixture.covariances.reshape(len(mixture.weights), -1)
    parameters = (
        scaler.mean,
        scaler.scale,
        mixture.weights,
        mixture.means,
        covariances,
    )
    row = (name, *(values.tolist() for values in parameters))
    writer = get_overwrite_writer(
        create_local_df(spark, [row], TABLE_SCHEMAS["saved_models"])
    ).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("model_name").parquet(f"{folder}/saved_models.parquet")


def load_model(
    spark: SparkSession, folder: str, name: str = CURRENT_MODEL
) -> RegimeModel:
    """Load a saved model by name, raising ``LookupError`` if it does not exist."""
    rows = (
        read_table(spark, folder, "saved_models")
        .where(col("model_name") == name)
        .head(1)
    )
    if not rows:
        raise LookupError(f"There is no model named {name!r} in {folder}.")
    return _model_from_row(rows[0])


def load_models(spark: SparkSession, folder: str) -> dict[str, RegimeModel]:
    """Load all saved models, keyed by name. Each has only 58 parameters, so collecting to the driver is safe."""
    return {
        row.model_name: _model_from_row(row)
        for row in read_table(spark, folder, "saved_models").collect()
    }


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save a standalone scaler as a table with one row per feature."""
    rows = zip(range(len(scaler.features)), scaler.features, scaler.mean, scaler.scale)
    write_parquet(
        create_local_df(
            spark, rows, "position int, feature string, mean double, scale double"
        ),
        path,
    )


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler written by ``save_scaler``."""
    _, features, mean, scale = zip(*sorted(spark.read.parquet(path).collect()))
    return Scaler(features, np.array(mean), np.array(scale))


def _model_from_row(row: Row) -> RegimeModel:
    covariances = np.reshape(row.covariances, (-1, len(SHOCKS), len(SHOCKS)))
    return RegimeModel(
        Scaler(SHOCKS, np.array(row.scaler_mean), np.array(row.scaler_scale)),
        Mixture(np.array(row.weights), np.array(row.means), covariances),
    )
