"""Deterministic random sampling: the same rows give the same sample, regardless of partitioning.

Each row needs an id, from which a pseudo-random value between 0 and 1 is derived. The rows with the lowest values
are selected. High values are filtered out at scan time, so only a small multiple of the sample size is shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimewatch.functions.columns import alias_columns, deterministic_random
from regimewatch.operators.skew import lookup_join
from regimewatch.schema import SEED


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group and add ``sample_weight``, the inverse sampling fraction."""
    group_sizes_df = df.groupBy(group_col).agg(*alias_columns(_group_rows="count(*)"))
    randomized_df = lookup_join(df, group_sizes_df, [group_col]).withColumn(
        "_draw", deterministic_random([id_col], seed)
    )
    # By the Chernoff bound, the probability that fewer than `sample_size` rows pass this filter is below 1e-40.
    candidates_df = randomized_df.where(
        f"_draw * _group_rows <= {2 * sample_size + 200}"
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy("_draw", id_col)
    )
    sampled_df = candidates_df.withColumn("_place", row_number).where(
        f"_place <= {sample_size}"
    )
    return sampled_df.selectExpr(
        *df.columns, f"_group_rows / least(_group_rows, {sample_size}) AS sample_weight"
    )
