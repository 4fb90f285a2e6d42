"""Spreads between each country's indicator changes and those of a benchmark economy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from regimewatch.functions.columns import with_sql
from regimewatch.operators.series import OrderedSeries
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.storage import materialize


def compute_benchmark_spreads(
    panel: DataFrame, benchmark: str, column: str = "bond_yield_change"
) -> DataFrame:
    """Return the other countries' non-null changes with the benchmark's latest daily mean and the spread to it.

    This is an as-of join. It is resolved once per distinct date, and the rows are then equi-joined to that calendar.
    """
    valid_df = panel.where(f"obs_date IS NOT NULL AND {column} IS NOT NULL")
    is_benchmark = col("country") == benchmark
    daily_means = valid_df.groupBy("obs_date").agg(
        avg(when(is_benchmark, col(column))).alias("change")
    )
    benchmark_expr = "CASE WHEN change IS NOT NULL THEN struct(obs_date AS benchmark_date, change AS benchmark_change) END"
    calendar = (
        OrderedSeries(daily_means, [], ["obs_date"])
        .with_nearest({"latest": benchmark_expr})
        .to_frame()
    )
    joined = lookup_join(
        valid_df.where(~is_benchmark),
        materialize(calendar.select("obs_date", "latest.*")),
        ["obs_date"],
    )
    return with_sql(joined, {"spread_change": f"{column} - benchmark_change"})
