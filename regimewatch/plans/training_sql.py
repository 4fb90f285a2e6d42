"""DuckDB SQL for shock standardization, the only non-iterative training job."""

from regimewatch.plans.shared_sql import render_per_indicator


def _build_zscore_sql(role: str, _: str) -> str:
    shock_col = f"{role}_dev"
    return f"({shock_col} - avg({shock_col}) OVER ()) / coalesce(nullif(stddev_pop({shock_col}) OVER (), 0), 1) AS {role}_z"


STANDARDIZED_SHOCKS = (
    f"SELECT score_id, {render_per_indicator(_build_zscore_sql)} FROM score_history"
)
