"""Regime spells, transitions, persistence and warning lead times over each country's score series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.functions.risk import RISK_THRESHOLDS
from regimewatch.operators.alerts import with_next_regime
from regimewatch.operators.series import OrderedSeries, with_rank
from regimewatch.schema import CRISIS_REGIME, N_REGIMES
from regimewatch.sources.storage import materialize


def find_regime_spells(series: OrderedSeries) -> DataFrame:
    """Return one row per run of consecutive rows in the same regime, numbered per country."""
    window_exprs = {
        "_opens": f"int(NOT regime <=> lag(regime) {series.over()})",
        "_next": f"lead(regime) {series.over()}",
    }
    df = (
        series.with_windows(window_exprs, before=1, after=1)
        .with_sums("_opens", running="spell_no")
        .to_frame()
    )
    return df.groupBy("country", "spell_no", "regime").agg(
        *alias_columns(
            start_date="min(obs_date)",
            end_date="max(obs_date)",
            n_rows="count(*)",
            peak_prob="max(crisis_prob)",
            next_regime="max(if(_next <> regime, _next, NULL))",
        )
    )


def compute_regime_transitions(
    series: OrderedSeries, n_regimes: int = N_REGIMES
) -> DataFrame:
    """Compute the transition count and probability for every ordered pair of regimes."""
    transitions = (
        with_next_regime(series).to_frame().groupBy("regime", "regime_next").count()
    )

    def count_transitions_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, count, 0)), 0)"

    matrix_cells = []
    for from_regime in range(n_regimes):
        n_outgoing = count_transitions_sql(
            f"regime = {from_regime} AND regime_next IS NOT NULL"
        )
        for to_regime in range(n_regimes):
            n_transitions = count_transitions_sql(
                f"regime = {from_regime} AND regime_next = {to_regime}"
            )
            matrix_cells.append(
                f"{from_regime}, {to_regime}, {n_transitions}, try_divide({n_transitions}, {n_outgoing})"
            )
    return transitions.selectExpr(
        f"stack({len(matrix_cells)}, {', '.join(matrix_cells)}) AS (regime, regime_next, n_moves, move_prob)"
    )


def persistence(series: OrderedSeries) -> DataFrame:
    """Rank countries by the fraction of rows whose regime is unchanged in the next row.

    ``persistence`` counts a country's last row as a change, while ``persistence_known`` excludes it.
    """
    aggregates = alias_columns(
        n_rows="count(*)", n_same="count_if(regime = regime_next)"
    )
    country_counts = (
        with_next_regime(series).to_frame().groupBy("country").agg(*aggregates)
    )
    ratio_exprs = {
        "persistence": "n_same / n_rows",
        "persistence_known": "try_divide(n_same, n_rows - 1)",
    }
    return with_rank(
        materialize(with_sql(country_counts, ratio_exprs)),
        "persistence_rank",
        "persistence",
        "country",
    )


def compute_lead_times(
    series: OrderedSeries, warning_prob: float = RISK_THRESHOLDS[0]
) -> DataFrame:
    """Return each crisis onset with the length, start date and lead time of the warning run directly before it."""
    is_warning = f"regime <> {CRISIS_REGIME} AND crisis_prob >= {warning_prob}D"
    lag_exprs = {
        "_after_warning": f"lag({is_warning}, 1, false) {series.over()}",
        "_after_regime": f"lag(regime) {series.over()}",
    }
    run_start = f"CASE WHEN {is_warning} AND NOT _after_warning THEN struct(_position, obs_date) END"
    with_runs = (
        series.with_windows(lag_exprs, before=1)
        .with_position("_position")
        .with_nearest({"_run": run_start})
    )
    onsets = with_runs.to_frame().where(
        f"regime = {CRISIS_REGIME} AND _after_regime <> {CRISIS_REGIME}"
    )
    warning_exprs = {
        "n_warning_rows": "if(_after_warning, _position - _run._position, 0)",
        "warned_from": "if(_after_warning, _run.obs_date, NULL)",
    }
    lead_times = with_sql(onsets, warning_exprs).withColumn(
        "lead_days", datediff("obs_date", "warned_from")
    )
    return lead_times.drop(*lag_exprs, "_position", "_run")
