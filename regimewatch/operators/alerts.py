"""Alert generation from scored observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from regimewatch.functions.risk import risk_level
from regimewatch.operators.indicators import drop_incomplete_rows
from regimewatch.operators.series import OrderedSeries
from regimewatch.schema import CRISIS_REGIME

SMOOTHING_WINDOW = 6
ALERT_COLUMNS = (
    "crisis_prob",
    "crisis_prob_smooth",
    "regime",
    "regime_next",
    "crisis_alert",
    "risk_level",
)


def with_alerts(series: OrderedSeries, window: int = SMOOTHING_WINDOW) -> OrderedSeries:
    """Add the smoothed probability, next regime, crisis alert and risk level.

    The alert is retrospective: it flags rows that were followed by a crisis. Use ``forest.forecast`` for predictions.
    """
    window_exprs = _smoothed_probability_exprs(series, window) | _next_regime_exprs(
        series
    )
    return series.with_windows(window_exprs, before=window - 1, after=1).transform(
        lambda df: with_risk_level(
            df.withColumn("crisis_alert", crisis_alert("regime_next"))
        )
    )


def with_smoothed_probability(
    series: OrderedSeries, window: int = SMOOTHING_WINDOW
) -> OrderedSeries:
    """Add ``crisis_prob_smooth``, the trailing moving average over up to ``window`` rows."""
    return series.with_windows(
        _smoothed_probability_exprs(series, window), before=window - 1
    )


def with_next_regime(series: OrderedSeries) -> OrderedSeries:
    """Add ``regime_next``, the regime of the next row, regardless of the time gap between the rows."""
    return series.with_windows(_next_regime_exprs(series), after=1)


def get_labelled_rows(series: OrderedSeries) -> OrderedSeries:
    """Return rows labelled with ``regime_next`` for training or evaluation, excluding the last row of each series."""
    return with_next_regime(series).transform(drop_incomplete_rows, ["regime_next"])


def with_risk_level(scores: DataFrame) -> DataFrame:
    """Add ``risk_level`` based on the unsmoothed crisis probability."""
    return scores.withColumn("risk_level", risk_level())


def crisis_alert(regime: str, crisis_regime: int = CRISIS_REGIME) -> Column:
    """Return 1 if the observed or forecast ``regime`` is the crisis regime, and 0 otherwise, including for nulls."""
    return expr(f"int({regime} <=> {crisis_regime})")


def _smoothed_probability_exprs(series: OrderedSeries, window: int) -> dict[str, str]:
    return {
        "crisis_prob_smooth": f"avg(crisis_prob) {series.over(preceding=window - 1)}"
    }


def _next_regime_exprs(series: OrderedSeries) -> dict[str, str]:
    return {"regime_next": f"lead(regime) {series.over()}"}
