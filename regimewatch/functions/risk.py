"""Column expressions for mapping crisis probabilities to GREEN, YELLOW and RED risk levels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Risk levels in ascending order of severity, and the probability thresholds for YELLOW and RED.
RISK_LEVELS = ("GREEN", "YELLOW", "RED")
RISK_THRESHOLDS = (0.2, 0.5)
ALL_LEVELS = "ALL"


def risk_level(
    probability: str = "crisis_prob", thresholds: tuple[float, float] = RISK_THRESHOLDS
) -> Column:
    """Map a probability to a risk level. A value equal to a threshold gets the higher level, and null maps to RED."""
    green, yellow, red = RISK_LEVELS
    return expr(
        f"CASE WHEN {probability} < {thresholds[0]}D THEN '{green}' "
        f"WHEN {probability} < {thresholds[1]}D THEN '{yellow}' ELSE '{red}' END"
    )


def severity(level: str = "risk_level") -> Column:
    """Map a risk level to its severity rank: 0, 1 or 2."""
    cases = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(RISK_LEVELS)
    )
    return expr(f"CASE {level} {cases} END")


def matches_risk_filter(
    level: str = "risk_level", risk_filter: str = "risk_filter"
) -> Column:
    """Check whether a risk level matches a filter: an exact level name, or ``ALL`` or null to match every level."""
    return expr(f"coalesce({risk_filter}, '{ALL_LEVELS}') IN ('{ALL_LEVELS}', {level})")
