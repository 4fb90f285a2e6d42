"""The binomial distribution as SQL expressions."""

# Terms more than this many standard deviations below the observed count are negligible at double precision.
_MAX_STD_DEVIATIONS = 12


def binomial_p_value(successes: str, trials: str, rate: float) -> str:
    """Return SQL for the exact lower-tail p-value under the null hypothesis that the true rate is at least ``rate``.

    The p-value is at most ``d`` if and only if the Clopper-Pearson upper bound at confidence ``1 - d`` is at most ``rate``.
    More successes than expected are no evidence against the null hypothesis, so the result is 1 in that case.
    """
    log_pmf = (
        f"{_log_factorial(trials)} - {_log_factorial('j')} - {_log_factorial(f'({trials} - j)')}"
        f" + j * ln({rate}D) + ({trials} - j) * log1p(-{rate}D)"
    )
    lower_limit = (
        f"greatest({successes} - ceil({_MAX_STD_DEVIATIONS} * sqrt({successes})), 0)"
    )
    tail_prob = f"aggregate(sequence({lower_limit}, {successes}), 0D, (total, j) -> total + exp({log_pmf}))"
    return f"IF({successes} > {trials} * {rate}D, 1D, {tail_prob})"


def _log_factorial(n: str) -> str:
    """Return SQL for ``ln(n!)``, using ``factorial`` up to 20 and Stirling's series (error below 1e-12) above that."""
    series = f"1 / (12D * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    return f"IF({n} <= 20, ln(factorial(int({n}))), ({n} + 0.5D) * ln({n}) - {n} + ln(2 * pi()) / 2 + {series})"
