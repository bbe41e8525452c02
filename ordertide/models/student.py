"""Student's t distribution, for intervals around estimates whose variance is itself estimated."""

import math


def t_central_probability(t_value: float, dof: int) -> float:
    """Return ``P(|T| <= t_value)`` for Student's t with integer degrees of freedom ``dof``.

    Uses the finite series in Abramowitz and Stegun, 26.7.3 and 26.7.4.
    """
    theta = math.atan(t_value / math.sqrt(dof))
    is_odd = dof % 2
    series, term = 0.0, math.cos(theta) ** is_odd
    for power in range(is_odd, dof - 1, 2):
        series += term
        term *= math.cos(theta) ** 2 * (power + 1) / (power + 2)
    return (
        (theta + math.sin(theta) * series) * 2 / math.pi
        if is_odd
        else math.sin(theta) * series
    )


def t_critical_value(coverage: float, dof: int) -> float:
    """Find the two-sided critical t value for the given ``coverage`` probability by bisection."""
    low, high = 0.0, math.pi / 2
    while low < (mid := (low + high) / 2) < high:
        is_below_target = t_central_probability(math.tan(mid), dof) < coverage
        low, high = (mid, high) if is_below_target else (low, mid)
    return math.tan(high)
