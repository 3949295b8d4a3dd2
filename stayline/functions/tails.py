"""Tail probabilities (p-values) of test statistics."""

import math

# The 97.5th percentile of the standard normal distribution, for 95% confidence intervals.
Z_95 = 1.959964


def normal_two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    is_odd = dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    series = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if is_odd else 0.0))


def student_t_two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of `t` under Student's t-distribution (Abramowitz and Stegun 26.7.3 and 26.7.4)."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    is_odd = dof % 2
    series, term = 0.0, math.cos(angle) ** is_odd
    for power in range(is_odd, dof - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    scaled_series = math.sin(angle) * series
    return max(
        0.0, 1 - (2 / math.pi * (angle + scaled_series) if is_odd else scaled_series)
    )
