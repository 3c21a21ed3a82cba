"""P-values for the test statistics that the models report. An undefined statistic gives ``None``."""

from __future__ import annotations

import math

import numpy as np

# Smaller p-values are reported as 0, since their digits would only reflect numerical noise in the statistic.
MIN_P_VALUE = 1e-10


def normal_two_sided_p_value(statistic: float | None) -> float | None:
    """Return the two-sided p-value under the standard normal distribution."""
    return (
        None
        if statistic is None
        else _clamp_p_value(math.erfc(abs(statistic) / math.sqrt(2)))
    )


def chi_squared_p_value(statistic: float | None, dof: int) -> float | None:
    """Return the upper-tail chi-squared p-value, using the finite series for integer degrees of freedom."""
    if statistic is None or dof < 1:
        return None
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    powers = (dof / 2 - k for k in range(1, dof // 2 + 1))
    series_sum = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return _clamp_p_value(
        series_sum + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0)
    )


def student_t_two_sided_p_value(statistic: float | None, dof: int) -> float | None:
    """Return the two-sided p-value under Student's t distribution.

    With ``t = sqrt(dof) tan(a)`` the density is proportional to ``cos(a) ** (dof - 1)``. That is smooth, so fixed-order
    Gauss-Legendre quadrature integrates it to machine precision at a cost that does not grow with ``dof``.
    """
    if statistic is None or dof < 1:
        return None
    nodes, weights = np.polynomial.legendre.leggauss(48)

    def integrate_tail(angle: float) -> float:
        width = min(math.pi / 2 - angle, 10 / math.sqrt(dof))
        angles = angle + width * (nodes + 1) / 2
        return width * float(
            weights @ np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))
        )

    return _clamp_p_value(
        integrate_tail(math.atan(abs(statistic) / math.sqrt(dof))) / integrate_tail(0.0)
    )


def _clamp_p_value(p_value: float) -> float:
    return 0.0 if p_value < MIN_P_VALUE else min(p_value, 1.0)
