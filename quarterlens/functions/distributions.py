"""Probability distributions for p-values, without SciPy.

The plain functions work on Python floats and are used on model-sized results
(coefficient tables). The ``*_udf`` wrappers are Arrow-batched pandas UDFs that
evaluate the same functions on aggregated rows inside Spark tasks, and
``normal_cdf_col`` is a pure column expression that stays inside the JVM.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_STD_NORMAL = NormalDist()


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def gammainc_upper(a: float, x: float) -> float:
    """Regularized upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t."""
    if t is None or df is None or not math.isfinite(t) or df <= 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float, d1: float, d2: float) -> float:
    """Upper-tail p-value of the F distribution."""
    if f is None or d1 is None or d2 is None or not math.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper(x: float, df: float) -> float:
    """Upper-tail p-value of the chi-square distribution."""
    if x is None or df is None or not math.isfinite(x) or df <= 0:
        return float("nan")
    return gammainc_upper(df / 2.0, x / 2.0)


def _vectorized(fn, *cols: pd.Series) -> pd.Series:
    frame = pd.concat([c.astype("float64") for c in cols], axis=1)
    out = np.full(len(frame), np.nan)
    values = frame.to_numpy()
    for i, row in enumerate(values):
        if not np.isnan(row).any():
            out[i] = fn(*row)
    return pd.Series(out).where(lambda s: ~np.isnan(s), None)


@pandas_udf(DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorized(t_two_sided, t, df)


@pandas_udf(DoubleType())
def f_upper_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorized(f_upper, f, d1, d2)


@pandas_udf(DoubleType())
def chi2_upper_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorized(chi2_upper, x, df)


def normal_cdf_col(x: Column) -> Column:
    """Standard normal distribution function as a column expression.

    Hart's double-precision rational approximation (as published by West, 2005),
    accurate to about 1e-14, so p-values stay inside the JVM.
    """
    ax = F.abs(x)
    expo = F.exp(-ax * ax / 2.0)
    num = F.lit(3.52624965998911e-02)
    for c in (0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871,
              221.213596169931, 220.206867912376):
        num = num * ax + c
    den = F.lit(8.83883476483184e-02)
    for c in (1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674,
              637.333633378831, 793.826512519948, 440.413735824752):
        den = den * ax + c
    tail_near = expo * num / den
    frac = ax + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = ax + F.lit(k) / frac
    tail_far = expo / frac / 2.506628274631
    lower_abs = F.when(ax > 37, F.lit(0.0)).when(ax < 7.07106781186547, tail_near).otherwise(tail_far)
    return F.when(x.isNull(), None).when(x > 0, 1.0 - lower_abs).otherwise(lower_abs)


def normal_sf_col(x: Column) -> Column:
    """Upper tail of the standard normal as a column expression."""
    return normal_cdf_col(-x)


# MacKinnon (1994) response-surface coefficients for the Dickey-Fuller tau
# statistic with a constant and one integrated series: bounds, switch point, and
# the polynomial coefficients (constant term first) below and above the switch.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of the ADF statistic, constant-only regression."""
    if tau is None or not math.isfinite(tau):
        return float("nan")
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if tau <= ADF_TAU_STAR else ADF_LARGE_P
    z = sum(c * tau ** i for i, c in enumerate(coefs))
    return norm_cdf(z)
