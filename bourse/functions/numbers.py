"""Numeric expressions: tolerant parsing of text quotes, guarded division, direction flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with optional sign and optional exponent, e.g. '12', '-0.5', '.5', '1.2e3'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity as the second provider writes it.
INF_PATTERN = r"^-?inf$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(c) -> Column:
    """Text quote to double: decimals and exponent forms read, 'inf'/'-inf' to infinities,
    anything else (thousands commas, '--', 'N/A', 'nan', '1.5d', blanks) to NULL."""
    s = F.trim(_col(c))
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))
        .when(s.rlike(INF_PATTERN), F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )


def nan_to_null(c) -> Column:
    """NaN as NULL, so sorting and averaging treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when either is NULL or den is 0 (never an error)."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n / d)


def direction_flag(cur, prev) -> Column:
    """1 when (cur - prev) / cur >= 0, else 0.

    A zero ``cur`` gives 1 only if cur > prev; any NULL, and a ratio that is not a number (an infinite ``cur``), gives 0.
    """
    c, p = _col(cur), _col(prev)
    ratio = (c - p) / c
    flag = F.when(c == 0, c > p).otherwise((ratio >= 0) & ~F.isnan(ratio))
    return F.coalesce(flag, F.lit(False)).cast("int")


def all_present(columns) -> Column:
    """Whether none of many columns of one type is NULL, as one flat test however many there are."""
    return ~F.exists(F.array(*columns), lambda v: v.isNull())
