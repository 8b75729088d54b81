"""Exact rounded ratios, the same in Spark and in the DuckDB reference SQL.

Means and percentages are rounded half away from zero from their exact value.
Dividing decimals in Spark first cuts the quotient to six places, and doubles
cannot hold most decimal fractions, so both could round the last digit the
wrong way. Here the ratio ``factor * num / den`` is formed in integer
arithmetic on unscaled values:

    q = (2 * |N| * 10^digits + |D|) div (2 * |D|),  result = sign * q / 10^digits

where ``N`` and ``D`` are ``num`` and ``den`` brought to a common scale as
integers. A zero or null denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _unscaled(col: Column, scale: int) -> Column:
    """Integer value of ``col * 10^scale`` as decimal(38,0); exact for inputs of that scale."""
    if scale == 0:
        return col.cast(_INT)
    return (col.cast("decimal(38,%d)" % scale) * F.lit(10**scale)).cast(_INT)


def rounded_ratio(
    num: Column,
    den: Column,
    digits: int,
    *,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``round(factor * num / den, digits)`` half away from zero, as a double.

    ``num_scale`` and ``den_scale`` are the decimal places of the inputs (2 for
    money, 0 for counts). Null when either input is null or ``den`` is 0.
    """
    n = _unscaled(num, num_scale) * F.lit(factor * 10**den_scale)
    d = _unscaled(den, den_scale) * F.lit(10**num_scale)
    a = F.abs(n) * F.lit(2 * 10**digits) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - a % b) / b).cast(_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**digits)))


def pct(num: Column, den: Column, digits: int, *, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``round(100 * num / den, digits)`` exactly, as a double."""
    return rounded_ratio(num, den, digits, factor=100, num_scale=num_scale, den_scale=den_scale)


def mean(total: Column, count: Column, digits: int, *, scale: int = 0) -> Column:
    """``round(total / count, digits)`` exactly; ``scale`` is that of ``total``."""
    return rounded_ratio(total, count, digits, num_scale=scale)


def money(col: Column, digits: int = 2) -> Column:
    """A decimal amount rounded half away from zero, as a double."""
    return F.round(col, digits).cast("double")


def sql_rounded_ratio(
    num: str, den: str, digits: int, *, factor: int = 1, num_scale: int = 0, den_scale: int = 0
) -> str:
    """The same rounding as :func:`rounded_ratio` as a DuckDB SQL expression."""
    n = "(CAST((%s) * %d AS HUGEINT) * %d)" % (num, 10**num_scale, factor * 10**den_scale)
    d = "(CAST((%s) * %d AS HUGEINT) * %d)" % (den, 10**den_scale, 10**num_scale)
    q = "((2 * abs(%s) * %d + abs(%s)) // (2 * abs(%s)))" % (n, 10**digits, d, d)
    return "(CASE WHEN %s = 0 THEN NULL ELSE sign(%s) * sign(%s) * CAST(%s AS DOUBLE) / %d END)" % (
        d,
        n,
        d,
        q,
        10**digits,
    )


def sql_pct(num: str, den: str, digits: int, *, num_scale: int = 0, den_scale: int = 0) -> str:
    return sql_rounded_ratio(num, den, digits, factor=100, num_scale=num_scale, den_scale=den_scale)
