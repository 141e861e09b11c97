"""Exact decimal rounding helpers.

Averages in the marts are rounded half away from zero to two decimals.  A
Spark ``avg`` of a decimal keeps only four extra digits, and a double average
can land a hair off a rounding boundary, so these helpers round the exact ratio
of two integers with integer arithmetic: the result never depends on summation
order or on an intermediate scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative long ``a`` and positive long ``b``."""
    return F.call_function("div", a, b)


def rounded_units(num: Column, den: Column, scale: int = 2) -> Column:
    """Signed count of ``10**-scale`` units in ``num / den``, half away from zero.

    ``num`` and ``den`` are integral; NULL when either is NULL or ``den`` <= 0.
    """
    unit = 10 ** scale
    n = num.cast("long")
    d = F.when(den.cast("long") > 0, den.cast("long"))
    whole = _floor_div(F.abs(n) * (2 * unit) + d, d * 2)
    return F.when(n < 0, -whole).otherwise(whole)


def units_to_decimal(units: Column, scale: int = 2, precision: int = 12) -> Column:
    """Integer count of ``10**-scale`` units as ``decimal(precision, scale)``."""
    return (units.cast(f"decimal({precision + 2},0)") / F.lit(10 ** scale)).cast(
        f"decimal({precision},{scale})")


def rounded_ratio(num: Column, den: Column, scale: int = 2, precision: int = 12) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals."""
    return units_to_decimal(rounded_units(num, den, scale), scale, precision)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
