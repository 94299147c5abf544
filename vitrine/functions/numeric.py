"""Exact rounding of ratios and means.

Reports publish shares, means and growth rates rounded half up (away from
zero) to a fixed number of places.  Dividing doubles and rounding the result
can land on the wrong side of a half, so these helpers round in integer
arithmetic instead: for integers ``a >= 0`` and ``b > 0``,
``(2·a·10^p + b) div (2·b)`` is ``a/b`` rounded half up to ``p`` places,
times ``10^p``.  Decimal inputs are first scaled to integers by ``10^scale``,
which leaves the ratio unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _as_integer(col: Column, scale: int) -> Column:
    return (col * F.lit(10**scale)).cast(_WIDE) if scale else col.cast(_WIDE)


def half_up_units(num: Column, den: Column, places: int, scale: int) -> Column:
    """Signed ``round_half_up(num/den, places) * 10^places`` as a long, NULL when den is 0."""
    a = F.abs(_as_integer(num, scale))
    b = F.abs(_as_integer(den, scale))
    q = F.call_function("div", a * F.lit(2 * 10**places) + b, b * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(den != 0, signed)


def half_up_ratio(num: Column, den: Column, places: int = 4, scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double.

    ``num`` and ``den`` hold integers, or decimals with at most ``scale``
    places.  NULL when either is NULL or ``den`` is 0.
    """
    return half_up_units(num, den, places, scale).cast("double") / F.lit(float(10**places))


def half_up_ratio_decimal(
    num: Column, den: Column, places: int = 2, scale: int = 0, precision: int = 28
) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as ``decimal(precision, places)``."""
    units = half_up_units(num, den, places, scale).cast(_WIDE)
    return (units / F.lit(10**places)).cast(T.DecimalType(precision, places))


def money(col: Column) -> Column:
    """Amounts in reports are ``decimal(28,2)``, the type of a sum of ``decimal(18,2)``."""
    return col.cast(T.DecimalType(28, 2))


def cents(col: Column) -> Column:
    """A ``decimal(…,2)`` amount as whole cents in a long."""
    return (col * F.lit(100)).cast("long")
