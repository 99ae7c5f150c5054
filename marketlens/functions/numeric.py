"""Exact ratios and money labels.

Shares and averages are reported rounded half away from zero. Rounding a
double is not exact (1.005 is stored below 1.005), so ratios are divided as
decimals and rounded there; only the final value is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2,
                  scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero, once.

    NULL when either side is NULL or the denominator is 0. Both sides must be
    integral (counts or sums of whole amounts). Works in whole numbers: half the
    denominator is added to the numerator, which is then divided without rest.
    """
    n, d = numerator.cast(_WHOLE), denominator.cast(_WHOLE)
    unit = 10 ** places
    doubled = F.abs(n) * F.lit(2 * scale * unit) + F.abs(d)
    steps = F.call_function("div", doubled, F.nullif(F.abs(d), F.lit(0)) * F.lit(2))
    return F.signum(n) * F.signum(d) * steps.cast("double") / F.lit(float(unit))


def dollar_label(amount: Column) -> Column:
    """Money as text such as ``$ 76``; NULL stays NULL."""
    return F.concat(F.lit("$ "), amount.cast("string"))


def rounded_ratio_sql(numerator: str, denominator: str, places: int = 2, scale: int = 1) -> str:
    """SQL (DuckDB) for ``scale * numerator / denominator`` rounded half away from zero.

    Uses integer arithmetic only, so the reference SQL rounds exactly as
    ``rounded_ratio`` does; the denominator must be positive or zero.
    """
    unit = 10 ** places
    return (f"CASE WHEN {denominator} = 0 THEN NULL ELSE sign({numerator}) * "
            f"((2 * {unit * scale} * abs({numerator}) + {denominator}) // (2 * {denominator}))"
            f" / {float(unit)} END")
