"""Numeric expressions: rounding, guarded division and NaN handling.

Values are rounded at every layer and reused by the next, so ties are common.
``round_half_away`` fixes one rule for all of them: scale, round half away
from zero, scale back. Every division is guarded so that the expressions
behave the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """``round(x * 10^places) / 10^places`` on doubles, halves away from zero."""
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when the denominator is NULL or 0."""
    return F.when(
        denominator.isNotNull() & (denominator != F.lit(0.0)),
        F.try_divide(numerator, denominator),
    )


def percent_change(now: Column, then: Column, places: int) -> Column:
    """``round((now - then) / then * 100, places)``, evaluated in that order.

    NULL when ``then`` is NULL or 0, so first rows and zero prices never
    divide by zero.
    """
    return round_half_away(safe_ratio(now - then, then) * F.lit(100.0), places)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(col, F.lit(None).cast("double"))


def whole_units(col: Column) -> Column:
    """A double quantity as a whole number, truncated toward zero.

    NaN and NULL give NULL; so does a value outside the long range.
    """
    return nan_to_null(col).try_cast("long")
