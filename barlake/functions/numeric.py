"""Numeric helpers that use null as the only missing value.

Spark orders NaN above every number and, in ANSI mode, raises on division by zero. These helpers
return null in both cases to avoid misleading comparisons and job failures.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Uses two comparisons to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite(F.try_divide(numerator, denominator))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    return 100 * (F.try_divide(value, base) - 1)


def sum_money(amount: Column) -> Column:
    """Return an aggregate expression that sums the amounts, then rounds to cents.

    Whole units and fractions are summed separately. The first sum is exact and the second stays
    small, which preserves cent precision over billions of rows without risking decimal overflow.
    """
    whole_units = F.rint(amount)
    return F.round(F.sum(whole_units) + F.sum(amount - whole_units), 2)


def format_decimal(value: Column, places: int = 2, signed: bool = False) -> Column:
    """Format a number with half-even rounding. ``signed`` adds an explicit plus sign.

    Digits beyond double precision are written as zeros.
    """
    digits = "0." + "0" * places
    pattern = f"+{digits};-{digits}" if signed else digits
    return F.call_function("format_number", value, F.lit(pattern))


def format_percent(value: Column, places: int = 2, signed: bool = False) -> Column:
    """Format a value that is already a percentage as a string such as ``-3.50%``."""
    return F.concat(format_decimal(value, places, signed), F.lit("%"))
