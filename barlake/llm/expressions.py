"""Two building blocks for expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the lambdas in ``body`` read it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums, maxima or the like of an array.

    Each round doubles the span that an element covers. Appending to an accumulator instead would
    be quadratic in the length of the array.
    """

    def double_span(totals: Column, exponent: Column) -> Column:
        span = F.pow(2.0, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.when(
                i >= span, combine(totals[i - span], total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        last_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_exponent), array, double_span)

    return let(values, scan)
