"""Running totals over groups too large for one window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    bucket: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column per named amount, summing the preceding rows with the same non-null ``key``.

    ``bucket`` must split the sort order into a bounded number of ranges and be non-decreasing in
    that order. Buckets are summed in parallel, and only their totals are combined in one task.
    """
    bucketed = df.withColumn("stripe", bucket)
    frame = (Window.unboundedPreceding, -1)
    preceding_buckets = Window.partitionBy(key).orderBy("stripe").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(key, "stripe").orderBy(*order_by).rowsBetween(*frame)
    )
    totals = bucketed.groupBy(key, "stripe").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_buckets), F.lit(0))
            for name in amounts
        }
    )
    prefix_sums = {
        name: F.col(name) + F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))
        for name, amount in amounts.items()
    }
    return (
        bucketed.join(offsets, [key, "stripe"]).withColumns(prefix_sums).drop("stripe")
    )
