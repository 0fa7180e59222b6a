"""Grouped counts and top-k reports.

Rankings sort by a metric descending, then by a key ascending with nulls first, so ties are broken
deterministically. Counts are partially aggregated before the shuffle, which mitigates key skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "nb") -> DataFrame:
    """Count rows grouped by ``keys``, including groups with null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def with_rank(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a ``place`` row number to an aggregated report, which must fit in a single partition."""
    return report_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def get_top_k(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task emits only its top ``k``."""
    top_k_df = df.orderBy(F.desc(metric), key).limit(k)
    entry = F.struct(-F.col(metric), F.col(key), F.struct(*df.columns).alias("row"))
    return (
        top_k_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select((F.col("index") + 1).alias("place"), "entry.row.*")
    )


def get_top_k_per_group(
    df: DataFrame, group_column: str, metric: str, key: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups aren't shuffled in full.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_column).orderBy(F.desc(metric), key)
    )
    other_columns = df.drop(group_column).columns
    return df.select(group_column, rank.alias("place"), *other_columns).filter(
        F.col("place") <= k
    )


def get_most_frequent(df: DataFrame, key: str, k: int, name: str = "nb") -> DataFrame:
    """Return the ``k`` most frequent values of a column as ``(place, key, count)``."""
    return get_top_k(count_by(df, key, name=name), name, key, k)
