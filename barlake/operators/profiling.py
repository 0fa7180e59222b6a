"""Data profiling for tables before cleaning. Both null and NaN count as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import finite
from barlake.operators.frames import quoted_col, build_column_metrics, select_columns


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    return df.withColumns(
        {
            name: F.nanvl(quoted_col(name), F.lit(None).cast(dtype))
            for name, dtype in float_columns
        }
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, along with the table's row count."""
    return _describe(replace_nan_with_null(df).withColumn("_copies", F.lit(1))).select(
        "column_name", "ordinal", "data_type", "n_rows", "n_nulls"
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's type and null count, along with the table's shape and duplicate count.

    Duplicates exclude the first occurrence, and missing values compare as equal. Identical rows
    are pre-aggregated before the shuffle, and all metrics come from those counts in a single scan.
    """
    keys = [quoted_col(name) for name in df.columns]
    row_counts_df = (
        replace_nan_with_null(df).groupBy(keys).agg(F.count("*").alias("_copies"))
    )
    return _describe(row_counts_df).select(
        "column_name", "data_type", "n_nulls", "n_rows", "n_columns", "n_duplicates"
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column, duplicate and missing value counts."""
    grouped_profile = profile_table(df).groupBy("n_rows", "n_columns", "n_duplicates")
    return grouped_profile.agg(F.sum("n_nulls").alias("n_missing"))


def _describe(row_counts_df: DataFrame) -> DataFrame:
    dtypes = dict(row_counts_df.drop("_copies").dtypes)
    columns = list(dtypes)
    row_count = F.col("_copies")

    def build_metrics(name: str) -> dict:
        return {
            "ordinal": F.lit(columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "n_nulls": F.zeroifnull(
                F.sum(F.when(quoted_col(name).isNull(), row_count))
            ),
        }

    totals_df = row_counts_df.agg(
        build_column_metrics(columns, build_metrics).alias("columns"),
        F.zeroifnull(F.sum(row_count)).alias("n_rows"),
        F.zeroifnull(F.sum(row_count - 1)).alias("n_duplicates"),
    )
    n_columns = F.lit(len(columns)).alias("n_columns")
    return totals_df.select(F.inline("columns"), "n_rows", n_columns, "n_duplicates")


def value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum and maximum finite value of each given numeric column."""

    def build_metrics(name: str) -> dict:
        value = finite(quoted_col(name).cast("double"))
        return {"min_value": F.min(value), "max_value": F.max(value)}

    return df.agg(build_column_metrics(columns, build_metrics).alias("ranges")).select(
        F.inline("ranges")
    )


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for the given string columns, including nulls."""
    unpivoted_df = select_columns(df, columns).unpivot(
        [], None, "column_name", "category"
    )
    return unpivoted_df.groupBy("column_name", "category").agg(F.count("*").alias("nb"))
