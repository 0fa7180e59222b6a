"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, hyphens or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expression.alias(name) for name, expression in columns.items()]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.select([quoted_col(name) for name in columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each one's key in the mapping."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def build_column_metrics(
    columns: Sequence[str], metrics_fn: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Build an array for ``inline`` with one struct of ``column_name`` and metrics per column."""
    return F.array(
        [
            F.struct(F.lit(name).alias("column_name"), *alias_columns(metrics_fn(name)))
            for name in columns
        ]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe key equality. Supports inner joins and all left join types."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so a key with many versions is reduced to one row per
    task before the shuffle. This also works on streaming DataFrames.
    """
    value_struct = F.struct([name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order_by)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def split_by_id_range(
    df: DataFrame, id_column: str, n_batches: int
) -> dict[str, DataFrame]:
    """Split a backlog into batches of consecutive ID ranges that can be committed separately.

    IDs must be non-null. Every row belongs to exactly one batch, named after its range. Since IDs
    increase with arrival order, scanning a batch skips most of the other batches' files.
    """
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return {}
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)}
    )
    return {
        f"{id_column}_{start}_to_{end - 1}": df.filter(
            F.col(id_column).between(start, end - 1)
        )
        for start, end in pairwise(bounds)
    }
