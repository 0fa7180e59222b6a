"""Single-pass approximations of distinct counts, quantiles and heavy hitters.

All use fixed-size mergeable sketches, so input rows are never shuffled and data skew has no effect.
Partial sketches are merged in two stages: a scan with a million tasks would otherwise send a
million sketches to a single reducer.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barlake.functions.numeric import finite
from barlake.operators.frames import quoted_col, build_column_metrics, select_columns
from barlake.operators.profiling import replace_nan_with_null

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# This sketch size keeps the quantile rank error within 0.04%, with 99% confidence.
_KLL_SIZE = 8192
# A frequent-items sketch has a maximum error of 3.5 / slots of the total row count. With this many
# slots per key that could reach the threshold, the error is under a fifth of the threshold.
_SLOTS_PER_KEY = 20
_MERGE_SHARDS = 256


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def partial_agg(name: str) -> Column:
        sketch = F.hll_sketch_agg(quoted_col(name), _HLL_PRECISION)
        return F.struct(
            F.count(quoted_col(name)).alias("n"), sketch.alias("sketch")
        ).alias(name)

    def final_metrics(name: str) -> dict[str, Column]:
        estimate = F.hll_sketch_estimate(F.hll_union_agg(quoted_col(name)["sketch"]))
        return {
            "n_values": F.zeroifnull(F.sum(quoted_col(name)["n"])),
            "approx_distinct": estimate,
        }

    # Hash first to support any data type and to count empty strings, which the sketch ignores.
    hashed_df = replace_nan_with_null(df).withColumns(
        {
            name: F.when(quoted_col(name).isNotNull(), F.xxhash64(quoted_col(name)))
            for name in df.columns
        }
    )
    partials = _group_by_shard(hashed_df).agg(*map(partial_agg, df.columns))
    return partials.agg(
        build_column_metrics(df.columns, final_metrics).alias("all")
    ).select(F.inline("all"))


def estimate_active_users(logs: DataFrame) -> DataFrame:
    """Return exact log counts and approximate distinct users per day, per month and overall.

    Monthly and overall estimates are unions of the daily sketches, so the logs are scanned once.
    """
    day = F.col("day")
    dated_logs = logs.withColumn("day", F.col("log_time").cast("date")).dropna(
        subset="day"
    )
    partials = _group_by_shard(dated_logs, "day").agg(
        F.count("*").alias("nb_connexions"),
        F.hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"),
    )
    merge_aggs = (
        F.sum("nb_connexions").alias("nb_connexions"),
        F.hll_union_agg("users").alias("users"),
    )
    period_starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        partials.groupBy("day")
        .agg(*merge_aggs)
        .select("*", F.inline(F.array(periods)))
        .groupBy("grain", "period_start")
        .agg(*merge_aggs)
        .withColumn("approx_users", F.hll_sketch_estimate("users"))
        .drop("users")
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate percentiles of the finite values of each column, optionally per group.

    Each estimate is an input value within 0.1% of the target rank, or null if there are no values.
    """

    def build_sketch(name: str) -> Column:
        return F.kll_sketch_agg_double(
            finite(quoted_col(name).cast("double")), _KLL_SIZE
        ).alias(name)

    def merge_sketches(name: str) -> dict[str, Column]:
        return {"sketch": F.kll_merge_agg_double(quoted_col(name), _KLL_SIZE)}

    n_values = F.zeroifnull(F.kll_sketch_get_n_double("sketch"))
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.when(n_values > 0, F.kll_sketch_get_quantile_double("sketch", ranks))
    return (
        _group_by_shard(df, *by)
        .agg(*map(build_sketch, columns))
        .groupBy(*by)
        .agg(build_column_metrics(columns, merge_sketches).alias("all"))
        .select(*by, F.inline("all"))
        .select(
            *by, "column_name", n_values.alias("n_values"), estimates.alias("estimates")
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
        .withColumn("estimate", F.get("estimates", "index"))
        .select(*by, "column_name", "pct", "n_values", "estimate")
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of all rows, with estimated counts.

    There are no false negatives, and no key below half of ``min_share`` is reported. ``n_total`` is
    the total row count.
    """
    top_k = math.ceil(2 / min_share)
    slots = _SLOTS_PER_KEY * math.ceil(1 / min_share)
    keys_df = select_columns(df, keys)
    # The sketch doesn't support structs. JSON distinguishes null from any string and can be parsed
    # back to the original types.
    encoded_df = keys_df.select(F.to_json(F.struct("*")).alias("item"))
    partials = _group_by_shard(encoded_df).agg(
        F.count("*").alias("n_total"),
        F.call_function("approx_top_k_accumulate", F.col("item"), F.lit(slots)).alias(
            "sketch"
        ),
    )
    # Combining zero sketches fails, so group by a constant: empty input then yields no groups.
    merged_df = partials.groupBy(F.lit("all")).agg(
        F.sum("n_total").alias("n_total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(slots)).alias(
            "sketch"
        ),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    return (
        merged_df.select("n_total", F.inline(frequent_items))
        .filter(F.col("count") >= 0.75 * min_share * F.col("n_total"))
        .withColumn("key", F.from_json("item", keys_df.schema))
        .select("key.*", F.col("count").alias("approx_nb"), "n_total")
    )


def _group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    """Group by shard and keys so each task emits one sketch per key, spread across reducers."""
    shard = F.spark_partition_id() % _MERGE_SHARDS
    return df.withColumn("_shard", shard).groupBy("_shard", *keys)
