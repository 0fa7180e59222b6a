"""Approximate statistics for tables too large to profile exactly on every load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import sketches
from barlake.operators.frames import union_with_label, union_all
from barlake.operators.series import with_returns
from barlake.queries.inputs import read_connections, read_logs, read_series
from barlake.sources.tables import read_feeds, read_table


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the raw feeds."""
    raw = read_feeds(spark, data_dir)
    return union_with_label(
        {name: sketches.estimate_distinct_counts(raw[name]) for name in raw},
        "table_name",
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 1st and 99th percentiles of raw byte counts and amounts."""
    columns_by_table = {
        "network_logs": ("bytes_sent", "bytes_received"),
        "payments": ("amount",),
    }
    return union_all(
        sketches.estimate_quantiles(
            read_table(spark, data_dir, table), columns, (1, 25, 50, 75, 99)
        )
        for table, columns in columns_by_table.items()
    )


def approx_heavy_ip_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source IP and port pairs that account for at least 0.2% of valid connections."""
    return sketches.find_heavy_hitters(
        read_connections(spark, data_dir), ("src_ip", "port"), 0.002
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall active users, alongside exact log counts."""
    return sketches.estimate_active_users(read_logs(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 1% and 5% tails of daily returns across all symbols, per year."""
    returns = with_returns(read_series(spark, data_dir)).filter(F.col("bar_no") > 1)
    returns_with_year = returns.withColumn("cal_year", F.year("trade_date"))
    quantiles = sketches.estimate_quantiles(
        returns_with_year, ["daily_return"], (1, 5, 50, 95, 99), by=["cal_year"]
    )
    return quantiles.drop("column_name")
