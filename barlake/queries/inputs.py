"""Readers for the preprocessed input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import feeds
from barlake.operators.series import build_price_series
from barlake.sources.tables import read_table


def read_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read each symbol's price series, with the close price and the given bar columns."""
    return build_price_series(read_table(spark, data_dir, "price_bars"), *columns)


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all activity logs and parse their timestamps."""
    return feeds.parse_logs(read_table(spark, data_dir, "activity_logs"))


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid network connections."""
    return feeds.clean_network(read_table(spark, data_dir, "network_logs"))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid payments, with renamed and typed columns."""
    return feeds.clean_payments(read_table(spark, data_dir, "payments"))
