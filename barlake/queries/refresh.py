"""Queries that incrementally refresh stored tables from a backlog of batches."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.frames import split_by_id_range
from barlake.plans.refresh import (
    QuoteHistory,
    UserActivity,
    load_quotes,
    refresh_quotes,
)
from barlake.queries.sql_fragments import FINITE_PRICES, SERIES_OF_BARS
from barlake.sources.scratch import new_scratch_path
from barlake.sources.tables import read_table, table_path

BATCHES = 3

_CURRENT_BARS_CTE = f"""
bars AS (
    SELECT symbol, trade_date, {FINITE_PRICES}, volume, update_id
    FROM (SELECT * FROM price_bars UNION ALL BY NAME SELECT * FROM bar_updates)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1)
"""


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote history table, upsert the updates in batches, and return the result."""
    history = QuoteHistory(spark, new_scratch_path(spark, "quotes"))
    history.load(read_table(spark, data_dir, "price_bars"))
    updates = read_table(spark, data_dir, "bar_updates")
    for batch_name, batch_df in split_by_id_range(
        updates, "update_id", BATCHES
    ).items():
        history.apply(batch_name, batch_df)
    return history.read().drop("fetched_at")


BARS_UPSERT_SQL = f"WITH {_CURRENT_BARS_CTE} SELECT * FROM bars"


def derived_bars_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the derived table, recompute the symbols that have updates, and return the result."""
    output_path = new_scratch_path(spark, "derived-bars")
    load_quotes(spark, table_path(data_dir, "price_bars"), output_path)
    return refresh_quotes(
        spark, table_path(data_dir, "bar_updates"), output_path, batch="backlog"
    )


DERIVED_BARS_REFRESH_SQL = f"""
WITH {_CURRENT_BARS_CTE}, {SERIES_OF_BARS}
SELECT symbol, trade_date, close_price, daily_return, sma_50, sma_200, drawdown FROM series
"""


def user_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logs into the stored per-user counts in batches and return the updated counts."""
    user_activity = UserActivity(spark, new_scratch_path(spark, "user-activity"))
    logs = read_table(spark, data_dir, "activity_logs")
    for batch_name, batch_df in split_by_id_range(logs, "log_id", BATCHES).items():
        user_activity.apply(batch_name, batch_df)
    return user_activity.read()


USER_ACTIVITY_REFRESH_SQL = """
SELECT user_id, count(*) AS nb_connexions FROM activity_logs GROUP BY user_id
"""
