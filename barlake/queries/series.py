"""Time series metrics derived from each symbol's closing prices, one row per bar."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import series
from barlake.queries.inputs import read_series
from barlake.queries.sql_fragments import SERIES, rolling_agg
from barlake.sources.schemas import BAR_KEY


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-bar simple moving averages of the closing price."""
    sma_df = series.with_moving_averages(read_series(spark, data_dir))
    return sma_df.select(*BAR_KEY, "close_price", "sma_20", "sma_50", "sma_200")


MOVING_AVERAGES_SQL = f"""
WITH {SERIES}
SELECT symbol, trade_date, close_price, sma_20, sma_50, sma_200 FROM series
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple, log and cumulative returns for each bar."""
    return series.with_returns(read_series(spark, data_dir)).drop("bar_no")


DAILY_RETURNS_SQL = f"""
WITH {SERIES}
SELECT symbol, trade_date, close_price, previous_close, daily_return,
       ln(close_price / previous_close) AS log_return,
       CASE WHEN bar_no > 1 THEN 100 * (close_price / first_close - 1) END AS cumulative_return
FROM series
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30- and 90-bar rolling standard deviations of daily returns."""
    returns_df = series.with_returns(read_series(spark, data_dir))
    volatility_df = series.with_rolling_volatility(returns_df)
    return volatility_df.select(*BAR_KEY, "volatility_30", "volatility_90")


ROLLING_VOLATILITY_SQL = f"""
WITH {SERIES}
SELECT symbol, trade_date,
       {rolling_agg("stddev_samp", "daily_return", 30)} AS volatility_30,
       {rolling_agg("stddev_samp", "daily_return", 90)} AS volatility_90
FROM series
"""


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak of the closing price and the percentage drawdown from it."""
    drawdown_df = series.with_drawdown(read_series(spark, data_dir))
    return drawdown_df.select(*BAR_KEY, "close_price", "peak", "drawdown")


DRAWDOWN_SERIES_SQL = f"""
WITH {SERIES}
SELECT symbol, trade_date, close_price, peak, 100 * (close_price - peak) / peak AS drawdown
FROM series
"""


def derived_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: returns, date parts, volatility, daily range, SMAs and drawdown."""
    bars = read_series(spark, data_dir, "open_price", "high_price", "low_price")
    derived_df = series.with_derived_variables(bars)
    return derived_df.select(*BAR_KEY, "close_price", *series.DERIVED_COLUMNS)


DERIVED_BARS_SQL = f"""
WITH {SERIES}
SELECT symbol, trade_date, close_price, daily_return,
       CASE WHEN bar_no > 1 THEN 100 * (close_price / first_close - 1) END AS cumulative_return,
       ln(close_price / previous_close) AS log_return,
       year(trade_date)::INT AS cal_year, month(trade_date)::INT AS cal_month,
       quarter(trade_date)::INT AS cal_quarter,
       {rolling_agg("stddev_samp", "daily_return", 30)} AS volatility_30,
       {rolling_agg("stddev_samp", "daily_return", 90)} AS volatility_90,
       100 * (greatest(open_price, high_price, close_price)
              - least(open_price, low_price, close_price)) / close_price AS daily_range,
       sma_20, sma_50, sma_200, drawdown AS distance_to_ath, drawdown
FROM series
"""
