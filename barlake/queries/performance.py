"""Return and risk metrics per symbol and period."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import performance
from barlake.queries.inputs import read_series
from barlake.queries.sql_fragments import KPIS, SERIES, rolling_agg


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and closing price statistics for each symbol."""
    return performance.compute_price_statistics(read_series(spark, data_dir))


PRICE_STATISTICS_SQL = f"""
WITH {SERIES}
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars,
       (max(trade_date) - min(trade_date)) / 365.25 AS n_years,
       min(close_price) AS min_close, max(close_price) AS max_close, avg(close_price) AS mean_close,
       median(close_price) AS median_close, stddev_samp(close_price) AS std_close
FROM series GROUP BY symbol
"""


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return for every calendar year that has bars."""
    return performance.compute_annual_returns(read_series(spark, data_dir))


ANNUAL_RETURNS_SQL = f"""
WITH {SERIES}, {KPIS}
SELECT symbol, cal_year, n_bars, annual_return, last_close > base AS gain FROM years
"""


def annual_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean annual return and its best and worst years."""
    summary = performance.summarize_annual_returns(read_series(spark, data_dir))
    return summary.withColumnsRenamed(
        {"n_calendar_years": "n_years", "mean_annual_return": "mean_return"}
    )


ANNUAL_RETURN_SUMMARY_SQL = f"""
WITH {SERIES}, {KPIS}
SELECT * RENAME (mean_annual_return AS mean_return) FROM year_summary
"""


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return and volatility for every month and quarter that has bars."""
    return performance.compute_period_returns(read_series(spark, data_dir))


PERIOD_RETURNS_SQL = f"""
WITH {SERIES}
SELECT symbol, grain, date_trunc(grain, trade_date)::DATE AS period_start, count(*) AS n_bars,
       100 * (arg_max(close_price, trade_date)
              / arg_min(coalesce(previous_close, close_price), trade_date) - 1) AS period_return,
       stddev_samp(daily_return) AS volatility
FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM series)
GROUP BY symbol, grain, period_start
"""


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total return and compound annual growth rate."""
    return performance.compute_growth_rates(read_series(spark, data_dir))


GROWTH_RATES_SQL = f"""
WITH {SERIES}, {KPIS}
SELECT symbol, first_close, close_price AS last_close,
       (trade_date - first_date) / 365.25 AS n_years, total_return, cagr
FROM kpis
"""


def risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean return, volatilities, Sharpe ratios and return-to-risk ratio."""
    return performance.compute_risk_ratios(read_series(spark, data_dir))


RISK_RATIOS_SQL = f"""
WITH {SERIES}, {KPIS},
rolling AS (
    SELECT symbol, avg(volatility_30) AS mean_volatility_30
    FROM (SELECT symbol, {rolling_agg("stddev_samp", "daily_return", 30)} AS volatility_30 FROM series)
    GROUP BY symbol)
SELECT symbol, mean_return, daily_volatility, annual_volatility, mean_volatility_30,
       sharpe_daily, sharpe_annual, return_risk
FROM kpis JOIN rolling USING (symbol)
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its trough date."""
    return performance.max_drawdown(read_series(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {SERIES}
SELECT symbol, drawdown AS max_drawdown, trade_date AS trough_date,
       close_price AS trough_close, peak AS peak_close
FROM series QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown, trade_date) = 1
"""


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100-bin histogram of daily returns for each symbol."""
    return performance.return_histogram(read_series(spark, data_dir))


RETURN_HISTOGRAM_SQL = f"""
WITH {SERIES},
extents AS (
    SELECT symbol, min(daily_return) = max(daily_return) AS is_flat,
           min(daily_return) - 0.5 * is_flat::INT AS low,
           max(daily_return) + 0.5 * is_flat::INT AS high
    FROM series WHERE bar_no > 1 GROUP BY symbol),
bins AS (
    SELECT *, low + (bin - 1) * ((high - low) / 100) AS bin_low,
           CASE WHEN bin = 100 THEN high ELSE low + bin * ((high - low) / 100) END AS bin_high
    FROM (SELECT *, unnest(generate_series(1, 100))::INT AS bin FROM extents))
SELECT symbol, bin, bin_low, bin_high,
       count(daily_return) FILTER (
           CASE WHEN is_flat THEN bin = 51
                ELSE daily_return >= bin_low AND (daily_return < bin_high OR bin = 100) END) AS nb
FROM bins JOIN series USING (symbol) GROUP BY symbol, bin, bin_low, bin_high
"""


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol's current trend from its latest close and two moving averages."""
    return performance.classify_trend_regime(read_series(spark, data_dir))


TREND_REGIME_SQL = f"""
WITH {SERIES}, {KPIS}
SELECT symbol, trade_date, close_price, vs_sma_50, vs_sma_200, trend, technical_signal FROM kpis
"""
