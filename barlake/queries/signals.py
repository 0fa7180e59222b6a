"""Technical indicators and the trading signals derived from them."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import backtests, signals
from barlake.operators.indicators import (
    Atr,
    Macd,
    Rsi,
    with_bollinger_bands,
    with_indicators,
)
from barlake.operators.series import with_position_from_end
from barlake.plans.signal_report import run_signal_report
from barlake.queries.inputs import read_series
from barlake.queries.sql_fragments import (
    CROSSES,
    OSCILLATORS,
    TRUE_RANGES,
    SERIES,
    TREND_EXPR,
    rolling_agg,
)
from barlake.sources.schemas import BAR_KEY
from barlake.sources.scratch import new_scratch_path
from barlake.sources.tables import table_path

_BAND_WIDTH = f"2 * {rolling_agg('stddev_pop', 'close_price', 20)}"

_VOTES_CTE = f"""
votes AS (
    SELECT *,
           ((sma_50 > sma_200) IS TRUE)::INT + ((rsi < 30) IS TRUE)::INT
               + ((macd > macd_signal) IS TRUE)::INT
               + ((close_price < sma_20 - width) IS TRUE)::INT AS buy_votes,
           ((sma_50 < sma_200) IS TRUE)::INT + ((rsi > 70) IS TRUE)::INT
               + ((macd < macd_signal) IS TRUE)::INT
               + ((close_price > sma_20 + width) IS TRUE)::INT AS sell_votes,
           buy_votes - sell_votes AS strength
    FROM (SELECT *, {_BAND_WIDTH} AS width FROM oscillators))
"""

_ADVICE_EXPR = """
       CASE WHEN strength >= 3 THEN 'Achat fort' WHEN strength >= 1 THEN 'Achat modéré'
            WHEN strength = 0 THEN 'Attente' WHEN strength >= -2 THEN 'Vente modérée'
            ELSE 'Vente forte' END"""


def ma_cross_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's crossovers between the 50- and 200-bar moving averages."""
    return signals.cross_events(signals.with_crosses(read_series(spark, data_dir)))


MA_CROSS_EVENTS_SQL = f"""
WITH {SERIES}, {CROSSES}
SELECT symbol, trade_date, direction, close_price, sma_50, sma_200 FROM crosses
"""


def cross_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return from buying at each golden cross and selling at the next death cross."""
    return signals.cross_trades(signals.with_crosses(read_series(spark, data_dir)))


CROSS_SIGNAL_RETURNS_SQL = f"""
WITH {SERIES}, {CROSSES},
entries AS (
    SELECT *,
           (SELECT min(bar_no) FROM crosses AS later
            WHERE later.symbol = crosses.symbol AND later.bar_no > crosses.bar_no
              AND later.direction = -1) AS death_no
    FROM crosses WHERE direction = 1)
SELECT e.symbol, e.trade_date AS entry_date, e.close_price AS entry_close,
       x.trade_date AS exit_date, x.close_price AS exit_close, e.death_no IS NULL AS still_open,
       x.bar_no - e.bar_no AS bars_held, 100 * (x.close_price / e.close_price - 1) AS trade_return
FROM entries AS e JOIN series AS x
  ON x.symbol = e.symbol AND x.bar_no = coalesce(e.death_no, e.n_bars)
"""


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 20-bar SMA of the close."""
    bands_df = with_bollinger_bands(read_series(spark, data_dir))
    return bands_df.select(*BAR_KEY, "close_price", "band_mid", "band_high", "band_low")


BOLLINGER_BANDS_SQL = f"""
WITH {SERIES}
SELECT symbol, trade_date, close_price, sma_20 AS band_mid,
       sma_20 + {_BAND_WIDTH} AS band_high, sma_20 - {_BAND_WIDTH} AS band_low
FROM series
"""


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) for each bar."""
    return with_indicators(read_series(spark, data_dir), Rsi()).select(*BAR_KEY, "rsi")


RSI_SQL = (
    f"WITH {SERIES}, {OSCILLATORS} SELECT symbol, trade_date, rsi FROM oscillators"
)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26-bar MACD line and its 9-bar signal line for each bar."""
    macd_df = with_indicators(read_series(spark, data_dir), Macd())
    return macd_df.select(*BAR_KEY, "macd", "macd_signal")


MACD_SQL = f"""
WITH {SERIES}, {OSCILLATORS}
SELECT symbol, trade_date, macd, macd_signal FROM oscillators
"""


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and 14-bar average true range (ATR) for each bar."""
    bars = read_series(spark, data_dir, "high_price", "low_price")
    return with_indicators(bars, Atr()).select(*BAR_KEY, "true_range", "atr")


ATR_SQL = f"WITH {SERIES}, {TRUE_RANGES} SELECT * FROM ranges"


def signal_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buy and sell signals from four indicators for each bar."""
    return signals.signal_votes(read_series(spark, data_dir))


SIGNAL_VOTES_SQL = f"""
WITH {SERIES}, {OSCILLATORS}, {_VOTES_CTE}
SELECT symbol, trade_date, buy_votes, sell_votes, strength FROM votes
"""


def recent_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SMAs, oscillators, bands and signal strength for each symbol's last ten bars."""
    bars = with_position_from_end(
        read_series(spark, data_dir, "high_price", "low_price")
    )
    columns = (
        "close_price",
        *signals.INDICATOR_COLUMNS,
        *signals.BAND_COLUMNS,
        "strength",
    )
    return (
        signals.with_signals(bars)
        .filter("from_end <= 10")
        .select(*BAR_KEY, "from_end", *columns)
    )


RECENT_INDICATORS_SQL = f"""
WITH {SERIES}, {OSCILLATORS}, {TRUE_RANGES}, {_VOTES_CTE}
SELECT symbol, trade_date, (n_bars - bar_no + 1)::INT AS from_end, close_price, sma_50, sma_200,
       rsi, macd, macd_signal, atr, sma_20 + width AS band_high, sma_20 - width AS band_low,
       strength
FROM votes JOIN ranges USING (symbol, trade_date) WHERE from_end <= 10
"""


def market_trend_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols in each trend regime per trading day."""
    return signals.trend_breadth(read_series(spark, data_dir))


MARKET_TREND_BREADTH_SQL = f"""
WITH {SERIES}
SELECT trade_date, {TREND_EXPR} AS trend, count(*) AS n_symbols,
       count(*) / sum(count(*)) OVER (PARTITION BY trade_date) AS symbol_share
FROM series GROUP BY trade_date, trend
"""


def signal_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the signal report and return each symbol's latest indicators and recommendation."""
    source_path = table_path(data_dir, "price_bars")
    return run_signal_report(
        spark, source_path, new_scratch_path(spark, "signal-report")
    )


SIGNAL_REPORT_JOB_SQL = f"""
WITH {SERIES}, {OSCILLATORS}, {TRUE_RANGES}, {_VOTES_CTE},
sharpe AS (
    SELECT symbol,
           (avg(daily_return) - 2 / 252) / nullif(stddev_samp(daily_return), 0) AS sharpe_daily
    FROM series GROUP BY symbol)
SELECT symbol, trade_date, close_price, sma_50, sma_200, rsi, macd, macd_signal, atr,
       sharpe_daily, strength,
       {_ADVICE_EXPR} AS recommendation
FROM votes JOIN ranges USING (symbol, trade_date) JOIN sharpe USING (symbol)
WHERE bar_no = n_bars
"""


def signal_advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 30-bar forward returns by year for each of the five recommendations."""
    return backtests.evaluate_recommendations(read_series(spark, data_dir))


SIGNAL_ADVICE_BACKTEST_SQL = f"""
WITH {SERIES}, {OSCILLATORS}, {_VOTES_CTE},
judged AS (
    SELECT *, lead(close_price, 30) OVER (PARTITION BY symbol ORDER BY trade_date) AS later
    FROM votes QUALIFY bar_no >= 200 AND later IS NOT NULL)
SELECT year(trade_date)::INT AS cal_year, {_ADVICE_EXPR} AS recommendation, count(*) AS n_bars,
       count(*) FILTER (later > close_price) AS n_up,
       count(*) FILTER (later < close_price) AS n_down,
       avg(100 * (later / close_price - 1)) AS mean_return
FROM judged GROUP BY ALL
"""


def action_plan_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lump-sum and 3-, 6- and 12-month dollar-cost averaging plans from each start month.

    Each plan is evaluated as buy-and-hold and with 15% and 25% stop-losses.
    """
    return backtests.purchase_plans(read_series(spark, data_dir))


_STOP_LOSS_EXPRS = ", ".join(
    f"""
    min(trade_date) FILTER (close_price <= {stop_ratio} * average_cost) AS stop_{loss_pct}_date,
    coalesce(100 * (arg_min(close_price, trade_date) FILTER (close_price <= {stop_ratio} * average_cost)
                    / average_cost - 1), hold_return) AS stop_{loss_pct}_return"""
    for loss_pct, stop_ratio in ((15, 0.85), (25, 0.75))
)

ACTION_PLAN_BACKTEST_SQL = f"""
WITH {SERIES},
purchases AS (
    SELECT symbol, min(trade_date) AS day, arg_min(close_price, trade_date) AS price,
           row_number() OVER (PARTITION BY symbol ORDER BY day) AS number
    FROM series GROUP BY symbol, date_trunc('month', trade_date)),
starts AS (SELECT *, unnest([1, 3, 6, 12]) AS n_purchases FROM purchases),
costs AS (
    SELECT s.symbol, s.day AS start_date, n_purchases, max(p.day) AS invested_date,
           if(min(p.price) = max(p.price), min(p.price), n_purchases / sum(1 / p.price))
               AS average_cost
    FROM starts AS s JOIN purchases AS p
      ON p.symbol = s.symbol AND p.number - s.number BETWEEN 0 AND n_purchases - 1
    GROUP BY s.symbol, s.day, n_purchases HAVING count(*) = n_purchases),
plans AS (
    SELECT costs.*, 100 * (close_price / average_cost - 1) AS hold_return
    FROM costs JOIN series USING (symbol) WHERE bar_no = n_bars)
SELECT plans.*, {_STOP_LOSS_EXPRS}
FROM plans LEFT JOIN series ON series.symbol = plans.symbol AND trade_date > invested_date
GROUP BY plans.symbol, start_date, n_purchases, invested_date, average_cost, hold_return
"""
