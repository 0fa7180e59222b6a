"""Price series and their derived per-bar columns.

``build_price_series`` is the entry point for all market analysis. It partitions the bars by symbol,
and every downstream per-symbol window or aggregation reuses that partitioning and sort order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import percent_change
from barlake.operators.bars import deduplicate_bars, has_usable_close, repair_ohlc
from barlake.operators.windows import (
    by_date,
    previous_value,
    expanding_window,
    full_series_window,
    with_rolling_stddevs,
    with_rolling_means,
)
from barlake.sources.schemas import BAR_KEY

DERIVED_COLUMNS = (
    "daily_return",
    "cumulative_return",
    "log_return",
    "cal_year",
    "cal_month",
    "cal_quarter",
    "volatility_30",
    "volatility_90",
    "daily_range",
    "sma_20",
    "sma_50",
    "sma_200",
    "distance_to_ath",
    "drawdown",
)


def select_valid_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Select the key, close and given columns of bars with a positive, finite close, deduplicated."""
    selected_columns = dict.fromkeys([*BAR_KEY, *columns, "close_price"])
    return deduplicate_bars(bars.filter(has_usable_close()).select(*selected_columns))


def build_price_series(bars: DataFrame, *columns: str) -> DataFrame:
    """Order each symbol's valid bars by date, adding a 1-based ``bar_no`` and ``previous_close``.

    Duplicates of a symbol and date are dropped first, so each window partition holds at most one
    bar per calendar day, regardless of the symbol's raw row count.
    """
    return number_bars(select_valid_bars(bars, *columns))


def number_bars(valid_bars: DataFrame) -> DataFrame:
    """Add ``bar_no`` and ``previous_close`` to bars that are already validated and deduplicated."""
    return valid_bars.withColumns(
        {
            "bar_no": F.row_number().over(by_date()),
            "previous_close": previous_value("close_price"),
        }
    )


def with_position_from_end(series: DataFrame) -> DataFrame:
    """Add ``from_end``, a reverse row number that is 1 on each symbol's latest bar."""
    return series.withColumn(
        "from_end", F.max("bar_no").over(full_series_window()) - F.col("bar_no") + 1
    )


def with_returns(series: DataFrame) -> DataFrame:
    """Add the daily and cumulative return in percent and the log return; null on the first bar."""
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    cumulative_return = percent_change(close, F.first(close).over(expanding_window()))
    return series.withColumns(
        {
            "daily_return": percent_change(close, previous_close),
            "log_return": F.log(close / previous_close),
            "cumulative_return": F.when(previous_close.isNotNull(), cumulative_return),
        }
    )


def with_moving_averages(
    series: DataFrame, windows: Sequence[int] = (20, 50, 200)
) -> DataFrame:
    """Add ``sma_<n>``, the simple moving average of the last ``n`` closes, for each window size."""
    return with_rolling_means(series, "close_price", {f"sma_{n}": n for n in windows})


def with_rolling_volatility(
    returns: DataFrame, windows: Sequence[int] = (30, 90)
) -> DataFrame:
    """Add ``volatility_<n>``, the sample standard deviation of the last ``n`` daily returns."""
    window_sizes = {f"volatility_{n}": n for n in windows}
    return with_rolling_stddevs(returns, "daily_return", window_sizes)


def with_drawdown(series: DataFrame) -> DataFrame:
    """Add ``peak``, the running maximum close, and ``drawdown``, the percent change from it."""
    peaks_df = series.withColumn("peak", F.max("close_price").over(expanding_window()))
    return peaks_df.withColumn(
        "drawdown", percent_change(F.col("close_price"), F.col("peak"))
    )


def with_calendar_parts(bars: DataFrame) -> DataFrame:
    """Add the year, month and quarter of the trading date."""
    trade_date = F.col("trade_date")
    return bars.withColumns(
        {
            "cal_year": F.year(trade_date),
            "cal_month": F.month(trade_date),
            "cal_quarter": F.quarter(trade_date),
        }
    )


def with_daily_range(series: DataFrame) -> DataFrame:
    """Add ``daily_range``, the high-low range as a percentage of the close."""
    price_range = F.col("high_price") - F.col("low_price")
    return series.withColumn("daily_range", 100 * price_range / F.col("close_price"))


def with_derived_variables(series: DataFrame) -> DataFrame:
    """Repair high and low prices and add all ``DERIVED_COLUMNS``. Requires open, high and low."""
    return (
        series.transform(with_returns)
        .transform(with_drawdown)
        .transform(with_rolling_volatility)
        .transform(with_moving_averages)
        .transform(repair_ohlc)
        .transform(with_daily_range)
        .transform(with_calendar_parts)
        .withColumn("distance_to_ath", F.col("drawdown"))
    )


def get_head_and_tail(series: DataFrame, n_head: int = 5, n_tail: int = 5) -> DataFrame:
    """Return each symbol's first and last bars, with ``from_start`` and ``from_end`` positions."""
    numbered_df = with_position_from_end(series).withColumn(
        "from_start", F.col("bar_no")
    )
    return numbered_df.filter(
        (F.col("from_start") <= n_head) | (F.col("from_end") <= n_tail)
    )


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort bars by symbol and date for display. No operator requires sorted input."""
    return bars.orderBy(*BAR_KEY)
