"""Return and risk metrics per symbol and per period. Returns and volatilities are in percent.

Every operator takes a price series and reuses its partitioning, avoiding another shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import finite, percent_change, safe_divide
from barlake.functions.times import DAYS_PER_YEAR, years_between
from barlake.functions.verdicts import technical_signal, trend
from barlake.operators.frames import alias_columns
from barlake.operators.series import (
    with_drawdown,
    with_position_from_end,
    with_returns,
    with_rolling_volatility,
)
from barlake.operators.windows import (
    next_value,
    previous_value,
    expanding_window,
    full_series_window,
)

# Trading days per year, and the annual risk-free rate in percent.
TRADING_DAYS_PER_YEAR = 252
RISK_FREE_RATE = 2.0


def compute_cagr(first_close: Column, last_close: Column, days: Column) -> Column:
    """Compute the compound annual growth rate; null if ``days`` is zero or on overflow."""
    periods_per_year = F.try_divide(F.lit(DAYS_PER_YEAR), days)
    return finite(100 * (F.pow(last_close / first_close, periods_per_year) - 1))


def annualize_volatility(daily_volatility: Column) -> Column:
    """Scale daily volatility by the square root of the number of trading days per year."""
    return finite(daily_volatility * math.sqrt(TRADING_DAYS_PER_YEAR))


def compute_daily_sharpe(
    mean: Column, stddev: Column, risk_free: float = RISK_FREE_RATE
) -> Column:
    """Compute the daily Sharpe ratio: mean excess return divided by its standard deviation."""
    return safe_divide(mean - risk_free / TRADING_DAYS_PER_YEAR, finite(stddev))


def compute_price_statistics(series: DataFrame) -> DataFrame:
    """Compute each symbol's date range and closing price summary statistics."""
    first_date = F.min("trade_date")
    last_date = F.max("trade_date")
    return series.groupBy("symbol").agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.count("*").alias("n_bars"),
        years_between(first_date, last_date).alias("n_years"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        F.avg("close_price").alias("mean_close"),
        F.median("close_price").alias("median_close"),
        F.stddev("close_price").alias("std_close"),
    )


def compute_growth_rates(series: DataFrame) -> DataFrame:
    """Compute each symbol's total return and compound annual growth rate."""
    return _aggregate_by_symbol(series, _growth_metrics())


def compute_risk_ratios(
    series: DataFrame, risk_free: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute each symbol's mean return, volatilities, Sharpe ratios and CAGR/volatility ratio."""
    returns_df = with_rolling_volatility(with_returns(series), (30,))
    rolling_metrics = {"mean_volatility_30": finite(F.avg("volatility_30"))}
    return _aggregate_by_symbol(
        returns_df,
        _volatility_metrics() | rolling_metrics | _risk_ratio_metrics(risk_free),
    )


def max_drawdown(series: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown and the earliest bar that reached it."""
    return _aggregate_by_symbol(with_drawdown(series), _drawdown_metrics())


def summarize_annual_returns(series: DataFrame) -> DataFrame:
    """Compute each symbol's mean calendar-year return and best and worst year (earliest on ties)."""
    return _aggregate_by_symbol(_with_year_end_return(series), _annual_return_metrics())


def classify_trend_regime(series: DataFrame) -> DataFrame:
    """Classify each symbol's trend from its last close and its 50- and 200-bar moving averages."""
    latest_df = _aggregate_by_symbol(
        with_position_from_end(series), _latest_bar_metrics()
    )
    return _with_trend(latest_df).drop("sma_50", "sma_200")


def symbol_kpis(series: DataFrame, risk_free: float = RISK_FREE_RATE) -> DataFrame:
    """Compute each symbol's growth, annual, risk, drawdown and trend metrics in one aggregation."""
    enriched_df = (
        series.transform(with_returns)
        .transform(with_drawdown)
        .transform(_with_year_end_return)
        .transform(with_position_from_end)
    )
    metrics = {
        **_growth_metrics(),
        **_annual_return_metrics(),
        **_volatility_metrics(),
        **_risk_ratio_metrics(risk_free),
        **_drawdown_metrics(),
        **_latest_bar_metrics(),
    }
    return _with_trend(_aggregate_by_symbol(enriched_df, metrics))


def compute_annual_returns(series: DataFrame) -> DataFrame:
    """Compute the return of each calendar year with data, relative to the last close before it."""
    base_close = _period_base_close()
    last_close = _last_close()
    return series.groupBy("symbol", F.year("trade_date").alias("cal_year")).agg(
        F.count("*").alias("n_bars"),
        percent_change(last_close, base_close).alias("annual_return"),
        (last_close > base_close).alias("gain"),
    )


def compute_period_returns(
    series: DataFrame, grains: Sequence[str] = ("month", "quarter")
) -> DataFrame:
    """Compute the return and daily volatility of each week, month, quarter or year with data."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("trade_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        with_returns(series)
        .select("*", F.inline(F.array(periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.count("*").alias("n_bars"),
            percent_change(_last_close(), _period_base_close()).alias("period_return"),
            F.stddev("daily_return").alias("volatility"),
        )
    )


def return_histogram(series: DataFrame, bins: int = 100) -> DataFrame:
    """Count each symbol's daily returns in equal-width bins between their minimum and maximum.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are
    returned. If all returns are equal, the range is padded by 0.5 percentage points on each side.
    """
    daily_return = F.col("daily_return")
    bounds = {
        "low": F.min(daily_return).over(full_series_window()),
        "high": F.max(daily_return).over(full_series_window()),
    }
    counts_df = (
        with_returns(series)
        .filter(daily_return.isNotNull())
        .withColumns(bounds)
        .groupBy("symbol", *bounds, _assign_bin(daily_return, bins).alias("bin"))
        .count()
        .groupBy("symbol", *bounds)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    bin_number = F.col("bin")
    return counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        "symbol",
        "bin",
        _bin_upper_edge(bin_number - 1, bins).alias("bin_low"),
        _bin_upper_edge(bin_number, bins).alias("bin_high"),
        F.zeroifnull(F.try_element_at("counts", bin_number)).alias("nb"),
    )


def _bin_upper_edge(bin_number: Column, bins: int) -> Column:
    """Return a bin's upper edge given ``low`` and ``high``. Bin 0 gives bin 1's lower edge."""
    low, high = F.col("low"), F.col("high")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    edge = low - padding + bin_number * ((high - low + 2 * padding) / bins)
    return F.when(bin_number == bins, high + padding).otherwise(edge)


def _assign_bin(value: Column, bins: int) -> Column:
    """Return the 1-based bin number of a value.

    Floating-point division can be off by one bin near an edge, so the estimate is corrected
    against the actual bin edges.
    """
    low, high = F.col("low"), F.col("high")
    estimated_bin = F.floor(F.try_divide(value - low, high - low) * bins) + 1
    bin_number = (
        F.when(low == high, bins // 2 + 1)
        .when(value < _bin_upper_edge(estimated_bin - 1, bins), estimated_bin - 1)
        .when(value < _bin_upper_edge(estimated_bin, bins), estimated_bin)
        .otherwise(estimated_bin + 1)
    )
    return F.least(bin_number, F.lit(bins)).cast("int")


def is_year_end() -> Column:
    """Return whether a bar is its symbol's last of the calendar year."""
    return ~F.year(next_value("trade_date")).eqNullSafe(F.year("trade_date"))


def _aggregate_by_symbol(bars: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    return bars.groupBy("symbol").agg(*alias_columns(metrics))


def _last_close() -> Column:
    return F.max_by("close_price", "trade_date")


def _period_base_close() -> Column:
    """Build an aggregate for the last close before a period, or its first close if none exists."""
    return F.min_by(F.coalesce("previous_close", "close_price"), "trade_date")


def _growth_metrics() -> dict[str, Column]:
    first_date = F.min("trade_date")
    last_date = F.max("trade_date")
    first_close = F.min_by("close_price", "trade_date")
    last_close = _last_close()
    return {
        "first_close": first_close,
        "last_close": last_close,
        "n_years": years_between(first_date, last_date),
        "total_return": finite(percent_change(last_close, first_close)),
        "cagr": compute_cagr(
            first_close, last_close, F.datediff(last_date, first_date)
        ),
    }


def _volatility_metrics() -> dict[str, Column]:
    stddev = F.stddev("daily_return")
    return {
        "mean_return": finite(F.avg("daily_return")),
        "daily_volatility": finite(stddev),
        "annual_volatility": annualize_volatility(stddev),
    }


def _risk_ratio_metrics(risk_free: float) -> dict[str, Column]:
    mean = F.avg("daily_return")
    stddev = F.stddev("daily_return")
    annual_volatility = annualize_volatility(stddev)
    return {
        "sharpe_daily": compute_daily_sharpe(mean, stddev, risk_free),
        "sharpe_annual": safe_divide(
            TRADING_DAYS_PER_YEAR * mean - risk_free, annual_volatility
        ),
        "return_risk": safe_divide(_growth_metrics()["cagr"], annual_volatility),
    }


def _drawdown_metrics() -> dict[str, Column]:
    trough = F.min(F.struct("drawdown", "trade_date", "close_price", "peak"))
    return {
        "max_drawdown": F.min("drawdown"),
        "trough_date": trough["trade_date"],
        "trough_close": trough["close_price"],
        "peak_close": trough["peak"],
    }


def _with_year_end_return(series: DataFrame) -> DataFrame:
    """Add ``annual_return`` on each year's last bar, so a single aggregation can summarize it."""
    is_year_start = ~F.year(previous_value("trade_date")).eqNullSafe(
        F.year("trade_date")
    )
    temp_columns = {
        "_year_base": F.when(
            is_year_start, F.coalesce("previous_close", "close_price")
        ),
        "_year_end": is_year_end(),
    }
    base_close = F.last("_year_base", ignorenulls=True).over(expanding_window())
    annual_return = F.when(
        F.col("_year_end"), percent_change(F.col("close_price"), base_close)
    )
    return (
        series.withColumns(temp_columns)
        .withColumn("annual_return", annual_return)
        .drop(*temp_columns)
    )


def _annual_return_metrics() -> dict[str, Column]:
    annual_return = F.col("annual_return")
    year = F.year("trade_date").alias("year")

    def get_first_year_by(sort_key: Column) -> Column:
        return F.min(F.when(annual_return.isNotNull(), F.struct(sort_key, year)))[
            "year"
        ]

    return {
        "n_calendar_years": F.count(annual_return).cast("int"),
        "mean_annual_return": finite(F.avg(annual_return)),
        "best_year": get_first_year_by(-annual_return),
        "best_return": finite(F.max(annual_return)),
        "worst_year": get_first_year_by(annual_return),
        "worst_return": finite(F.min(annual_return)),
    }


def _latest_bar_metrics() -> dict[str, Column]:
    def compute_latest_sma(n: int) -> Column:
        close = F.when(F.col("from_end") <= n, F.col("close_price"))
        mean = F.when(F.min(close) == F.max(close), F.min(close)).otherwise(
            F.avg(close)
        )
        return F.when(F.count(close) == n, mean)

    return {
        "trade_date": F.max("trade_date"),
        "close_price": _last_close(),
        "sma_50": compute_latest_sma(50),
        "sma_200": compute_latest_sma(200),
    }


def _with_trend(latest_df: DataFrame) -> DataFrame:
    close = F.col("close_price")
    fast_sma = F.col("sma_50")
    slow_sma = F.col("sma_200")
    trend_columns = {
        "vs_sma_50": percent_change(close, fast_sma),
        "vs_sma_200": percent_change(close, slow_sma),
        "trend": trend(close, fast_sma, slow_sma),
    }
    signal = technical_signal(F.col("trend"))
    return latest_df.withColumns(trend_columns).withColumn("technical_signal", signal)
