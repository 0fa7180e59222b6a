"""Queries that read, validate and repair daily quotes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import bars, series
from barlake.queries.inputs import read_series
from barlake.queries.sql_fragments import BARS, FINITE_PRICES, SERIES, finite_or_null
from barlake.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS, OHLCV
from barlake.sources.tables import read_table, scan_bars, table_path


def bars_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 1, 1),
    end: date = date(2024, 1, 1),
    symbols: Sequence[str] | None = None,
    columns: Sequence[str] = OHLCV,
) -> DataFrame:
    """Return deduplicated, unrepaired bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    source_path = table_path(data_dir, "price_bars")
    return scan_bars(spark, source_path, symbols, start, end, columns).distinct()


BARS_RANGE_SCAN_SQL = f"""
WITH {BARS}
SELECT * EXCLUDE (adj_close) FROM bars
WHERE trade_date >= DATE '2020-01-01' AND trade_date < DATE '2024-01-01'
"""


def flatten_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide multi-ticker downloads to one row per input row and ticker."""
    return bars.flatten_bars(read_table(spark, data_dir, "watchlist_quotes"))


FLATTEN_WATCHLIST_SQL = " UNION ALL ".join(f"""
    SELECT download_id, trade_date, '{ticker}' AS symbol,
           {finite_or_null(f"open_{ticker}")} AS open_price, {finite_or_null(f"high_{ticker}")} AS high_price,
           {finite_or_null(f"low_{ticker}")} AS low_price, {finite_or_null(f"close_{ticker}")} AS close_price,
           volume_{ticker} AS volume
    FROM watchlist_quotes
    """ for ticker in ("zorvq", "quelx", "vimzq", "xandq"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate dates and invalid bars per symbol before any repair."""
    return bars.bar_quality(read_table(spark, data_dir, "price_bars"))


BAR_QUALITY_REPORT_SQL = f"""
SELECT symbol, count(*) AS n_rows,
       6 * count(*) - count(open_price) - count(high_price) - count(low_price)
           - count(close_price) - count(adj_close) - count(volume) AS n_missing,
       count(*) - count(DISTINCT trade_date) AS n_duplicate_dates,
       count(*) FILTER (
           high_price < low_price OR close_price > high_price OR close_price < low_price
       ) AS n_inconsistent,
       count(*) FILTER (close_price IS NULL OR close_price <= 0) AS n_unusable
FROM (SELECT symbol, trade_date, {FINITE_PRICES}, volume FROM price_bars)
GROUP BY symbol
"""


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose high is below the low or whose close is outside the high-low range."""
    return bars.inconsistent_bars(read_table(spark, data_dir, "price_bars"))


INCONSISTENT_BARS_SQL = f"""
WITH {BARS}
SELECT symbol, trade_date, high_price, low_price, close_price,
       coalesce(high_price < low_price, false) AS high_below_low,
       coalesce(close_price > high_price, false) AS close_above_high,
       coalesce(close_price < low_price, false) AS close_below_low
FROM bars WHERE high_below_low OR close_above_high OR close_below_low
"""


def repair_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars and widen each high-low range to include the open and close."""
    return bars.repair_ohlc(
        bars.deduplicate_bars(read_table(spark, data_dir, "price_bars"))
    )


REPAIR_OHLC_SQL = f"""
WITH {BARS},
widened AS (
    SELECT *, greatest(open_price, high_price, close_price) AS high,
           least(open_price, low_price, close_price) AS low
    FROM bars)
SELECT symbol, trade_date, open_price, high AS high_price, low AS low_price, close_price, adj_close,
       volume, high IS DISTINCT FROM high_price OR low IS DISTINCT FROM low_price AS repaired
FROM widened
"""


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five bars for each symbol."""
    head_tail_df = series.get_head_and_tail(
        read_series(spark, data_dir, *BAR_VALUE_COLUMNS)
    )
    return head_tail_df.select(*BAR_KEY, "from_start", "from_end", *BAR_VALUE_COLUMNS)


SERIES_HEAD_TAIL_SQL = f"""
WITH {SERIES}
SELECT symbol, trade_date, bar_no::INT AS from_start, (n_bars - bar_no + 1)::INT AS from_end,
       open_price, high_price, low_price, close_price, adj_close, volume
FROM series WHERE from_start <= 5 OR from_end <= 5
"""
