"""Validation, repair and reshaping of raw daily bars.

Raw bars may contain duplicates. Rows with the same symbol and date are assumed to be identical.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import finite, null_as_false
from barlake.operators.frames import quoted_col
from barlake.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS, TABLES

# Maps the column prefixes of a wide-format download to bar column names.
WIDE_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "adj_close": "adj_close",
    "volume": "volume",
}


def has_usable_close() -> Column:
    """Return whether a bar has the positive, finite close required for a price series."""
    close = F.col("close_price")
    return (close > 0) & (close < math.inf)


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    price_columns = [name for name in PRICE_COLUMNS if name in bars.columns]
    return bars.withColumns({name: finite(F.col(name)) for name in price_columns})


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Replace non-finite prices with null and drop duplicate bars.

    Partial aggregation removes duplicates within each partition before the shuffle.
    """
    return nullify_non_finite_prices(bars).distinct()


def _inconsistency_flags() -> dict[str, Column]:
    high = F.col("high_price")
    low = F.col("low_price")
    close = F.col("close_price")
    return {
        "high_below_low": null_as_false(high < low),
        "close_above_high": null_as_false(close > high),
        "close_below_low": null_as_false(close < low),
    }


def _is_inconsistent() -> Column:
    return reduce(operator.or_, _inconsistency_flags().values())


def inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Return distinct bars with inconsistent high, low and close prices, with a flag per check."""
    prices_df = nullify_non_finite_prices(
        bars.select(*BAR_KEY, "high_price", "low_price", "close_price")
    )
    return (
        prices_df.filter(_is_inconsistent())
        .distinct()
        .withColumns(_inconsistency_flags())
    )


def bar_quality(bars: DataFrame) -> DataFrame:
    """Count each symbol's raw rows, missing values, duplicate dates and invalid bars."""
    null_count = sum(F.col(name).isNull().cast("int") for name in BAR_VALUE_COLUMNS)
    return (
        nullify_non_finite_prices(bars)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(null_count).alias("n_missing"),
            (F.count("*") - F.count_distinct("trade_date")).alias("n_duplicate_dates"),
            F.count_if(_is_inconsistent()).alias("n_inconsistent"),
            F.count_if(~null_as_false(has_usable_close())).alias("n_unusable"),
        )
    )


def count_dropped_rows(bars: DataFrame) -> DataFrame:
    """Break down each symbol's raw row count into unusable closes, duplicates and retained rows."""
    is_usable = null_as_false(has_usable_close())
    retained_count = F.count_distinct(F.when(is_usable, F.col("trade_date")))
    return bars.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_usable).alias("n_unusable"),
        (F.count_if(is_usable) - retained_count).alias("n_copies"),
        retained_count.alias("n_kept"),
    )


def repair_ohlc(bars: DataFrame) -> DataFrame:
    """Extend the high-low range to include open and close, flagging changed rows as ``repaired``.

    Prices must be finite or null. Nulls are ignored, so a missing high or low is filled in.
    """
    high = F.greatest("open_price", "high_price", "close_price")
    low = F.least("open_price", "low_price", "close_price")
    is_unchanged = high.eqNullSafe(F.col("high_price")) & low.eqNullSafe(
        F.col("low_price")
    )
    return bars.withColumns(
        {"high_price": high, "low_price": low, "repaired": ~is_unchanged}
    )


def flatten_bars(wide_df: DataFrame) -> DataFrame:
    """Unpivot ``<field>_<ticker>`` columns into one row per input row and ticker.

    Tickers are inferred from the column names, and other columns pass through. Missing fields and
    non-finite prices become null. Input already in long format is returned unchanged.
    """
    source_columns = {
        (name.removeprefix(f"{field}_"), target): name
        for field, target in WIDE_FIELDS.items()
        for name in wide_df.columns
        if name.startswith(f"{field}_") and name not in BAR_VALUE_COLUMNS
    }
    if not source_columns or "symbol" in wide_df.columns:
        return wide_df
    tickers = dict.fromkeys(ticker for ticker, _ in source_columns)
    target_columns = dict.fromkeys(target for _, target in source_columns)

    def get_field(ticker: str, target: str) -> Column:
        source = (
            quoted_col(source_columns[ticker, target])
            if (ticker, target) in source_columns
            else F.lit(None)
        )
        return source.cast(TABLES["price_bars"][target].dataType).alias(target)

    bar_structs = [
        F.struct(
            F.lit(ticker).alias("symbol"),
            *(get_field(ticker, target) for target in target_columns),
        )
        for ticker in tickers
    ]
    passthrough_columns = [
        quoted_col(name)
        for name in wide_df.columns
        if name not in source_columns.values()
    ]
    return nullify_non_finite_prices(
        wide_df.select(*passthrough_columns, F.inline(F.array(bar_structs)))
    )
