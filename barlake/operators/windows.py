"""Per-symbol window specs and rolling statistics optimized for long windows.

Spark recomputes a sliding frame from scratch for every row, so a 200-bar mean costs 200 steps per
bar. This module aggregates over a short sliding block, then builds each long window from lagged
blocks and a short remainder frame. Unlike differencing cumulative sums, this needs no subtraction,
so an outlier price affects only the windows that contain it.

Window lengths are in bars, not days. The input column may be null only at the start of a series.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.numeric import finite

# Approximate cost of fetching a lagged block, in sliding-frame steps.
_LAG_COST = 2
# Approximate fixed overhead of each additional frame, in sliding-frame steps.
_FRAME_COST = 4


def full_series_window() -> WindowSpec:
    """Return a window over all bars of a symbol."""
    return Window.partitionBy("symbol")


def by_date() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return full_series_window().orderBy("trade_date")


def expanding_window() -> WindowSpec:
    """Return a window from the symbol's first bar through the current bar."""
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_window(n: int) -> WindowSpec:
    """Return a window over the current bar and the ``n - 1`` preceding bars."""
    return by_date().rowsBetween(1 - n, Window.currentRow)


def previous_value(column: Column | str, n: int = 1) -> Column:
    """Return the value of ``column`` lagged by ``n`` bars."""
    return F.lag(column, n).over(by_date())


def next_value(column: Column | str) -> Column:
    """Return the value of ``column`` on the next bar."""
    return F.lead(column).over(by_date())


def with_rolling_means(
    series: DataFrame, input_col: str, lengths: Mapping[str, int]
) -> DataFrame:
    """Add an ``n``-bar rolling mean of ``input_col`` for each ``name: n`` in ``lengths``.

    Results are null until the window is full. A constant window returns exactly its value;
    otherwise floating-point error could make a halted stock's averages diverge and cross.
    """
    block_size = _choose_block_size(lengths.values())
    value = F.col(input_col)
    running_count = F.col("_seen")
    remainder_sums = {
        name: F.sum(value).over(window)
        for name, window in _remainder_windows(block_size, lengths).items()
    }
    blocks_df = series.withColumns(
        {
            **remainder_sums,
            "_block_0": F.sum(value).over(rolling_window(block_size)),
            "_seen": F.count(value).over(expanding_window()),
            "_before": previous_value(value),
        }
    )
    run_start = F.max(F.when(~value.eqNullSafe(F.col("_before")), running_count)).over(
        expanding_window()
    )
    lagged_blocks = _lagged_block_columns(block_size, max(lengths.values()))

    def rolling_mean(n: int) -> Column:
        is_constant = running_count - F.col("_run_start") >= n - 1
        return F.when(is_constant, value).when(
            running_count >= n,
            sum(part for part, _ in _window_components(n, block_size)) / n,
        )

    return (
        blocks_df.withColumns({**lagged_blocks, "_run_start": run_start})
        .withColumns({name: rolling_mean(n) for name, n in lengths.items()})
        .withColumns({name: finite(F.col(name)) for name in lengths})
        .drop(
            "_block_0",
            "_seen",
            "_before",
            "_run_start",
            *lagged_blocks,
            *remainder_sums,
        )
    )


def with_rolling_stddevs(
    series: DataFrame, input_col: str, lengths: Mapping[str, int], sample: bool = True
) -> DataFrame:
    """Add an ``n``-bar sample or population standard deviation of ``input_col`` per ``name: n``.

    A window's variance is the mean variance within its blocks plus the variance between their
    means (Chan, Golub and LeVeque, 1983). Results are null until the window is full.
    """
    block_size = _choose_block_size(lengths.values())
    lagged_blocks = _lagged_block_columns(block_size, max(lengths.values()))

    def moments(window: WindowSpec) -> Column:
        mean = F.avg(input_col).over(window)
        variance = F.var_pop(input_col).over(window)
        return F.struct(mean.alias("mean"), variance.alias("variance"))

    def rolling_stddev(n: int) -> Column:
        parts = _window_components(n, block_size)
        offsets = [
            (part["mean"] - parts[0][0]["mean"], n_bars) for part, n_bars in parts
        ]
        mean_offset = sum(n_bars * offset for offset, n_bars in offsets) / n
        between_var = (
            sum(n_bars * offset * offset for offset, n_bars in offsets) / n
            - mean_offset * mean_offset
        )
        within_var = sum(n_bars * part["variance"] for part, n_bars in parts) / n
        variance = F.try_divide(
            (within_var + between_var) * n, F.lit(n - 1 if sample else n)
        )
        return F.when(F.col("_seen") >= n, F.sqrt(variance))

    windows = {
        "_block_0": rolling_window(block_size),
        **_remainder_windows(block_size, lengths),
    }
    moment_cols = {name: moments(window) for name, window in windows.items()}
    return (
        series.withColumns(
            {**moment_cols, "_seen": F.count(input_col).over(expanding_window())}
        )
        .withColumns(lagged_blocks)
        .withColumns({name: rolling_stddev(n) for name, n in lengths.items()})
        .withColumns({name: finite(F.col(name)) for name in lengths})
        .drop("_seen", *moment_cols, *lagged_blocks)
    )


def _choose_block_size(lengths: Collection[int]) -> int:
    """Return the block size with the lowest cost per bar, roughly ``sqrt(max(lengths))``."""

    def estimate_cost(block_size: int) -> int:
        remainder_cost = sum(
            _FRAME_COST + n % block_size for n in set(lengths) if n % block_size
        )
        return block_size + _LAG_COST * (max(lengths) // block_size) + remainder_cost

    return min(range(1, max(lengths) + 1), key=estimate_cost)


def _lagged_block_columns(block_size: int, length: int) -> dict[str, Column]:
    return {
        f"_block_{index}": previous_value("_block_0", index * block_size)
        for index in range(1, length // block_size)
    }


def _remainder_windows(
    block_size: int, lengths: Mapping[str, int]
) -> dict[str, WindowSpec]:
    """Return frames for the oldest bars of each window that full blocks don't cover."""
    unaligned_lengths = (n for n in lengths.values() if n % block_size)
    return {
        f"_rest_{n}": by_date().rowsBetween(1 - n, n % block_size - n)
        for n in unaligned_lengths
    }


def _window_components(n: int, block_size: int) -> list[tuple[Column, int]]:
    """Return a window's block and remainder columns, each paired with its bar count."""
    blocks = [
        (F.col(f"_block_{index}"), block_size) for index in range(n // block_size)
    ]
    return (
        [*blocks, (F.col(f"_rest_{n}"), n % block_size)] if n % block_size else blocks
    )
