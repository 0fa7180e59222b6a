import statistics

import pytest

from barlake.operators import series, windows
from tests.compare import collect_column
from tests.made_up import random_walk, make_price_series


def compute_rolling_statistic(statistic, values, length):
    return [
        statistic(values[end - length : end]) for end in range(length, len(values) + 1)
    ]


def compute_ema(values, alpha):
    averages = [values[0]]
    for value in values[1:]:
        averages.append((1 - alpha) * averages[-1] + alpha * value)
    return averages


def test_returns_moving_averages_and_drawdown_match_known_values(spark):
    bars_df = make_price_series(spark, [100.0, 110.0, 99.0, 121.0])
    derived_df = series.with_moving_averages(
        series.with_drawdown(series.with_returns(bars_df)), [3]
    )
    assert collect_column(derived_df, "daily_return") == pytest.approx(
        [None, 10, -10, 200 / 9]
    )
    assert collect_column(derived_df, "cumulative_return") == pytest.approx(
        [None, 10, -1, 21]
    )
    assert collect_column(derived_df, "drawdown") == pytest.approx([0, 0, -10, 0])
    assert collect_column(derived_df, "sma_3") == [None, None, 103, 110]


@pytest.mark.parametrize(
    "lengths", [(2, 3), (20, 50, 200), (21, 50, 200), (30, 90), (53,), (100,)]
)
def test_price_outlier_affects_only_windows_containing_it(spark, lengths):
    closes = random_walk(450, seed=1)
    closes[120] = 1e30
    mean_columns = {f"mean_{n}": n for n in lengths}
    stddev_columns = {f"deviation_{n}": n for n in lengths}
    means_df = windows.with_rolling_means(
        make_price_series(spark, closes), "close_price", mean_columns
    )
    stats_df = windows.with_rolling_stddevs(means_df, "close_price", stddev_columns)
    result = stats_df.sort("bar_no").toArrow().to_pydict()
    for columns, statistic in (
        (mean_columns, statistics.fmean),
        (stddev_columns, statistics.stdev),
    ):
        for name, n in columns.items():
            assert result[name][: n - 1] == [None] * (n - 1)
            assert result[name][n - 1 :] == pytest.approx(
                compute_rolling_statistic(statistic, closes, n), rel=1e-10
            )
