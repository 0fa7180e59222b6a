import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import performance
from barlake.operators.series import build_price_series
from barlake.queries.inputs import read_series
from tests.compare import assert_same_rows, collect_column
from tests.made_up import make_df, random_walk, make_price_series


def test_annual_return_uses_previous_year_end_close(spark):
    closes = {
        date(2022, 12, 29): 100.0,
        date(2022, 12, 30): 110.0,
        date(2023, 1, 2): 121.0,
    }
    rows = [("A", day, close) for day, close in closes.items()]
    bars_df = make_df(spark, "symbol string, trade_date date, close_price double", rows)
    annual_returns_df = performance.compute_annual_returns(build_price_series(bars_df))
    assert collect_column(
        annual_returns_df, "annual_return", "cal_year"
    ) == pytest.approx([10, 10])


@pytest.mark.parametrize("grain", ["week", "month", "year"])
def test_period_returns_compound_to_total_return(spark, awkward_dir, grain):
    series_df = read_series(spark, awkward_dir)
    compounded_return = 100 * (F.product(1 + F.col("period_return") / 100) - 1)
    period_returns_df = performance.compute_period_returns(series_df, [grain])
    assert_same_rows(
        period_returns_df.groupBy("symbol").agg(
            compounded_return.alias("total_return")
        ),
        performance.compute_growth_rates(series_df).select("symbol", "total_return"),
    )


def test_annual_sharpe_is_daily_sharpe_times_sqrt_252(spark):
    ratios = performance.compute_risk_ratios(
        make_price_series(spark, random_walk(90, 1)), risk_free=3.5
    ).first()
    assert ratios.sharpe_annual == pytest.approx(ratios.sharpe_daily * math.sqrt(252))


def test_max_drawdown_reports_earliest_trough_on_tie(spark):
    trough = performance.max_drawdown(
        make_price_series(spark, [100.0, 50.0, 200.0, 100.0])
    ).first()
    assert (trough.max_drawdown, trough.trough_close, trough.peak_close) == (
        -50,
        50,
        100,
    )


@pytest.mark.parametrize(
    "closes", [random_walk(500, seed=2), [64.0, 32.0, 32.0, 40.0, 60.0]]
)
def test_histogram_matches_numpy(spark, closes):
    counts, edges = np.histogram(
        100 * (np.array(closes[1:]) / closes[:-1] - 1), bins=100
    )
    histogram_df = performance.return_histogram(make_price_series(spark, closes))
    assert collect_column(histogram_df, "nb", "bin") == counts.tolist()
    assert collect_column(histogram_df, "bin_low", "bin") == pytest.approx(edges[:-1])


def test_constant_returns_fall_in_middle_bin(spark):
    nonempty_bins = (
        performance.return_histogram(make_price_series(spark, [5.0] * 4))
        .filter("nb > 0")
        .collect()
    )
    assert [(row.bin, row.bin_low, row.nb) for row in nonempty_bins] == [(51, 0, 3)]
