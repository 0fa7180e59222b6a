from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.functions import numeric, times
from tests.made_up import INF, NAN, make_df


def apply_column_function(spark, function, data_type, values):
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    return [
        row[0]
        for row in df.orderBy("position").select(function(F.col("value"))).collect()
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, NAN, INF, -INF, None]
    assert apply_column_function(spark, numeric.finite, "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert apply_column_function(spark, numeric.is_finite, "double", values) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_safe_divide_returns_null_on_zero_divisor_or_overflow(spark):
    divisors = [1e300, 0.0, 1e-300]
    ratios = apply_column_function(
        spark,
        lambda value: numeric.safe_divide(F.lit(1e300), value),
        "double",
        divisors,
    )
    assert ratios == [1.0, None, None]


def test_sum_money_avoids_floating_point_precision_loss(spark):
    amounts = [4e13] + [0.01] * 1001
    df = make_df(spark, "amount double", [(amount,) for amount in amounts]).coalesce(1)
    totals_df = df.agg(F.round(F.sum("amount"), 2), numeric.sum_money(F.col("amount")))
    float_sum, exact_sum = totals_df.first()
    assert (
        exact_sum == float(sum(Decimal(str(amount)) for amount in amounts)) != float_sum
    )


def test_formatting_rounds_half_to_even_and_preserves_sign(spark):
    values = [0.125, 0.375, 2.675, -0.001, 0.0, -3.5, 1234567.891]
    percents = apply_column_function(spark, numeric.format_percent, "double", values)
    assert percents == [f"{value:.2f}%" for value in values]
    signed = apply_column_function(
        spark, lambda v: numeric.format_decimal(v, signed=True), "double", values
    )
    assert signed == [f"{value:+.2f}" for value in values]


def test_format_decimal_round_trips_large_values(spark):
    values = [8.93729135782883e111, 1e25, -1.2345678912345678e22]
    texts = apply_column_function(spark, numeric.format_decimal, "double", values)
    assert [float(text) for text in texts] == values
    assert all(text.endswith(".00") for text in texts)


def test_parse_dayfirst_accepts_only_valid_zero_padded_dates(spark):
    texts = ["01/04/2027 00:00:00", "31/02/2027 00:00:00", "1/4/2027 00:00:00"]
    parsed = apply_column_function(spark, times.parse_dayfirst, "string", texts)
    assert parsed == [datetime(2027, 4, 1), None, None]


def test_hour_bucket_preserves_hour_in_session_timezone_dst_gap(spark):
    def parse_hour_bucket(text):
        return times.hour_bucket(times.parse_timestamp(text))

    assert apply_column_function(
        spark, parse_hour_bucket, "string", ["2026-03-29 02:30:00"]
    ) == ["2026-03-29 02"]


@pytest.mark.parametrize("steps", [1, 4, 5, 6, 30])
def test_add_business_days_from_every_day_of_week(spark, steps):
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(7)]
    actual = apply_column_function(
        spark, lambda day: times.add_business_days(day, F.lit(steps)), "date", days
    )
    assert actual == np.busday_offset(days, steps, roll="backward").tolist()
