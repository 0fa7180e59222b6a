"""Test approximate aggregations against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import sketches
from barlake.queries import activity, estimates, quality, series
from barlake.sources.schemas import FEEDS
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_count_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_rank_within_tolerance(row, values):
    assert row.n_values == len(values)
    if not len(values):
        assert row.estimate is None
        return
    assert row.estimate in values
    assert (values < row.estimate).mean() <= row.pct / 100 + 0.001
    assert (values <= row.estimate).mean() >= row.pct / 100 - 0.001


def test_distinct_values_per_column(spark, folder):
    profile = estimates.approx_distinct_profile(spark, folder).collect()
    assert len(profile) == sum(len(feed.header) for feed in FEEDS.values())
    for table, column, n_values, estimate in profile:
        raw_values = run_sql(f"SELECT {column} FROM {table}", folder)[
            column
        ].to_pylist()
        values = [value for value in raw_values if value is not None and value == value]
        assert n_values == len(values)
        assert_count_within_tolerance(estimate, len(set(values)))


def test_active_users_per_period(spark, folder):
    periods = run_sql(
        f"""
        WITH dated AS (SELECT * FROM ({quality.CLEAN_LOGS_SQL}) WHERE log_time IS NOT NULL)
        SELECT 'day' AS grain, log_time::DATE AS start, count(*) AS n, count(DISTINCT user_id) AS u
        FROM dated GROUP BY ALL
        UNION ALL
        SELECT 'month', date_trunc('month', log_time)::DATE, count(*), count(DISTINCT user_id)
        FROM dated GROUP BY ALL
        UNION ALL
        SELECT 'all', NULL, count(*), count(DISTINCT user_id) FROM dated HAVING count(*) > 0
        ORDER BY grain, start
        """,
        folder,
    ).to_pylist()
    estimated = collect_sorted_rows(estimates.approx_active_users(spark, folder))
    for (*period, approx_users), exact in zip(estimated, periods, strict=True):
        assert period == [exact["grain"], exact["start"], exact["n"]]
        assert_count_within_tolerance(approx_users, exact["u"])


def test_value_quantiles(spark, folder):
    rows = estimates.approx_value_quantiles(spark, folder).collect()
    assert len(rows) == 15
    for row in rows:
        table = "payments" if row.column_name == "amount" else "network_logs"
        values = run_sql(f"SELECT {row.column_name}::DOUBLE FROM {table}", folder)[
            0
        ].to_numpy()
        assert_rank_within_tolerance(row, values[np.isfinite(values)])


def test_return_quantiles(spark, folder):
    sql = f"SELECT year(trade_date) AS year, daily_return FROM ({series.DAILY_RETURNS_SQL})"
    returns_by_year = (
        run_sql(sql, folder).to_pandas().dropna().groupby("year")["daily_return"]
    )
    rows = estimates.approx_return_quantiles(spark, folder).collect()
    assert len(rows) == 5 * returns_by_year.ngroups
    for row in rows:
        assert_rank_within_tolerance(
            row, returns_by_year.get_group(row.cal_year).to_numpy()
        )


def test_ip_port_heavy_hitters(spark, folder):
    pairs = run_sql(activity.IP_PORT_COUNTS_SQL, folder).to_pylist()
    exact_counts = {(pair["src_ip"], pair["port"]): pair["nb"] for pair in pairs}
    total = sum(exact_counts.values())
    reported = {
        row[:2]: row for row in estimates.approx_heavy_ip_ports(spark, folder).collect()
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total
    } <= set(reported)
    for pair, row in reported.items():
        assert row.n_total == total
        assert (
            exact_counts[pair]
            >= 0.001 * total
            >= abs(row.approx_nb - exact_counts[pair])
        )


def test_sketches_stay_within_error_bounds_on_large_input(spark):
    n, id_col = 2_000_000, F.col("id")
    key = (
        F.when(id_col % 500 == 0, -1)
        .when(id_col % 1100 == 1, -2)
        .when(id_col % 4 == 2, -3)
    )
    df = spark.range(0, n, numPartitions=24).withColumn("key", key.otherwise(id_col))
    heavy_hitters = {
        row.key: row.approx_nb
        for row in sketches.find_heavy_hitters(df, ["key"]).collect()
    }
    assert heavy_hitters == pytest.approx({-1: n / 500, -3: n / 4}, abs=n / 1000)
    for row in sketches.estimate_quantiles(df, ["id"], (1, 50, 99)).collect():
        assert row.estimate == pytest.approx(n * row.pct / 100, abs=n / 1000)
    assert_count_within_tolerance(
        sketches.estimate_distinct_counts(df.select("id")).first().approx_distinct, n
    )
