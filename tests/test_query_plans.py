"""Check the physical plan properties that queries rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from barlake.operators.performance import return_histogram, symbol_kpis
from barlake.operators.series import with_moving_averages
from barlake.queries import (
    activity,
    deliveries,
    quotes,
)
from barlake.queries.inputs import read_series
from barlake.session import cached
from barlake.sources.keyed_table import KeyedTable


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_queries_on_cached_series_avoid_extra_shuffle(spark, data_dir, explain):
    with cached(read_series(spark, data_dir)) as cached_df:
        for transform in (symbol_kpis, return_histogram):
            assert (
                "Exchange"
                not in explain(transform(cached_df)).partition("InMemoryRelation")[0]
            )


def test_keyed_table_lookup_uses_broadcast_semi_join(spark, tmp_path, explain):
    df = spark.range(100).selectExpr("CAST(id AS STRING) AS symbol", "id AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["symbol"])
    table.upsert("all", df)
    with cached(df.filter("value < 3").select("symbol").distinct()) as keys_df:
        plan_above_cache = explain(table.read(only=keys_df)).partition(
            "InMemoryRelation"
        )[0]
    assert "BroadcastHashJoin LeftSemi" in plan_above_cache


def test_range_scan_pushes_down_date_and_symbol_filters(spark, data_dir, explain):
    plan = explain(
        quotes.bars_range_scan(spark, data_dir, date(2021, 1, 1), symbols=["A", "B"])
    )
    assert "In(symbol, [A,B])" in plan
    assert "GreaterThanOrEqual(trade_date,2021-01-01)" in plan


@pytest.mark.parametrize("lengths", [(20, 50, 200), (21, 50, 200), (199,), (7, 1009)])
def test_moving_average_lag_count_scales_with_sqrt_of_window_length(
    spark, data_dir, explain, lengths
):
    plan = explain(with_moving_averages(read_series(spark, data_dir), lengths))
    assert 2 < len(set(re.findall(r"_block_\d+", plan))) <= 1.5 * max(lengths) ** 0.5


@pytest.mark.parametrize(
    ("query", "scans"),
    [(activity.ip_port_heatmap, 1), (activity.dashboard_data_job, 2)],
)
def test_network_charts_reuse_ip_port_counts(
    spark, data_dir, monkeypatch, capsys, query, scans
):
    def explain_and_get_writer(df):
        df.explain("formatted")
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    query(spark, data_dir)
    assert (
        len(re.findall(r"Location: .*network_logs", capsys.readouterr().out)) == scans
    )
