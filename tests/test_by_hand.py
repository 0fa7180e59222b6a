"""Test queries on small tables against hand-calculated results."""

import math
from datetime import date, datetime

import pytest
from barlake.queries import (
    activity,
    deliveries,
    performance,
    quotes,
    signals,
    warehouse,
)
from tests.compare import collect_sorted_rows
from tests.made_up import NAN, SCHEMAS, make_bar_rows, trading_day, write_tables

# Per scorecard metric: its threshold, then the ratings just below, at and above it, and for null.
THRESHOLDS = {
    (1, "total_return"): (500, "BON", "BON", "EXCELLENT", "BON"),
    (2, "cagr"): (15, "BON", "BON", "EXCELLENT", "BON"),
    (3, "mean_annual_return"): (10, "MODÉRÉ", "MODÉRÉ", "POSITIF", "MODÉRÉ"),
    (4, "best_return"): (0, *["TRÈS PERFORMANT"] * 4),
    (5, "worst_return"): (-20, "ATTENTION", "ACCEPTABLE", "ACCEPTABLE", "ACCEPTABLE"),
    (6, "annual_volatility"): (30, "MODÉRÉ", "ÉLEVÉ", "ÉLEVÉ", "ÉLEVÉ"),
    (7, "max_drawdown"): (-30, "IMPORTANT", "ACCEPTABLE", "ACCEPTABLE", "ACCEPTABLE"),
    (8, "sharpe_annual"): (0.5, "FAIBLE", "FAIBLE", "BON", "FAIBLE"),
    (9, "return_risk"): (0.5, "MODÉRÉ", "MODÉRÉ", "EXCELLENT", "MODÉRÉ"),
    (10, "vs_sma_50"): (0, "EN-DESSOUS", "EN-DESSOUS", "AU-DESSUS", "EN-DESSOUS"),
    (11, "vs_sma_200"): (0, "EN-DESSOUS", "EN-DESSOUS", "AU-DESSUS", "EN-DESSOUS"),
}
# Rating colors (r = red, y = yellow, g = green), in the same order as THRESHOLDS.
EXPECTED_RATING_COLORS = (
    "yygy yygy yygy gggg ryyy yrrr ryyy rrgr yygy rrgr rrgr".split()
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables))
        )

    return run_query


def make_bars_from_closes(symbol, closes):
    return [
        (symbol, date.fromisoformat(day), c, c, c, c, c, 1) for day, c in closes.items()
    ]


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def test_trend_regimes_and_market_breadth(run):
    bars = make_bar_rows("DOWN", range(200, 0, -1)) + make_bar_rows("FLAT", [5] * 200)
    bars += make_bar_rows("REBOUND", [100] * 150 + [10] * 49 + [60]) + make_bar_rows(
        "UP", range(1, 201)
    )
    last_day = trading_day(199)
    assert run(performance.trend_regime, price_bars=bars) == approx_rows(
        (
            "DOWN",
            last_day,
            1,
            100 / 25.5 - 100,
            100 / 100.5 - 100,
            "BAISSIÈRE FORTE",
            "VENTE",
        ),
        ("FLAT", last_day, 5, 0, 0, "MIXTE/CONSOLIDATION", "ATTENTE"),
        (
            "REBOUND",
            last_day,
            60,
            6000 / 11 - 100,
            6000 / 77.75 - 100,
            "HAUSSIÈRE MODÉRÉE",
            "ACHAT",
        ),
        (
            "UP",
            last_day,
            200,
            20_000 / 175.5 - 100,
            20_000 / 100.5 - 100,
            "HAUSSIÈRE FORTE",
            "ACHAT",
        ),
    )
    breadth = run(signals.market_trend_breadth, price_bars=bars)
    assert breadth[48:51] == [
        (trading_day(48), "MIXTE/CONSOLIDATION", 4, 1),
        (trading_day(49), "HAUSSIÈRE MODÉRÉE", 1, 0.25),
        (trading_day(49), "MIXTE/CONSOLIDATION", 3, 0.75),
    ]
    assert [row[2:] for row in breadth if row[0] == last_day] == [(1, 0.25)] * 4


def test_price_statistics_and_best_year_tie_resolves_to_earliest(run):
    bars = make_bars_from_closes(
        "A", {"2019-01-02": 10, "2019-12-31": 20, "2020-12-31": 10, "2023-01-02": 20}
    )
    assert run(performance.price_statistics, price_bars=bars) == approx_rows(
        (
            "A",
            date(2019, 1, 2),
            date(2023, 1, 2),
            4,
            4.0,
            10,
            20,
            15,
            15,
            10 / math.sqrt(3),
        )
    )
    summary = run(performance.annual_return_summary, price_bars=bars)
    assert summary == [("A", 3, 50, 2019, 100, 2020, -50)]


def test_bar_quality_counts_raw_rows(run):
    valid = (9, 11, 8, 10, 10, 5)
    swapped = (9, 8, 11, 10, 10, 5)
    values = [valid, swapped, (None, NAN, 8, None, 10, None), (99, 11, -1, 0, 10, 5)]
    bars = [("A", trading_day(n), *bar) for n, bar in enumerate(values)]
    assert run(quotes.bar_quality_report, price_bars=[*bars, bars[1]]) == [
        ("A", 5, 4, 1, 2, 2)
    ]


def test_head_tail_omits_middle_rows_and_does_not_duplicate_short_series(
    spark, tmp_path
):
    bars = make_bar_rows("A", range(1, 13)) + make_bar_rows("B", [7, 0, 9])
    head_tail_df = quotes.series_head_tail(
        spark, write_tables(tmp_path, {"price_bars": bars})
    )
    assert collect_sorted_rows(
        head_tail_df.select("symbol", "from_start", "from_end", "close_price")
    ) == [
        *(("A", n, 13 - n, n) for n in (1, 2, 3, 4, 5, 8, 9, 10, 11, 12)),
        *(("B", 1, 2, 7), ("B", 2, 1, 9)),
    ]


def test_staged_purchases_exit_on_first_subsequent_close_hitting_stop_loss(run):
    closes = {"2020-01-02": 100, "2020-01-20": 85, "2020-02-03": 50, "2020-04-01": 100}
    plans = run(
        signals.action_plan_backtest,
        price_bars=make_bars_from_closes("A", closes | {"2020-04-02": 60}),
    )
    january, dip, february, april, end = map(
        date.fromisoformat, [*closes, "2020-04-02"]
    )
    assert plans == approx_rows(
        ("A", january, 1, january, 100, -40.0, dip, -15.0, february, -50.0),
        ("A", january, 3, april, 75.0, -20.0, end, -20.0, None, -20.0),
        ("A", february, 1, february, 50, 20.0, None, 20.0, None, 20.0),
        ("A", april, 1, april, 100, -40.0, end, -40.0, end, -40.0),
    )


def test_advice_is_evaluated_on_thirty_bar_forward_return(run):
    bars = make_bar_rows("A", [10] * 229 + [12, 10, 9])
    # A constant price has an RSI of 100, which is the only signal contributing to the advice.
    results = run(signals.signal_advice_backtest, price_bars=bars)
    assert results == approx_rows((2022, "Vente modérée", 3, 1, 1, 10 / 3))


def test_daily_top_users_breaks_ties_by_id_with_nulls_first(run):
    logs = [
        (1, user, None, None, "2026-03-01 10:00:00") for user in (*range(12), 11, None)
    ]
    logs += [(1, 5, None, None, "2026-03-02 00:00:00"), (1, 5, None, None, "never")]
    first_day = date(2026, 3, 1)
    second_day = date(2026, 3, 2)
    assert run(activity.daily_top_users, activity_logs=logs) == [
        *((first_day, 1, 11, 2), (first_day, 2, None, 1)),
        *((first_day, user + 3, user, 1) for user in range(8)),
        (second_day, 1, 5, 1),
    ]


def test_top_port_share_is_relative_to_all_valid_connections_per_source(run):
    connections = [
        (1, "a", None, port, 0, 0, None) for port in (*range(12), *[443] * 8, 70_000)
    ]
    assert run(activity.top_ports_per_source, network_logs=connections) == approx_rows(
        ("a", 1, 443, 8, 0.4), *(("a", port + 2, port, 1, 0.05) for port in range(9))
    )


def test_csv_typed_read_and_schema_inference(run):
    text = 'tX_ID,amount,pmntMode,date\r\n1,-2.5,"a, ""b""",01/04/2026 10:00:00\r\n'
    text += "\r\n2,,,\n3,1,50,x,\n"
    files = [("f", "transactions", datetime(2026, 4, 2), text)]
    assert run(deliveries.csv_read_typed, csv_files=files) == [
        ("f", None, None, None, None, True, "3,1,50,x,"),
        ("f", 1, -2.5, 'a, "b"', datetime(2026, 4, 1, 10), False, None),
        ("f", 2, None, None, None, False, None),
    ]
    assert run(deliveries.csv_infer_schema, csv_files=files) == [
        *(("f", 1, "tX_ID", "bigint", 2), ("f", 2, "amount", "double", 1)),
        *(("f", 3, "pmntMode", "string", 1), ("f", 4, "date", "string", 1)),
    ]


def test_activity_is_attributed_to_min_country_per_client(run):
    logs = [(1, user, "sign_in", None, None) for user in (1, 1, 2, 3, 9, None)]
    clients = [(1, 30, "Sudland"), (1, 30, "Norland"), (1, 30, None)]
    clients += [(2, 1, "Norland"), (3, 1, None)]
    assert run(
        warehouse.sql_activity_by_country, activity_logs=logs, client_profiles=clients
    ) == [
        (None, "sign_in", 3, 2),
        ("Norland", "sign_in", 3, 2),
    ]
