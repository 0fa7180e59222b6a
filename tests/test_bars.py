from datetime import date

from barlake.operators import bars
from barlake.operators.series import sort_bars
from barlake.queries.quotes import bars_range_scan
from barlake.sources.tables import read_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import NAN, make_bar_rows, make_df, trading_day


def test_repair_fixes_all_inconsistent_bars_and_is_idempotent(spark, awkward_dir):
    repaired_df = bars.repair_ohlc(
        bars.deduplicate_bars(read_table(spark, awkward_dir, "price_bars"))
    )
    assert repaired_df.filter("repaired").count() > 0
    assert bars.inconsistent_bars(repaired_df).isEmpty()
    assert_same_rows(
        bars.repair_ohlc(repaired_df).drop("repaired"), repaired_df.drop("repaired")
    )


def test_dropped_row_counts_reconcile_with_input(spark):
    rows = make_bar_rows("A", [10.0, 0.0, NAN, 11.0])
    report_df = bars.count_dropped_rows(
        make_df(spark, "price_bars", rows + rows[:2] * 2)
    )
    assert collect_sorted_rows(report_df) == [("A", 8, 4, 2, 2)]


def test_range_scan_selects_symbols_and_columns_and_excludes_end_date(
    spark, awkward_dir
):
    start, end = trading_day(1), trading_day(3)
    scanned_df = bars_range_scan(
        spark, awkward_dir, start, end, ["FLAT"], ["close_price"]
    )
    expected = [("FLAT", trading_day(1), 0.1), ("FLAT", trading_day(2), 0.1)]
    assert [tuple(row) for row in sort_bars(scanned_df).collect()] == expected
    assert bars_range_scan(spark, awkward_dir, symbols=[]).isEmpty()


def test_flatten_infers_tickers_and_fills_missing_fields_with_null(spark):
    day = date(2024, 1, 2)
    schema = "trade_date date, `close_AB.C` double, close_d_e double, volume_d_e long"
    flat_df = bars.flatten_bars(make_df(spark, schema, [(day, 1.5, NAN, 7)]))
    assert flat_df.columns == ["trade_date", "symbol", "close_price", "volume"]
    assert collect_sorted_rows(flat_df) == [
        (day, "AB.C", 1.5, None),
        (day, "d_e", None, 7),
    ]


def test_flat_input_passes_through(spark):
    flat_df = make_df(spark, "price_bars", make_bar_rows("A", [NAN]))
    single_ticker_df = flat_df.drop("symbol")
    assert bars.flatten_bars(flat_df) is flat_df
    assert bars.flatten_bars(single_ticker_df) is single_ticker_df
