import random
from datetime import datetime
from pathlib import Path

from barlake.operators.frames import split_by_id_range
from barlake.plans.refresh import DerivedBars, QuoteHistory, UserActivity
from barlake.queries import refresh
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.interrupts import list_other_shard_files, stop_before_commit, unreadable
from tests.made_up import make_bar_rows, make_df, random_walk, trading_day


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    schema = "key string, value long"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], shards=3, compact_after=2)
    reader = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert reader.read().isEmpty()
    rng, expected = random.Random(1), {}
    for step in range(8):
        deleted_key, *upserted_keys = rng.sample([None, "", "a", "b", "c", "d"], 3)
        updates_df = make_df(spark, schema, [(key, step) for key in upserted_keys])
        table.upsert(
            f"a/b-c: {step}",
            updates_df,
            deleted=make_df(spark, "key string", [(deleted_key,)]),
        )
        expected = {key: value for key, value in expected.items() if key != deleted_key}
        expected |= dict.fromkeys(upserted_keys, step)
        stored_rows = collect_sorted_rows(reader.read())
        assert (len(stored_rows), dict(stored_rows)) == (len(expected), expected)
    assert table.has_applied("a/b-c: 0")
    assert reader.shards == 3
    superseded_dirs = [Path(directory) for directory in table.superseded_folders()]
    assert len(list(tmp_path.rglob("key_shard=*"))) - len(superseded_dirs) <= 3 * 3
    with unreadable(
        file for directory in superseded_dirs for file in directory.glob("*.parquet")
    ):
        assert (
            dict(
                collect_sorted_rows(
                    KeyedTable(spark, str(tmp_path), schema, ["key"]).read()
                )
            )
            == expected
        )


def test_quote_history_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path
):
    history = QuoteHistory(spark, str(tmp_path))
    history.load(read_table(spark, awkward_dir, "price_bars"))
    updates_df = read_table(spark, awkward_dir, "bar_updates")
    first_batch, second_batch, third_batch = split_by_id_range(
        updates_df, "update_id", 3
    ).items()
    history.apply(*third_batch)
    rows_before_failure = collect_sorted_rows(history.read())
    with stop_before_commit():
        history.apply(*first_batch)
    restarted_history = QuoteHistory(spark, str(tmp_path))
    assert collect_sorted_rows(restarted_history.read()) == rows_before_failure
    for batch in (
        first_batch,
        second_batch,
        first_batch,
        ("all of it again", updates_df),
    ):
        restarted_history.apply(*batch)
    assert_matches_sql(
        restarted_history.read().drop("fetched_at"),
        refresh.BARS_UPSERT_SQL,
        awkward_dir,
    )


def test_updates_take_precedence_over_later_history_load(spark, awkward_dir, tmp_path):
    history = QuoteHistory(spark, str(tmp_path))
    history.apply("early", read_table(spark, awkward_dir, "bar_updates"))
    history.load(read_table(spark, awkward_dir, "price_bars"))
    assert_matches_sql(
        history.read().drop("fetched_at"), refresh.BARS_UPSERT_SQL, awkward_dir
    )


def test_refresh_recovers_from_failure_between_table_commits(
    spark, awkward_dir, tmp_path
):
    derived_bars = DerivedBars(spark, str(tmp_path))
    derived_bars.load(read_table(spark, awkward_dir, "price_bars"))
    updates_df = read_table(spark, awkward_dir, "bar_updates")
    with stop_before_commit("derived"):
        derived_bars.apply("updates", updates_df)
    derived_bars.apply("updates", updates_df)
    derived_bars.apply("updates", updates_df)
    assert_matches_sql(
        derived_bars.read(), refresh.DERIVED_BARS_REFRESH_SQL, awkward_dir
    )


def test_refresh_reads_one_shard_and_rewrites_one_symbol_from_changed_date(
    spark, tmp_path
):
    derived_bars = DerivedBars(spark, str(tmp_path))
    bars = [
        bar
        for symbol in "ABCDEFGH"
        for bar in make_bar_rows(symbol, random_walk(10, ord(symbol)))
    ]
    derived_bars.load(make_df(spark, "price_bars", bars))
    initial_files = set(derived_bars.read().inputFiles())
    correction = (1, "A", trading_day(7), *[42.0] * 5, 1, datetime(2024, 4, 1))
    with unreadable(list_other_shard_files(tmp_path, "A")):
        derived_bars.apply("correction", make_df(spark, "bar_updates", [correction]))
    written_df = spark.read.parquet(
        *set(derived_bars.read().inputFiles()) - initial_files
    )
    assert collect_sorted_rows(written_df.select("symbol", "trade_date")) == [
        ("A", trading_day(index)) for index in (7, 8, 9)
    ]


def test_only_updated_shard_is_compacted(spark, tmp_path):
    schema = "symbol string, value long"
    table = KeyedTable(spark, str(tmp_path), schema, ["symbol"], compact_after=1)
    table.upsert("all", make_df(spark, schema, [(symbol, 0) for symbol in "ABCDEFGH"]))
    with unreadable(list_other_shard_files(tmp_path, "A")):
        for value in (1, 2):
            table.upsert(str(value), make_df(spark, schema, [("A", value)]))
    assert len(table.superseded_folders()) == 3
    assert dict(collect_sorted_rows(table.read())) == dict.fromkeys("BCDEFGH", 0) | {
        "A": 2
    }


def test_user_activity_counts_each_log_batch_exactly_once(spark, awkward_dir, tmp_path):
    user_activity = UserActivity(spark, str(tmp_path))
    logs_df = read_table(spark, awkward_dir, "activity_logs")
    first_batch, second_batch, third_batch = split_by_id_range(
        logs_df, "log_id", 3
    ).items()
    user_activity.apply(*second_batch)
    with stop_before_commit():
        user_activity.apply(*third_batch)
    for batch in (first_batch, third_batch, second_batch, third_batch):
        user_activity.apply(*batch)
    assert_matches_sql(
        user_activity.read(), refresh.USER_ACTIVITY_REFRESH_SQL, awkward_dir
    )
