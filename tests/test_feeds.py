from barlake.operators import activity, feeds, profiling, ranking
from barlake.operators.frames import select_columns, split_by_id_range, union_all
from barlake.queries.activity import ip_port_heatmap, ip_port_matrix
from tests.compare import assert_same_rows, collect_column, collect_sorted_rows
from tests.made_up import NAN, make_df


def test_routes_every_connection_with_one_destination_per_violation(spark):
    rows = [(-1, 0), (0, 0), (65535, 0), (65536, 0), (None, 0), (70000, -1), (None, -1)]
    routed_df = feeds.get_network_rules().route(
        make_df(spark, "port long, bytes_sent long", rows)
    )
    assert collect_sorted_rows(routed_df) == [
        ("archive_bytes", None, -1),
        ("archive_bytes", 70000, -1),
        ("archive_ports", -1, 0),
        ("archive_ports", 65536, 0),
        ("archive_ports", 70000, -1),
        ("clean", 0, 0),
        ("clean", 65535, 0),
        ("unclassified", None, 0),
    ]


def test_duplicate_count_treats_null_and_nan_as_equal(spark):
    df = make_df(
        spark, "`a.b` long, `Usr-Ag` double", [(1, None), (1, None), (1, NAN), (2, 0.0)]
    )
    assert collect_sorted_rows(profiling.summarize_table(df)) == [(4, 2, 2, 3)]
    assert collect_column(profiling.count_nulls(df), "n_nulls", "ordinal") == [0, 3]
    assert select_columns(df, ["a.b"]).columns == ["a.b"]


def test_ties_are_broken_by_ascending_key_with_nulls_first(spark):
    df = make_df(
        spark, "port long", [(port,) for port in (None, *range(20, 8, -1), 100, 100)]
    )
    top_df = ranking.get_most_frequent(df.repartition(4), "port", 4)
    assert collect_sorted_rows(top_df) == [
        (1, 100, 2),
        (2, None, 1),
        (3, 9, 1),
        (4, 10, 1),
    ]


def test_heatmap_excludes_top_ip_with_no_top_ports(spark):
    scanner_rows = [("scanner", port) for port in range(1000, 1009)]
    rows = (
        scanner_rows
        + [("a", 80)] * 4
        + [("b", 22)] * 3
        + [(None, 22)] * 2
        + [("c", 23)] * 2
    )
    pair_counts_df = activity.ip_port_counts(
        make_df(spark, "src_ip string, port long", rows)
    )
    heatmap_df = activity.ip_port_heatmap(pair_counts_df, k=3)
    assert collect_sorted_rows(heatmap_df) == [
        ("a", 22, 0, 4, 5),
        ("a", 80, 4, 4, 4),
        ("b", 22, 3, 3, 5),
        ("b", 80, 0, 3, 4),
    ]


def test_pivoted_matrix_matches_heatmap(spark, awkward_dir):
    matrix_counts = {
        (row.src_ip, name): count
        for row in ip_port_matrix(spark, awkward_dir).collect()
        for name, count in row.asDict().items()
        if name != "src_ip"
    }
    cells = ip_port_heatmap(spark, awkward_dir).collect()
    assert matrix_counts == {
        (cell.src_ip, f"port_{cell.port}"): cell.nb for cell in cells
    }


def test_split_by_id_range_includes_every_row_exactly_once(spark):
    df = make_df(
        spark, "id long", [(value,) for value in (-(2**63), -1, 0, 0, 5, 2**63 - 1)]
    )
    splits = split_by_id_range(df, "id", 3)
    assert len(splits) == 3
    assert_same_rows(union_all(splits.values()), df)
