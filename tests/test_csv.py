"""Test CSV reading and writing. All files, including the corrupted ones, are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions.csv_text import join_quoted_lines, split_fields
from barlake.operators import deliveries
from barlake.sources.csv_files import scan_csv, scan_csv_records, write_csv
from barlake.sources.schemas import FEEDS
from barlake.sources.tables import read_table
from tests.compare import collect_column, collect_sorted_rows
from tests.made_up import EDGE_CASE_STRINGS, make_df


def test_round_trip_preserves_text_and_converts_empty_strings_to_null(spark, tmp_path):
    texts = (*EDGE_CASE_STRINGS, "nul\x00byte", "\x00", "a'b;c|d")
    rows = [(text, n, text) for n, text in enumerate(texts)]
    df = make_df(spark, "first string, n int, last string", rows)
    stored_df = write_csv(df, str(tmp_path / "archive"))
    expected = [text or None for text in texts]
    assert collect_column(stored_df, "first", "n") == expected
    assert collect_column(stored_df, "last", "n") == expected
    assert collect_sorted_rows(
        scan_csv(spark, str(tmp_path / "archive"), df.schema)
    ) == collect_sorted_rows(stored_df)


def test_write_overwrites_and_keeps_header_for_empty_output(spark, tmp_path):
    path = tmp_path / "archive"
    df = make_df(spark, "a long, b string", [(1, "x")])
    write_csv(df, str(path))
    assert write_csv(df.filter("a < 0"), str(path)).isEmpty()
    assert [part.read_text() for part in path.glob("*.csv")] == ["a,b\n"]


def test_reads_bom_and_crlf_with_explicit_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_bytes(
        '\ufeffclient_id,Usr-Ag,country\r\n1,30,"Nor, land"\r\n\r\n2,,x\r\n'.encode()
    )
    expected = [(1, 30, "Nor, land"), (2, None, "x")]
    for multiline in (True, False):
        explicit_df = scan_csv(
            spark, str(path), FEEDS["clients"].header_schema, multiline
        )
        assert collect_sorted_rows(explicit_df) == expected
        assert collect_sorted_rows(explicit_df.select("country")) == [
            ("Nor, land",),
            ("x",),
        ]
        assert explicit_df.count() == 2
    inferred_df = scan_csv(spark, str(path))
    assert inferred_df.dtypes == [
        ("client_id", "int"),
        ("Usr-Ag", "int"),
        ("country", "string"),
    ]


def test_swapped_columns_are_rejected(spark, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text("Usr-Ag,client_id,country\n30,1,Norland\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(path), FEEDS["clients"].header_schema).collect()


def test_malformed_record_raises_error_with_file_name(spark, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text('client_id,Usr-Ag,country\n1,30,"never closed\n2,40,Norland\n')
    with pytest.raises(Exception, match=r"Malformed record in \S+delivery.csv: 1,30,"):
        scan_csv(spark, str(path), FEEDS["clients"].header_schema).count()


@pytest.mark.parametrize("country", ["Nor, land", "Nor\nland", "Nor\n\n7,7,land"])
def test_large_file_is_read_in_multiple_partitions(spark, tmp_path, country):
    session = spark.newSession()
    path = tmp_path / "large.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [f'{n},30,"{country}"\r\n' for n in range(5000)]
    path.write_text(
        "".join(["client_id,Usr-Ag,country\r\n", '1,2,"unclosed\n', *lines])
    )
    schema = FEEDS["clients"].header_schema
    records_df = scan_csv_records(session, str(path), schema)
    assert collect_sorted_rows(records_df.select(*schema.names, "raw_line")) == [
        (None, None, None, '1,2,"unclosed'),
        *((n, 30, country, None) for n in range(5000)),
    ]
    assert records_df.select(F.spark_partition_id()).distinct().count() > 3


def test_unclosed_quote_does_not_corrupt_single_line_or_multiline_records():
    records = [b'1,"open', b"2,plain", b'3,"two\nlines"', b'"4\n",""', b'5,"far']
    records += [b"6,plain"] * 1000 + [b'away",too wide']
    records += [b'5,"far\n' + b"6,plain\n" * 1000 + b'away"', b'7,"end']
    assert list(join_quoted_lines(iter(b"\n".join(records).split(b"\n")), 2)) == records


def test_quoted_value_can_span_many_lines_and_input_splits(spark, tmp_path):
    session = spark.newSession()
    path = tmp_path / "long.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    country = "Nor\n" + "7,7,land\n" * 9000 + "end"
    unquoted_lines = "2,40,plain\n" * 4000
    path.write_text(
        f'client_id,Usr-Ag,country\n{unquoted_lines}1,30,"{country}"\n3,4,"unclosed\n{unquoted_lines}'
    )
    schema = FEEDS["clients"].header_schema
    records_df = scan_csv_records(session, str(path), schema)
    assert collect_sorted_rows(
        records_df.groupBy(*schema.names, "raw_line").count()
    ) == [
        (None, None, None, '3,4,"unclosed', 1),
        (1, 30, country, None, 1),
        (2, 40, "plain", None, 8000),
    ]


_FIELDS = st.lists(st.text('a1,"\\ é\U0001f600', max_size=6), min_size=1, max_size=5)


@settings(max_examples=8, deadline=None, database=None)
@given(records=st.lists(_FIELDS, min_size=30, max_size=60), quote_all=st.booleans())
def test_split_fields_round_trips_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    lines_df = make_df(
        spark, "n int, line string", list(enumerate(buffer.getvalue().splitlines()))
    )
    fields_df = lines_df.withColumn("fields", split_fields(F.col("line")))
    assert collect_column(fields_df, "fields", "n") == records


def test_split_fields_preserves_unmatched_quotes(spark):
    lines_df = make_df(spark, "line string", [('5" disk,"open,x',)])
    assert lines_df.select(split_fields(F.col("line"))).first()[0] == [
        '5" disk',
        '"open',
        "x",
    ]


def test_feed_columns_are_resolved_by_header_name(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "csv_files")
    lines_df = deliveries.flag_malformed_lines(deliveries.explode_file_lines(files_df))
    assert collect_sorted_rows(deliveries.parse_feed_records(lines_df, "clients")) == [
        ("reordered", 1, 30, "Norland")
    ]
