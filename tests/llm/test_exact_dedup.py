import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm.documents import KEY
from barlake.llm.exact_dedup import HashIndex, drop_exact_duplicates
from barlake.llm.queries import EXACT_DUPLICATES_SQL
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.made_up import (
    corpus,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "a b\n",
    "a b ",
    "a\u00a0b",
    "A b",
]
HOT_KEY_ROWS = [(n, "the hot text") for n in range(300, 500)]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS),
    *((n, prose(n % 150, 9)) for n in range(20, 300)),
    *HOT_KEY_ROWS,
    *make_edge_case_texts(),
]


def assert_duplicate_groups_match(index, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = pa.table(connection.sql(EXACT_DUPLICATES_SQL))
    assert_same_table(index.groups().drop(*KEY).toArrow(), expected)


def test_directory_doubles_on_bucket_overflow_and_hot_key_spans_pages(spark):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    index = HashIndex.build(docs, page_rows=16)
    assert_duplicate_groups_match(index, docs)
    slots = index.directory.collect()
    assert sorted(slot.slot for slot in slots) == list(range(2**index.depth))
    assert min(slot.local_depth for slot in slots) < index.depth
    for slot in slots:
        unused_bits = index.depth - slot.local_depth
        assert slot.bucket == slot.slot >> unused_bits << unused_bits
    page_sizes_df = index.entries.groupBy("bucket", "page").count()
    assert page_sizes_df.agg(F.max("count")).first()[0] < len(HOT_KEY_ROWS) / 5


def test_distributes_identical_rows_across_pages(spark):
    docs = corpus(spark, [*[(None, None)] * 400, *[(7, "again")] * 400]).repartition(20)
    index = HashIndex.build(docs, page_rows=16)
    assert_duplicate_groups_match(index, docs)
    page_sizes_df = index.entries.groupBy("bucket", "page").count()
    assert page_sizes_df.agg(F.max("count")).first()[0] < 400 / 3


def test_resolves_hash_collisions_by_chaining_and_byte_comparison(spark):
    docs = corpus(spark, ROWS)
    index = HashIndex.build(docs, page_rows=64, key_bits=2)
    assert index.entries.agg(F.max("link")).first()[0] > 10
    assert_duplicate_groups_match(index, docs)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (
            [
                (2, "a b"),
                (1, "a\nb"),
                (1, "a\nb"),
                (None, "a b"),
                (None, "c"),
                (4, ""),
                (3, None),
            ],
            [(1, "a\nb"), (None, "c"), (3, None)],
        ),
    ],
)
def test_keeps_one_complete_row_per_duplicate_group(spark, rows, kept):
    docs, expected_df = (
        with_conflicting_columns(corpus(spark, records)) for records in (rows, kept)
    )
    assert_same_rows(drop_exact_duplicates(docs), expected_df)
