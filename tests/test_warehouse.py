import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from barlake.plans import datalake
from barlake.queries.sql_fragments import CLEAN_COLUMNS
from barlake.sources.tables import read_feeds
from barlake.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.interrupts import unreadable
from tests.made_up import make_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))


@pytest.fixture(scope="module")
def lake(spark, data_dir, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    lake_warehouse = Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(lake_dir / "tables")
    )
    datalake.store_clean_tables(lake_warehouse, read_feeds(spark, data_dir), buckets=6)
    return lake_dir


def run_sql_in_new_catalog(spark, lake_dir, query):
    return datalake.run_sql(spark, str(lake_dir), query, f"test_{uuid.uuid4().hex}")


@pytest.mark.parametrize(("table", "key"), datalake.TABLE_KEYS.items())
def test_sql_key_filter_prunes_buckets_or_partitions(spark, lake, table, key):
    def extract_bucket_or_partition(path):
        return re.search(r"tx_day=[^/]+|_\d{5}\.c000", str(path))[0]

    full_scan_df = run_sql_in_new_catalog(
        spark, lake, f"SELECT *, input_file_name() AS file FROM {table}"
    )
    rows = full_scan_df.toArrow().to_pylist()
    target_row = next(row for row in rows if row[key] is not None)
    files = list(lake.glob(f"tables/{table}/**/*.c000.*.parquet"))
    assert len(set(map(extract_bucket_or_partition, files))) >= 6
    with unreadable(
        file
        for file in files
        if extract_bucket_or_partition(file)
        != extract_bucket_or_partition(target_row["file"])
    ):
        result_df = run_sql_in_new_catalog(
            spark, lake, f"SELECT * FROM {table} WHERE {key} = '{target_row[key]}'"
        )
        assert len(result_df.collect()) == sum(
            row[key] == target_row[key] for row in rows
        )
    assert result_df.drop(datalake.PAYMENT_DAY).columns == list(CLEAN_COLUMNS[table])


def test_logs_join_clients_without_a_shuffle(spark, lake, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    query = "SELECT * FROM logs JOIN client ON user_id = client_id"
    joined_df = run_sql_in_new_catalog(session, lake, query)
    plan = explain(joined_df)
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "6 out of 6" in plan


def test_skewed_key_is_written_and_scanned_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    skewed_user_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    logs_df = session.range(0, 120_000, numPartitions=8).select(
        "id", skewed_user_id.alias("user_id")
    )
    warehouse = Warehouse(session, f"test_{uuid.uuid4().hex}", str(tmp_path))
    warehouse.write_bucketed("logs", logs_df, "user_id")
    for full_scan_df in (warehouse.scan("logs"), warehouse.sql("SELECT * FROM logs")):
        row_locations = full_scan_df.select(
            "user_id", F.input_file_name(), F.spark_partition_id()
        ).collect()
        _, files, partition_ids = zip(
            *(row for row in row_locations if row.user_id == 0)
        )
        assert (
            len(files) == 40_000 and len(set(files)) > 1 and len(set(partition_ids)) > 1
        )


def test_views_are_created_once_reflect_table_updates_and_are_not_listed(
    spark, warehouse
):
    warehouse.write_table("logs", make_df(spark, "user_id long", [(1,), (1,)]))
    warehouse.create_view(
        "users", "SELECT user_id, count(*) AS nb FROM logs GROUP BY ALL"
    )
    warehouse.create_view("users", "SELECT 'another definition' AS note")
    assert collect_sorted_rows(warehouse.table("users")) == [(1, 2)]
    warehouse.write_table("logs", make_df(spark, "user_id long", [(2,)]))
    assert collect_sorted_rows(warehouse.table("users")) == [(2, 1)]
    assert warehouse.list_tables() == ["logs"]


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    location = os.path.relpath(tmp_path / "it's a lake")
    warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", location)
    warehouse.write_table("client", make_df(spark, "client_id long", [(1,)]))
    assert collect_sorted_rows(spark.read.parquet(f"{location}/client")) == [(1,)]


def test_sql_binds_parameters_and_preserves_current_database(spark, warehouse):
    warehouse.write_table("client", make_df(spark, "client_id long", [(1,), (2,)]))
    result_df = warehouse.sql("SELECT * FROM client WHERE client_id > :after", after=1)
    assert spark.catalog.currentDatabase() == "default"
    assert collect_sorted_rows(result_df) == [(2,)]
