"""Incrementally ingest CSV files into an existing datalake, exactly once per file.

Each batch is first written to its own staging folder, which mirrors the lake's layout. A marker
file commits the batch, and its files are then moved into place. A failure before the commit leaves
the lake unchanged; after the commit, the next run finishes the move. Concurrent writers are not
supported.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.operators import feeds
from barlake.operators.deliveries import read_typed
from barlake.plans import datalake
from barlake.session import run_concurrently
from barlake.sources.folders import create_marker, exists, list_folder, move_parts
from barlake.sources.schemas import FEEDS
from barlake.sources.scratch import materialize, create_temp_folder
from barlake.sources.tables import publish, publish_all, read_raw
from barlake.sources.warehouse import Warehouse

_FILE_REPORT_PATH = "reports/files"


def refresh_datalake(
    spark: SparkSession, source: str, output: str, namespace: str = "datalake"
) -> DataFrame:
    """Append the ``csv_files`` at ``source`` to the datalake and rebuild its five KPI tables."""
    return append_deliveries(read_raw(spark, source, "csv_files"), output, namespace)


def append_deliveries(
    files: DataFrame, output: str, namespace: str = "datalake"
) -> DataFrame:
    """Append one batch of ``(file_name, feed, csv_text)`` to the tables, archives and file report.

    Files are deduplicated by name: those already in the report are skipped, but identical content
    under a new name is loaded again. All lines from an unknown feed are rejected. Returns the KPI
    tables in the same format as ``run_datalake``.
    """
    spark = files.sparkSession
    staging_dir = f"{output}/deliveries"
    lake = datalake.open_lake(spark, output, namespace)
    batch_id = len(list_folder(spark, f"{staging_dir}/_commits"))
    move_parts(spark, f"{staging_dir}/{batch_id - 1}", output)
    if exists(spark, f"{output}/{_FILE_REPORT_PATH}"):
        files = files.join(
            spark.read.parquet(f"{output}/{_FILE_REPORT_PATH}"), "file_name", "anti"
        )
    new_files = materialize(files.dropDuplicates(["file_name"]), "deliveries")
    if not new_files.isEmpty():
        _write_batch(new_files, lake, f"{staging_dir}/{batch_id}")
        create_marker(spark, f"{staging_dir}/_commits/{batch_id}")
        move_parts(spark, f"{staging_dir}/{batch_id}", output)
    run_concurrently(
        spark, [partial(lake.refresh, name) for name in datalake.TABLE_KEYS]
    )
    return datalake.read_kpi_counts(lake, datalake.materialize_kpi_tables(lake), "kpi")


def _write_batch(files: DataFrame, lake: Warehouse, folder: str) -> None:
    spark, feed_col = lake.spark, F.col("feed")
    parsed = {
        feed.table: read_typed(files.filter(feed_col == name), feed.schema)
        for name, feed in FEEDS.items()
    }
    parsed["unknown"] = read_typed(
        files.filter(~feed_col.isin(list(FEEDS))), StructType()
    )
    records = publish_all(spark, parsed, create_temp_folder(spark, "records"))
    report = files.select("file_name").join(
        feeds.reconcile_record_counts(records), "file_name", "left"
    )
    staging_warehouse = Warehouse(
        spark, f"{lake.namespace}_incoming", f"{folder}/tables"
    )
    *_, buckets = lake.layout("logs")
    quarantines = feeds.build_all_quarantines(records)
    tasks = [
        partial(
            datalake.store_clean_tables,
            staging_warehouse,
            feeds.build_raw_tables(records),
            buckets=buckets,
        ),
        partial(datalake.archive_as_csv, spark, quarantines, f"{folder}/quarantine"),
        partial(publish, report.fillna(0), f"{folder}/{_FILE_REPORT_PATH}"),
    ]
    run_concurrently(spark, tasks)
