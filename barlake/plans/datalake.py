"""Build quality reports, quarantines, clean tables, views and KPIs from the four raw CSV feeds."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import activity, feeds
from barlake.operators.feeds import Tables
from barlake.operators.frames import union_with_label
from barlake.operators.profiling import count_nulls
from barlake.operators.ranking import count_by, with_rank
from barlake.session import run_concurrently
from barlake.sources.csv_files import scan_csv_records, write_csv
from barlake.sources.schemas import FEEDS
from barlake.sources.tables import publish, publish_all
from barlake.sources.warehouse import BUCKETS, Warehouse

# Date of ``tx_time``, added to the stored transactions table so that queries can filter by day.
PAYMENT_DAY = "tx_day"
# Lookup and join key of each clean table.
TABLE_KEYS = {
    "logs": "user_id",
    "network_log": "log_id",
    "client": "client_id",
    "transactions": PAYMENT_DAY,
}

# KPI views with no row limit. Views are unordered; consumers sort as needed.
VIEWS = {
    "vue_top_users": "SELECT user_id, count(*) AS nb_connexions FROM logs GROUP BY ALL",
    "vue_top_ip": "SELECT src_ip, count(*) AS nb FROM network_log GROUP BY ALL",
    "vue_trafic_heure": """
        SELECT left(CAST(min(log_time) AS STRING), 13) AS heure, count(*) AS nb_connexions
        FROM logs
        GROUP BY CAST(log_time AS DATE), hour(log_time)
    """,
}


def run_datalake(
    spark: SparkSession,
    source: str,
    output: str,
    namespace: str = "datalake",
    multiline: bool = True,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Profile, clean, quarantine and store the four CSV feeds, and compute their five KPIs.

    ``source`` contains one folder per feed. The job overwrites ``raw``, ``reports``, ``quarantine``
    and ``tables`` under ``output``, so an interrupted run is safe to retry, and registers the
    tables and views in ``namespace``. Malformed records go to ``quarantine/rejected_lines`` without
    affecting other records, and ``reports/files`` reconciles the record counts of every file.
    Returns the stored KPI tables as ``(kpi, place, label, nb, total)``.
    """

    def ingest_feed(name: str) -> tuple[str, DataFrame]:
        feed = FEEDS[name]
        parsed_df = scan_csv_records(
            spark, f"{source}/{name}", feed.header_schema, multiline
        )
        renamed_df = parsed_df.toDF(
            "file_name", *feed.schema.names, "malformed", "raw_line"
        )
        return feed.table, publish(renamed_df, f"{output}/raw/{feed.table}")

    # Several steps read each feed, so parse the CSV once and store it in a columnar format.
    records = dict(
        run_concurrently(spark, [partial(ingest_feed, name) for name in FEEDS])
    )
    raw = feeds.build_raw_tables(records)
    quarantines = feeds.build_all_quarantines(records)
    reports = {
        "profile": feeds.profile_feeds(raw),
        "value_ranges": feeds.profile_feed_ranges(raw),
        "categories": feeds.profile_feed_categories(raw),
        "audit": feeds.build_cleaning_audit(raw),
        "files": feeds.reconcile_record_counts(records),
    }
    warehouse = Warehouse(spark, namespace, f"{output}/tables")

    def populate_warehouse() -> list[str]:
        store_clean_tables(warehouse, raw, buckets=buckets)
        create_views(warehouse)
        return materialize_kpi_tables(warehouse)

    tasks = [
        populate_warehouse,
        partial(publish_all, spark, reports, f"{output}/reports"),
        partial(archive_as_csv, spark, quarantines, f"{output}/quarantine"),
    ]
    kpi_names = run_concurrently(spark, tasks)[0]
    return read_kpi_counts(warehouse, kpi_names, "kpi")


def run_sql(
    spark: SparkSession, output: str, query: str, namespace: str = "datalake"
) -> DataFrame:
    """Run a SQL query against the tables and views of the datalake at ``output``.

    Filters on ``TABLE_KEYS`` prune most files, and ``logs`` joins ``client`` without a shuffle.
    """
    return open_lake(spark, output, namespace).sql(query)


def open_lake(spark: SparkSession, output: str, namespace: str) -> Warehouse:
    """Open the warehouse and register its stored tables and views.

    Sessions without a persistent catalog discover the tables from their folders.
    """
    warehouse = Warehouse(spark, namespace, f"{output}/tables")
    warehouse.attach_stored_tables()
    create_views(warehouse)
    return warehouse


def archive_as_csv(
    spark: SparkSession, quarantines: Tables, folder: str
) -> dict[str, DataFrame]:
    """Overwrite the CSV archive of each quarantine and return the written data by name."""
    writes = [
        partial(write_csv, df, f"{folder}/{name}") for name, df in quarantines.items()
    ]
    return dict(zip(quarantines, run_concurrently(spark, writes), strict=True))


def store_clean_tables(
    warehouse: Warehouse,
    raw: Tables,
    names: Sequence[str] = tuple(TABLE_KEYS),
    buckets: int = BUCKETS,
) -> None:
    """Create or replace the named clean tables (all by default), each clustered by its key."""
    clean_tables = feeds.build_clean_tables(raw)

    def write_clean_table(name: str) -> None:
        if TABLE_KEYS[name] == PAYMENT_DAY:
            warehouse.write_by_day(name, clean_tables[name], "tx_time", PAYMENT_DAY)
        else:
            warehouse.write_bucketed(
                name, clean_tables[name], TABLE_KEYS[name], buckets
            )

    run_concurrently(
        warehouse.spark, [partial(write_clean_table, name) for name in names]
    )


def create_views(warehouse: Warehouse) -> None:
    """Create the KPI views if they don't exist."""
    for name, query in VIEWS.items():
        warehouse.create_view(name, query)


def kpi_tables(clean_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five KPIs, keyed by table name. ``place`` gives the display order of the rows."""
    payments = activity.payment_summary(clean_tables["transactions"])
    return {
        "kpi_top_users": activity.top_users(clean_tables["logs"]),
        "kpi_trafic_heure": with_rank(
            activity.hourly_traffic(clean_tables["logs"]), "heure"
        ),
        "kpi_top_ip": activity.top_source_ips(clean_tables["network_log"]),
        "kpi_top_ports": activity.top_ports(clean_tables["network_log"]),
        "kpi_paiements": with_rank(payments, F.desc("nb"), "payment_mode"),
    }


def materialize_kpi_tables(warehouse: Warehouse) -> list[str]:
    """Rebuild the KPI tables from the stored clean tables and return their names."""
    kpis = kpi_tables({name: warehouse.scan(name) for name in TABLE_KEYS})
    run_concurrently(
        warehouse.spark, [partial(warehouse.write_table, *kpi) for kpi in kpis.items()]
    )
    return list(kpis)


def read_kpi_counts(
    warehouse: Warehouse, names: Sequence[str], name_column: str
) -> DataFrame:
    """Union KPI tables or views, with each key as a string in ``label`` and its count in ``nb``."""

    def normalize_columns(df: DataFrame) -> DataFrame:
        key_col, count_col, *_ = df.drop("place").columns
        cast_df = df.withColumn(key_col, F.col(key_col).cast("string"))
        return cast_df.withColumnsRenamed({key_col: "label", count_col: "nb"})

    return union_with_label(
        {name: normalize_columns(warehouse.table(name)) for name in names}, name_column
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the type, row count and null count of every table column except ``PAYMENT_DAY``."""
    tables = {
        name: warehouse.scan(name).drop(PAYMENT_DAY) for name in warehouse.list_tables()
    }
    return union_with_label(
        {name: count_nulls(df) for name, df in tables.items()}, "table_name"
    )


def describe_key_distribution(warehouse: Warehouse) -> DataFrame:
    """Summarize key cardinality, null keys and skew for each clean table."""

    def compute_key_stats(df: DataFrame, key: str) -> DataFrame:
        row_count = F.col("nb")
        has_key = F.col(key).isNotNull()
        totals = count_by(df, key).agg(
            F.sum(row_count).alias("n_rows"),
            F.count_if(has_key).alias("n_keys"),
            F.sum(F.when(~has_key, row_count)).alias("n_null_keys"),
            F.max(F.when(has_key, row_count)).alias("max_key_rows"),
        )
        return totals.fillna(0)

    key_stats = {
        name: compute_key_stats(warehouse.scan(name), key)
        for name, key in TABLE_KEYS.items()
    }
    return union_with_label(key_stats, "table_name")
