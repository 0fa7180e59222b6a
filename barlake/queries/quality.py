"""Queries that profile, clean and quarantine the operational feeds."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import feeds
from barlake.operators.frames import union_with_label
from barlake.operators.profiling import summarize_table
from barlake.plans.datalake import archive_as_csv
from barlake.queries.inputs import read_connections, read_logs, read_payments
from barlake.queries.sql_fragments import CLEAN_COLUMNS, CLEAN_TABLES, LOG_TIME, TX_TIME
from barlake.sources.schemas import FEEDS
from barlake.sources.scratch import new_scratch_path
from barlake.sources.tables import read_feeds, read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed's shape, column types, missing values and duplicate rows."""
    return feeds.profile_feeds(read_feeds(spark, data_dir))


_NAN_TO_NULL_PROJECTIONS = {
    "payments": "* REPLACE (if(isnan(amount), NULL, amount) AS amount)"
}

TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    (WITH raw AS (SELECT {_NAN_TO_NULL_PROJECTIONS.get(feed.table, "*")} FROM {feed.table})
     SELECT '{feed.table}' AS table_name, '{column}' AS column_name,
            replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type,
            count(*) - count({column}) AS n_nulls, count(*) AS n_rows,
            {len(feed.header)} AS n_columns,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS n_duplicates
     FROM raw)
    """ for feed in FEEDS.values() for column in feed.schema.names)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max of ports, byte counts and amounts before cleaning."""
    return feeds.profile_feed_ranges(read_feeds(spark, data_dir))


VALUE_RANGES_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, min({column})::DOUBLE AS min_value,
           max({column})::DOUBLE AS max_value
    FROM {table} WHERE isfinite({column}::DOUBLE)
    """ for table, columns in feeds.RANGE_COLUMNS.items() for column in columns)


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical columns of the raw feeds."""
    return feeds.profile_feed_categories(read_feeds(spark, data_dir))


CATEGORY_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category, count(*) AS nb
    FROM {table} GROUP BY {column}
    """ for table, columns in feeds.CATEGORY_COLUMNS.items() for column in columns)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows retained, quarantined by each rule, or dropped for a missing value."""
    return feeds.build_cleaning_audit(read_feeds(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
WITH counts(table_name, n_raw, n_clean, n_bad_ports, n_bad_bytes, n_bad_amounts, n_quarantined,
            n_bad_times) AS (
    SELECT 'activity_logs', count(*), count(*), 0, 0, 0, 0, count(log_time) - count({LOG_TIME})
    FROM activity_logs
    UNION ALL
    SELECT 'network_logs', count(*), count(*) FILTER (port BETWEEN 0 AND 65535 AND bytes_sent >= 0),
           count(*) FILTER (port < 0 OR port > 65535), count(*) FILTER (bytes_sent < 0), 0,
           count(*) FILTER (port < 0 OR port > 65535 OR bytes_sent < 0), 0
    FROM network_logs
    UNION ALL
    SELECT 'client_profiles', count(*), count(*), 0, 0, 0, 0, 0 FROM client_profiles
    UNION ALL
    SELECT 'payments', count(*), count(*) FILTER (isfinite(amount) AND amount >= 0), 0, 0,
           count(*) FILTER (isfinite(amount) AND amount < 0),
           count(*) FILTER (isfinite(amount) AND amount < 0), count(tx_date) - count({TX_TIME})
    FROM payments)
SELECT * EXCLUDE (n_bad_times), n_raw - n_clean - n_quarantined AS n_unclassified, n_bad_times
FROM counts
"""


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with parsed timestamps, keeping unparseable values in ``bad_time``."""
    return read_logs(spark, data_dir)


CLEAN_LOGS_SQL = f"""
SELECT * REPLACE ({LOG_TIME} AS log_time), if({LOG_TIME} IS NULL, log_time, NULL) AS bad_time
FROM activity_logs
"""


def clean_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connections with a valid port and non-negative ``bytes_sent``."""
    return read_connections(spark, data_dir)


CLEAN_NETWORK_SQL = f"WITH {CLEAN_TABLES} SELECT * FROM network_log"


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with non-negative amounts, renamed columns and parsed day-first dates."""
    return read_payments(spark, data_dir)


CLEAN_PAYMENTS_SQL = f"WITH {CLEAN_TABLES} SELECT * FROM transactions"


def clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all client rows with ``usr_ag`` renamed to ``user_age``."""
    return feeds.rename_columns(read_table(spark, data_dir, "client_profiles"))


CLEAN_CLIENTS_SQL = f"WITH {CLEAN_TABLES} SELECT * FROM client"


def clean_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, duplicate rows and missing values in each cleaned feed."""
    clean_tables = feeds.build_clean_tables(read_feeds(spark, data_dir))
    return union_with_label(
        {name: summarize_table(df) for name, df in clean_tables.items()}, "table_name"
    )


CLEAN_TABLE_SHAPES_SQL = f"WITH {CLEAN_TABLES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns)} AS n_columns,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_duplicates,
           {" + ".join(f"count(*) - count({column})" for column in columns)} AS n_missing
    FROM {table}
    """ for table, columns in CLEAN_COLUMNS.items())


def network_quarantine_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write connections with invalid ports or negative ``bytes_sent`` to CSV and read them back."""
    quarantines = feeds.build_network_quarantines(
        read_table(spark, data_dir, "network_logs")
    )
    archives = archive_as_csv(spark, quarantines, new_scratch_path(spark, "quarantine"))
    return union_with_label(archives, "archive_name")


NETWORK_QUARANTINE_CSV_SQL = """
WITH as_text AS (
    SELECT * REPLACE (nullif(src_ip, '') AS src_ip, nullif(dst_ip, '') AS dst_ip,
                      nullif(status, '') AS status)
    FROM network_logs)
SELECT 'archive_ports' AS archive_name, * FROM as_text WHERE port < 0 OR port > 65535
UNION ALL
SELECT 'archive_bytes', * FROM as_text WHERE bytes_sent < 0
"""


def payment_quarantine_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments with negative amounts to CSV and read them back."""
    quarantines = feeds.build_payment_quarantines(
        read_table(spark, data_dir, "payments")
    )
    archives = archive_as_csv(spark, quarantines, new_scratch_path(spark, "quarantine"))
    return archives["archive_montants"]


PAYMENT_QUARANTINE_CSV_SQL = f"""
WITH {CLEAN_TABLES}
SELECT * REPLACE (nullif(payment_mode, '') AS payment_mode) FROM typed_payments WHERE amount < 0
"""
