"""Queries that write the cleaned tables to a catalog and run SQL against them."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.frames import union_with_label
from barlake.plans import datalake
from barlake.plans.datalake_refresh import append_deliveries
from barlake.queries.sql_fragments import (
    CLEAN_COLUMNS,
    CLEAN_TABLES,
    CSV_LINES,
    IS_FINITE_NUMBER,
    IS_INTEGER,
    HAS_VALID_QUOTING,
    LOG_TIME,
)
from barlake.sources.scratch import new_scratch_path
from barlake.sources.tables import read_feeds, read_table
from barlake.sources.warehouse import Warehouse

# Spark SQL. Pre-aggregate to one row per user and event so hot keys don't skew the join.
ACTIVITY_BY_COUNTRY = """
WITH countries AS (SELECT client_id, min(country) AS country FROM client GROUP BY client_id),
activity AS (SELECT user_id, event_name, count(*) AS nb FROM logs GROUP BY user_id, event_name)
SELECT country, event_name, sum(nb) AS nb_connexions, count(user_id) AS n_users
FROM activity LEFT JOIN countries ON client_id = user_id
GROUP BY country, event_name
"""

# The (row ID, detail) columns that a lookup returns for each table.
_LOOKUP_COLUMNS = {
    "logs": ("log_id", "event_name"),
    "client": ("client_id", "country"),
    "network_log": ("log_id", "src_ip"),
    "transactions": ("transaction_id", "payment_mode"),
}
_TABLE_KEY_EXPRS = datalake.TABLE_KEYS | {"transactions": "tx_time::DATE"}


def _populate_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = tuple(datalake.TABLE_KEYS),
) -> Warehouse:
    warehouse = Warehouse(
        spark, f"lake_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
    )
    datalake.store_clean_tables(warehouse, read_feeds(spark, data_dir), tables)
    return warehouse


def store_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four cleaned tables to the catalog and return a profile of each column."""
    return datalake.describe_tables(_populate_warehouse(spark, data_dir))


STORE_CLEAN_TABLES_SQL = f"WITH {CLEAN_TABLES}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
           CASE typeof(min({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
           count(*) AS n_rows, count(*) - count({name}) AS n_nulls
    FROM {table}
    """
    for table, names in CLEAN_COLUMNS.items()
    for ordinal, name in enumerate(names, 1)
)


def clustered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables clustered by key and return key distribution statistics."""
    return datalake.describe_key_distribution(_populate_warehouse(spark, data_dir))


CLUSTERED_TABLES_SQL = f"WITH {CLEAN_TABLES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, coalesce(sum(nb), 0)::BIGINT AS n_rows, count(key) AS n_keys,
           coalesce(max(nb) FILTER (key IS NULL), 0) AS n_null_keys,
           coalesce(max(nb) FILTER (key IS NOT NULL), 0) AS max_key_rows
    FROM (SELECT {key} AS key, count(*) AS nb FROM {table} GROUP BY ALL)
    """ for table, key in _TABLE_KEY_EXPRS.items())


def kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three KPI views (no row limit) on the stored tables and return all their rows."""
    warehouse = _populate_warehouse(spark, data_dir, ("logs", "network_log"))
    datalake.create_views(warehouse)
    return datalake.read_kpi_counts(warehouse, list(datalake.VIEWS), "view_name")


KPI_VIEWS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT 'vue_top_users' AS view_name, user_id::VARCHAR AS label, count(*) AS nb
FROM logs GROUP BY ALL
UNION ALL
SELECT 'vue_top_ip', src_ip, count(*) FROM network_log GROUP BY ALL
UNION ALL
SELECT 'vue_trafic_heure', strftime(log_time, '%Y-%m-%d %H'), count(*) FROM logs GROUP BY ALL
"""


def sql_activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows and users by client country and event, using SQL on the stored tables.

    Clients are deduplicated with ``min(country)`` to avoid join fan-out.
    """
    return _populate_warehouse(spark, data_dir, ("logs", "client")).sql(
        ACTIVITY_BY_COUNTRY
    )


SQL_ACTIVITY_BY_COUNTRY_SQL = """
WITH located AS (
    SELECT *, (SELECT min(country) FROM client_profiles WHERE client_id = user_id) AS country
    FROM activity_logs)
SELECT country, event_name, count(*) AS nb_connexions, count(DISTINCT user_id) AS n_users
FROM located GROUP BY ALL
"""


def sql_indexed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rows for each table's most frequent key and join logs to clients, using SQL."""
    warehouse = _populate_warehouse(spark, data_dir)
    lookups = {}
    for table, (id_col, detail_col) in _LOOKUP_COLUMNS.items():
        key = datalake.TABLE_KEYS[table]
        keys_query = f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}"
        top_key_row = warehouse.sql(
            f"{keys_query} ORDER BY count(*) DESC, {key} LIMIT 1"
        ).first()
        lookups[table] = warehouse.sql(
            f"SELECT string({key}), {id_col}, {detail_col} FROM {table} WHERE {key} = :wanted",
            wanted=top_key_row[0] if top_key_row else None,
        )
    lookups["logs_client"] = warehouse.sql(
        "SELECT string(user_id), log_id, country FROM logs JOIN client ON user_id = client_id"
    )
    results = {
        name: df.toDF("lookup_key", "row_id", "detail") for name, df in lookups.items()
    }
    return union_with_label(results, "lookup_name")


SQL_INDEXED_LOOKUPS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT 'logs_client' AS lookup_name, user_id::VARCHAR AS lookup_key, log_id AS row_id,
       country AS detail
FROM logs JOIN client ON user_id = client_id
""" + "".join(
    f"""
    UNION ALL SELECT '{table}', {key}::VARCHAR, {", ".join(_LOOKUP_COLUMNS[table])} FROM {table}
    WHERE {key} = (SELECT {key} AS key FROM {table} WHERE key IS NOT NULL
                   GROUP BY key ORDER BY count(*) DESC, key LIMIT 1)
    """ for table, key in _TABLE_KEY_EXPRS.items()
)


def datalake_refresh_job(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Write the cleaned tables, append the CSV deliveries in batches, and return the KPI tables."""
    output_dir = new_scratch_path(spark, "datalake")
    namespace = f"lake_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, namespace, f"{output_dir}/tables")
    datalake.store_clean_tables(warehouse, read_feeds(spark, data_dir))
    files = read_table(spark, data_dir, "csv_files")
    for batch_id in range(batches):
        in_batch = F.pmod(F.xxhash64("file_name"), F.lit(batches)) == batch_id
        kpis = append_deliveries(files.filter(in_batch), output_dir, namespace)
    return kpis


DATALAKE_REFRESH_JOB_SQL = f"""
WITH {CSV_LINES},
shapes(feed, width, integers, numbers) AS (
    VALUES ('logs', 5, [1, 2], []), ('network', 7, [1, 4, 5, 6], []),
           ('transactions', 4, [1], [2])),
added AS (
    SELECT feed, list_transform(fields, lambda field: nullif(field, '')) AS f
    FROM cells JOIN shapes USING (feed)
    WHERE line_no > 1 AND len(fields) = width AND {HAS_VALID_QUOTING}
    GROUP BY feed, file_name, line_no, fields
    HAVING bool_and(field = '' OR (ordinal NOT IN integers OR {IS_INTEGER})
                                  AND (ordinal NOT IN numbers OR {IS_FINITE_NUMBER}))),
logs AS (
    SELECT user_id, log_time FROM activity_logs
    UNION ALL SELECT try_cast(f[2] AS BIGINT), f[5] FROM added WHERE feed = 'logs'),
connections AS (
    SELECT * FROM (
        SELECT src_ip, port, bytes_sent FROM network_logs
        UNION ALL SELECT f[2], try_cast(f[4] AS BIGINT), try_cast(f[5] AS BIGINT)
        FROM added WHERE feed = 'network')
    WHERE port BETWEEN 0 AND 65535 AND bytes_sent >= 0),
amounts AS (
    SELECT pmntmode, amount FROM payments
    UNION ALL SELECT f[3], try_cast(f[2] AS DOUBLE) FROM added WHERE feed = 'transactions'),
counts(kpi, label, number, nb, total) AS (
    SELECT 'kpi_paiements', pmntmode, NULL, count(*), round(fsum(amount), 2)
    FROM amounts WHERE isfinite(amount) AND amount >= 0 GROUP BY ALL
    UNION ALL SELECT 'kpi_top_users', user_id::VARCHAR, user_id, count(*), NULL
    FROM logs GROUP BY ALL
    UNION ALL SELECT 'kpi_top_ip', src_ip, NULL, count(*), NULL FROM connections GROUP BY ALL
    UNION ALL SELECT 'kpi_top_ports', port::VARCHAR, port, count(*), NULL
    FROM connections GROUP BY ALL
    UNION ALL SELECT 'kpi_trafic_heure', strftime({LOG_TIME}, '%Y-%m-%d %H'), NULL, count(*), NULL
    FROM logs GROUP BY ALL)
SELECT kpi, row_number() OVER shown::INT AS place, label, nb, total FROM counts
WINDOW shown AS (
    PARTITION BY kpi
    ORDER BY if(kpi = 'kpi_trafic_heure', 0, nb) DESC, number NULLS FIRST, label NULLS FIRST)
QUALIFY place <= 10 OR kpi NOT LIKE 'kpi_top%'
"""
