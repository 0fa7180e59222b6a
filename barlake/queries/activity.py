"""Queries for activity KPIs, payment KPIs and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import activity
from barlake.plans.dashboard import publish_heatmap, run_dashboard, store_pair_counts
from barlake.queries.inputs import read_connections, read_logs, read_payments
from barlake.queries.sql_fragments import CLEAN_TABLES
from barlake.sources.scratch import new_scratch_path


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users."""
    return activity.top_users(read_logs(spark, data_dir))


TOP_USERS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id NULLS FIRST)::INT AS place,
       user_id, count(*) AS nb_connexions
FROM activity_logs GROUP BY user_id QUALIFY place <= 10
"""


def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten source IPs with the most valid connections."""
    return activity.top_source_ips(read_connections(spark, data_dir))


TOP_SOURCE_IPS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT row_number() OVER (ORDER BY count(*) DESC, src_ip NULLS FIRST)::INT AS place,
       src_ip, count(*) AS nb
FROM network_log GROUP BY src_ip QUALIFY place <= 10
"""


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used ports."""
    return activity.top_ports(read_connections(spark, data_dir))


TOP_PORTS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT row_number() OVER (ORDER BY count(*) DESC, port)::INT AS place, port, count(*) AS nb
FROM network_log GROUP BY port QUALIFY place <= 10
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per calendar hour."""
    return activity.hourly_traffic(read_logs(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
WITH {CLEAN_TABLES}
SELECT strftime(log_time, '%Y-%m-%d %H') AS heure, count(*) AS nb_connexions FROM logs GROUP BY ALL
"""


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of valid payments per payment mode."""
    return activity.payment_summary(read_payments(spark, data_dir))


PAYMENT_SUMMARY_SQL = f"""
WITH {CLEAN_TABLES}
SELECT payment_mode, count(*) AS nb, round(fsum(amount), 2) AS total FROM transactions GROUP BY ALL
"""


def ip_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid connections by source IP and port."""
    return activity.ip_port_counts(read_connections(spark, data_dir))


IP_PORT_COUNTS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT src_ip, port, count(*) AS nb FROM network_log GROUP BY ALL
"""


def top_ports_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ports per source IP, with each port's share of that IP's connections."""
    return activity.top_ports_per_source(read_connections(spark, data_dir))


TOP_PORTS_PER_SOURCE_SQL = f"""
SELECT src_ip, row_number() OVER (PARTITION BY src_ip ORDER BY nb DESC, port)::INT AS place,
       port, nb, nb / sum(nb) OVER (PARTITION BY src_ip) AS nb_share
FROM ({IP_PORT_COUNTS_SQL}) QUALIFY place <= 10
"""


def daily_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per day."""
    return activity.daily_top_users(read_logs(spark, data_dir))


DAILY_TOP_USERS_SQL = f"""
WITH {CLEAN_TABLES},
counts AS (
    SELECT log_time::DATE AS log_day, user_id, count(*) AS nb_connexions
    FROM logs WHERE log_time IS NOT NULL GROUP BY ALL)
SELECT log_day, row_number() OVER by_activity::INT AS place, user_id, nb_connexions
FROM counts
WINDOW by_activity AS (PARTITION BY log_day ORDER BY nb_connexions DESC, user_id NULLS FIRST)
QUALIFY place <= 10
"""


def _build_heatmap(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    pairs = store_pair_counts(read_connections(spark, data_dir))
    return publish_heatmap(pairs, new_scratch_path(spark, "heatmap"))


def ip_port_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the heatmap of the top 15 source IPs by the top 15 ports and return its cells."""
    return _build_heatmap(spark, data_dir)["heatmap"]


IP_PORT_HEATMAP_SQL = f"""
WITH pairs AS ({IP_PORT_COUNTS_SQL}),
addresses AS (
    SELECT src_ip, sum(nb)::BIGINT AS ip_total FROM pairs WHERE src_ip IS NOT NULL
    GROUP BY src_ip ORDER BY ip_total DESC, src_ip LIMIT 15),
ports AS (
    SELECT port, sum(nb)::BIGINT AS port_total FROM pairs
    GROUP BY port ORDER BY port_total DESC, port LIMIT 15),
met AS (SELECT * FROM pairs SEMI JOIN addresses USING (src_ip) SEMI JOIN ports USING (port)),
grid AS (SELECT DISTINCT src_ip, unnest((SELECT list(DISTINCT port) FROM met)) AS port FROM met)
SELECT src_ip, port, coalesce(nb, 0) AS nb, ip_total, port_total
FROM grid JOIN addresses USING (src_ip) JOIN ports USING (port) LEFT JOIN met USING (src_ip, port)
"""


def ip_port_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap pivoted for plotting: one row per source IP and one column per port."""
    return _build_heatmap(spark, data_dir)["heatmap_matrix"]


def dashboard_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the datasets for all ten dashboard tabs and return the heatmap and null counts."""
    return run_dashboard(spark, data_dir, new_scratch_path(spark, "dashboard"))


_NULL_COUNT_TABS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{tab}', label, NULL, nb
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM {relation}) UNPIVOT (nb FOR label IN (*))
    """
    for tab, relation in {
        "nulls_logs": "logs",
        "nulls_network": "network_logs",
        "nulls_clients": "client",
        "nulls_transactions": "(SELECT * RENAME (tx_time AS tx_date) FROM transactions)",
    }.items()
)

DASHBOARD_DATA_JOB_SQL = f"""
WITH {CLEAN_TABLES}
SELECT 'heatmap' AS tab, src_ip AS label, port, nb FROM ({IP_PORT_HEATMAP_SQL})
UNION ALL {_NULL_COUNT_TABS_SQL}
"""
