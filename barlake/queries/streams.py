"""Queries that run each streaming job over all files in its raw table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from barlake.queries.activity import (
    HOURLY_TRAFFIC_SQL,
    TOP_PORTS_SQL,
    TOP_SOURCE_IPS_SQL,
)
from barlake.queries.sql_fragments import (
    CLEAN_TABLES,
    CROSSES,
    CSV_LINES,
    FINITE_PRICES,
    IS_FINITE_NUMBER,
    IS_INTEGER,
    HAS_VALID_QUOTING,
    OSCILLATORS,
    SERIES,
)
from barlake.sources.scratch import new_scratch_path
from barlake.sources.tables import table_path
from barlake.streaming.ingest import CsvIngest, NetworkValidation
from barlake.streaming.job import StreamJob
from barlake.streaming.kpis import HourlyTraffic, PaymentSummary, TopSources
from barlake.streaming.quotes import CrossAlerts, IndicatorState, LatestBar


def _catch_up(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_cls(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(job.follow(table_path(data_dir, job.INPUT)))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into typed tables and return loaded and malformed line counts per file."""
    return _catch_up(CsvIngest, spark, data_dir)


STREAM_CSV_INGEST_SQL = f"""
WITH {CSV_LINES},
checked AS (
    SELECT file_name,
           bool_or(len(fields) <> len(header) OR NOT {HAS_VALID_QUOTING} OR field <> '' AND (
               header[ordinal] = 'amount' AND NOT {IS_FINITE_NUMBER}
               OR header[ordinal] IN ('log_id', 'user_id', 'client_id', 'tX_ID', 'Usr-Ag', 'port',
                                      'bytes_sent', 'bytes_received') AND NOT {IS_INTEGER}
           )) AS malformed
    FROM cells WHERE line_no > 1 GROUP BY file_name, line_no)
SELECT file_name, feed, count(*) FILTER (NOT malformed) AS n_loaded,
       count(*) FILTER (malformed) AS n_malformed
FROM csv_files LEFT JOIN checked USING (file_name) GROUP BY ALL
"""


def stream_network_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route incoming connections, then return the rows from all four destinations."""
    return _catch_up(NetworkValidation, spark, data_dir)


STREAM_NETWORK_VALIDATION_SQL = """
WITH routed AS (
    SELECT 'clean' AS destination, * FROM network_logs
    WHERE port BETWEEN 0 AND 65535 AND bytes_sent >= 0
    UNION ALL SELECT 'archive_ports', * FROM network_logs WHERE port < 0 OR port > 65535
    UNION ALL SELECT 'archive_bytes', * FROM network_logs WHERE bytes_sent < 0)
SELECT * FROM routed
UNION ALL
SELECT 'unclassified', *
FROM (SELECT * FROM network_logs EXCEPT ALL SELECT * EXCLUDE (destination) FROM routed)
"""


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly traffic aggregates as logs arrive, including late-arriving records."""
    return _catch_up(HourlyTraffic, spark, data_dir)


STREAM_HOURLY_TRAFFIC_SQL = HOURLY_TRAFFIC_SQL


def stream_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts and totals per payment mode as payments arrive."""
    return _catch_up(PaymentSummary, spark, data_dir)


STREAM_PAYMENT_SUMMARY_SQL = f"""
WITH {CLEAN_TABLES}
SELECT tx_time::DATE AS tx_day, payment_mode, count(*) AS nb, round(fsum(amount), 2) AS total
FROM transactions GROUP BY ALL
"""


def stream_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten source IPs and ports as connections arrive."""
    return _catch_up(TopSources, spark, data_dir)


STREAM_TOP_SOURCES_SQL = f"""
SELECT 'src_ip' AS kind, place, src_ip AS label, nb FROM ({TOP_SOURCE_IPS_SQL})
UNION ALL
SELECT 'port', place, port::VARCHAR, nb FROM ({TOP_PORTS_SQL})
"""


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest bar for each symbol as updates arrive."""
    return _catch_up(LatestBar, spark, data_dir)


STREAM_LATEST_BAR_SQL = f"""
SELECT symbol, trade_date, {FINITE_PRICES}, volume, fetched_at, update_id
FROM bar_updates
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY trade_date DESC, fetched_at DESC, update_id DESC) = 1
"""


def stream_cross_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit golden and death cross alerts as bars arrive, correcting them after backfills."""
    return _catch_up(CrossAlerts, spark, data_dir)


STREAM_CROSS_ALERTS_SQL = f"""
WITH {SERIES}, {CROSSES}
SELECT symbol, trade_date, direction, close_price FROM crosses
"""


def stream_indicator_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's latest RSI, MACD and drawdown as bars arrive."""
    return _catch_up(IndicatorState, spark, data_dir)


STREAM_INDICATOR_STATE_SQL = f"""
WITH {SERIES}, {OSCILLATORS}
SELECT symbol, trade_date, n_bars, close_price, rsi, macd, macd_signal, drawdown
FROM oscillators WHERE bar_no = n_bars
"""
