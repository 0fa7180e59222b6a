"""Queries that parse incoming CSV files and check their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import deliveries
from barlake.operators.feeds import parse_payments
from barlake.queries.sql_fragments import (
    CSV_LINES,
    IS_FINITE_NUMBER,
    IS_INTEGER,
    IS_NUMBER,
    HAS_VALID_QUOTING,
    TX_TIME,
)
from barlake.sources.schemas import FEEDS
from barlake.sources.tables import read_table


def csv_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transaction CSV files into typed, renamed columns and flag malformed lines."""
    files = read_table(spark, data_dir, "csv_files").filter(
        F.col("feed") == "transactions"
    )
    payments = parse_payments(
        deliveries.read_typed(files, FEEDS["transactions"].schema)
    )
    return payments.select(
        "file_name",
        "transaction_id",
        "amount",
        "payment_mode",
        "tx_time",
        "malformed",
        "raw_line",
    )


CSV_READ_TYPED_SQL = f"""
WITH {CSV_LINES},
checked AS (
    SELECT file_name, line, fields, fields[4] AS tx_date,
           len(fields) <> 4 OR NOT {HAS_VALID_QUOTING} OR bool_or(field <> '' AND (
               ordinal = 1 AND NOT {IS_INTEGER} OR ordinal = 2 AND NOT {IS_FINITE_NUMBER}
           )) AS malformed
    FROM cells WHERE feed = 'transactions' AND line_no > 1
    GROUP BY file_name, line_no, line, fields)
SELECT file_name, try_cast(fields[1] AS BIGINT) AS transaction_id,
       try_cast(fields[2] AS DOUBLE) AS amount, nullif(fields[3], '') AS payment_mode,
       {TX_TIME} AS tx_time, malformed, NULL AS raw_line
FROM checked WHERE NOT malformed
UNION ALL
SELECT file_name, NULL, NULL, NULL, NULL, malformed, line FROM checked WHERE malformed
"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from its values."""
    return deliveries.infer_file_schemas(read_table(spark, data_dir, "csv_files"))


CSV_INFER_SCHEMA_SQL = f"""
WITH {CSV_LINES},
counted AS (SELECT *, line_no > 1 AND field <> '' AS is_value FROM cells)
SELECT file_name, ordinal::INT AS ordinal, any_value(header[ordinal]) AS column_name,
       CASE WHEN NOT bool_or(is_value) THEN NULL
            WHEN bool_and({IS_INTEGER}) FILTER (is_value) THEN 'bigint'
            WHEN bool_and({IS_NUMBER}) FILTER (is_value) THEN 'double'
            ELSE 'string' END AS data_type,
       count(*) FILTER (is_value) AS n_values
FROM counted WHERE len(fields) = len(header) GROUP BY file_name, ordinal
"""
