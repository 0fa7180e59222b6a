"""Profiling, cleaning and auditing of the four operational feeds.

``raw_tables`` maps each raw table name to its DataFrame: ``activity_logs``, ``network_logs``,
``client_profiles`` and ``payments``. Duplicate rows are counted but never removed. ``records``
maps the same names to parsed CSV records, with ``file_name``, ``malformed`` and ``raw_line``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import is_finite
from barlake.functions.times import parse_dayfirst, parse_timestamp
from barlake.operators.frames import alias_columns, union_with_label, union_all
from barlake.operators.profiling import count_column_values, profile_table, value_ranges
from barlake.operators.validation import ValidationRules
from barlake.sources.schemas import FEEDS

Tables = Mapping[str, DataFrame]

MIN_PORT, MAX_PORT = 0, 65535

# Maps unclear raw column names to their names in the cleaned tables.
RENAMED_COLUMNS = {
    "usr_ag": "user_age",
    "tx_id": "transaction_id",
    "pmntmode": "payment_mode",
}

# Columns profiled before cleaning, for numeric ranges and category counts respectively.
RANGE_COLUMNS = {
    "network_logs": ("port", "bytes_sent", "bytes_received"),
    "payments": ("amount",),
}
CATEGORY_COLUMNS = {
    "activity_logs": ("event_name", "status"),
    "network_logs": ("status",),
    "client_profiles": ("country",),
    "payments": ("pmntmode",),
}

# Maps each rule violation to the audit column that counts it.
_VIOLATION_COUNT_COLUMNS = {
    "ports": "n_bad_ports",
    "bytes": "n_bad_bytes",
    "montants": "n_bad_amounts",
}


def get_network_rules() -> ValidationRules:
    """Return rules requiring a valid port and non-negative ``bytes_sent``.

    ``bytes_received`` is not validated.
    """
    is_valid_port = F.col("port").between(MIN_PORT, MAX_PORT)
    bytes_sent = F.col("bytes_sent")
    return ValidationRules(
        is_valid_port & (bytes_sent >= 0),
        {"ports": ~is_valid_port, "bytes": bytes_sent < 0},
    )


def get_payment_rules() -> ValidationRules:
    """Return rules requiring a finite, non-negative amount. Zero is valid."""
    amount = F.col("amount")
    return ValidationRules(
        is_finite(amount) & (amount >= 0),
        {"montants": is_finite(amount) & (amount < 0)},
    )


def rename_columns(
    df: DataFrame, column_mapping: Mapping[str, str] = RENAMED_COLUMNS
) -> DataFrame:
    """Rename the columns in ``column_mapping``, leaving the others unchanged."""
    return df.withColumnsRenamed(dict(column_mapping))


def parse_logs(logs_df: DataFrame) -> DataFrame:
    """Parse ``log_time`` as a timestamp, moving invalid text to ``bad_time``. No rows are dropped."""
    raw_time = F.col("log_time")
    parsed_time = parse_timestamp(raw_time)
    return logs_df.withColumns(
        {"log_time": parsed_time, "bad_time": F.when(parsed_time.isNull(), raw_time)}
    )


def parse_payments(payments_df: DataFrame) -> DataFrame:
    """Rename the payment columns and parse the day-first date as ``tx_time``, null if invalid."""
    parsed_df = payments_df.withColumn("tx_time", parse_dayfirst(F.col("tx_date")))
    return rename_columns(parsed_df.drop("tx_date"))


def clean_network(network_df: DataFrame) -> DataFrame:
    """Return the network log rows that pass validation."""
    return get_network_rules().clean(network_df)


def clean_payments(payments_df: DataFrame) -> DataFrame:
    """Return the valid payments, with columns renamed and dates parsed."""
    return parse_payments(get_payment_rules().clean(payments_df))


def build_clean_tables(raw_tables: Tables) -> dict[str, DataFrame]:
    """Return the four cleaned tables, keyed by target table name."""
    return {
        "logs": parse_logs(raw_tables["activity_logs"]).drop("bad_time"),
        "network_log": clean_network(raw_tables["network_logs"]),
        "client": rename_columns(raw_tables["client_profiles"]),
        "transactions": clean_payments(raw_tables["payments"]),
    }


def build_network_quarantines(network_df: DataFrame) -> dict[str, DataFrame]:
    """Return rows with an invalid port or negative ``bytes_sent``, keyed by quarantine table."""
    return get_network_rules().quarantines(network_df)


def build_payment_quarantines(payments_df: DataFrame) -> dict[str, DataFrame]:
    """Return parsed payments with a negative amount, keyed by quarantine table."""
    return get_payment_rules().quarantines(parse_payments(payments_df))


def build_raw_tables(records: Tables) -> dict[str, DataFrame]:
    """Build each feed's raw table from its well-formed records."""
    return {
        feed.table: records[feed.table]
        .filter(~F.col("malformed"))
        .select(feed.schema.names)
        for feed in FEEDS.values()
    }


def build_all_quarantines(records: Tables) -> dict[str, DataFrame]:
    """Return the three quarantine tables, plus ``rejected_lines`` with file name and raw text."""
    raw_tables = build_raw_tables(records)
    rejected_dfs = (
        df.filter("malformed").select("file_name", "raw_line")
        for df in records.values()
    )
    return {
        **build_network_quarantines(raw_tables["network_logs"]),
        **build_payment_quarantines(raw_tables["payments"]),
        "rejected_lines": union_all(rejected_dfs),
    }


def reconcile_record_counts(records: Tables) -> DataFrame:
    """Count each file's rejected, stored, quarantined and unclassified (missing value) records."""
    rules_by_table = {
        "network_logs": get_network_rules(),
        "payments": get_payment_rules(),
    }
    count_columns = ("n_rejected", "n_stored", "n_archived", "n_unclassified")

    def classify_record(rules: ValidationRules) -> Column:
        validation_status = (
            F.when(rules.valid, 1).when(rules.is_faulty(), 2).otherwise(3)
        )
        return F.when(F.col("malformed"), 0).otherwise(validation_status)

    classified_df = union_all(
        df.select(
            "file_name",
            classify_record(
                rules_by_table.get(name, ValidationRules(F.lit(True)))
            ).alias("fate"),
        )
        for name, df in records.items()
    )
    counts = {
        name: F.count_if(F.col("fate") == index)
        for index, name in enumerate(count_columns)
    }
    return classified_df.groupBy("file_name").agg(
        F.count("*").alias("n_records"), *alias_columns(counts)
    )


def profile_feeds(raw_tables: Tables) -> DataFrame:
    """Profile the shape, types, missing values and duplicate rows of every raw table."""
    return union_with_label(
        {name: profile_table(df) for name, df in raw_tables.items()}, "table_name"
    )


def profile_feed_ranges(raw_tables: Tables) -> DataFrame:
    """Return the minimum and maximum of the port, byte count and amount columns."""
    return union_all(
        value_ranges(raw_tables[name], columns)
        for name, columns in RANGE_COLUMNS.items()
    )


def profile_feed_categories(raw_tables: Tables) -> DataFrame:
    """Return value counts for the categorical columns."""
    counts = {
        name: count_column_values(raw_tables[name], columns)
        for name, columns in CATEGORY_COLUMNS.items()
    }
    return union_with_label(counts, "table_name")


def build_cleaning_audit(raw_tables: Tables) -> DataFrame:
    """Break down each raw table's row count into clean, quarantined and unclassified rows."""
    accept_all = ValidationRules(F.lit(True))
    log_time = F.col("log_time")
    tx_date = F.col("tx_date")
    always_false = F.lit(False)
    checks = {
        "activity_logs": (
            accept_all,
            log_time.isNotNull() & parse_timestamp(log_time).isNull(),
        ),
        "network_logs": (get_network_rules(), always_false),
        "client_profiles": (accept_all, always_false),
        "payments": (
            get_payment_rules(),
            tx_date.isNotNull() & parse_dayfirst(tx_date).isNull(),
        ),
    }
    return union_with_label(
        {
            name: _audit_table(raw_tables[name], *check)
            for name, check in checks.items()
        },
        "table_name",
    )


def _audit_table(
    df: DataFrame, rules: ValidationRules, has_invalid_time: Column
) -> DataFrame:
    conditions = {
        "n_clean": rules.valid,
        **{
            name: rules.faults.get(violation, F.lit(False))
            for violation, name in _VIOLATION_COUNT_COLUMNS.items()
        },
        "n_quarantined": rules.is_faulty(),
        "n_unclassified": rules.is_unclassified(),
        "n_bad_times": has_invalid_time,
    }
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    return df.agg(F.count("*").alias("n_raw"), *alias_columns(counts))
