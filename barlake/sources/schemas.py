"""Schema definitions for the raw tables and CSV feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_DATE = DateType()
_DOUBLE = DoubleType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
OHLCV = ("open_price", "high_price", "low_price", "close_price", "volume")
# Ordering columns for deduplication: the version of a bar that sorts highest is the current one.
UPDATE_ORDER = ("fetched_at", "update_id")

_BAR_COLUMN_TYPES = {
    "symbol": _STRING,
    "trade_date": _DATE,
    **dict.fromkeys(PRICE_COLUMNS, _DOUBLE),
    "volume": _LONG,
}

TABLES = {
    "price_bars": _schema(**_BAR_COLUMN_TYPES),
    "bar_updates": _schema(update_id=_LONG, **_BAR_COLUMN_TYPES, fetched_at=_TIMESTAMP),
    "activity_logs": _schema(
        log_id=_LONG,
        user_id=_LONG,
        event_name=_STRING,
        status=_STRING,
        log_time=_STRING,
    ),
    "network_logs": _schema(
        log_id=_LONG,
        src_ip=_STRING,
        dst_ip=_STRING,
        port=_LONG,
        bytes_sent=_LONG,
        bytes_received=_LONG,
        status=_STRING,
    ),
    "client_profiles": _schema(client_id=_LONG, usr_ag=_LONG, country=_STRING),
    "payments": _schema(tx_id=_LONG, amount=_DOUBLE, pmntmode=_STRING, tx_date=_STRING),
    "csv_files": _schema(
        file_name=_STRING, feed=_STRING, delivered_at=_TIMESTAMP, csv_text=_STRING
    ),
}


@dataclass(frozen=True)
class Feed:
    """A CSV feed: its target raw table and its header names, in that table's column order."""

    table: str
    header: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return TABLES[self.table]

    @property
    def columns_by_header(self) -> dict[str, StructField]:
        return dict(zip(self.header, self.schema.fields, strict=True))

    @property
    def header_schema(self) -> StructType:
        """The table schema with its columns renamed to match the CSV header."""
        return _schema(
            **{name: field.dataType for name, field in self.columns_by_header.items()}
        )


# The four operational feeds, with headers exactly as the source systems send them.
FEEDS = {
    "logs": Feed(
        "activity_logs", ("log_id", "user_id", "event", "status", "timestamp")
    ),
    "network": Feed(
        "network_logs",
        (
            "log_id",
            "src_ip",
            "dst_ip",
            "port",
            "bytes_sent",
            "bytes_received",
            "status",
        ),
    ),
    "clients": Feed("client_profiles", ("client_id", "Usr-Ag", "country")),
    "transactions": Feed("payments", ("tX_ID", "amount", "pmntMode", "date")),
}
