"""Small test tables. All symbols, addresses, accounts and corrupted text are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.operators.series import build_price_series
from barlake.sources.schemas import TABLES
from barlake.sources.tables import table_path

NAN, INF = math.nan, math.inf
FIRST_DAY = date(2021, 11, 1)
TICKERS = ("zorvq", "quelx", "vimzq", "xandq")

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLES.items()}
SCHEMAS["watchlist_quotes"] = pa.schema(
    [("download_id", pa.int64()), ("trade_date", pa.date32())]
    + [
        (f"{field}_{ticker}", pa.int64() if field == "volume" else pa.float64())
        for field in ("open", "high", "low", "close", "volume")
        for ticker in TICKERS
    ]
)

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "ok",
    "OK",
    " ok\t",
    "null",
    "\\N",
    "#note",
    'said "no", twice',
    '"',
    '""',
    "back\\slash\\",
    'escaped \\" quote',
    "two\nlines",
    "windows\r\nlines",
    "return\ronly",
    "ends in return\r",
    "\n",
    "caf\u00e9",
    "cafe\u0301",
    "\ufeffmarked",
    "\uff5e",
    "\U0001f600",
    'long, "' * 3000,
)

LOG_TIMES = (
    "2026-03-29 02:30:00",
    "2026-03-29 03:30:00",
    "2026-10-25 02:59:59",
    "2024-02-29 00:00:00",
    "1582-10-10 12:00:00",
    "2026-02-29 10:00:00",
    "2026-02-03 24:00:00",
    "2026-02-03 23:59:60",
    "0000-01-01 00:00:00",
    "2026-2-3 10:00:00",
    "2026-02-03T10:00:00",
    " 2026-02-03 10:00:00",
    "2026-02-03 10:00:00\n",
    "2026-02-03 10:00:00.5",
    "03/02/2026 10:00:00",
    "",
    None,
)

PAYMENT_TIMES = (
    "03/02/2026 10:00:00",
    "29/03/2026 02:30:00",
    "31/12/2026 23:59:59",
    "31/04/2026 10:00:00",
    "02/13/2026 10:00:00",
    "3/2/2026 10:00:00",
    "03/02/2026 10:00:00 ",
    "2026-02-03 10:00:00",
    "unknown",
    None,
)


def trading_day(index: int) -> date:
    return np.busday_offset(FIRST_DAY, index).item()


def random_walk(length: int, seed: int, start: float = 50.0) -> list[float]:
    """Generate unrounded closing prices volatile enough to produce moving average crossovers."""
    noise = np.random.default_rng(seed).normal(0, 0.015, length)
    return (
        start * np.exp(np.cumsum(noise) + 0.4 * np.sin(np.arange(length) / 30))
    ).tolist()


def make_bar_rows(symbol: str, closes: Sequence[float]) -> list[tuple]:
    """Build consistent OHLC bars on consecutive weekdays."""
    return [
        (symbol, trading_day(i), 0.99 * c, 1.02 * c, 0.97 * c, c, c, 1000 + i % 7)
        for i, c in enumerate(closes)
    ]


def make_arrow_table(schema: pa.Schema, rows: Sequence[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a raw table name or a DDL string."""
    struct = TABLES[schema] if schema in TABLES else StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(to_arrow_schema(struct), rows), struct
    )


def make_price_series(
    spark: SparkSession, closes: Sequence[float], *columns: str
) -> DataFrame:
    return build_price_series(
        make_df(spark, "price_bars", make_bar_rows("A", closes)), *columns
    )


def write_rows(path: Path | str, table: str, rows: Sequence[tuple]) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all raw tables, shuffled, with every kind of data quality issue their schemas allow."""
    rng = random.Random(7)
    pick = rng.choice
    ports = (-1, 0, 22, 80, 443, 9, 10, 65535, 65536, None, *range(1000, 1012))
    amounts = (-0.01, -0.0, 0.0, 0.1, 19.99, 0.004, 1e12, -250.5, None, NAN, INF, -INF)
    tables = {
        "price_bars": _build_edge_case_bars(rng),
        "bar_updates": _build_edge_case_updates(rng),
        "watchlist_quotes": [
            (
                i // 4,
                trading_day(i),
                *(pick((1.5, -2.0, None, NAN, INF)) for _ in range(16)),
            )
            + tuple(pick((None, 2**40)) for _ in TICKERS)
            for i in range(12)
        ],
        "network_logs": [
            (
                i // 2,
                pick(EDGE_CASE_STRINGS),
                pick(EDGE_CASE_STRINGS),
                pick(ports),
                pick((-1, 0, 7, 2**62, None)),
            )
            + (pick((-5, 3, None)), pick(EDGE_CASE_STRINGS))
            for i in range(900)
        ],
        "activity_logs": [
            (
                i // 2,
                pick((None, -1, *range(14))),
                pick(EDGE_CASE_STRINGS),
                pick(EDGE_CASE_STRINGS),
                pick(LOG_TIMES),
            )
            for i in range(500)
        ],
        "payments": [
            (i // 2, pick(amounts), pick(EDGE_CASE_STRINGS), pick(PAYMENT_TIMES))
            for i in range(600)
        ],
        "client_profiles": [
            (i // 3, pick((None, -4, 30)), pick(EDGE_CASE_STRINGS)) for i in range(30)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        rng.shuffle(rows)
    return tables | {"csv_files": _build_edge_case_files()}


def _build_edge_case_bars(rng: random.Random) -> list[tuple]:
    pre_halt_closes = random_walk(230, seed=2)
    walk_bars = make_bar_rows("WALK", random_walk(620, seed=1))
    walk_bars += make_bar_rows("walk ", random_walk(330, seed=3, start=900.0))
    for index in rng.sample(range(1, len(walk_bars)), 60):
        bar = list(walk_bars[index])
        field_index = rng.randrange(2, 8)
        bar[field_index] = (
            None if field_index == 7 else rng.choice((None, NAN, INF, -INF, 0.0, -3.0))
        )
        walk_bars[index] = tuple(bar)
    return [
        *walk_bars,
        *make_bar_rows(
            "HALT",
            pre_halt_closes
            + [pre_halt_closes[-1]] * 60
            + random_walk(40, 4, pre_halt_closes[-1]),
        ),
        *make_bar_rows("FLAT", [0.1] * 260),
        *make_bar_rows("JUST200", random_walk(200, seed=5)),
        *make_bar_rows("JUST201", random_walk(201, seed=6)),
        *make_bar_rows("JUST202", random_walk(202, seed=7)),
        *(("DOUBLING", date(2010 + i, 6, 1), *[2.0**i] * 5, 1) for i in range(4)),
        *make_bar_rows("ROCKET", [1.0, 5000.0]),
        *make_bar_rows("", [12.5]),
        ("GAP", date(2015, 12, 31), None, None, None, 10.0, None, None),
        ("GAP", date(2019, 6, 1), 9.0, 7.0, 11.0, 8.0, 8.0, 2**40),
        ("GAP", date(2024, 1, 1), 8.0, 8.0, 8.0, 8.0, 8.0, 0),
        ("VOID", date(2020, 1, 1), None, None, None, None, None, None),
    ]


def _build_edge_case_updates(rng: random.Random) -> list[tuple]:
    updates = []
    for update_id in range(150):
        symbol = rng.choice(("WALK", "FLAT", "NEW", "ROCKET", ""))
        day = trading_day(rng.choice((0, 1, 100, 250, 619, 620, 621)))
        price = rng.choice((None, NAN, -1.0, 47.5, 52.25, 60.0))
        fetched_at = datetime(2024, 3, 31, 2, 30) + timedelta(hours=rng.randrange(3))
        updates.append(
            (update_id, symbol, day, *[price] * 5, rng.choice((None, 9)), fetched_at)
        )
    return updates


def _build_edge_case_files() -> list[tuple]:
    payment_lines = (
        "tX_ID,amount,pmntMode,date",
        "1,10.5,Wire,03/02/2026 10:00:00",
        "1,10.5,Wire,03/02/2026 10:00:00",
        '+2,-1e3,"Voucher, ""gift""",29/03/2026 02:30:00',
        '"3",.5,back\\slash\\,31/04/2026 10:00:00',
        ',,"",',
        "",
        '4,"12,50",Wire,',
        "5,NaN,Wire,",
        "6,1e999,Wire,",
        "7,1d,Wire,",
        " 8,1,Wire,",
        "9.0,1,Wire,",
        "9223372036854775807,1,Wire,",
        "9223372036854775808,1,Wire,",
        "10,1",
        "11,1,Wire,,",
        " ",
        '12,2,"' + 'a ""long"", text ' * 5000 + '",',
    )
    files = {
        "unix": ("transactions", "\n".join(payment_lines) + "\n"),
        "windows": ("transactions", "\ufeff" + "\r\n".join(payment_lines)),
        "header_only": ("transactions", payment_lines[0]),
        "nothing": ("transactions", ""),
        "blank": ("logs", "\n\r\n"),
        "gapped": (
            "logs",
            "\n\nlog_id,user_id,event,status,timestamp\n1,x,a,b,c\n2,,a,,bad\n",
        ),
        "reordered": (
            "clients",
            'country,"client_id",Usr-Ag\nNorland,1,30\n5,Norland,30\n',
        ),
        "network": (
            "network",
            "log_id,src_ip,dst_ip,port,bytes_sent,bytes_received,status\n"
            "1,10.0.0.1,::1,70000,-1,2,ok\n2,10.0.0.1,::1,80,1,2.5,ok\n",
        ),
        "unknown_feed": ("Transactions", "a,port,a\n1,2,x\n1,two,y\n"),
    }
    return [
        (name, feed, datetime(2026, 2, 1), text) for name, (feed, text) in files.items()
    ]
