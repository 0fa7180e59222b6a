"""Reading and writing Parquet tables."""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.numeric import finite
from barlake.session import run_concurrently
from barlake.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    FEEDS,
    PRICE_COLUMNS,
    TABLES,
)

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a raw table's file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``path``, using its declared schema if it has one."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from its standard path under ``data_dir``."""
    return read_raw(spark, table_path(data_dir, name), name)


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw operational tables, keyed by table name."""
    return {
        feed.table: read_table(spark, data_dir, feed.table) for feed in FEEDS.values()
    }


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, processing existing files and then new ones."""
    # The file source rejects a plain path to a single file, but a glob works for files and folders.
    glob_pattern = re.sub(r"([^/]+)/?$", r"{\1}", path)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)


def scan_bars(
    spark: SparkSession,
    source: str,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    columns: Sequence[str] = BAR_VALUE_COLUMNS,
) -> DataFrame:
    """Read raw bars for the given symbols from ``start`` (inclusive) to ``end`` (exclusive).

    Filters and column selection are pushed down to the Parquet scan. Non-finite prices become null;
    duplicate and invalid bars are left for the caller to count or drop.
    """
    bars = read_raw(spark, source, "price_bars")
    if symbols is not None:
        bars = bars.filter(F.col("symbol").isin(list(symbols)))
    if start is not None:
        bars = bars.filter(F.col("trade_date") >= start)
    if end is not None:
        bars = bars.filter(F.col("trade_date") < end)
    value_cols = [
        finite(F.col(name)).alias(name) if name in PRICE_COLUMNS else F.col(name)
        for name in columns
        if name not in BAR_KEY
    ]
    return bars.select(*BAR_KEY, *value_cols)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    logger.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_all(
    spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite the datasets concurrently, each at ``<folder>/<name>``, and read them back."""
    writes = [partial(publish, df, f"{folder}/{name}") for name, df in datasets.items()]
    return dict(zip(datasets, run_concurrently(spark, writes), strict=True))
