"""Catalog tables and views in a dedicated namespace."""

import logging
import threading

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.sources.folders import get_absolute_path, exists, list_folder
from barlake.sources.tables import create_empty_df, publish

logger = logging.getLogger(__name__)

# Enough for tens of gigabytes. Aim for about one gigabyte per bucket of the largest table.
BUCKETS = 16
# A clustered table stores its schema in this subfolder, for sessions without a persistent catalog.
# The key column's metadata holds the bucket count, or 0 if the table is partitioned by that column.
_SCHEMA_FOLDER = "_schema"
_BUCKETS_ENTRY = "buckets"

_CURRENT_DATABASE_LOCK = threading.Lock()


class Warehouse:
    """Parquet tables under ``location``, registered in the session's catalog as ``namespace``."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = namespace
        # The catalog would resolve a relative path against its own warehouse directory.
        self.location = get_absolute_path(spark, location)
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            args={"name": namespace, "location": self.location},
        )

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.qualified(name))

    def scan(self, name: str) -> DataFrame:
        """Read a table's files in evenly sized splits, ignoring bucketing to avoid hot-key skew."""
        return self.spark.read.schema(self.table(name).schema).parquet(
            self._folder(name)
        )

    def list_tables(self) -> list[str]:
        """Return the names of the stored tables, excluding views."""
        tables = self.spark.catalog.listTables(self.namespace)
        return sorted(
            t.name for t in tables if not t.isTemporary and t.tableType != "VIEW"
        )

    def attach_stored_tables(self) -> None:
        """Register any tables under ``location`` that are missing from the catalog."""
        catalog = self.spark.catalog
        for name in list_folder(self.spark, self.location):
            if catalog.tableExists(self.qualified(name)):
                continue
            if not exists(self.spark, f"{self._folder(name)}/{_SCHEMA_FOLDER}"):
                catalog.createTable(self.qualified(name), self._folder(name), "parquet")
                continue
            schema, key, buckets = self.layout(name)
            bucket_clause = (
                f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets:d} BUCKETS"
            )
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({schema.toDDL()}) USING parquet "
                f"{bucket_clause if buckets else f'PARTITIONED BY (`{key}`)'} LOCATION :folder",
                args={"folder": self._folder(name)},
            )
            self.refresh(name)

    def layout(self, name: str) -> tuple[StructType, str, int]:
        """Return a clustered table's schema, key and bucket count (0 if partitioned by day)."""
        schema = self.spark.read.parquet(
            f"{self._folder(name)}/{_SCHEMA_FOLDER}/part*"
        ).schema
        (key_field,) = (field for field in schema if _BUCKETS_ENTRY in field.metadata)
        return schema, key_field.name, key_field.metadata[_BUCKETS_ENTRY]

    def refresh(self, name: str) -> None:
        """Recover partitions and refresh a table's metadata to pick up newly added files."""
        catalog = self.spark.catalog
        table = self.qualified(name)
        if any(column.isPartition for column in catalog.listColumns(table)):
            catalog.recoverPartitions(table)
        catalog.refreshTable(table)

    def write_table(self, name: str, df: DataFrame) -> None:
        """Create or replace a table."""
        self._replace(name, df.write)

    def write_bucketed(
        self, name: str, df: DataFrame, key: str, buckets: int = BUCKETS
    ) -> None:
        """Create or replace a table bucketed and sorted by ``key``.

        Single-key lookups scan one bucket, and tables with the same bucket count join on their
        keys without a shuffle. AQE splits a skewed bucket across several write tasks.
        """
        bucket = F.pmod(F.hash(key), F.lit(buckets))
        rebalanced = (
            df.withColumn("_bucket", bucket)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        self._replace(name, rebalanced.write.bucketBy(buckets, key).sortBy(key))
        self._record_layout(name, key, buckets)

    def write_by_day(
        self, name: str, df: DataFrame, time_col: str, date_col: str
    ) -> None:
        """Create or replace a table partitioned by a new ``date_col`` derived from ``time_col``."""
        rebalanced = df.withColumn(date_col, F.col(time_col).cast("date")).hint(
            "rebalance", date_col
        )
        self._replace(
            name,
            rebalanced.sortWithinPartitions(date_col, time_col).write.partitionBy(
                date_col
            ),
        )
        self._record_layout(name, date_col, 0)

    def create_view(self, name: str, query: str) -> None:
        """Create a view if it doesn't exist. The view stays current if its tables are replaced."""
        self.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a SQL query, resolving unqualified table names in this warehouse's namespace.

        ``parameters`` are bound to ``:name`` markers. The session's current database is switched
        only while the query is analysed.
        """
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.namespace)
            try:
                return self.spark.sql(query, args=parameters)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _folder(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _record_layout(self, name: str, key: str, buckets: int) -> None:
        schema = self.table(name).withMetadata(key, {_BUCKETS_ENTRY: buckets}).schema
        publish(
            create_empty_df(self.spark, schema),
            f"{self._folder(name)}/{_SCHEMA_FOLDER}",
        )

    def _replace(self, name: str, writer: DataFrameWriter) -> None:
        writer.saveAsTable(
            self.qualified(name),
            format="parquet",
            mode="overwrite",
            path=self._folder(name),
            partitionOverwriteMode="static",
        )
        logger.info("Replaced the table %s", self.qualified(name))
