"""Streaming jobs that validate incoming rows and append them to their tables exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.operators.deliveries import (
    flag_malformed_lines,
    parse_feed_records,
    explode_file_lines,
    number_lines,
)
from barlake.operators.feeds import get_network_rules
from barlake.operators.frames import union_all
from barlake.session import cached, run_concurrently
from barlake.sources.csv_files import stream_landed_lines
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.schemas import FEEDS, TABLES
from barlake.sources.tables import FILES_PER_BATCH, create_empty_df, publish
from barlake.streaming.job import StreamJob


class NetworkValidation(StreamJob):
    """Route a stream of raw connections to the clean table, the quarantines or ``unclassified``.

    The four outputs are the ``destination`` partitions of one file sink, so each micro-batch is
    read once and committed to all four atomically. Read them through ``read`` or the sink's root.
    """

    INPUT = "network_logs"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            get_network_rules().route(stream).writeStream.partitionBy("destination")
        )
        return {
            "routing": writer.format("parquet").option(
                "path", f"{self.output}/connections"
            )
        }

    def read(self) -> DataFrame:
        schema = (
            get_network_rules()
            .route(create_empty_df(self.spark, TABLES["network_logs"]))
            .schema
        )
        stored_df = self.spark.read.schema(schema).parquet(f"{self.output}/connections")
        return stored_df.select(schema.names)


class CsvIngest(StreamJob):
    """Load a stream of ``(file_name, feed, csv_text)`` into a typed table per feed.

    Malformed lines go to ``quarantine``, and lines from feeds without a declared schema go to
    ``undeclared`` as text fields. Each micro-batch overwrites its own partition of every table, so
    replays are idempotent. Its files are recorded in the ledger last, with the written row counts.
    """

    INPUT = "csv_files"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "file_name string, feed string, n_loaded long, n_malformed long"
        self.ledger = KeyedTable(spark, f"{output}/files", schema, ["file_name"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ingest": stream.writeStream.foreachBatch(self.load_batch)}

    def read(self) -> DataFrame:
        """Return one row per ingested file, with its loaded and quarantined line counts."""
        return self.ledger.read()

    def table(self, name: str) -> DataFrame:
        """Read an output table by name: a feed, ``quarantine`` or ``undeclared``."""
        return self.spark.read.parquet(f"{self.output}/tables/{name}").drop("batch_id")

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        """Convert an input micro-batch into numbered lines."""
        return explode_file_lines(batch_df)

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse one micro-batch of files, write the output tables and update the ledger."""
        if self.ledger.has_applied(str(batch_id)):
            return
        is_malformed = F.col("malformed")
        with cached(flag_malformed_lines(self.lines_of(batch_df))) as lines_df:
            undeclared_df = lines_df.filter(
                ~is_malformed & ~F.col("feed").isin(list(FEEDS))
            )
            tables = {
                "quarantine": lines_df.filter(is_malformed).select(
                    "file_name", "feed", "line_no", "line"
                ),
                "undeclared": undeclared_df.select(
                    "file_name", "feed", "header", "fields"
                ),
                **{feed: parse_feed_records(lines_df, feed) for feed in FEEDS},
            }
            write_tasks = [
                partial(publish, df, f"{self.output}/tables/{name}/batch_id={batch_id}")
                for name, df in tables.items()
            ]
            quarantined_df, *loaded_dfs = run_concurrently(self.spark, write_tasks)
        line_status_df = union_all(
            df.select("file_name", F.lit(df is quarantined_df).alias("malformed"))
            for df in (quarantined_df, *loaded_dfs)
        )
        counts_df = line_status_df.groupBy("file_name").agg(
            F.count_if(~is_malformed).alias("n_loaded"),
            F.count_if(is_malformed).alias("n_malformed"),
        )
        files_df = batch_df.select("file_name", "feed").distinct()
        self.ledger.upsert(
            str(batch_id), files_df.join(counts_df, "file_name", "left").fillna(0)
        )


class LandedCsvIngest(CsvIngest):
    """Load CSV files into a typed table per feed as they arrive in the feed's landing directory.

    Files are read in splits, line by line, so there is no limit on file size.
    """

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        return number_lines(batch_df)

    def follow(self, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return stream_landed_lines(self.spark, source, files_per_batch)
