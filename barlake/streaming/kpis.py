"""Operational KPIs maintained by streaming aggregations.

Spark holds one state row per group and partially aggregates each micro-batch within its tasks, so
a hot key costs one update per task. The KPI tables are small, so each uses a single shard.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.operators import activity, feeds
from barlake.operators.ranking import count_by, get_top_k_per_group
from barlake.sources.keyed_table import KeyedTable
from barlake.streaming.job import StreamJob, upsert_changed_groups


class HourlyTraffic(StreamJob):
    """Count log rows per calendar hour from a stream of raw activity logs."""

    INPUT = "activity_logs"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "heure string, nb_connexions long"
        self.table = KeyedTable(
            spark, f"{output}/hourly_traffic", schema, ["heure"], shards=1
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        traffic_df = activity.hourly_traffic(feeds.parse_logs(stream))
        return {"traffic": upsert_changed_groups(traffic_df, self.table)}

    def read(self) -> DataFrame:
        return self.table.read()


class PaymentSummary(StreamJob):
    """Aggregate a stream of raw payments into counts and totals per day and payment mode.

    Negative amounts are appended to the Parquet dataset ``archive_montants``.
    """

    INPUT = "payments"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "tx_day date, payment_mode string, nb long, total double"
        key_columns = ["tx_day", "payment_mode"]
        self.table = KeyedTable(
            spark, f"{output}/summary", schema, key_columns, shards=1
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        payments_df = feeds.clean_payments(stream).withColumn(
            "tx_day", F.col("tx_time").cast("date")
        )
        summary_df = activity.payment_summary(payments_df, "tx_day")
        quarantine_writers = {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.output}/{name}"
            )
            for name, df in feeds.build_payment_quarantines(stream).items()
        }
        return {
            "summary": upsert_changed_groups(summary_df, self.table),
            **quarantine_writers,
        }

    def read(self) -> DataFrame:
        return self.table.read()


class TopSources(StreamJob):
    """Track the top-k source addresses and ports by count in a stream of raw connections.

    Counts only increase, so a top-k value was either already ranked or updated by the current
    micro-batch. Each micro-batch ranks only those candidates instead of the full state.
    """

    INPUT = "network_logs"
    KINDS = ("src_ip", "port")

    def __init__(self, spark: SparkSession, output: str, k: int = activity.TOP_K):
        super().__init__(spark, output)
        self.k = k
        schema = "kind string, place int, label string, nb long"
        self.table = KeyedTable(
            spark, f"{output}/rankings", schema, ["kind", "place"], shards=1
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        label_columns = [F.col(kind).cast("string") for kind in self.KINDS]
        unpivoted_df = (
            feeds.clean_network(stream)
            .select(label_columns)
            .unpivot([], None, "kind", "label")
        )
        counts_df = count_by(unpivoted_df, "kind", "label")
        return {"rankings": upsert_changed_groups(counts_df, self.table, self._rerank)}

    def read(self) -> DataFrame:
        return self.table.read()

    def _rerank(self, updates_df: DataFrame) -> DataFrame:
        candidates_df = updates_df.unionByName(self.read().drop("place"))
        counts_df = candidates_df.groupBy("kind", "label").agg(F.max("nb").alias("nb"))
        port = F.when(F.col("kind") == "port", F.col("label").try_cast("long"))
        with_sort_key_df = counts_df.withColumn("value", F.struct(port, "label"))
        return get_top_k_per_group(with_sort_key_df, "kind", "nb", "value", self.k)
