"""Tables that are updated incrementally, without a full rebuild.

Updates are idempotent by batch name: reapplying a completed batch is a no-op, and reapplying an
interrupted batch completes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.numeric import null_as_false
from barlake.operators.activity import user_activity
from barlake.operators.bars import (
    deduplicate_bars,
    nullify_non_finite_prices,
    has_usable_close,
)
from barlake.operators.frames import null_safe_join, get_latest_per_key
from barlake.operators.series import (
    number_bars,
    with_drawdown,
    with_moving_averages,
    with_returns,
)
from barlake.session import cached
from barlake.sources.keyed_table import NUM_SHARDS, KeyedTable
from barlake.sources.schemas import BAR_KEY, TABLES, UPDATE_ORDER
from barlake.sources.tables import read_raw

_INITIAL_LOAD = "initial load"


def _is_updated() -> Column:
    """Return whether a bar came from an update. This filter lets scans skip the initial load."""
    return F.col("update_id").isNotNull()


class QuoteHistory:
    """Stores the latest version of each bar and tracks the update that produced it."""

    def __init__(self, spark: SparkSession, path: str, shards: int = NUM_SHARDS):
        version_fields = [TABLES["bar_updates"][name] for name in UPDATE_ORDER]
        schema = StructType([*TABLES["price_bars"], *version_fields])
        self.table = KeyedTable(spark, path, schema, BAR_KEY, shards)

    def load(self, bars: DataFrame) -> None:
        """Run the one-time initial load. Updates take precedence, even if applied before it."""
        unversioned_bars = deduplicate_bars(bars).withColumns(
            dict.fromkeys(UPDATE_ORDER, F.lit(None))
        )
        self.table.upsert(
            _INITIAL_LOAD,
            unversioned_bars.join(self.read(), list(BAR_KEY), "left_anti"),
        )

    def apply(self, batch: str, updates: DataFrame) -> None:
        """Upsert whole bars, unless the stored version is the same or newer.

        Batches can therefore be applied in any order.
        """
        latest_updates = get_latest_per_key(
            nullify_non_finite_prices(updates), BAR_KEY, UPDATE_ORDER
        )
        version = F.struct(*UPDATE_ORDER)
        previously_updated = self.table.read_near(updates).filter(_is_updated())
        stored_versions = previously_updated.select(
            *BAR_KEY, version.alias("stored_version")
        )
        joined_df = latest_updates.join(stored_versions, list(BAR_KEY), "left")
        self.table.upsert(
            batch, joined_df.filter(~null_as_false(version <= F.col("stored_version")))
        )

    def read(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return the current bars; ``fetched_at`` and ``update_id`` are null if never updated."""
        return self.table.read(only=symbols)


class DerivedBars:
    """Incrementally maintains returns, moving averages and drawdowns to match a full rebuild."""

    SCHEMA = (
        "symbol string, trade_date date, close_price double, daily_return double, "
        "sma_50 double, sma_200 double, drawdown double"
    )

    def __init__(self, spark: SparkSession, path: str, shards: int = NUM_SHARDS):
        self.quotes = QuoteHistory(spark, f"{path}/quotes", shards)
        self.table = KeyedTable(spark, f"{path}/derived", self.SCHEMA, BAR_KEY, shards)

    def load(self, bars: DataFrame) -> None:
        """Load the initial quote history and compute its derived metrics."""
        self.quotes.load(bars)
        self.table.upsert(_INITIAL_LOAD, self._derive(self.quotes.read()))

    def apply(self, batch: str, updates: DataFrame) -> None:
        """Upsert the quotes and rewrite each updated symbol from its earliest changed date onward.

        Other symbols are neither recomputed nor rewritten, and unaffected shards are not read. Bars
        that no longer have a usable close are deleted from the derived table.
        """
        self.quotes.apply(batch, updates)
        if self.table.has_applied(batch):
            return
        first_changed_date = F.min("trade_date").alias("changed_from")
        is_affected = F.col("trade_date") >= F.col("changed_from")
        with cached(updates.groupBy("symbol").agg(first_changed_date)) as changes:
            quotes = self.quotes.read(changes.select("symbol")).join(changes, "symbol")
            self.table.upsert(
                batch,
                self._derive(quotes).filter(is_affected),
                deleted=quotes.filter(
                    _is_updated() & ~null_as_false(has_usable_close())
                ),
            )

    def read(self) -> DataFrame:
        """Return one row per current bar with a usable close."""
        return self.table.read()

    @staticmethod
    def _derive(quotes: DataFrame) -> DataFrame:
        series = number_bars(quotes.filter(has_usable_close()))
        return with_moving_averages(with_drawdown(with_returns(series)), (50, 200))


class UserActivity:
    """Maintains cumulative log counts per user across all batches."""

    def __init__(self, spark: SparkSession, path: str, shards: int = NUM_SHARDS):
        schema = "user_id long, nb_connexions long"
        self.table = KeyedTable(spark, path, schema, ["user_id"], shards)

    def apply(self, batch: str, logs: DataFrame) -> None:
        """Add a batch's per-user counts to the stored totals without rereading earlier logs."""
        stored_counts = self.table.read_near(logs).withColumnRenamed(
            "nb_connexions", "earlier"
        )
        joined_df = null_safe_join(
            user_activity(logs), stored_counts, ["user_id"], "left"
        )
        total = F.col("nb_connexions") + F.zeroifnull("earlier")
        self.table.upsert(batch, joined_df.withColumn("nb_connexions", total))

    def read(self) -> DataFrame:
        """Return one row per user, with null user IDs counted as a single group."""
        return self.table.read()


def load_quotes(
    spark: SparkSession, source: str, output: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Load the bars at ``source`` as the initial quote history and build the derived table."""
    derived = DerivedBars(spark, output, shards)
    derived.load(read_raw(spark, source, "price_bars"))
    return derived.read()


def refresh_quotes(
    spark: SparkSession, source: str, output: str, batch: str
) -> DataFrame:
    """Merge the bar updates at ``source`` into the stored quotes and their derived table."""
    derived = DerivedBars(spark, output)
    derived.apply(batch, read_raw(spark, source, "bar_updates"))
    return derived.read()


def refresh_user_activity(
    spark: SparkSession, source: str, output: str, batch: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Merge the logs at ``source`` into the stored per-user counts."""
    counts = UserActivity(spark, output, shards)
    counts.apply(batch, read_raw(spark, source, "activity_logs"))
    return counts.read()
