"""Market data tables updated incrementally from bars that may arrive out of order."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.functions.numeric import percent_change
from barlake.operators.bars import nullify_non_finite_prices
from barlake.operators.frames import get_latest_per_key, union_all
from barlake.operators.indicators import Macd, Rsi, with_indicators
from barlake.operators.series import (
    number_bars,
    select_valid_bars,
    with_position_from_end,
)
from barlake.operators.signals import cross_events, with_crosses
from barlake.operators.windows import next_value, expanding_window
from barlake.session import cached
from barlake.sources.keyed_table import NUM_SHARDS, KeyedTable
from barlake.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS, TABLES, UPDATE_ORDER
from barlake.streaming.job import StreamJob, upsert_changed_groups

_BAR_KEY_SCHEMA = "symbol string, trade_date date"
# The history is large and rarely read, so a shard is compacted only after this many changes.
_HISTORY_COMPACTION = 100


class LatestBar(StreamJob):
    """Track the latest version of each symbol's most recent bar from a stream of bar updates."""

    INPUT = "bar_updates"

    def __init__(self, spark: SparkSession, output: str, shards: int = NUM_SHARDS):
        super().__init__(spark, output)
        schema = TABLES["bar_updates"]
        self.table = KeyedTable(
            spark, f"{output}/latest_bars", schema, ["symbol"], shards
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        latest_df = get_latest_per_key(
            nullify_non_finite_prices(stream), ["symbol"], ["trade_date", *UPDATE_ORDER]
        )
        return {"latest": upsert_changed_groups(latest_df, self.table)}

    def read(self) -> DataFrame:
        return self.table.read().select(*BAR_KEY, *BAR_VALUE_COLUMNS, *UPDATE_ORDER)


class SeriesJob(StreamJob):
    """Base class for jobs that consume raw bars and depend on each symbol's full history.

    ``state`` has one row per symbol summarizing its series up to ``trade_date``, so later bars are
    processed incrementally. A backfilled bar invalidates all later results for its symbol, so only
    that symbol is recomputed from ``closes``. That history is stored in a table because it is too
    large for the streaming state store.
    """

    INPUT = "price_bars"

    def __init__(
        self, spark: SparkSession, output: str, state_columns: str, shards: int
    ):
        super().__init__(spark, output)
        closes_schema = f"{_BAR_KEY_SCHEMA}, close_price double"
        state_schema = f"{_BAR_KEY_SCHEMA}, {state_columns}"
        self.closes = KeyedTable(
            spark,
            f"{output}/closes",
            closes_schema,
            BAR_KEY,
            shards,
            _HISTORY_COMPACTION,
        )
        self.state = KeyedTable(
            spark, f"{output}/state", state_schema, ["symbol"], shards
        )

    @abstractmethod
    def resume(self, state_df: DataFrame) -> DataFrame:
        """Return seed rows that represent the earlier bars of each symbol in ``state_df``."""

    @abstractmethod
    def store(
        self, batch_key: str, series_df: DataFrame, backfilled_df: DataFrame
    ) -> None:
        """Write the results for the resumed or recomputed series, committing the new state last."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"series": stream.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of bars, then incrementally update or recompute its symbols."""
        batch_key = str(batch_id)
        if self.state.has_applied(batch_key):
            return
        with cached(select_valid_bars(batch_df)) as incoming_df:
            state_df = self.state.read_near(incoming_df)
            last_processed_df = state_df.select(
                "symbol", F.col("trade_date").alias("reached")
            )
            self.closes.upsert(batch_key, incoming_df)
            earliest_df = incoming_df.groupBy("symbol").agg(
                F.min("trade_date").alias("earliest")
            )
            with cached(last_processed_df.join(earliest_df, "symbol")) as matched_df:
                self._process(batch_key, incoming_df, state_df, matched_df)

    def _process(
        self,
        batch_key: str,
        incoming_df: DataFrame,
        state_df: DataFrame,
        matched_df: DataFrame,
    ) -> None:
        """Build each symbol's series and write the results.

        ``matched_df`` contains the symbols in the micro-batch that already have state.
        """
        is_in_order = F.col("earliest") >= F.col("reached")
        is_new = F.col("reached").isNull() | (
            is_in_order & (F.col("trade_date") > F.col("reached"))
        )
        backfilled_df = matched_df.filter(~is_in_order).select("symbol")
        series_dfs = [
            self.resume(
                state_df.join(matched_df.filter(is_in_order), "symbol", "left_semi")
            ),
            incoming_df.join(matched_df, "symbol", "left")
            .filter(is_new)
            .select(incoming_df.columns),
            self.closes.read(only=backfilled_df),
        ]
        self.store(batch_key, number_bars(union_all(series_dfs)), backfilled_df)


class CrossAlerts(SeriesJob):
    """Emit golden and death cross alerts, and retract any that a backfill invalidates.

    Each symbol's state is its last 200 closes. That is enough to compute both moving averages, but
    one too few to detect an already emitted cross again.
    """

    FAST, SLOW = 50, 200

    def __init__(self, spark: SparkSession, output: str, shards: int = NUM_SHARDS):
        state_columns = "tail array<struct<trade_date date, close_price double>>"
        super().__init__(spark, output, state_columns, shards)
        schema = f"{_BAR_KEY_SCHEMA}, direction int, close_price double"
        self.alerts = KeyedTable(spark, f"{output}/alerts", schema, BAR_KEY, shards)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def resume(self, state_df: DataFrame) -> DataFrame:
        return state_df.select("symbol", F.inline("tail"))

    def store(
        self, batch_key: str, series_df: DataFrame, backfilled_df: DataFrame
    ) -> None:
        signals_df = with_position_from_end(
            with_crosses(series_df, self.FAST, self.SLOW)
        )
        is_in_tail = F.col("from_end") <= self.SLOW
        tail_or_cross_df = signals_df.filter(is_in_tail | (F.col("direction") != 0))
        with cached(
            tail_or_cross_df.select(*BAR_KEY, "close_price", "direction", "from_end")
        ) as bars_df:
            crosses_df = cross_events(bars_df)
            retracted_df = self.alerts.read(only=backfilled_df).join(
                crosses_df, list(BAR_KEY), "left_anti"
            )
            self.alerts.upsert(batch_key, crosses_df, deleted=retracted_df)
            tail = F.collect_list(F.struct("trade_date", "close_price")).alias("tail")
            last_date = F.max("trade_date").alias("trade_date")
            self.state.upsert(
                batch_key,
                bars_df.filter(is_in_tail).groupBy("symbol").agg(last_date, tail),
            )


class IndicatorState(SeriesJob):
    """Maintain each symbol's current RSI, MACD and drawdown as bars arrive.

    Each symbol's state holds its last bar, bar count, peak close and smoothed indicator averages.
    """

    INDICATORS = (Rsi(), Macd())
    RESULTS = ("close_price", "rsi", "macd", "macd_signal", "drawdown")

    def __init__(self, spark: SparkSession, output: str, shards: int = NUM_SHARDS):
        average_columns = [
            smoothing.name
            for indicator in self.INDICATORS
            for smoothing in indicator.smoothings()
        ]
        metrics_schema = ", ".join(
            f"{name} double" for name in (*self.RESULTS, "peak", *average_columns)
        )
        super().__init__(spark, output, f"n_bars long, {metrics_schema}", shards)

    def read(self) -> DataFrame:
        return self.state.read().select(*BAR_KEY, "n_bars", *self.RESULTS)

    def resume(self, state_df: DataFrame) -> DataFrame:
        return state_df

    def store(
        self, batch_key: str, series_df: DataFrame, backfilled_df: DataFrame
    ) -> None:
        bar_offset = F.zeroifnull(F.first("n_bars").over(expanding_window()) - 1)
        resumed_df = series_df.withColumns(
            {
                "bar_no": F.col("bar_no") + bar_offset,
                "peak": F.max(F.greatest("peak", "close_price")).over(
                    expanding_window()
                ),
                "is_last": next_value("trade_date").isNull(),
            }
        )
        summary_columns = {
            "n_bars": F.col("bar_no"),
            "drawdown": percent_change(F.col("close_price"), F.col("peak")),
        }
        latest_df = with_indicators(resumed_df, *self.INDICATORS, resume=True).filter(
            "is_last"
        )
        self.state.upsert(batch_key, latest_df.withColumns(summary_columns))
