"""Backtests of trading recommendations and dollar-cost averaging plans on historical prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import percent_change
from barlake.functions.verdicts import signal_recommendation
from barlake.operators.frames import alias_columns
from barlake.operators.signals import with_close_votes
from barlake.operators.windows import by_date

# First bar at which all four indicators have enough history to produce a signal.
_FIRST_EVALUATED_BAR = 200


def evaluate_recommendations(series: DataFrame, horizon: int = 30) -> DataFrame:
    """Summarize ``horizon``-bar forward returns, in percent, by year and recommendation."""
    close = F.col("close_price")
    forward_return = F.col("outcome")
    future_close = F.lead(close, horizon).over(by_date())
    returns_df = series.withColumn("outcome", percent_change(future_close, close))
    # Filter after computing the signals: the indicators need the full, ordered series.
    is_evaluable = (
        F.col("bar_no") >= _FIRST_EVALUATED_BAR
    ) & forward_return.isNotNull()
    signals_df = with_close_votes(returns_df).filter(is_evaluable)
    recommendation = signal_recommendation(F.col("strength")).alias("recommendation")
    return signals_df.groupBy(
        F.year("trade_date").alias("cal_year"), recommendation
    ).agg(
        F.count("*").alias("n_bars"),
        F.count_if(forward_return > 0).alias("n_up"),
        F.count_if(forward_return < 0).alias("n_down"),
        F.avg(forward_return).alias("mean_return"),
    )


def purchase_plans(
    series: DataFrame,
    purchase_counts: Sequence[int] = (1, 3, 6, 12),
    stop_losses: Sequence[int] = (15, 25),
) -> DataFrame:
    """Backtest dollar-cost averaging plans from every possible start month.

    Each plan invests equal amounts on the first bar of consecutive months. ``hold_return`` is
    measured to the last close. ``stop_<loss>_date`` is the first day after the final purchase that
    closed at least ``loss`` percent below the average cost. ``stop_<loss>_return`` is the return
    on that day, or the hold return if the stop-loss never triggers. The search uses each month's
    lowest close to find the trigger month, then scans that month's bars.
    """
    bar = F.struct(
        F.col("trade_date").alias("day"), F.col("close_price").alias("close")
    )
    month = F.trunc("trade_date", "month").alias("month")
    monthly_df = (
        series.repartition("symbol")
        .groupBy("symbol", month)
        .agg(
            F.sort_array(F.collect_list(bar)).alias("bars"),
            F.min("close_price").alias("low"),
        )
    )
    history_df = monthly_df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("month", "bars", "low"))).alias("months")
    )
    plans = F.concat(
        *(_build_purchase_plans(F.col("months"), n) for n in purchase_counts)
    )
    results = F.transform(
        plans, lambda plan: _evaluate_plan(F.col("months"), plan, stop_losses)
    )
    return history_df.select("symbol", F.inline(results))


def _build_purchase_plans(months: Column, n_purchases: int) -> Column:
    def build_plan(start_index: Column) -> Column:
        purchase_months = F.slice(months, start_index + 1, n_purchases)
        prices = F.transform(purchase_months, lambda month: month["bars"][0]["close"])
        shares = F.aggregate(prices, F.lit(0.0), lambda acc, price: acc + 1 / price)
        is_constant_price = F.array_min(prices) == F.array_max(prices)
        return F.struct(
            start_index.alias("first"),
            (start_index + n_purchases - 1).alias("last"),
            F.when(is_constant_price, prices[0])
            .otherwise(n_purchases / shares)
            .alias("cost"),
        )

    indices = F.sequence(F.lit(0), F.size(months))
    return F.transform(
        F.filter(indices, lambda i: i + n_purchases <= F.size(months)), build_plan
    )


def _evaluate_plan(months: Column, plan: Column, stop_losses: Sequence[int]) -> Column:
    last_month_bars = months[plan["last"]]["bars"]
    cost = plan["cost"]
    last_close = F.element_at(F.element_at(months, -1)["bars"], -1)["close"]

    def find_stop_bar(stop_price: Column) -> Column:
        later_months = F.slice(months, plan["last"] + 2, F.size(months))
        trigger_month = F.get(
            F.filter(later_months, lambda month: month["low"] <= stop_price), 0
        )
        candidates = (
            F.slice(last_month_bars, 2, F.size(last_month_bars)),
            trigger_month["bars"],
        )
        return F.coalesce(
            *(
                F.get(F.filter(bars, lambda bar: bar["close"] <= stop_price), 0)
                for bars in candidates
            )
        )

    fields = {
        "start_date": months[plan["first"]]["bars"][0]["day"],
        "n_purchases": plan["last"] - plan["first"] + 1,
        "invested_date": last_month_bars[0]["day"],
        "average_cost": cost,
        "hold_return": percent_change(last_close, cost),
    }
    for loss in stop_losses:
        stop_bar = find_stop_bar((100 - loss) / 100 * cost)
        fields[f"stop_{loss}_date"] = stop_bar["day"]
        fields[f"stop_{loss}_return"] = percent_change(
            F.coalesce(stop_bar["close"], last_close), cost
        )
    return F.struct(*alias_columns(fields))
