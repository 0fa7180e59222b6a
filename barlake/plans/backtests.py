"""Backtest the recommendations produced by the other jobs and publish the results."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.backtests import evaluate_recommendations, purchase_plans
from barlake.operators.series import build_price_series
from barlake.operators.signals import cross_trades, with_crosses
from barlake.session import cached
from barlake.sources.tables import publish_all, scan_bars


def run_backtests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Backtest trading recommendations, moving-average crossovers and staged purchase plans.

    Overwrites ``advice``, ``cross_trades`` and ``purchase_plans`` under ``output`` and returns the
    published ``advice`` table.
    """
    with cached(build_price_series(scan_bars(spark, source))) as series:
        results = {
            "advice": evaluate_recommendations(series),
            "cross_trades": cross_trades(with_crosses(series)),
            "purchase_plans": purchase_plans(series),
        }
        return publish_all(spark, results, output)["advice"]
