"""Forecast evaluation: holdout metrics, walk-forward validation and naive baselines."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.forecasting.features import LABEL, shuffled_split
from barlake.forecasting.market_forest import MarketForest, Resolution
from barlake.operators.frames import union_all
from barlake.session import run_concurrently
from barlake.sources.schemas import BAR_KEY
from barlake.sources.scratch import materialize


def mean_absolute_error(prediction: Column) -> Column:
    """Return an aggregate expression for the MAE of a prediction against the label."""
    return F.avg(F.abs(F.col(LABEL) - prediction))


def root_mean_square_error(prediction: Column) -> Column:
    """Return an aggregate expression for the RMSE of a prediction against the label."""
    error = F.col(LABEL) - prediction
    return F.sqrt(F.avg(error * error))


def regression_metrics(
    scored_df: DataFrame, *group_columns: str, prediction: str = "predicted_close"
) -> DataFrame:
    """Compute ``n_examples``, ``mae`` and ``rmse`` of non-null predictions, overall or by group."""
    predicted = F.col(prediction)
    return scored_df.groupBy(*group_columns).agg(
        F.count(predicted).alias("n_examples"),
        mean_absolute_error(predicted).alias("mae"),
        root_mean_square_error(predicted).alias("rmse"),
    )


def last_close_baseline(examples: DataFrame) -> DataFrame:
    """Compute per-symbol metrics for the naive forecast that the close stays unchanged."""
    return regression_metrics(examples, "symbol", prediction="close_price")


def holdout_predictions(
    examples: DataFrame, resolution: Resolution = Resolution()
) -> DataFrame:
    """Return all examples with a ``held_out`` flag and out-of-sample predictions for test rows."""
    split_df = materialize(shuffled_split(examples), "examples")
    train_df = split_df.filter(~F.col("held_out"))
    test_df = split_df.filter(F.col("held_out"))
    scored_df = union_all([_train_and_predict(train_df, test_df, resolution), train_df])
    return scored_df.select(*BAR_KEY, LABEL, "held_out", "predicted_close")


def walk_forward(
    examples: DataFrame, n_years: int = 3, resolution: Resolution = Resolution()
) -> DataFrame:
    """Evaluate each of the latest ``n_years`` years with a forest trained only on earlier labels.

    ``mean_mae`` and ``last_close_mae`` are the baseline errors from predicting the mean training
    label and the unchanged close. The folds are trained concurrently.
    """
    materialized_df = materialize(examples, "examples")
    years_df = (
        materialized_df.select(F.year("trade_date").alias("year"))
        .distinct()
        .orderBy(F.desc("year"))
    )
    test_years = [row["year"] for row in years_df.take(n_years)] or [None]
    folds = [
        partial(_evaluate_year, materialized_df, year, resolution)
        for year in test_years
    ]
    return union_all(run_concurrently(examples.sparkSession, folds))


def _evaluate_year(
    examples: DataFrame, year: int | None, resolution: Resolution
) -> DataFrame:
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    train_df = examples.filter(F.col("label_date") < start)
    trade_date = F.col("trade_date")
    test_df = examples.filter(
        (trade_date >= start) & (trade_date < F.add_months(start, 12))
    )
    n_train, mean_label = train_df.agg(F.count("*"), F.avg(LABEL)).first()
    return (
        _train_and_predict(train_df, test_df, resolution)
        .groupBy(F.year(trade_date).alias("test_year"))
        .agg(
            F.lit(n_train).cast("long").alias("n_train"),
            F.count("*").alias("n_test"),
            mean_absolute_error(F.col("predicted_close")).alias("mae"),
            root_mean_square_error(F.col("predicted_close")).alias("rmse"),
            mean_absolute_error(F.lit(mean_label)).alias("mean_mae"),
            mean_absolute_error(F.col("close_price")).alias("last_close_mae"),
        )
    )


def _train_and_predict(
    train_df: DataFrame, test_df: DataFrame, resolution: Resolution
) -> DataFrame:
    forest = MarketForest.fit(train_df, resolution)
    if forest is None:
        return test_df.withColumn("predicted_close", F.lit(None).cast("double"))
    return forest.predict(test_df)
