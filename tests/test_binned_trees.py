import numpy as np
import pandas as pd
import pytest

from barlake.forecasting import binned_trees
from barlake.forecasting.binned_trees import (
    compute_bootstrap_weights,
    grow_binned_forest,
    generate_tree_multipliers,
)

BINS = ["a", "b", "c"]


def test_bootstrap_weights_are_independent_poisson_draws():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    weights = compute_bootstrap_weights(keys, generate_tree_multipliers(100, 42))
    assert weights.mean(axis=0) == pytest.approx(1, abs=0.03)
    assert (weights == 0).mean(axis=0) == pytest.approx(np.exp(-1), abs=0.02)
    assert np.cov(weights.T) == pytest.approx(np.eye(100), abs=0.04)


def make_random_training_df(spark, label):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(0, 8, (2000, 3)), columns=BINS)
    pdf["key"] = rng.integers(-(2**63), 2**63, len(pdf))
    return spark.createDataFrame(pdf.assign(label=label)).coalesce(2)


def test_deeper_splits_on_lead_feature_need_no_extra_scans(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    training_df = make_random_training_df(spark, lambda pdf: pdf["a"])
    training_df = training_df.mapInArrow(count_rows, training_df.schema)
    stumps = grow_binned_forest(training_df, BINS, depth=1, trees=5, seed=42)
    stump_rows_read = rows_read.value
    assert len(
        grow_binned_forest(training_df, BINS, depth=3, trees=5, seed=42)
    ) > 3 * len(stumps)
    assert rows_read.value - stump_rows_read == stump_rows_read
