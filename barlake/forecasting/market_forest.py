"""A single random forest across all symbols, using MLlib for persistence and scoring.

Each example is bootstrapped independently. Features and label are log-transformed because prices
in one market span several orders of magnitude. On raw prices, the few highest-priced symbols would
dominate the splits, and a single outlier bar would compress all other standardised values.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.forecasting.binned_trees import grow_binned_forest, max_safe_label
from barlake.forecasting.features import (
    FEATURES,
    LABEL,
    SCALED_FEATURES,
    SEED,
    TREES,
    Scaling,
)
from barlake.forecasting.recursion import Predictor
from barlake.forecasting.trees import LEAF, Forest
from barlake.session import run_concurrently
from barlake.sources.schemas import BAR_KEY
from barlake.sources.scratch import materialize, create_temp_folder

_BIN_COLUMNS = [f"_bin_{name}" for name in FEATURES]
# Candidate bin edges are spaced 0.2% apart.
_LOG_STEP = 0.002
# Below this magnitude the scale is linear rather than logarithmic, so it is monotonic everywhere.
_LINEAR_RANGE = 1e-9
_EXAMPLES_PER_TASK = 250_000
# Most splits use the close, so examples with similar closes reach only a few nodes.
_LEAD_FEATURE_INDEX = FEATURES.index("close_price")


@dataclass(frozen=True)
class Resolution:
    """Tree depth and bin counts. Training time grows with the bins and doubles with each level.

    Trees split only at bin edges. The close is the most predictive feature and has its own count.
    """

    depth: int = 10
    close_bins: int = 512
    other_bins: int = 32

    def bins(self, feature: str) -> int:
        """Return the maximum number of bins for a feature."""
        return self.close_bins if feature == "close_price" else self.other_bins


@dataclass(frozen=True)
class MarketForest:
    """A trained forest with the scaling, bin edges and label range needed for scoring."""

    scaling: Scaling
    edges: Sequence[Sequence[float]]
    label_range: Sequence[float]
    model: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        resolution: Resolution = Resolution(),
        n_trees: int = TREES,
        seed: int = SEED,
    ) -> "MarketForest | None":
        """Train a forest, scanning ``examples`` four times. Return ``None`` for empty input."""
        spark = examples.sparkSession
        log_df = _with_log_features(examples)
        label_stats = examples.agg(F.count("*"), F.min(LABEL), F.max(LABEL))
        scaling, histogram, (n_examples, *label_range) = run_concurrently(
            spark,
            [
                lambda: Scaling.fit(log_df),
                lambda: _feature_histogram(log_df),
                label_stats.first,
            ],
        )
        if histogram.empty:
            return None
        edges = [
            _compute_bin_edges(histogram, scaling, index, resolution.bins(name))
            for index, name in enumerate(FEATURES)
        ]
        log_min, log_max = map(math.log, label_range)
        label_step = max(log_max - log_min, 1.0) / max_safe_label(n_examples)
        train_df = _with_bins(examples, scaling, edges).select(
            *(F.col(name).cast("int") for name in _BIN_COLUMNS),
            F.xxhash64(F.lit(seed), *BAR_KEY).alias("key"),
            ((F.log(LABEL) - log_min) / label_step).cast("long").alias("label"),
        )
        partitioned_df = _partition_by_lead_bin(
            train_df, _lead_bin_sizes(histogram, scaling, edges[_LEAD_FEATURE_INDEX])
        )
        binned_df = materialize(
            partitioned_df.sortWithinPartitions(_cell_sort_key(edges)), "bins"
        )
        nodes = grow_binned_forest(
            binned_df,
            _BIN_COLUMNS,
            resolution.depth,
            n_trees,
            seed,
            _LEAD_FEATURE_INDEX,
        )
        # A tree with an empty bootstrap sample predicts the midpoint of the log label range.
        means = (label_step * nodes["total"] / nodes["draws"]).fillna(
            (log_max - log_min) / 2
        )
        nodes = nodes.assign(
            prediction=log_min + means, gain=nodes["gain"] * label_step**2
        )
        return cls(
            scaling,
            edges,
            label_range,
            _to_mllib_model(spark, nodes, resolution.depth, seed),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_close`` column. Input rows must have all features."""
        binned_df = _with_bins(
            df.withColumn("_row", F.struct("*")), self.scaling, self.edges
        )
        scored_df = self.model.transform(_with_feature_vector(binned_df))
        min_label, max_label = map(F.lit, self.label_range)
        # A mean of labels is always within their range; clamp only to correct log/exp rounding.
        price = F.least(F.greatest(F.exp("_log_close"), min_label), max_label)
        return scored_df.select("_row.*", price.alias("predicted_close"))

    def predictor(self, spark: SparkSession) -> Predictor:
        """Return a NumPy equivalent of ``predict`` for multi-step forecasting within a task.

        The closure captures the trees, at most ``n_trees * 2 ** (depth + 1)`` nodes.
        """
        path = f"{create_temp_folder(spark, 'forest')}/trees"
        self.model.save(path)
        forest = _read_trees(spark, path, self.edges)
        scaling = self.scaling
        label_range = self.label_range

        def predict(features: np.ndarray) -> np.ndarray:
            log_magnitudes = np.log(np.abs(features) + _LINEAR_RANGE) - math.log(
                _LINEAR_RANGE
            )
            scaled = scaling.scale_matrix(np.sign(features) * log_magnitudes)
            return np.exp(forest.predict(scaled)).clip(*label_range)

        return predict

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees along with the feature order, scaling and bin edges."""
        metadata_df = spark.range(1).select(
            F.lit(list(FEATURES)).alias("features"),
            F.lit(np.array(self.scaling.means)).alias("means"),
            F.lit(np.array(self.scaling.deviations)).alias("deviations"),
            F.array([F.lit(np.array(edges)) for edges in self.edges]).alias("edges"),
            F.lit(np.array(self.label_range)).alias("label_range"),
            F.lit(self.model.uid).alias("model_id"),
        )
        self.model.write().overwrite().save(f"{path}/trees")
        metadata_df.write.mode("overwrite").parquet(f"{path}/inputs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MarketForest":
        """Load a forest written by ``save``, raising an error if that save was interrupted."""
        metadata = spark.read.parquet(f"{path}/inputs").first()
        if tuple(metadata["features"]) != FEATURES:
            raise ValueError(
                f"The forest at {path} expects the features {metadata['features']}"
            )
        model = RandomForestRegressionModel.load(f"{path}/trees")
        if model.uid != metadata["model_id"]:
            raise ValueError(
                f"The trees and the scaling at {path} come from different trainings"
            )
        scaling = Scaling(metadata["means"], metadata["deviations"])
        return cls(scaling, metadata["edges"], metadata["label_range"], model)


def _with_log_features(df: DataFrame) -> DataFrame:
    def signed_log(value: Column) -> Column:
        return F.signum(value) * (
            F.log(F.abs(value) + _LINEAR_RANGE) - math.log(_LINEAR_RANGE)
        )

    return df.withColumns(
        {name: signed_log(F.col(name).cast("double")) for name in FEATURES}
    )


def _feature_histogram(log_df: DataFrame) -> pd.DataFrame:
    """Collect exact counts by feature and log step.

    The result is bounded: doubles span fewer than 750,000 steps, and prices only a few thousand.
    """
    steps = F.array([F.floor(F.col(name) / _LOG_STEP) for name in FEATURES])
    grouped = log_df.select(F.posexplode(steps).alias("feature", "step")).groupBy(
        "feature", "step"
    )
    return grouped.count().toArrow().to_pandas().sort_values("step")


def _compute_bin_edges(
    histogram: pd.DataFrame, scaling: Scaling, feature: int, n_bins: int
) -> list[float]:
    """Compute the standardised bin edges for one feature.

    Bin density is proportional to the cube root of the value density, which minimises the squared
    quantisation error (Panter and Dite, 1951). Quantile binning would put all high-priced symbols
    in the top bin.
    """
    if not scaling.deviations[feature]:
        return [0.0]
    step_counts = histogram[histogram["feature"] == feature]
    cumulative_mass = np.cbrt(step_counts["count"].to_numpy()).cumsum()
    bin_ends = np.searchsorted(
        cumulative_mass, cumulative_mass[-1] * np.arange(1, n_bins) / n_bins
    )
    edges = (step_counts["step"].to_numpy()[bin_ends] + 1) * _LOG_STEP
    return np.unique(
        (edges - scaling.means[feature]) / scaling.deviations[feature]
    ).tolist()


def _with_bins(
    df: DataFrame, scaling: Scaling, edges: Sequence[Sequence[float]]
) -> DataFrame:
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *inner_edges, math.inf] for inner_edges in edges],
        inputCols=list(SCALED_FEATURES),
        outputCols=_BIN_COLUMNS,
    )
    return bucketizer.transform(scaling.scale(_with_log_features(df)))


def _lead_bin_sizes(
    histogram: pd.DataFrame, scaling: Scaling, edges: Sequence[float]
) -> np.ndarray:
    step_counts = histogram[histogram["feature"] == _LEAD_FEATURE_INDEX]
    centres = (step_counts["step"].to_numpy() + 0.5) * _LOG_STEP
    bins = np.searchsorted(
        edges, scaling.scale_matrix(centres[:, None])[:, _LEAD_FEATURE_INDEX], "right"
    )
    return np.bincount(bins, step_counts["count"], len(edges) + 1).astype(np.int64)


def _partition_by_lead_bin(df: DataFrame, bin_sizes: np.ndarray) -> DataFrame:
    """Range-partition the examples evenly by lead bin, splitting skewed bins by ``key``.

    Because ``bin_sizes`` is known, no sampling pass is needed to find the range boundaries.
    """

    def lookup_by_bin(values: np.ndarray) -> Column:
        return F.expr(f"array({', '.join(map(str, values))})")[
            F.col(_BIN_COLUMNS[_LEAD_FEATURE_INDEX])
        ]

    n_examples = int(bin_sizes.sum())
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        n_examples // _EXAMPLES_PER_TASK,
    )
    rank = lookup_by_bin(bin_sizes.cumsum() - bin_sizes) + F.pmod(
        "key", lookup_by_bin(bin_sizes.clip(1))
    )
    return df.repartitionById(
        n_partitions, (rank / n_examples * n_partitions).cast("int")
    )


def _cell_sort_key(edges: Sequence[Sequence[float]]) -> Column:
    """Encode the bins as a single mixed-radix sort key, lead feature first.

    Sorting on one key is much faster than sorting on all bin columns. The key is a double to avoid
    overflow. With very many bins it loses precision, which affects only performance.
    """
    sort_key = F.lit(0.0)
    for feature in dict.fromkeys([_LEAD_FEATURE_INDEX, *range(len(FEATURES))]):
        sort_key = sort_key * (len(edges[feature]) + 1) + F.col(_BIN_COLUMNS[feature])
    return sort_key


def _with_feature_vector(binned_df: DataFrame) -> DataFrame:
    """Assemble the bin columns into a feature vector.

    The cast drops Bucketizer's categorical metadata, since the bins are ordinal.
    """
    ordinal_bins = {name: F.col(name).cast("int") for name in _BIN_COLUMNS}
    assembler = VectorAssembler(inputCols=_BIN_COLUMNS, outputCol="_features")
    return assembler.transform(binned_df.withColumns(ordinal_bins))


def _to_mllib_model(
    spark: SparkSession, nodes: pd.DataFrame, depth: int, seed: int
) -> RandomForestRegressionModel:
    """Write the nodes in MLlib's model format and load them back. Impurity is not computed."""
    ids = nodes.groupby("tree").cumcount().to_numpy()
    n_trees = nodes["tree"].nunique()
    indexed_nodes = nodes.assign(
        id=ids, left=np.where(nodes["feature"] == LEAF, -1, ids[nodes["left"]])
    )
    indexed_nodes = indexed_nodes.astype(
        dict.fromkeys(["tree", "id", "left", "feature"], np.int32)
    )
    left = F.col("left")
    draws = F.col("draws")
    nan = F.lit(math.nan)
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.array(F.col("cut") + 0.5).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        *("id", "prediction", nan.alias("impurity")),
        F.array(draws, draws * F.col("prediction"), nan).alias("impurityStats"),
        *(draws.alias("rawCount"), "gain", left.alias("leftChild")),
        F.when(left < 0, left).otherwise(left + 1).alias("rightChild"),
        split.alias("split"),
    )

    def build_metadata(model_type: str, **params: int) -> Column:
        column_params = {"featuresCol": "_features", "predictionCol": "_log_close"}
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "uid": f"{model_type}_{uuid.uuid4().hex}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": {
                **column_params,
                "impurity": "variance",
                "maxDepth": depth,
                **params,
            },
            "defaultParamMap": {},
            "numFeatures": len(FEATURES),
            "numTrees": n_trees,
        }
        return F.lit(json.dumps(metadata)).alias("metadata")

    path = create_temp_folder(spark, "forest")
    forest_metadata_df = spark.range(0, 1, 1, 1).select(
        build_metadata("RandomForest", numTrees=n_trees, seed=seed)
    )
    tree_metadata_df = spark.range(0, n_trees, 1, 1).select(
        F.col("id").cast("int").alias("treeID"),
        build_metadata("DecisionTree"),
        F.lit(1.0).alias("weights"),
    )
    nodes_df = spark.createDataFrame(pa.Table.from_pandas(indexed_nodes))
    nodes_df = nodes_df.select(F.col("tree").alias("treeID"), node.alias("nodeData"))
    forest_metadata_df.write.text(f"{path}/metadata")
    tree_metadata_df.write.parquet(f"{path}/treesMetadata")
    nodes_df.write.parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)


def _read_trees(
    spark: SparkSession, path: str, edges: Sequence[Sequence[float]]
) -> Forest:
    """Read a saved MLlib forest, converting its thresholds from bin indices to scaled values."""
    nodes_df = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        F.zeroifnull(F.get("nodeData.split.leftCategoriesOrThreshold", 0)).alias("cut"),
    )
    nodes = (
        nodes_df.toArrow().to_pandas().sort_values(["tree", "id"], ignore_index=True)
    )
    root = (nodes.index - nodes["id"]).to_numpy()
    feature = np.where(nodes["leftChild"] < 0, LEAF, nodes["featureIndex"])
    edge_offsets = np.cumsum([0, *map(len, edges[:-1])])
    edge = np.concatenate(edges)[
        edge_offsets[feature] + nodes["cut"].to_numpy(dtype=int)
    ]
    return Forest(
        roots=np.unique(root),
        feature=feature,
        threshold=np.nextafter(edge, -np.inf),
        left=root + nodes["leftChild"].to_numpy(),
        right=root + nodes["rightChild"].to_numpy(),
        value=nodes["prediction"].to_numpy(),
    )
