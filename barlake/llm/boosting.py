"""Gradient-boosted trees trained on a bounded sample and compiled to a single SQL expression.

The expression can score array elements in place. An MLlib model would require exploding the array
into rows, then a shuffle to regroup them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barlake.llm.calibration import sigmoid

_LEAF_PENALTY = 1.0
_MIN_GAIN = 1e-6


class Split(NamedTuple):
    """A tree node: follow ``low`` if feature <= ``threshold``, else ``high``. Leaves are floats."""

    feature: int
    threshold: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on logistic loss. Features must be small non-negative integers."""
        trees, margins = [], np.zeros(len(features))
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals = learning_rate * (labels - probs)
            trees.append(
                _grow_tree(features, residuals, probs * (1 - probs), max_depth)
            )
            margins += _predict(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return sum(_predict(tree, features) for tree in self.trees)

    def sql(self, features_sql: str) -> str:
        """Return a SQL expression for the log odds, given a SQL expression for the feature array."""
        return " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    total_residual = residuals.sum()
    total_hessian = hessians.sum() + _LEAF_PENALTY
    best_gain = total_residual**2 / total_hessian + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        low_residual, low_hessian = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + _LEAF_PENALTY)
        gains += (total_residual - low_residual) ** 2 / (total_hessian - low_hessian)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(total_residual / total_hessian)
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_to_sql(tree: Split | float, features_sql: str) -> str:
    if not isinstance(tree, Split):
        return f"({tree!r}D)"
    low_sql = _tree_to_sql(tree.low, features_sql)
    high_sql = _tree_to_sql(tree.high, features_sql)
    return (
        f"if({features_sql}[{tree.feature}] <= {tree.threshold}, {low_sql}, {high_sql})"
    )
