"""Histogram-based regression forest training, with one Spark job per tree level.

A *cell* is a group of examples that share all their bins, so no split can separate them. Bootstrap
weights (``draws``) are sampled per example and tree, then summed per cell before tree traversal.
Each task builds histograms by node, feature and bin, which are shuffled by node to find the best
splits.

Most splits use a single *lead* feature and keep each of its bins intact, so the histograms are
materialized once per lead bin and tree. Each level rescans examples only for the trees that have
split their lead bin on another feature.

Weights depend only on an example's ``key`` and all sums are integers, so training is deterministic
regardless of row order, partitioning or task retries.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.forecasting.trees import LEAF
from barlake.sources.scratch import materialize

_NODE_HISTOGRAM_SCHEMA = (
    "node long, slots array<long>, draws array<long>, totals array<long>"
)
_SPLIT_SCHEMA = (
    "node long, feature long, cut long, gain double, draws long, total long, left_draws long, "
    "left_total long"
)
# A slot is a flattened (node, feature, bin) index and sorts in that order.
_HISTOGRAM_SHAPE = (1 << 32, 1 << 6, 1 << 24)
_SLOTS_PER_NODE = math.prod(_HISTOGRAM_SHAPE[1:])
_NO_NODE = -1
# Batch sizes: (example, tree) pairs for sampling and (cell, tree) pairs for traversal.
_DRAWS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 18
_NODES_PER_TASK = 2048
_QUANTILE_BITS = 16
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]),
    (np.arange(1 << _QUANTILE_BITS) + 0.5) / (1 << _QUANTILE_BITS),
)


def max_safe_label(n_examples: int) -> int:
    """Return an upper bound on non-negative labels that keeps their sums from overflowing."""
    return 2**62 // (n_examples * int(_POISSON_QUANTILES[-1]))


def compute_bootstrap_weights(keys: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return a Poisson(1) bootstrap weight for each example and tree."""
    hashes = np.multiply.outer(keys.view(np.uint64), factors)
    hashes >>= 64 - _QUANTILE_BITS
    return _POISSON_QUANTILES.take(hashes.view(np.int64), mode="wrap")


def generate_tree_multipliers(trees: int, seed: int) -> np.ndarray:
    """Generate one odd multiplier per tree for multiply-shift hashing of example keys."""
    return np.random.default_rng(seed).integers(2**64, size=trees, dtype=np.uint64) | 1


def grow_binned_forest(
    examples: DataFrame,
    bins: Sequence[str],
    depth: int,
    trees: int,
    seed: int,
    lead: int = 0,
) -> pd.DataFrame:
    """Train a forest and return its nodes, parents first. Scans ``examples`` several times.

    ``examples`` must have the ``bins`` columns, an integer ``label`` and a uniformly hashed 64-bit
    ``key``. Neither row order nor ``lead`` affects the result, but training is much faster if most
    splits use ``bins[lead]`` and the rows are sorted by that column, then by the other bins.

    Each node has a ``tree`` index, a bootstrap weight (``draws``) and a weighted label sum
    (``total``). Unless its ``feature`` is ``LEAF``, bins up to and including ``cut`` go to node
    ``left`` and the rest to ``left + 1``, reducing the mean squared error by ``gain``.
    """
    sc = examples.sparkSession.sparkContext
    factors = generate_tree_multipliers(trees, seed)
    nodes, n_closed = _make_leaf_nodes(np.arange(trees), 0, 0), 0
    n_lead_bins = (examples.agg(F.max(bins[lead])).first()[0] or 0) + 1
    # The base histograms use one placeholder leaf per lead bin and tree.
    leaf_ids = np.arange(n_lead_bins * trees).reshape(n_lead_bins, trees)

    def build_histograms(
        df: DataFrame, nodes: pd.DataFrame, n_closed: int, at: np.ndarray
    ) -> DataFrame:
        routes = nodes[["feature", "cut", "left"]]
        histogram_fn = partial(
            _compute_node_histograms, routes, n_closed, at, bins, lead, factors
        )
        return df.mapInArrow(histogram_fn, _NODE_HISTOGRAM_SCHEMA)

    base_histograms = materialize(
        build_histograms(
            examples, _make_leaf_nodes(leaf_ids.ravel(), 0, 0), 0, leaf_ids
        ),
        "sums",
    )
    for _ in range(max(depth, 1)):
        entry_nodes = _find_entry_nodes(nodes, lead, n_lead_bins, trees)
        needs_rescan = nodes["feature"].to_numpy()[entry_nodes] != LEAF
        open_leaves = np.where(entry_nodes >= n_closed, entry_nodes, _NO_NODE).ravel()
        histograms = base_histograms.mapInArrow(
            partial(_remap_node_histograms, open_leaves), _NODE_HISTOGRAM_SCHEMA
        )
        if rescan_bins := np.flatnonzero(needs_rescan.any(axis=1)).tolist():
            rescan_df = examples.where(F.col(bins[lead]).isin(rescan_bins))
            histograms = build_histograms(
                rescan_df,
                nodes,
                n_closed,
                np.where(needs_rescan, entry_nodes, _NO_NODE),
            ).union(histograms)
        n_partitions = min(
            sc.defaultParallelism, math.ceil(len(nodes) / _NODES_PER_TASK)
        )
        best_splits = (
            histograms.repartition(n_partitions, "node")
            .mapInArrow(_find_best_splits, _SPLIT_SCHEMA)
            .toArrow()
            .to_pandas()
        )
        best_splits = best_splits.set_index("node").sort_index()
        nodes.loc[best_splits.index, ["draws", "total"]] = best_splits[
            ["draws", "total"]
        ]
        splits, n_closed = best_splits[best_splits["gain"] > 0], len(nodes)
        if splits.empty or not depth:
            break
        nodes = _append_child_nodes(nodes, splits)
    return nodes


def _make_leaf_nodes(
    tree: np.ndarray, draws: np.ndarray | int, total: np.ndarray | int
) -> pd.DataFrame:
    node_stats = pd.DataFrame({"tree": tree, "draws": draws, "total": total})
    return node_stats.assign(feature=LEAF, cut=0, gain=0.0, left=0)


def _append_child_nodes(nodes: pd.DataFrame, splits: pd.DataFrame) -> pd.DataFrame:
    updates = splits[["feature", "cut", "gain"]].assign(
        left=len(nodes) + 2 * np.arange(len(splits))
    )
    nodes.loc[updates.index, updates.columns] = updates
    child_stats = (
        np.column_stack(
            [splits[f"left_{name}"], splits[name] - splits[f"left_{name}"]]
        ).ravel()
        for name in ("draws", "total")
    )
    children = _make_leaf_nodes(
        nodes["tree"].to_numpy()[splits.index].repeat(2), *child_stats
    )
    return pd.concat([nodes, children], ignore_index=True)


def _find_entry_nodes(
    nodes: pd.DataFrame, lead: int, n_lead_bins: int, trees: int
) -> np.ndarray:
    """For each lead bin and tree, find the node reached by following only lead-feature splits."""
    feature, cut, left = (nodes[name].to_numpy() for name in ("feature", "cut", "left"))
    lead_bin, node = np.indices((n_lead_bins, trees))
    while (is_lead_split := feature[node] == lead).any():
        node = np.where(is_lead_split, left[node] + (lead_bin > cut[node]), node)
    return node


def _remap_node_histograms(
    to: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the histogram of each node ``n`` into ``to[n]``, or drop it if that is ``_NO_NODE``."""

    def remap(histogram: np.ndarray) -> np.ndarray:
        node, offset = np.divmod(histogram[0], _SLOTS_PER_NODE)
        node = to.take(node)
        histogram[0] = node * _SLOTS_PER_NODE + offset
        return histogram.compress(node != _NO_NODE, axis=1)

    yield _pack_histograms(
        _merge_histograms(map(remap, map(_unpack_histograms, batches)))
    )


def _compute_node_histograms(
    routes: pd.DataFrame,
    n_closed: int,
    at: np.ndarray,
    bins: Sequence[str],
    lead: int,
    factors: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial histograms for the nodes after the first ``n_closed``.

    Traversal starts at node ``at[lead bin, tree]``. The tree is skipped if that is ``_NO_NODE``.
    """
    feature, cut, left = (routes[name].to_numpy() for name in routes)
    is_leaf = feature == LEAF
    # Leaves point to themselves, so further traversal steps are no-ops.
    transitions = (
        feature,
        np.where(is_leaf, _HISTOGRAM_SHAPE[-1], cut),
        np.where(is_leaf, routes.index, left),
    )

    def iter_histograms() -> Iterator[np.ndarray]:
        for lead_bin, group in groupby(
            _group_batches_by(batches, bins[lead]), itemgetter(0)
        ):
            tree_mask = at[lead_bin] != _NO_NODE
            for cells in _coalesce_chunks(
                _aggregate_cells(map(itemgetter(1), group), bins, factors[tree_mask])
            ):
                yield from _compute_feature_histograms(
                    transitions, n_closed, at[lead_bin, tree_mask], *cells
                )

    yield _pack_histograms(_merge_histograms(iter_histograms()))


def _pack_histograms(histogram: np.ndarray) -> pa.RecordBatch:
    node, starts = np.unique(histogram[0] // _SLOTS_PER_NODE, return_index=True)
    list_arrays = (
        pa.ListArray.from_arrays(np.r_[starts, len(row)], row) for row in histogram
    )
    return pa.record_batch(
        [node, *list_arrays], names=["node", "slots", "draws", "totals"]
    )


def _unpack_histograms(batch: pa.RecordBatch) -> np.ndarray:
    return np.vstack([column.flatten() for column in batch.columns[1:]])


def _group_batches_by(
    batches: Iterable[pa.RecordBatch], column_name: str
) -> Iterator[tuple]:
    """Group each batch by a column and yield ``(value, rows)``, keeping row order within groups."""
    for batch in batches:
        column = batch[column_name].to_numpy()
        order = column.argsort(kind="stable")
        values, starts = np.unique(column[order], return_index=True)
        yield from zip(values, map(batch.take, np.split(order, starts[1:])))


def _aggregate_cells(
    batches: Iterable[pa.RecordBatch], bin_columns: Sequence[str], factors: np.ndarray
) -> Iterator[tuple]:
    """Aggregate consecutive examples in a cell, yielding bins and per-tree draws and label sums."""
    chunk_size = max(1, _DRAWS_PER_BATCH // len(factors))
    for batch in batches:
        bins = np.column_stack([batch[name].to_numpy() for name in bin_columns])
        keys = batch["key"].to_numpy()
        labels = batch["label"].to_numpy()
        is_run_start = np.r_[True, (bins[1:] != bins[:-1]).any(axis=1)]
        is_run_start[::chunk_size] = True
        for offset in range(0, len(batch), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            starts = np.flatnonzero(is_run_start[chunk])
            draws = compute_bootstrap_weights(keys[chunk], factors)
            counts = np.add.reduceat(draws, starts)
            draws *= labels[chunk, None]
            yield bins[chunk][starts], counts, np.add.reduceat(draws, starts)


def _coalesce_chunks(chunks: Iterable[tuple]) -> Iterator[tuple]:
    buffer, n_pairs = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_pairs += chunk[-1].size
        if n_pairs >= _PAIRS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_pairs = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _compute_feature_histograms(
    transitions: tuple[np.ndarray, ...],
    n_closed: int,
    entry_nodes: np.ndarray,
    bins: np.ndarray,
    draws: np.ndarray,
    totals: np.ndarray,
) -> Iterator[np.ndarray]:
    """Route cells to leaves and yield a histogram per feature, with rows (slots, draws, totals)."""
    feature, cut, left = transitions
    in_bag = np.flatnonzero(draws)
    cell, tree = np.divmod(in_bag, draws.shape[1])
    node = entry_nodes.take(tree)
    cell_offset = cell * bins.shape[1]
    while ((split_feature := feature.take(node)) != LEAF).any():
        node = left.take(node) + (
            bins.take(cell_offset + split_feature) > cut.take(node)
        )
    leaf_codes, leaf_ids = pd.factorize(node, sort=True, size_hint=len(entry_nodes))
    stats = draws.take(in_bag), totals.take(in_bag)
    for feature_idx, column in enumerate(bins.T):
        bin_ids, bin_codes = np.unique(column, return_inverse=True)
        local_slots = leaf_codes * len(bin_ids) + bin_codes.take(cell)
        histogram = np.zeros((2, len(leaf_ids), len(bin_ids)), np.int64)
        for acc, values in zip(histogram, stats):
            np.add.at(acc.ravel(), local_slots, values)
        leaf_idx, bin_idx = np.nonzero(
            (histogram[0] > 0) & (leaf_ids >= n_closed)[:, None]
        )
        slots = np.ravel_multi_index(
            (leaf_ids[leaf_idx], feature_idx, bin_ids[bin_idx]), _HISTOGRAM_SHAPE
        )
        yield np.vstack([slots, histogram[:, leaf_idx, bin_idx]])


def _merge_histograms(histograms: Iterable[np.ndarray]) -> np.ndarray:
    """Sum and sort histograms by slot. Memory scales with the number of slots, not of inputs."""

    def merge(buffer: list[np.ndarray]) -> np.ndarray:
        stacked = np.hstack(buffer)
        stacked = stacked.take(stacked[0].argsort(kind="stable"), axis=1)
        starts = np.flatnonzero(np.diff(stacked[0], prepend=-1))
        return np.vstack(
            [stacked[0, starts], np.add.reduceat(stacked[1:], starts, axis=1)]
        )

    buffer, n_pending = [np.zeros((3, 0), np.int64)], 0
    for histogram in histograms:
        buffer.append(histogram)
        n_pending += histogram.shape[1]
        if n_pending > max(buffer[0].shape[1], _PAIRS_PER_BATCH):
            buffer, n_pending = [merge(buffer)], 0
    return merge(buffer)


def _find_best_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the split that most reduces each node's squared error, taking the first on ties."""
    histogram = _merge_histograms(map(_unpack_histograms, batches))
    node, feature, cut = np.unravel_index(histogram[0], _HISTOGRAM_SHAPE)
    starts = np.flatnonzero(np.diff(histogram[0] - cut, prepend=-1))
    feature_sums = np.add.reduceat(histogram[1:], starts, axis=1)
    # Reset the cumulative sums at each feature boundary.
    histogram[1:, starts[1:]] -= feature_sums[:, :-1]
    left_draws, left_total = histogram[1:].cumsum(axis=1)
    draws, total = feature_sums.repeat(np.diff(starts, append=len(node)), axis=1)
    mean_diff = left_total / left_draws - (total - left_total) / np.maximum(
        draws - left_draws, 1
    )
    gain = mean_diff**2 * ((left_draws / draws) * ((draws - left_draws) / draws))
    candidates = {
        "node": node,
        "feature": feature,
        "cut": cut,
        "gain": gain,
        "draws": draws,
    }
    candidates |= {"total": total, "left_draws": left_draws, "left_total": left_total}
    best_idx = pd.Series(gain).groupby(node).idxmax().to_numpy(dtype=int)
    yield pa.record_batch(
        {name: values[best_idx] for name, values in candidates.items()}
    )
