"""Level-wise, histogram-based decision tree training on sparse features.

MLlib's trees densify every row. Here each pass reads only the non-zero entries and sums two
statistics per row, a *weighted target* and a *weight*, by node, feature and bin. The left child's
statistics are the node's total minus the right child's, so zeros are never visited. A node's value
is target / weight, and a split's gain is the increase in the sum of target^2 / weight.

Memory per row is proportional to its number of terms, and a pass sends at most ``MAX_CANDIDATES``
(node, feature) pairs to any one reducer, regardless of row count. Histograms stay on the executors:
they are shuffled into shards by feature, and each shard proposes its best split per node. Unless
there are few candidates, the executors reduce those too, so only one split per node is collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, struct, transform, unwrap_udt

# Bin 0 holds values <= 0. The other bins are log-spaced, two per power of two, starting at 2^-4.
BINS = 32
MAX_CANDIDATES = 1_000_000
TASKS_PER_SHARD = 4
# Up to this many candidate splits (80 KB), collecting them is cheaper than an extra reduce stage.
MAX_FETCHED_SPLITS = 2_000
LEAF = -1

_MIN_EXPONENT = -4
_MIN_WEIGHT = 1e-3
_MIN_GAIN = 1e-9


def sparse_entries(features: str) -> Column:
    """Return the ``indices`` and ``values`` of a sparse or dense MLlib vector column."""
    vector = unwrap_udt(col(features))
    indices = coalesce(
        vector["indices"], transform(vector["values"], lambda _, index: index)
    )
    return struct(indices.alias("indices"), vector["values"].alias("values"))


class Entries(NamedTuple):
    """Binned positive feature values of ``n_rows`` rows in COO format, sorted by row and feature."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "Entries":
        """Build binned entries from a batch of ``sparse_entries`` structs."""
        indices, values = vectors.flatten()
        rows = np.arange(len(vectors), dtype=np.int32).repeat(
            indices.value_lengths().to_numpy()
        )
        features = indices.flatten().to_numpy()
        values = values.flatten().to_numpy()
        is_positive = values > 0
        bins = np.clip(
            2 * (np.log2(values[is_positive]) - _MIN_EXPONENT) + 1, 1, BINS - 1
        )
        return cls(
            len(vectors),
            rows[is_positive],
            features[is_positive],
            bins.astype(np.uint8),
        )


class Block(NamedTuple):
    """A batch of training rows, each with a content hash used for deterministic sampling."""

    entries: Entries
    labels: np.ndarray
    hashes: np.ndarray


@dataclass
class Trees:
    """A tree ensemble stored as parallel node arrays.

    A row goes to the right child, ``lower + 1``, if its binned feature value is at least ``bin``.
    """

    roots: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    lower: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls) -> "Trees":
        """Create an empty ensemble."""
        return cls(*np.empty((4, 0), np.int32), np.empty(0))

    def add_leaves(self, values: np.ndarray) -> np.ndarray:
        """Append leaf nodes with the given values and return their IDs."""
        sentinels = np.full(len(values), LEAF, np.int32)
        self.feature, self.bin = np.append(self.feature, sentinels), np.append(
            self.bin, sentinels
        )
        self.lower, self.value = np.append(self.lower, sentinels), np.append(
            self.value, values
        )
        return np.arange(len(self.value) - len(values), len(self.value), dtype=np.int32)

    def leaves(self, entries: Entries) -> np.ndarray:
        """Return the leaf ID each row reaches in each tree, with shape (n_rows, n_trees)."""
        split_features = np.unique(self.feature)
        matches = np.flatnonzero(np.isin(entries.features, split_features))
        bins = np.zeros((entries.n_rows, len(split_features)), np.uint8)
        bins[
            entries.rows[matches],
            split_features.searchsorted(entries.features[matches]),
        ] = entries.bins[matches]
        columns = split_features.searchsorted(self.feature)
        row_offsets = np.arange(entries.n_rows) * len(split_features)
        # Every bin passes a leaf's threshold, so a left child of ID - 1 routes the leaf to itself.
        left_child = np.where(
            self.feature == LEAF, np.arange(len(self.feature)) - 1, self.lower
        )
        nodes = np.tile(self.roots, (entries.n_rows, 1))
        while (self.feature[nodes] != LEAF).any():
            nodes = left_child[nodes] + (
                bins.take(row_offsets[:, None] + columns[nodes]) >= self.bin[nodes]
            )
        return nodes


class Sums(NamedTuple):
    """A sparse histogram: sums of weighted targets and weights (two rows) by sorted, unique key."""

    keys: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, stats: np.ndarray) -> "Sums":
        """Build a histogram by summing ``stats`` by key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(
            unique_keys, np.array([np.bincount(inverse, row) for row in stats], float)
        )

    def merged(self, other: "Sums") -> "Sums":
        """Return the sum of this histogram and ``other``."""
        return Sums.of(
            np.append(self.keys, other.keys), np.hstack([self.amounts, other.amounts])
        )

    def shards(self, n_shards: int) -> Iterator["Sums"]:
        """Partition the histogram by (node, feature), replicating node totals to every shard."""
        shard_ids = self.keys // BINS % n_shards
        is_total = self.keys % BINS == 0
        for shard_id in range(n_shards):
            indices = np.flatnonzero(is_total | (shard_ids == shard_id))
            yield Sums(self.keys[indices], self.amounts[:, indices])


class Splits(NamedTuple):
    """Candidate splits: their keys, right-child statistics (``above``) and per-node ``totals``."""

    keys: np.ndarray
    above: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class _SplitEvaluator:
    """Scores candidate splits for ``n_nodes`` nodes, each covering ``span`` consecutive keys."""

    n_nodes: int
    span: int
    penalty: float
    step: float

    def best_in(self, histogram: Sums) -> Splits:
        """Return the best split per node within one histogram shard."""
        node_feature_keys, bins = np.divmod(histogram.keys, BINS)
        totals = np.zeros((2, self.n_nodes))
        totals[:, histogram.keys[bins == 0] // self.span] = histogram.amounts[
            :, bins == 0
        ]
        cumulative = histogram.amounts.cumsum(axis=1)
        right_stats = (
            cumulative[
                :, node_feature_keys.searchsorted(node_feature_keys, "right") - 1
            ]
            - cumulative
            + histogram.amounts
        )
        return self.best_of(
            Splits(histogram.keys[bins > 0], right_stats[:, bins > 0], totals)
        )

    def best_of(self, *candidates: Splits) -> Splits:
        """Return each node's best split with positive gain, if any. Ties go to the lowest key."""
        keys = np.hstack([splits.keys for splits in candidates])
        right_stats = np.hstack([splits.above for splits in candidates])
        node_indices = keys // self.span
        totals = candidates[0].totals
        left_stats = totals[:, node_indices] - right_stats
        gain = (
            self._merit(right_stats)
            + self._merit(left_stats)
            - self._merit(totals)[node_indices]
        )
        valid = np.flatnonzero(
            (np.minimum(right_stats[1], left_stats[1]) > _MIN_WEIGHT)
            & (gain > _MIN_GAIN)
        )
        ranked = valid[np.lexsort((keys[valid], -gain[valid]))]
        best = ranked[np.unique(node_indices[ranked], return_index=True)[1]]
        return Splits(keys[best], right_stats[:, best], totals)

    def choose(self, shards: RDD) -> Splits:
        """Return the best split per node across shards, collecting a bounded amount of data."""
        candidates = shards.map(self.best_in)
        n_shards = shards.getNumPartitions()
        if n_shards > 1 and n_shards * self.n_nodes > MAX_FETCHED_SPLITS:
            candidates = candidates.repartition(1).mapPartitions(
                lambda partition: [reduce(self.best_of, partition)]
            )
        return self.best_of(*candidates.collect())

    def value(self, stats: np.ndarray) -> np.ndarray:
        """Compute leaf values from sums of weighted targets and weights."""
        return self.step * stats[0] / np.maximum(stats[1] + self.penalty, _MIN_WEIGHT)

    def _merit(self, stats: np.ndarray) -> np.ndarray:
        return stats[0] * self.value(stats)


@dataclass(frozen=True)
class TreeGrower:
    """Trains trees on cached blocks and appends them to ``trees``.

    ``amounts(block, leaves)`` returns the weighted target and weight of each row in each new tree.
    These must sum without rounding error, so that the trees do not depend on partitioning. Each
    pass randomly assigns the features to ``n_groups`` groups, and a node considers only one group.
    """

    blocks: RDD
    trees: Trees
    amounts: Callable[[Block, np.ndarray], np.ndarray]
    features: np.ndarray
    chance: np.random.Generator
    n_groups: int = 1
    penalty: float = 0.0
    step: float = 1.0

    def grow(self, n_trees: int, max_depth: int) -> None:
        """Add ``n_trees`` trees and grow them level by level, up to ``max_depth``."""
        roots = self.trees.add_leaves(np.zeros(n_trees))
        self.trees.roots, nodes = np.append(self.trees.roots, roots), roots
        batch_size = max(
            MAX_CANDIDATES * self.n_groups // max(len(self.features), 1), 1
        )
        for _ in range(max_depth):
            if len(nodes):
                node_batches = np.split(
                    nodes, range(batch_size, len(nodes), batch_size)
                )
                nodes = np.concatenate([self._split(batch) for batch in node_batches])

    def _split(self, nodes: np.ndarray) -> np.ndarray:
        """Split consecutive nodes where the gain is positive, and return their children."""
        feature_groups = np.zeros(self.features.max(initial=0) + 1, np.int16)
        feature_groups[self.features] = (
            self.chance.permutation(len(self.features)) % self.n_groups
        )
        node_groups = self.chance.integers(self.n_groups, size=len(nodes))
        histogram_fn = partial(
            _build_histogram,
            self.trees,
            self.amounts,
            nodes[0],
            node_groups,
            feature_groups,
        )
        evaluator = _SplitEvaluator(
            len(nodes), len(feature_groups) * BINS, self.penalty, self.step
        )
        n_shards = math.ceil(self.blocks.getNumPartitions() / TASKS_PER_SHARD)
        partial_histograms = self.blocks.map(histogram_fn).mapPartitions(
            partial(_shard_histograms, n_shards)
        )
        shards = (
            partial_histograms.partitionBy(n_shards, int)
            .values()
            .mapPartitions(_merged)
        )
        keys, right_stats, totals = evaluator.choose(shards)

        node_feature_keys, bins = np.divmod(keys, BINS)
        node_indices, features = np.divmod(node_feature_keys, len(feature_groups))
        trees = self.trees
        split_nodes = nodes[node_indices]
        child_values = np.column_stack(
            [
                evaluator.value(totals[:, node_indices] - right_stats),
                evaluator.value(right_stats),
            ]
        )
        children = trees.add_leaves(child_values.ravel())
        trees.value[nodes] = evaluator.value(totals)
        trees.feature[split_nodes], trees.bin[split_nodes] = features, bins
        trees.lower[split_nodes] = children[::2]
        return children


def _merged(parts: Iterator[Sums]) -> Iterator[Sums]:
    """Merge a partition's histograms into one. Yield nothing for an empty partition."""
    if first := next(parts, None):
        yield reduce(Sums.merged, parts, first)


def _shard_histograms(
    n_shards: int, parts: Iterator[Sums]
) -> Iterator[tuple[int, Sums]]:
    for histogram in _merged(parts):
        yield from enumerate(histogram.shards(n_shards))


def _build_histogram(
    trees: Trees,
    amounts_of: Callable[[Block, np.ndarray], np.ndarray],
    first_node: int,
    groups: np.ndarray,
    group_of: np.ndarray,
    block: Block,
) -> Sums:
    """Sum a block's statistics by node, feature and bin. Bin 0 of feature 0 holds the node total."""
    entries = block.entries
    leaves = trees.leaves(block.entries)
    stats = amounts_of(block, leaves)
    entry_groups = group_of[entries.features]

    def iter_keyed_stats() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tree in range(-stats.shape[2], 0):
            node_indices = leaves[:, tree].astype(np.int64) - first_node
            tree_stats = stats[:, :, tree]
            is_active = (
                (node_indices >= 0) & (node_indices < len(groups)) & (tree_stats[1] > 0)
            )
            row_groups = np.where(
                is_active, groups.take(node_indices, mode="clip"), -1
            ).astype(np.int16)
            matches = np.flatnonzero(row_groups[entries.rows] == entry_groups)
            node_feature_keys = (
                node_indices[entries.rows[matches]] * len(group_of)
                + entries.features[matches]
            )
            yield node_feature_keys * BINS + entries.bins[matches], tree_stats[
                :, entries.rows[matches]
            ]
            yield node_indices[is_active] * len(group_of) * BINS, tree_stats[
                :, is_active
            ]

    return Sums.of(*map(np.hstack, zip(*iter_keyed_stats())))
