"""A random forest and gradient-boosted trees for sparse, non-negative features such as TF-IDF.

Both are MLlib estimators with MLlib's parameter names, and their model can be saved in a pipeline.
Random sampling depends only on the seed and the row contents, not on partitioning.
"""

import math
import pickle
from abc import abstractmethod
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, avg, col, inline, lit, xxhash64

from versegate.functions.hashing import SEED
from versegate.functions.labels import as_prediction
from versegate.functions.vectors import sigmoid
from versegate.models.tree_growing import (
    Block,
    Entries,
    TreeGrower,
    Trees,
    sparse_entries,
)
from versegate.operators.layout import with_column_computed_once

BLOCK_ROWS = 4096
LEAF_PENALTY = 1.0

# Poisson(1) CDF: the probability that a row occurs at most 0, 1, 2... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
# Gradients are rounded to multiples of this, so that their sums are exact in any order.
_QUANTISATION_STEP = 2.0**-16


class TreeModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Tree ensemble model that computes ``score`` and ``prediction`` from ``features``."""

    nodes = Param(Params._dummy(), "nodes", "the arrays of the trees, as lists")
    logOdds = Param(
        Params._dummy(), "logOdds", "whether leaves sum to log odds or are averaged"
    )

    @classmethod
    def of(cls, trees: Trees, log_odds: bool) -> "TreeModel":
        """Create a model from fitted trees."""
        nodes = {name: array.tolist() for name, array in vars(trees).items()}
        return cls()._set(nodes=nodes, logOdds=log_odds)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes = self.getOrDefault(self.nodes)
        log_odds = self.getOrDefault(self.logOdds)
        trees = Trees(**{name: np.array(values) for name, values in nodes.items()})

        def score_batch(vectors: pa.Array) -> pa.Array:
            blocks = (
                vectors.slice(start, BLOCK_ROWS)
                for start in range(0, len(vectors), BLOCK_ROWS)
            )
            values = trees.value[
                np.vstack([trees.leaves(Entries.of(block)) for block in blocks])
            ]
            return pa.array(
                sigmoid(values.sum(axis=1)) if log_odds else values.mean(axis=1)
            )

        scores = arrow_udf(score_batch, "double")(sparse_entries("features"))
        scored = with_column_computed_once(dataset, "score", scores)
        return scored.withColumn("prediction", as_prediction(col("score") > 0.5))


class _TreeEstimator(Estimator):
    def __init__(self, depth: int, seed: int):
        super().__init__()
        self._depth, self._seed = depth, seed

    def _fit(self, dataset: DataFrame) -> TreeModel:
        """Train on array blocks cached across passes; lost partitions are recomputed."""
        songs = dataset.select(sparse_entries("features").alias("entries"), "label")
        entries = songs.select(inline(arrays_zip("entries.indices", "entries.values")))
        features = (
            entries.filter("values > 0")
            .select("indices")
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        hashed = songs.withColumn("hash", xxhash64(lit(self._seed), "entries", "label"))
        blocks = hashed.mapInArrow(_serialise_blocks, "block binary").rdd.map(
            lambda r: pickle.loads(r[0])
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._grow(
                blocks, np.sort(features), dataset.agg(avg("label")).first()[0]
            )
        finally:
            blocks.unpersist()

    @abstractmethod
    def _grow(
        self, blocks: RDD, features: np.ndarray, positive_rate: float
    ) -> TreeModel: ...


class RandomForest(_TreeEstimator):
    """Random forest with bootstrap sampling, Gini gain and sqrt(n_features) candidates per node."""

    def __init__(self, numTrees: int = 100, maxDepth: int = 10, seed: int = SEED):
        super().__init__(maxDepth, seed)
        self._n_trees = numTrees

    def _grow(
        self, blocks: RDD, features: np.ndarray, positive_rate: float
    ) -> TreeModel:
        trees = Trees.empty()
        rng = np.random.default_rng(self._seed)
        multipliers = rng.integers(
            2**64, size=self._n_trees, dtype=np.uint64
        ) | np.uint64(1)
        stats_fn = partial(_bootstrap, multipliers)
        n_groups = max(math.isqrt(len(features)), 1)
        TreeGrower(blocks, trees, stats_fn, features, rng, n_groups).grow(
            self._n_trees, self._depth
        )
        return TreeModel.of(trees, log_odds=False)


class BoostedTrees(_TreeEstimator):
    """Gradient-boosted trees, each taking a Newton step on the ensemble's logistic loss."""

    def __init__(
        self,
        maxIter: int = 50,
        maxDepth: int = 5,
        stepSize: float = 0.1,
        seed: int = SEED,
    ):
        super().__init__(maxDepth, seed)
        self._n_trees, self._step = maxIter, stepSize

    def _grow(
        self, blocks: RDD, features: np.ndarray, positive_rate: float
    ) -> TreeModel:
        trees = Trees.empty()
        rng = np.random.default_rng(self._seed)
        prior = np.clip([positive_rate], _QUANTISATION_STEP, 1 - _QUANTISATION_STEP)
        trees.roots = trees.add_leaves(np.log(prior / (1 - prior)))
        stats_fn = partial(_gradients, trees)
        grower = TreeGrower(
            blocks, trees, stats_fn, features, rng, 1, LEAF_PENALTY, self._step
        )
        for _ in range(self._n_trees):
            grower.grow(1, self._depth)
        return TreeModel.of(trees, log_odds=True)


def _serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            vectors, labels, hashes = batch.slice(start, BLOCK_ROWS).columns
            block = Block(
                Entries.of(vectors),
                labels.to_numpy(),
                hashes.to_numpy().view(np.uint64),
            )
            yield pa.record_batch({"block": [cloudpickle.dumps(block)]})


def _bootstrap(multipliers: np.ndarray, block: Block, leaves: np.ndarray) -> np.ndarray:
    """Return the weighted label and the Poisson bootstrap weight for each row and tree."""
    weights = _POISSON_CDF.searchsorted(block.hashes[:, None] * multipliers / 2.0**64)
    return np.array([weights * block.labels[:, None], weights], float)


def _gradients(trees: Trees, block: Block, leaves: np.ndarray) -> np.ndarray:
    """Return the negative gradient and Hessian of the log loss, excluding the tree being grown."""
    probs = sigmoid(trees.value[leaves[:, :-1]].sum(axis=1, keepdims=True))
    grad_hess = [
        block.labels[:, None] - probs,
        np.maximum(probs * (1 - probs), _QUANTISATION_STEP),
    ]
    return np.round(np.array(grad_hess) / _QUANTISATION_STEP) * _QUANTISATION_STEP
