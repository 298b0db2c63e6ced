"""Train MLlib's multilayer perceptron on large datasets.

MLlib multiplies float64 matrices in Java unless a native library is installed. This module caches
the rows as float32 blocks and multiplies them with NumPy. The architecture, seeded initial weights,
loss, optimiser and resulting model match MLlib's. Every pass reads the full training set.
"""

import itertools
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    floor,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType

from versegate.functions.vectors import to_matrix
from versegate.models.descent import descend

# Sized so that a block's activations fit in the CPU cache.
BLOCK_ROWS = 512
# Gradients are summed in slices, so each reduce task receives about this many gradients' worth.
MERGE_FAN_IN = 16
# Up to this many gradient values (600 KB), collecting them is faster than starting a second stage.
MAX_FETCHED_NUMBERS = 150_000


class Perceptron(MultilayerPerceptronClassifier):
    """Multilayer perceptron estimator for large training sets, with the same params as MLlib's.

    Features may be MLlib vectors or plain arrays.
    """

    def fit_in_tasks(
        self, dataset: DataFrame, n_partitions: int
    ) -> MultilayerPerceptronClassificationModel:
        """Repartition a stored dataset evenly into ``n_partitions`` and fit on it.

        Shuffles whole blocks, since individual rows would be sorted first and sent as doubles.
        Row order within each partition must be deterministic, as it is when reading from files.
        """
        if self.getSolver() != "l-bfgs":
            return self.fit(dataset.repartition(n_partitions))
        return self._fit_packed(
            _repartition_round_robin(self._pack(dataset), n_partitions)
        )

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        if self.getSolver() == "l-bfgs":
            return self._fit_packed(self._pack(dataset))
        if self._has_arrays(dataset):
            features_col = self.getFeaturesCol()
            dataset = dataset.withColumn(
                features_col, array_to_vector(col(features_col))
            )
        return super()._fit(dataset)

    def _has_arrays(self, dataset: DataFrame) -> bool:
        return isinstance(dataset.schema[self.getFeaturesCol()].dataType, ArrayType)

    def _pack(self, dataset: DataFrame) -> DataFrame:
        features = col(self.getFeaturesCol())
        if not self._has_arrays(dataset):
            features = vector_to_array(features, "float32")
        train_df = dataset.select(features.cast("array<float>"), self.getLabelCol())
        return train_df.mapInArrow(
            partial(_serialise_blocks, self.getLayers()[0]),
            "block binary, place bigint",
        )

    def _fit_packed(
        self, blocks_df: DataFrame
    ) -> MultilayerPerceptronClassificationModel:
        """Fit on blocks cached across passes. Lost partitions are recomputed from lineage."""
        spark = blocks_df.sparkSession
        blocks = blocks_df.rdd.map(operator.itemgetter(0)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            loss_fn = partial(_compute_loss_and_gradient, blocks, self.getLayers())
            initial_weights = self._model(spark).weights.toArray()
            weights = descend(
                loss_fn, initial_weights, self.getMaxIter(), self.getTol()
            )
        finally:
            blocks.unpersist()
        return self._model(spark, initialWeights=Vectors.dense(weights))

    def _model(
        self, spark: SparkSession, **changes
    ) -> MultilayerPerceptronClassificationModel:
        """Build a model with its initial weights. MLlib requires a fit, so run zero iterations."""
        params = {param.name: value for param, value in self.extractParamMap().items()}
        zeros = array_to_vector(array_repeat(lit(0.0), self.getLayers()[0]))
        dummy_df = spark.range(1, numPartitions=1).select(
            zeros.alias(self.getFeaturesCol()), col("id").alias(self.getLabelCol())
        )
        model = MultilayerPerceptronClassifier(**params | changes | {"maxIter": 0}).fit(
            dummy_df
        )
        model.clear(model.initialWeights)
        model.set(model.maxIter, self.getMaxIter())
        return model


def class_probability(
    model: MultilayerPerceptronClassificationModel, label: int
) -> Column:
    """Return the predicted probability of class ``label``, in double precision to match MLlib.

    Each row is multiplied separately, so its score never depends on the other rows in its batch.
    """
    network = _unpack_weights(model.getLayers(), model.weights.toArray())

    def predict_batch(vectors: pa.Array) -> pa.Array:
        features = to_matrix(vectors)[:, None, :]
        blocks = np.split(features, range(BLOCK_ROWS, len(features), BLOCK_ROWS))
        return pa.array(
            np.concatenate(
                [
                    _predict_probabilities(network, block)[:, 0, label]
                    for block in blocks
                ]
            )
        )

    return arrow_udf(predict_batch, "double")(
        vector_to_array(col(model.getFeaturesCol()))
    )


def _predict_probabilities(network: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    logits = (
        reduce(_sigmoid_activations, network[:-1], inputs) @ network[-1][:-1]
        + network[-1][-1]
    )
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _serialise_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield serialised matrices with their index. Each row is a song's features, then its label."""
    block_indices = itertools.count()
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            vectors, labels = batch.slice(start, BLOCK_ROWS).columns
            block = np.column_stack(
                [to_matrix(vectors), labels.to_numpy().astype(np.float32)]
            )
            if block.shape[1] != width + 1:
                raise ValueError(
                    f"The first layer takes {width} numbers, not {len(vectors[0])}."
                )
            yield pa.record_batch(
                {"block": [block.tobytes()], "place": [next(block_indices)]}
            )


def _repartition_round_robin(blocks_df: DataFrame, n_partitions: int) -> DataFrame:
    """Distribute blocks round-robin, starting the input partitions at evenly spaced offsets."""
    stride = n_partitions / max(blocks_df.rdd.getNumPartitions(), 1)
    position = floor(spark_partition_id() * stride) + col("place")
    return blocks_df.withColumn(
        "task", (position % n_partitions).cast("int")
    ).repartitionById(n_partitions, "task")


def _compute_loss_and_gradient(
    blocks: RDD, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient.

    Partial gradients are summed on the executors unless they are few and small enough to collect.
    """
    n_partitions = blocks.getNumPartitions()
    n_slices = math.ceil(n_partitions / MERGE_FAN_IN)
    broadcast_weights = blocks.context.broadcast(weights.astype(np.float32))
    try:
        partial_sums = blocks.mapPartitions(
            partial(_compute_partition_gradient, layers, broadcast_weights, n_slices)
        )
        if n_slices == 1 and n_partitions * len(weights) <= MAX_FETCHED_NUMBERS:
            sums = dict(_sum_gradient_slices(partial_sums.collect()))
        else:
            sums = (
                partial_sums.partitionBy(n_slices, int)
                .mapPartitions(_sum_gradient_slices)
                .collectAsMap()
            )
    finally:
        broadcast_weights.destroy()
    *slices, (total_loss, n_rows) = (sums[index] for index in sorted(sums))
    return total_loss / n_rows, np.concatenate(slices) / n_rows


def _compute_partition_gradient(
    layers: Sequence[int], weights: Broadcast, n_slices: int, blocks: Iterator[bytes]
) -> Iterator[tuple[int, np.ndarray]]:
    """Return a partition's indexed gradient slices, followed by its total loss and row count."""
    network = _unpack_weights(layers, weights.value)
    gradient = np.zeros_like(weights.value)
    totals = np.zeros(2)
    layer_gradients = _unpack_weights(layers, gradient)
    for block in blocks:
        rows = np.frombuffer(block, np.float32).reshape(-1, layers[0] + 1)
        totals += _backpropagate(
            network, layer_gradients, rows[:, :-1], rows[:, -1].astype(int)
        ), len(rows)
    return enumerate([*np.array_split(gradient, n_slices), totals])


def _sum_gradient_slices(
    parts: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum slices by index, accumulating in float64 so arrival order barely affects the result."""
    sums, dtypes = {}, {}
    for index, part in parts:
        sums[index], dtypes[index] = (
            sums.get(index, 0) + part.astype(np.float64),
            part.dtype,
        )
    return ((index, total.astype(dtypes[index])) for index, total in sums.items())


def _unpack_weights(layers: Sequence[int], numbers: np.ndarray) -> list[np.ndarray]:
    """Return per-layer views of MLlib's flat weights: one row per input, then a row of biases."""
    sizes = [
        (n_inputs + 1) * n_outputs for n_inputs, n_outputs in zip(layers, layers[1:])
    ]
    chunks = np.split(numbers, np.cumsum(sizes)[:-1])
    return [
        chunk.reshape(-1, n_outputs) for chunk, n_outputs in zip(chunks, layers[1:])
    ]


def _backpropagate(
    network: list[np.ndarray],
    layer_gradients: list[np.ndarray],
    features: np.ndarray,
    labels: np.ndarray,
) -> float:
    """Accumulate a block's gradients into ``layer_gradients`` and return its total loss."""
    inputs = [features]
    label_indices = (np.arange(len(labels)), labels)
    for layer in network[:-1]:
        inputs.append(_sigmoid_activations(inputs[-1], layer))
    logits = (inputs[-1] @ network[-1][:-1] + network[-1][-1]).astype(np.float64)
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    deltas = np.exp(log_probs)
    deltas[label_indices] -= 1
    # Round tiny values to zero to avoid subnormal products, which are much slower on CPUs.
    deltas = deltas.round(15).astype(np.float32)
    for layer, gradient, layer_input in reversed(
        [*zip(network, layer_gradients, inputs)]
    ):
        gradient[:-1] += layer_input.T @ deltas
        gradient[-1] += deltas.sum(axis=0)
        if layer_input is not features:
            deltas = deltas @ layer[:-1].T
            deltas *= layer_input
            deltas *= np.subtract(1, layer_input, out=layer_input)
    return -log_probs[label_indices].sum()


def _sigmoid_activations(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """Compute a hidden layer's sigmoid in place, as (1 + tanh(x / 2)) / 2 to avoid overflow."""
    outputs = inputs @ layer[:-1]
    outputs += layer[-1]
    outputs *= 0.5
    np.tanh(outputs, out=outputs)
    outputs += 1
    outputs *= 0.5
    return outputs
