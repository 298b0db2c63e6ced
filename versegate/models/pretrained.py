"""Run user-supplied pretrained transformers on the executors with ONNX Runtime.

A model is a folder with ``model.onnx`` and ``tokenizer.json``. A classifier also has a
``config.json`` whose ``id2label`` names its classes, and an entailment model may set its
``hypothesis_template`` there. The packages ``onnxruntime`` and ``tokenizers`` must be installed on
the executors.

Texts longer than the model's input are split into windows, and inference runs on every window.
Python only tokenises and calls the model. Spark distributes a long text's windows across tasks and
aggregates their outputs.
"""

import json
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from versegate.functions.hashing import text_digest
from versegate.functions.labels import argmax_name
from versegate.functions.text import MODEL_INPUT_TOKENS
from versegate.functions.vectors import EMBEDDING_DIMENSION, to_list_array
from versegate.models.encoders import DenseEncoder
from versegate.operators.layout import with_column_computed_once
from versegate.sources import filesystem
from versegate.sources.workspace import distribute_file

HYPOTHESIS = "This example is {}."
SONGS_PER_BATCH = 256
WINDOWS_PER_RUN = 16
# Limit for models with per-token outputs: larger calls overflow the CPU cache.
TOKENS_PER_CALL = 768
# A text counts as long above this many characters per model input token (about two windows).
LONG_CHARS_PER_TOKEN = 8

_INPUT_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "type_ids": pa.list_(pa.int32())})
_WINDOW_TYPE = pa.struct({"length": pa.int32(), "inputs": pa.list_(_INPUT_TYPE)})
_OUTPUT_TYPE = pa.struct(
    {"length": pa.int32(), "outputs": pa.list_(pa.list_(pa.float32()))}
)

WindowAggregator = Callable[[Column], Column]


@dataclass(frozen=True)
class PretrainedEncoder(DenseEncoder):
    """Encoder that uses a model's first output as the embedding, mean-pooling per-token vectors."""

    folder: str
    dimension: int = EMBEDDING_DIMENSION
    max_tokens: int = MODEL_INPUT_TOKENS

    def embed(self, songs: DataFrame) -> DataFrame:
        network = _distribute_model(songs.sparkSession, self.folder, self.max_tokens)
        return _with_model_output(songs, "embedding", network, _mean_output)

    def save(self, folder: str) -> dict:
        return {"model": asdict(self)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **settings) -> Self:
        return cls(**settings["model"])


@dataclass(frozen=True)
class PretrainedClassifier:
    """A sequence classifier or, given ``candidate_labels``, an entailment model used zero-shot."""

    folder: str
    candidate_labels: Sequence[str] = ()
    max_tokens: int = MODEL_INPUT_TOKENS

    def annotate(self, songs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``annotations``: the top class and every class's probability.

        The rules in ``operators.decisions`` consume these annotations.
        """
        classes, network, aggregate_fn = self._prepared
        probabilities = col("annotations")
        metadata = map_from_arrays(lit(classes), probabilities.cast("array<string>"))
        top_class = argmax_name(classes, probabilities)
        annotation = struct(top_class.alias("result"), metadata.alias("metadata"))
        scored_df = _with_model_output(songs, "annotations", network, aggregate_fn)
        return scored_df.withColumn("annotations", array(annotation))

    @cached_property
    def _prepared(self) -> tuple[list[str], "_Network", WindowAggregator]:
        """The class names, network and window aggregator.

        Cached so that the model is distributed and loaded only once across batches.
        """
        spark = SparkSession.active()
        filesystem.require_exists(spark, f"{self.folder}/config.json", "Model file")
        config = json.loads(
            filesystem.read_small_file(spark, f"{self.folder}/config.json")
        )
        classes = [
            config["id2label"][str(index)] for index in range(len(config["id2label"]))
        ]
        hypotheses = []
        if self.candidate_labels:
            entailment_index = [name.lower() for name in classes].index("entailment")
            classes = list(self.candidate_labels)
            template = config.get("hypothesis_template", HYPOTHESIS)
            hypotheses = [template.format(name) for name in classes]
            aggregate_fn = partial(_zero_shot_scores, entailment_index)
        elif config.get("problem_type") == "multi_label_classification":
            aggregate_fn = _multilabel_scores
        else:
            aggregate_fn = _multiclass_scores
        return (
            classes,
            _distribute_model(spark, self.folder, self.max_tokens, *hypotheses),
            aggregate_fn,
        )


@dataclass(frozen=True)
class _Network:
    """An ONNX model and its tokenizer, referenced by their ``SparkFiles`` names.

    Each window has one input per hypothesis (or a single input if there are no hypotheses), and
    produces one output per input.
    """

    model: str
    tokenizer: str
    max_tokens: int
    hypotheses: Sequence[str]

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Tokenise each text and split it into windows that fit the model's input."""
        tokenizer, _ = self._loaded()
        encode = partial(tokenizer.encode, add_special_tokens=False)
        encoded_hypotheses = [encode(hypothesis) for hypothesis in self.hypotheses]
        n_special = tokenizer.num_special_tokens_to_add(bool(encoded_hypotheses))
        window_size = (
            self.max_tokens - n_special - max(map(len, encoded_hypotheses), default=0)
        )

        def build_window(encoding) -> tuple:
            sequences = [
                tokenizer.post_process(encoding, pair)
                for pair in encoded_hypotheses or [None]
            ]
            return max(len(sequences[0]), 1), [
                (seq.ids, seq.type_ids) for seq in sequences
            ]

        def split_into_windows(text: str) -> list[tuple]:
            encoding = encode(text)
            encoding.truncate(window_size)
            return [build_window(chunk) for chunk in (encoding, *encoding.overflowing)]

        return pa.array(
            [split_into_windows(text) for text in texts.to_pylist()],
            pa.list_(_WINDOW_TYPE),
        )

    def run(self, windows: pa.ListArray) -> pa.ListArray:
        """Run inference on each list of windows and return the per-window outputs."""
        _, session = self._loaded()
        lengths, window_inputs = windows.flatten().flatten()
        inputs = window_inputs.flatten()
        # Batch inputs of similar length together to minimise padding.
        order = np.argsort(
            inputs.field("ids").value_lengths().to_numpy(), kind="stable"
        )
        batch_indices = (
            order[start : start + WINDOWS_PER_RUN]
            for start in range(0, len(order), WINDOWS_PER_RUN)
        )
        outputs = np.concatenate(
            [_run_inference(session, inputs.take(indices)) for indices in batch_indices]
        )
        outputs = _regroup_by_offsets(
            window_inputs, to_list_array(outputs[np.argsort(order)].astype(np.float32))
        )
        window_outputs = pa.StructArray.from_arrays(
            [lengths, outputs], fields=list(_OUTPUT_TYPE)
        )
        return _regroup_by_offsets(windows, window_outputs)

    def _loaded(self) -> tuple:
        """Return the tokenizer and inference session, loading them once per Python worker."""
        import onnxruntime
        import tokenizers

        cache_key = uuid.uuid5(uuid.NAMESPACE_URL, f"{self.model}/{self.tokenizer}")
        if not (cache_entry := ModelCache.get(cache_key)):
            tokenizer = tokenizers.Tokenizer.from_file(SparkFiles.get(self.tokenizer))
            tokenizer.no_padding()
            tokenizer.no_truncation()
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", 1))
            cache_entry = tokenizer, onnxruntime.InferenceSession(
                SparkFiles.get(self.model), options
            )
            ModelCache.add(cache_key, cache_entry)
        return cache_entry


def _distribute_model(
    spark: SparkSession, folder: str, max_tokens: int, *hypotheses: str
) -> _Network:
    model_file = distribute_file(spark, f"{folder}/model.onnx", "Model file")
    tokenizer_file = distribute_file(spark, f"{folder}/tokenizer.json", "Model file")
    return _Network(model_file, tokenizer_file, max_tokens, hypotheses)


def _with_model_output(
    songs: DataFrame, output_col: str, network: _Network, aggregate_fn: WindowAggregator
) -> DataFrame:
    """Replace ``text`` with ``output_col``, the window outputs aggregated by ``aggregate_fn``.

    Long texts are exploded into one row per window, keyed by a digest that is stable across task
    retries. Short texts skip the shuffle, as an embedding costs more to shuffle than the text.
    """
    tokenise_udf = _make_batched_udf(network.cut, _WINDOW_TYPE)
    inference_udf = _make_batched_udf(network.run, _OUTPUT_TYPE)
    join_key, window_outputs_col, result_col = (
        f"column_{uuid.uuid4().hex}" for _ in range(3)
    )
    text = lower(coalesce("text", lit("")))
    is_long = F.length(text) > LONG_CHARS_PER_TOKEN * network.max_tokens

    def aggregate_windows(df: DataFrame) -> DataFrame:
        aggregated = aggregate_fn(col(window_outputs_col)).cast("array<float>")
        return with_column_computed_once(df, result_col, aggregated).drop(
            window_outputs_col
        )

    short_df = aggregate_windows(
        with_column_computed_once(
            songs.where(~is_long), window_outputs_col, inference_udf(tokenise_udf(text))
        )
    )

    keyed_df = songs.where(is_long).withColumn(join_key, text_digest(text))
    distinct_texts_df = keyed_df.select(join_key, text.alias("text")).distinct()
    windows_df = distinct_texts_df.select(
        join_key, posexplode(tokenise_udf("text")).alias("place", "window")
    )
    n_partitions = songs.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = windows_df.repartition(n_partitions, join_key, "place")
    outputs_df = repartitioned_df.withColumn(
        "answer", inference_udf(array("window"))[0]
    )
    ordered_outputs = sort_array(collect_list(struct("place", "answer")))["answer"]
    long_df = keyed_df.join(
        aggregate_windows(
            outputs_df.groupBy(join_key).agg(ordered_outputs.alias(window_outputs_col))
        ),
        join_key,
    )

    combined_df = short_df.unionByName(long_df.drop(join_key))
    return combined_df.withColumn(output_col, col(result_col)).drop(result_col, "text")


def _run_inference(session, inputs: pa.StructArray) -> np.ndarray:
    """Return one output vector per input, mean-pooling per-token outputs."""
    lengths = inputs.field("ids").value_lengths().to_numpy()
    attention_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    padded = np.zeros((3, *attention_mask.shape), np.int64)
    padded[0] = attention_mask
    padded[1:, attention_mask] = [
        field.flatten().to_numpy() for field in inputs.flatten()
    ]
    is_pooled = len(session.get_outputs()[0].shape) == 2
    batch_size = (
        len(inputs) if is_pooled else max(TOKENS_PER_CALL // attention_mask.shape[1], 1)
    )
    batches = (
        padded[:, start : start + batch_size]
        for start in range(0, len(inputs), batch_size)
    )
    return np.concatenate([_run_padded_batch(session, batch) for batch in batches])


def _run_padded_batch(session, padded: np.ndarray) -> np.ndarray:
    tensors = dict(zip(("attention_mask", "input_ids", "token_type_ids"), padded))
    feed = {
        model_input.name: tensors[model_input.name]
        for model_input in session.get_inputs()
    }
    output = session.run([session.get_outputs()[0].name], feed)[0]
    if output.ndim == 2:
        return output
    mask = tensors["attention_mask"].astype(output.dtype)
    return (mask[:, None] @ output)[:, 0] / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )


def _regroup_by_offsets(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], values)


def _make_batched_udf(
    batch_fn: Callable[[pa.Array], pa.ListArray], element_type: pa.DataType
) -> Callable:
    """Build an array-valued UDF that calls ``batch_fn`` on ``SONGS_PER_BATCH`` rows at a time."""

    def apply(batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch), SONGS_PER_BATCH)
        return pa.concat_arrays(
            [batch_fn(batch.slice(start, SONGS_PER_BATCH)) for start in starts]
        )

    return arrow_udf(apply, from_arrow_type(pa.list_(element_type)))


def _mean_output(answers: Column) -> Column:
    """Return the length-weighted mean of the window outputs. Most songs have a single window."""
    total_length = aggregate(
        answers["length"], lit(0.0), lambda acc, length: acc + length
    )

    def add_weighted_output(sums: Column, window: Column) -> Column:
        length = window["length"].cast("double")
        return zip_with(sums, window["outputs"][0], lambda acc, x: acc + length * x)

    first_output = answers[0]["outputs"][0]
    zeros = array_repeat(lit(0.0), size(first_output))
    mean = transform(
        aggregate(answers, zeros, add_weighted_output), lambda x: x / total_length
    )
    return when(size(answers) == 1, first_output).otherwise(mean)


def _multiclass_scores(answers: Column) -> Column:
    return transform(array(_mean_output(answers)), _softmax)[0]


def _multilabel_scores(answers: Column) -> Column:
    """Score each class independently as the sigmoid of its maximum logit across windows."""

    def elementwise_max(logits: Column, window: Column) -> Column:
        return zip_with(
            logits, window["outputs"][0], lambda left, right: greatest(left, right)
        )

    max_logits = aggregate(answers, answers[0]["outputs"][0], elementwise_max)
    return transform(max_logits, lambda logit: 1 / (1 + exp(-logit)))


def _zero_shot_scores(entailment: int, answers: Column) -> Column:
    """Return the label probabilities of the window where the first label scores highest."""

    def score_window(window: Column) -> Column:
        return _softmax(transform(window["outputs"], lambda logits: logits[entailment]))

    return array_max(transform(answers, score_window))


def _softmax(logits: Column) -> Column:
    def to_probability(logit: Column) -> Column:
        return 1 / aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - logit))

    return transform(logits, to_probability)
