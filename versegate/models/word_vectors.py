"""Word2Vec embeddings trained on the corpus."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from versegate.functions.hashing import SEED
from versegate.models.encoders import PooledEncoder
from versegate.operators.layout import cached
from versegate.operators.pooling import TokenVectors
from versegate.operators.terms import MIN_OCCURRENCES, with_terms
from versegate.sources.workspace import truncate_lineage

log = logging.getLogger(__name__)

# Partitions train independently and the results are averaged, so each needs enough tokens.
MIN_PARTITIONS = 4
TERMS_PER_PARTITION = 5_000_000
# MLlib's limit on vocabulary size * vector size. Each task holds two copies, 2 GB at this limit.
MAX_WEIGHT_COUNT = 2**31 // 8 - 1


class SkipGram(NamedTuple):
    """Word2Vec hyperparameters. If unset, ``partitions`` is derived from the corpus size."""

    size: int = 128
    window: int = 5
    passes: int = 1
    min_count: int = MIN_OCCURRENCES
    partitions: int | None = None


def train_word_vectors(
    train: DataFrame, stop_words: Sequence[str], settings: SkipGram = SkipGram()
) -> DataFrame:
    """Return ``token``, its count ``n`` and its skip-gram ``vector`` for each frequent term.

    The vocabulary size is checked before training; raises ValueError if it is too large for a task.
    """
    if not all(value > 0 for value in settings if value is not None):
        raise ValueError(
            f"All word vector settings must be positive, but they are {settings}."
        )
    with cached(with_terms(train.select("text"), stop_words)) as songs:
        tokens = songs.select(explode("terms").alias("token"))
        counts = tokens.groupBy("token").agg(count("*").alias("n"))
        vocabulary = truncate_lineage(counts.filter(col("n") >= settings.min_count))
        vocab_size, n_tokens = vocabulary.agg(count("*"), F.sum("n")).first()
        if not vocab_size:
            log.warning("No term is frequent enough to learn a vector for it")
            return vocabulary.withColumn("vector", lit(None).cast("array<float>"))
        if vocab_size * settings.size >= MAX_WEIGHT_COUNT:
            raise ValueError(
                f"{vocab_size} terms of {settings.size} numbers each do not fit into a task."
                " Raise the minimum count or lower the size."
            )
        default_partitions = max(
            MIN_PARTITIONS, math.ceil(n_tokens / TERMS_PER_PARTITION)
        )
        model = Word2Vec(
            inputCol="terms",
            vectorSize=settings.size,
            windowSize=settings.window,
            maxIter=settings.passes,
            minCount=settings.min_count,
            numPartitions=settings.partitions or default_partitions,
            seed=SEED,
        ).fit(songs)
    vectors = model.getVectors().withColumnRenamed("word", "token")
    float_array = vector_to_array(col("vector"), "float32")
    return truncate_lineage(
        vocabulary.join(vectors, "token").withColumn("vector", float_array)
    )


def build_word_vector_encoder(
    word_vectors: DataFrame, stop_words: Sequence[str], settings: SkipGram = SkipGram()
) -> PooledEncoder:
    """Build a mean-pooling encoder; unknown terms and songs without terms map to zero vectors."""
    vectors = TokenVectors(word_vectors.select("token", "vector"), settings.size)
    return PooledEncoder(vectors, stop_words, unknown_as_zero=True)
