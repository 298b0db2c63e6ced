"""Encoders that convert songs into feature vectors for classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex

from versegate.functions.vectors import (
    EMBEDDING_DIMENSION,
    MatrixFunction,
    l2_normalize_rows,
)
from versegate.operators.embeddings import as_features, flatten_encodings
from versegate.operators.pooling import (
    TOKEN_COUNTS,
    Pooling,
    TokenVectors,
    first_singular_vector,
)
from versegate.operators.terms import (
    inverse_document_frequencies,
    count_token_occurrences,
)
from versegate.sources.tables import read_table, spread, store
from versegate.sources.workspace import truncate_lineage

# The SIF parameter a: a token with this relative frequency in the corpus gets a weight of 0.5.
SIF_SMOOTHING = 0.001


class Encoder(ABC):
    """Base class for fitted or pretrained encoders that convert songs into features."""

    @abstractmethod
    def features(self, songs: DataFrame) -> DataFrame:
        """Return the encodable songs, with ``text`` replaced by the MLlib vector ``features``."""

    @abstractmethod
    def save(self, folder: str) -> dict:
        """Write the encoder's tables to ``folder`` and return its other settings as JSON values."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, **settings) -> Self:
        """Load an encoder written by ``save``."""


class DenseEncoder(Encoder):
    """An encoder whose features are dense embeddings of length ``dimension``."""

    dimension: int

    @abstractmethod
    def embed(self, songs: DataFrame) -> DataFrame:
        """Replace ``text`` with the unvalidated ``array<float>`` column ``embedding``."""

    def features(self, songs: DataFrame) -> DataFrame:
        return as_features(self.embed(songs), self.dimension)


@dataclass(frozen=True)
class StoredEncodings(DenseEncoder):
    """Precomputed nested output of an external sentence encoder, in a table keyed by ``song_id``.

    The IDs are only valid for the dataset the table was built from, so the path is not saved with
    the model. At scoring time, callers must supply the encodings table for their own songs.
    """

    path: str | None
    dimension: int = EMBEDDING_DIMENSION

    def embed(self, songs: DataFrame) -> DataFrame:
        if self.path is None:
            raise ValueError(
                "This model needs the path of the lyric_encodings of these songs."
            )
        embeddings = flatten_encodings(
            spread(read_table(songs.sparkSession, self.path))
        )
        return songs.drop("text").join(embeddings, "song_id", "left")

    def save(self, folder: str) -> dict:
        return {"dimension": self.dimension}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **settings) -> Self:
        return cls(None, settings["dimension"])


@dataclass(frozen=True)
class PooledEncoder(DenseEncoder):
    """An encoder that mean-pools a song's token vectors, with optional pre- and post-processing."""

    vectors: TokenVectors
    stop_words: Sequence[str] = ()
    # Whether out-of-vocabulary tokens count as zero vectors. If not, a song with no in-vocabulary
    # tokens gets a null embedding.
    unknown_as_zero: bool = False
    # A unit vector to project out of every embedding.
    without_direction: Sequence[float] | None = None
    unit_length: bool = False

    @property
    def dimension(self) -> int:
        return self.vectors.dimension

    def embed(self, songs: DataFrame) -> DataFrame:
        return self.embed_with_counts(songs).drop(*TOKEN_COUNTS)

    def embed_with_counts(
        self, songs: DataFrame, element_type: str = "float"
    ) -> DataFrame:
        """Embed songs like ``embed``, but keep the token counts from ``TokenVectors.pool``."""
        postprocess = partial(_finish, self.without_direction, self.unit_length)
        return self._pool(songs, postprocess, element_type).withColumnRenamed(
            "pooled", "embedding"
        )

    def split_off_direction(self, songs: DataFrame) -> DataFrame:
        """Project ``without_direction`` out of each song's ``embedding``.

        ``removed`` holds the magnitude of the removed component. Songs with no in-vocabulary
        tokens are dropped.
        """
        direction = np.array(self.without_direction or [0.0] * self.dimension)

        def decompose(means: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.abs(means @ direction), _finish(direction, False, means)]
            )

        pooled_df = self._pool(songs, decompose, "double")
        return pooled_df.filter(col("n_known") > 0).select(
            *songs.drop("text").columns,
            col("pooled")[0].alias("removed"),
            F.slice("pooled", 2, self.dimension).alias("embedding"),
        )

    def save(self, folder: str) -> dict:
        store(self.vectors.table, folder)
        return {**vars(self), "vectors": {"dimension": self.dimension}}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **settings) -> Self:
        return cls(
            TokenVectors(read_table(spark, folder), **settings.pop("vectors")),
            **settings,
        )

    def _pool(
        self, songs: DataFrame, postprocess: MatrixFunction, element_type: str
    ) -> DataFrame:
        pooling = Pooling(
            stop_words=self.stop_words,
            unknown_as_zero=self.unknown_as_zero,
            finish=postprocess,
            number_type=element_type,
        )
        return self.vectors.pool(songs, pooling)


def fit_inverse_frequency_encoder(
    train_df: DataFrame, vectors: TokenVectors
) -> PooledEncoder:
    """Fit an encoder that weights a token of relative training frequency p by a / (a + p)."""
    token_counts = truncate_lineage(count_token_occurrences(train_df))
    frequency = coalesce(col("n") / token_counts.agg(F.sum("n")).first()[0], lit(0.0))
    weight = (SIF_SMOOTHING / (SIF_SMOOTHING + frequency)).alias("weight")
    weighted_vectors = vectors.table.join(token_counts, "token", "left").select(
        "token", "vector", weight
    )
    return PooledEncoder(replace(vectors, table=weighted_vectors))


def fit_sif_encoder(train_df: DataFrame, vectors: TokenVectors) -> PooledEncoder:
    """Fit an inverse-frequency encoder that removes the training embeddings' common component.

    This is the smooth inverse frequency (SIF) embedding of Arora, Liang and Ma (ICLR 2017).
    """
    encoder = fit_inverse_frequency_encoder(train_df, vectors)
    direction = first_singular_vector(
        encoder.embed(train_df.select("text")), "embedding"
    )
    return replace(
        encoder, without_direction=None if direction is None else direction.tolist()
    )


def fit_random_projection_encoder(
    train_df: DataFrame, stop_words: Sequence[str]
) -> PooledEncoder:
    """Fit an L2-normalised random projection of TF-IDF vectors, with no pretrained weights.

    Each term maps to a fixed vector: the 512 bits of its SHA-512 hash, read as +1 and -1. Random
    sign projections preserve cosine similarity (Achlioptas, 2003), here with a standard deviation
    of 0.044.
    """
    term_idfs = inverse_document_frequencies(train_df, stop_words).filter(
        col("idf") > 0
    )
    token_weights = term_idfs.select(
        col("term").alias("token"), col("idf").alias("weight")
    )
    vector_table = truncate_lineage(token_weights).withColumn(
        "vector", unhex(sha2("token", 512))
    )
    return PooledEncoder(
        TokenVectors(vector_table), unknown_as_zero=True, unit_length=True
    )


def _finish(
    direction: Sequence[float] | None, unit_length: bool, means: np.ndarray
) -> np.ndarray:
    if direction is not None:
        means = means - np.outer((means * direction).sum(axis=1), direction)
    return np.nan_to_num(l2_normalize_rows(means)) if unit_length else means
