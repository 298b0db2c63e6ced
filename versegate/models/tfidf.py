"""Sparse hashed TF-IDF features, whose dimension is independent of the vocabulary size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import DataFrame, SparkSession

from versegate.models.encoders import Encoder
from versegate.operators.layout import cached
from versegate.operators.terms import MIN_DOCUMENT_FREQUENCY, with_terms

N_BUCKETS = 20_000


def hash_term_counts(songs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace ``text`` with ``counts``, a sparse vector of term counts per hash bucket."""
    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=N_BUCKETS)
    return hashing_tf.transform(with_terms(songs, stop_words)).drop("terms")


@dataclass(frozen=True)
class HashedTfidf(Encoder):
    """Encoder that scales hashed term counts by each bucket's IDF, without normalisation."""

    stop_words: Sequence[str]
    idf: IDFModel

    @classmethod
    def fit(cls, counts_df: DataFrame, stop_words: Sequence[str]) -> Self:
        """Fit IDF weights on the output of ``hash_term_counts``.

        Empty input is treated as a single empty document, so every weight is 0.
        """
        if counts_df.isEmpty():
            counts_df = hash_term_counts(
                counts_df.sparkSession.sql("SELECT '' AS text"), stop_words
            )
        idf = IDF(
            inputCol="counts", outputCol="features", minDocFreq=MIN_DOCUMENT_FREQUENCY
        )
        return cls(stop_words, idf.fit(counts_df))

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Replace ``counts`` from ``hash_term_counts`` with IDF-weighted ``features``."""
        return self.idf.transform(counts_df).drop("counts")

    def features(self, songs: DataFrame) -> DataFrame:
        return self.weigh(hash_term_counts(songs, self.stop_words))

    def save(self, folder: str) -> dict:
        self.idf.write().overwrite().save(folder)
        return {"stop_words": self.stop_words}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **settings) -> Self:
        return cls(idf=IDFModel.load(folder), **settings)


@contextmanager
def fitted_tfidf(
    train: DataFrame, stop_words: Sequence[str]
) -> Iterator[tuple[HashedTfidf, DataFrame]]:
    """Yield an encoder fitted on ``train``, and the training features.

    Term counts are cached for the duration of the context, so texts are tokenised only once.
    """
    with cached(
        hash_term_counts(train.select("text", "label"), stop_words)
    ) as counts_df:
        encoder = HashedTfidf.fit(counts_df, stop_words)
        yield encoder, encoder.weigh(counts_df)
