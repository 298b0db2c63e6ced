"""An encoder and the classifier trained on its features, saved and loaded as one model."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from versegate.functions.vectors import is_valid_vector
from versegate.models.classifiers import with_scores
from versegate.models.encoders import (
    DenseEncoder,
    Encoder,
    PooledEncoder,
    StoredEncodings,
)
from versegate.models.pretrained import PretrainedEncoder
from versegate.models.tfidf import HashedTfidf
from versegate.sources.notes import read_state_file, write_note

_ENCODERS = {
    cls.__name__: cls
    for cls in (HashedTfidf, PooledEncoder, PretrainedEncoder, StoredEncodings)
}


@dataclass(frozen=True)
class SongModel:
    """End-to-end model that encodes a song's text and classifies it."""

    encoder: Encoder
    classifier: PipelineModel

    def predict(self, songs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``prediction`` and ``score`` for the songs that can be encoded."""
        return with_scores(self.classifier, self.encoder.features(songs))

    def predict_all(self, songs: DataFrame) -> DataFrame:
        """Like ``predict``, but keep songs that cannot be encoded, with null outputs.

        Invalid embeddings are replaced with zero vectors, so encoding and scoring take one pass.
        """
        if not isinstance(self.encoder, DenseEncoder):
            return self.predict(songs)
        embedded_df = self.encoder.embed(songs)
        dimension = self.encoder.dimension
        flagged_df = embedded_df.withColumn(
            "_is_sound", is_valid_vector("embedding", dimension)
        )
        is_valid = col("_is_sound")
        zeros = array_repeat(lit(0.0), dimension)
        features = array_to_vector(when(is_valid, col("embedding")).otherwise(zeros))
        features_df = flagged_df.withColumn("features", features).drop("embedding")
        masked_outputs = {
            name: when(is_valid, col(name)) for name in ("prediction", "score")
        }
        return (
            with_scores(self.classifier, features_df)
            .withColumns(masked_outputs)
            .drop("_is_sound")
        )

    def save(self, folder: str) -> None:
        """Overwrite ``folder`` with the MLlib pipeline, then save the encoder inside it."""
        self.classifier.write().overwrite().save(folder)
        save_encoder(SparkSession.active(), self.encoder, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in ``folder``."""
        return cls(load_encoder(spark, folder), PipelineModel.load(folder))


def save_encoder(spark: SparkSession, encoder: Encoder, folder: str) -> None:
    """Save an encoder under ``folder``, overwriting any existing one."""
    metadata = {
        "kind": type(encoder).__name__,
        "settings": encoder.save(f"{folder}/encoder"),
    }
    write_note(spark, f"{folder}/encoder.json", metadata)


def load_encoder(spark: SparkSession, folder: str) -> Encoder:
    """Load an encoder written by ``save_encoder``."""
    metadata = read_state_file(spark, f"{folder}/encoder.json")
    if not metadata:
        raise FileNotFoundError(f"No completely saved model or features at {folder}.")
    return _ENCODERS[metadata["kind"]].load(
        spark, f"{folder}/encoder", **metadata["settings"]
    )
