"""Validate encoder embeddings and convert them to classifier features."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count

from versegate.functions.annotations import first_embedding
from versegate.functions.vectors import EMBEDDING_DIMENSION, is_valid_vector

NO_VECTOR = -1


def flatten_encodings(encodings: DataFrame) -> DataFrame:
    """Extract ``song_id`` and the first sentence's ``embedding``, without validation."""
    return encodings.select("song_id", first_embedding().alias("embedding"))


def audit_dimensions(
    songs: DataFrame, encodings: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Count songs per split, label and vector length. Shuffles the lengths, not the vectors."""
    lengths = encodings.select(
        "song_id", array_size(first_embedding()).alias("dimension")
    )
    joined = songs.join(lengths, "song_id", "left").fillna(NO_VECTOR, ["dimension"])
    counts = joined.groupBy("split", "label", "dimension").agg(
        count("*").alias("n_songs")
    )
    return counts.withColumn("accepted", col("dimension") == dimension)


def filter_valid_embeddings(
    embeddings: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Keep rows whose ``embedding`` consists of exactly ``dimension`` finite values."""
    return embeddings.filter(is_valid_vector("embedding", dimension))


def as_features(
    embeddings: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Convert ``embedding`` to the MLlib vector ``features``, dropping invalid embeddings."""
    valid_df = filter_valid_embeddings(embeddings, dimension)
    return valid_df.withColumn("features", array_to_vector(col("embedding"))).drop(
        "embedding"
    )
