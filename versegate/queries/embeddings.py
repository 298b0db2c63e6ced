"""Queries for dense song embeddings: learned, pooled, projected or from an external encoder."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from versegate.models import encoders
from versegate.models.word_vectors import train_word_vectors, build_word_vector_encoder
from versegate.operators.embeddings import audit_dimensions, flatten_encodings
from versegate.plans.inference import embed_corpus
from versegate.plans.training import build_features
from versegate.queries.tables import Tables


def word2vec_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train Word2Vec on the training songs and embed the test songs by mean pooling.

    Rows with ``kind = 'word'`` hold a term (``item``), its count ``n`` and its 128-dimensional
    ``vector``. Rows with ``kind = 'song'`` hold the song ID, its token count and its mean vector.
    Out-of-vocabulary tokens count as zero vectors.
    """
    tables = Tables(spark, sf_dir)
    stop_words = tables.stop_list()
    word_vectors_df = train_word_vectors(tables.spread("train_lyrics"), stop_words)
    encoder = build_word_vector_encoder(word_vectors_df, stop_words)
    embeddings_df = encoder.embed_with_counts(tables.spread("test_lyrics"), "double")
    return word_vectors_df.selectExpr(
        "'word' AS kind", "token AS item", "n", "vector"
    ).union(
        embeddings_df.selectExpr("'song'", "string(song_id)", "n_tokens", "embedding")
    )


def extract_sentence_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the external encoder's nested output to one vector per song, with its dimension.

    ``embeddings`` is the first sentence's vector, without validation. Both ``embeddings`` and
    ``dimension`` are null if the vector is missing.
    """
    flattened_df = flatten_encodings(Tables(spark, sf_dir).read("lyric_encodings"))
    return flattened_df.selectExpr(
        "song_id", "embedding AS embeddings", "array_size(embedding) AS dimension"
    )


def embedding_dimension_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the songs that pass or fail the 512-dimension check, by split and class.

    Returns ``n_songs`` per ``dimension`` (-1 for a missing vector) and whether that dimension is
    ``accepted``.
    """
    tables = Tables(spark, sf_dir)
    return audit_dimensions(tables.prepared_songs(), tables.read("lyric_encodings"))


def build_feature_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write validated, labelled train and test features for reuse without re-encoding.

    Returns the saved ``features`` of every song whose vector has exactly 512 finite values.
    """
    tables = Tables(spark, sf_dir)
    output = tables.new_output("features")
    features_df = build_features(tables.corpus, output, "encoder", tables.resources)
    return features_df.withColumn("features", vector_to_array(col("features")))


def mean_pool_token_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each training song by mean pooling its frozen token vectors.

    ``n_tokens`` counts all tokens. ``embedding`` averages the ``n_known`` in-vocabulary tokens and
    is null if there are none.
    """
    tables = Tables(spark, sf_dir)
    encoder = encoders.PooledEncoder(tables.resources.vectors())
    return encoder.embed_with_counts(tables.spread("train_lyrics")).drop("n_distinct")


def weighted_pool_token_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each test song using smooth inverse frequency (SIF) weighted pooling.

    A token with relative frequency p in the training corpus has weight 0.001 / (0.001 + p).
    ``embedding`` is the mean over the ``n_known`` in-vocabulary tokens, or null if there are none.
    """
    tables = Tables(spark, sf_dir)
    train = tables.spread("train_lyrics")
    vectors = tables.resources.vectors()
    encoder = encoders.fit_inverse_frequency_encoder(train, vectors)
    embeddings_df = encoder.embed_with_counts(tables.spread("test_lyrics"), "double")
    return embeddings_df.select("song_id", "label", "n_known", "embedding")


def remove_common_direction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the common component from the SIF-weighted embeddings of the training songs.

    The common component is the first singular vector of all song vectors. ``removed`` is the length
    of a song's projection onto it, and ``embedding`` is the residual. Songs with no in-vocabulary
    tokens are dropped.
    """
    tables = Tables(spark, sf_dir)
    train = tables.spread("train_lyrics")
    encoder = encoders.fit_sif_encoder(train, tables.resources.vectors())
    return encoder.split_off_direction(train)


def encode_by_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed test songs as unit vectors that preserve TF-IDF similarity, without pretraining.

    The 512-dimensional ``embedding`` is a fixed random projection of a song's ``n_weighted`` term
    weights, or a zero vector if there are none.
    """
    tables = Tables(spark, sf_dir)
    encoder = encoders.fit_random_projection_encoder(
        tables.spread("train_lyrics"), tables.stop_list()
    )
    embeddings_df = encoder.embed_with_counts(tables.spread("test_lyrics"))
    return embeddings_df.selectExpr(
        "song_id", "label", "n_distinct AS n_weighted", "embedding"
    )


def pretrained_encoder_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed every train and test song with a pretrained transformer and save the result.

    The 512-dimensional ``embedding`` is the mean model output over all windows of the song.
    """
    tables = Tables(spark, sf_dir)
    encoder = tables.with_pretrained("encoder").pretrained_encoder()
    return embed_corpus(spark, tables.corpus, tables.new_output("embeddings"), encoder)
