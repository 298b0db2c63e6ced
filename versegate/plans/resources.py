"""Registries of named representations and detectors, and the resources needed to build them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from versegate.functions.vectors import EMBEDDING_DIMENSION
from versegate.models import encoders
from versegate.models.detectors import (
    LabelSimilarity,
    Lexicon,
    LinearHeads,
    PretrainedDetector,
)
from versegate.models.encoders import DenseEncoder, PooledEncoder, StoredEncodings
from versegate.models.pretrained import PretrainedClassifier, PretrainedEncoder
from versegate.models.song_model import SongModel
from versegate.models.word_vectors import (
    SkipGram,
    train_word_vectors,
    build_word_vector_encoder,
)
from versegate.operators.decisions import (
    CANDIDATE_LABELS,
    CATEGORIES,
    Detector,
    ThresholdRule,
    ToxicityRule,
    ZeroShotRule,
)
from versegate.operators.pooling import TokenVectors
from versegate.operators.terms import stop_list
from versegate.sources.tables import read_table

RESOURCE_PATHS = {
    "stop_words": "a Parquet table of word; by default MLlib's English stop words",
    "token_vectors": "a Parquet table of token and vector",
    "lyric_encodings": "a Parquet table of song_id and an encoder's nested sentence_embeddings",
    "category_heads": "a Parquet table of category, bias and weights",
    "label_terms": "a Parquet table of label_name and term",
    "pretrained_model": "a folder with model.onnx and tokenizer.json",
}


@dataclass(frozen=True)
class Resources:
    """Resource paths and settings for building models. A job needs only those its model uses."""

    spark: SparkSession
    stop_words: str | None = None
    token_vectors: str | None = None
    lyric_encodings: str | None = None
    category_heads: str | None = None
    label_terms: str | None = None
    pretrained_model: str | None = None
    # Dimension of the token vectors, the stored encodings and the pretrained model's output.
    dimension: int = EMBEDDING_DIMENSION
    # Input length the category heads or lexicons were calibrated for. None disables truncation.
    max_tokens: int | None = None
    skip_gram: SkipGram = SkipGram()

    def path(self, name: str) -> str:
        """Return the path of a resource, or raise ValueError if it is not configured."""
        if getattr(self, name) is None:
            raise ValueError(f"This job needs the path of its {name}.")
        return getattr(self, name)

    def table(self, name: str) -> DataFrame:
        """Read the named resource as a Parquet table."""
        return read_table(self.spark, self.path(name))

    def stop_list(self) -> list[str]:
        """Load the configured stop words, defaulting to MLlib's English list."""
        if self.stop_words is None:
            return StopWordsRemover.loadDefaultStopWords("english")
        return stop_list(self.table("stop_words"))

    def vectors(self) -> TokenVectors:
        """Load the frozen token vectors."""
        return TokenVectors(
            self.table("token_vectors").select("token", "vector"), self.dimension
        )

    def pretrained_encoder(self) -> PretrainedEncoder:
        """Return the pretrained model as an encoder."""
        return PretrainedEncoder(self.path("pretrained_model"), self.dimension)

    def pretrained_classifier(
        self, candidate_labels: Sequence[str] = ()
    ) -> PretrainedClassifier:
        """Return the pretrained model as a classifier, zero-shot if labels are given."""
        return PretrainedClassifier(self.path("pretrained_model"), candidate_labels)

    def trained_model(self, model_dir: str) -> SongModel:
        """Load a saved model and point it at the configured encodings or pretrained encoder."""
        model = SongModel.load(self.spark, model_dir)
        if isinstance(model.encoder, StoredEncodings):
            return replace(
                model, encoder=replace(model.encoder, path=self.lyric_encodings)
            )
        if isinstance(model.encoder, PretrainedEncoder) and self.pretrained_model:
            return replace(
                model, encoder=replace(model.encoder, folder=self.pretrained_model)
            )
        return model


def _fit_word2vec_encoder(train: DataFrame, given: Resources) -> DenseEncoder:
    settings = given.stop_list(), given.skip_gram
    return build_word_vector_encoder(train_word_vectors(train, *settings), *settings)


def _load_linear_heads(
    given: Resources, categories: Sequence[str] = CATEGORIES
) -> LinearHeads:
    heads = given.table("category_heads")
    return LinearHeads.from_table(
        given.vectors(), heads, categories, max_tokens=given.max_tokens
    )


REPRESENTATIONS: dict[str, Callable[[DataFrame, Resources], DenseEncoder]] = {
    "word2vec": _fit_word2vec_encoder,
    "encoder": lambda _, given: StoredEncodings(
        given.path("lyric_encodings"), given.dimension
    ),
    "pooled": lambda _, given: PooledEncoder(given.vectors()),
    "tuned": lambda train, given: encoders.fit_sif_encoder(train, given.vectors()),
    "projection": lambda train, given: encoders.fit_random_projection_encoder(
        train, given.stop_list()
    ),
    "onnx": lambda _, given: given.pretrained_encoder(),
}

TEXT_DETECTORS: dict[str, Callable[[Resources], Detector]] = {
    "zero_shot": lambda given: LabelSimilarity.from_terms(
        given.vectors(), given.table("label_terms")
    ),
    "toxicity": lambda given: _load_linear_heads(given, ["toxic"]),
    "threshold": _load_linear_heads,
    "lexicon": lambda given: Lexicon.from_terms(
        given.table("label_terms"), max_tokens=given.max_tokens
    ),
    "zero_shot_onnx": lambda given: PretrainedDetector(
        given.pretrained_classifier(CANDIDATE_LABELS), ZeroShotRule()
    ),
    "toxicity_onnx": lambda given: PretrainedDetector(
        given.pretrained_classifier(), ToxicityRule()
    ),
    "threshold_onnx": lambda given: PretrainedDetector(
        given.pretrained_classifier(), ThresholdRule()
    ),
}

# The rule detectors consume an external classifier's output instead of the song text.
DETECTORS: dict[str, Callable[[Resources], Detector]] = {
    **TEXT_DETECTORS,
    "zero_shot_rule": lambda _: ZeroShotRule(),
    "toxicity_rule": lambda _: ToxicityRule(),
    "threshold_rule": lambda _: ThresholdRule(),
}
