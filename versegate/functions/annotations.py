"""Extract fields from nested annotations produced by external models. Any field may be missing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, get, lit, transform, when

from versegate.functions.vectors import is_finite

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def first_embedding(sentences: Column | str = "sentence_embeddings") -> Column:
    """Return the first sentence's embedding, or null if missing."""
    return get(sentences, 0)["embeddings"]


def top_class(annotations: Column | str = "annotations") -> Column:
    """Return the first sentence's predicted class, or null if missing."""
    return get(annotations, 0)["result"]


def class_probability(name: str, annotations: Column | str = "annotations") -> Column:
    """Return the first sentence's probability for a class, or null if not a finite decimal."""
    return _finite_or_null(_parse_decimal(get(annotations, 0)["metadata"][name]))


def class_probabilities(
    names: Sequence[str], annotations: Column | str = "annotations"
) -> Column:
    """Return an array of the first sentence's class probabilities, with 0 if missing or invalid."""
    metadata = get(annotations, 0)["metadata"]
    probabilities = transform(array([metadata[name] for name in names]), _parse_decimal)
    return transform(
        probabilities, lambda value: coalesce(_finite_or_null(value), lit(0.0))
    )


def _parse_decimal(written: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is malformed.

    The regex is checked first because a failed cast throws a costly exception internally.
    """
    return when(written.rlike(_DECIMAL_PATTERN), written.try_cast("double"))


def _finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)
