"""Binary class labels and normalization of the explicit flags used by catalogues."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    lower,
    regexp_replace,
    when,
)

from versegate.functions.text import WHITE_SPACE

CLEAN, EXPLICIT = 0, 1
LABELS = (CLEAN, EXPLICIT)
CLASS_NAMES = {CLEAN: "Clean", EXPLICIT: "Explicit"}

# Accepted values of the explicit flag, after trimming and lowercasing.
EXPLICIT_SPELLINGS = ("1", "true", "yes", "explicit", "e")
CLEAN_SPELLINGS = ("0", "false", "no", "non-explicit", "non explicit", "clean", "ne")

_TRIM_PATTERN = rf"\A[{WHITE_SPACE}]++|[{WHITE_SPACE}]++\z"


def normalize_label(flag: Column) -> Column:
    """Map a flag to 1 or 0, or null if unrecognized. Any input type is cast to string first."""
    normalized = lower(regexp_replace(flag.cast("string"), _TRIM_PATTERN, ""))
    return when(normalized.isin(*CLEAN_SPELLINGS), CLEAN).when(
        normalized.isin(*EXPLICIT_SPELLINGS), EXPLICIT
    )


def is_valid_label(column: str) -> Column:
    """Check whether a column holds one of the two labels. Null input returns null."""
    return col(column).isin(*LABELS)


def as_prediction(is_explicit: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return when(is_explicit, 1.0).otherwise(0.0)


def argmax_name(names: Sequence[str], scores: Column) -> Column:
    """Return the name with the highest score (the first on ties), or null for a null array."""
    position = array_position(scores, array_max(scores)).cast("int")
    return when(position > 0, element_at(lit(list(names)), position))
