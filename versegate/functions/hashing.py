"""Deterministic hash-based sampling and splitting expressions that depend only on row values.

Results are independent of partitioning, row order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    when,
    xxhash64,
)

SEED = 42
TRAIN_PERCENT = 80
SPLITS = ("train", "test")


def hash_uniform(*columns: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Hash columns to a uniform value in [0, 1), salted by ``purpose`` for independent draws."""
    hash_value = xxhash64(lit(seed), lit(purpose), *columns)
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def assign_split(text: Column | str, train_percent: int = TRAIN_PERCENT) -> Column:
    """Assign ``train`` or ``test`` by the text's MD5, so other tools can reproduce the split."""
    bucket = conv(substring(md5(text), 1, 8), 16, 10).cast("bigint") % 100
    return when(bucket < train_percent, "train").otherwise("test")


def text_digest(text: Column | str) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a compact join or grouping key."""
    return unhex(sha2(text, 256))
