"""Deterministic sampling, train/test splitting and batching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, md5, to_json, try_divide, when

from versegate.functions.hashing import (
    SEED,
    SPLITS,
    TRAIN_PERCENT,
    assign_split,
    hash_uniform,
)
from versegate.operators.ordering import top_n_per_group

SMALL_SAMPLE_FRACTION = 0.0252
SMOKE_TEST_ROWS = 1000
# Key columns that identify a song: the id alone if ids are unique, otherwise the id and text.
ID_KEY = ("song_id",)
ID_AND_TEXT_KEY = ("song_id", "text")


def stratified_sample(
    songs: DataFrame,
    fraction: float | None,
    key_cols: Sequence[str] = ID_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Sample each class's songs with probability ``fraction``, clamped to [0, 1]; None keeps all.

    For a given seed, a smaller sample is a subset of every larger one.
    """
    if fraction is None or fraction >= 1:
        return songs
    return songs.filter(_sample_draw(key_cols, seed) < max(fraction, 0.0))


def sample_to_size(
    songs: DataFrame,
    target_size: int,
    key_cols: Sequence[str] = ID_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Return a stratified sample of about ``target_size`` songs, or all if there are no more."""
    fraction = songs.agg(try_divide(lit(target_size), count("*"))).scalar()
    return songs.filter(_sample_draw(key_cols, seed) < fraction)


def sample_for_smoke_test(songs: DataFrame, n: int = SMOKE_TEST_ROWS) -> DataFrame:
    """Return the first ``n`` songs ordered by the MD5 of their text, each with its ``position``."""
    hashed = songs.withColumn("_md5", md5("text"))
    return top_n_per_group(hashed, [], [col("_md5"), col("song_id")], n).drop("_md5")


def limit_deterministically(
    df: DataFrame, n: int | None, seed: int = SEED
) -> DataFrame:
    """Return the same ``n`` arbitrary rows on every run, or all rows if ``n`` is None."""
    if n is None:
        return df
    # Spark cannot hash maps, so serialize columns that contain them to JSON.
    hash_cols = (
        to_json(name) if "map<" in dtype else name for name, dtype in df.dtypes
    )
    return df.orderBy(hash_uniform(*hash_cols, purpose="limit", seed=seed)).limit(n)


def with_split(
    songs: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int | None = None
) -> DataFrame:
    """Add ``split`` by hashing the text, so assignments do not depend on corpus size or row order.

    Without a seed, the text's MD5 is used. Each seed gives an independent random split.
    """
    if seed is None:
        return songs.withColumn("split", assign_split("text", train_percent))
    is_train = hash_uniform("text", purpose="split", seed=seed) < train_percent / 100
    return songs.withColumn("split", when(is_train, "train").otherwise("test"))


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, adding ``split`` as the first column."""
    tagged_train, tagged_test = (
        df.select(lit(split).alias("split"), "*")
        for split, df in zip(SPLITS, (train, test))
    )
    return tagged_train.unionByName(tagged_test)


def with_batch(
    df: DataFrame, n_batches: int, key_cols: Sequence[str] = ID_KEY, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``batch`` number that divides the rows into batches of roughly equal size."""
    uniform_hash = hash_uniform(*key_cols, purpose="batch", seed=seed)
    return df.withColumn("batch", (uniform_hash * n_batches).cast("int") + 1)


def _sample_draw(key_cols: Sequence[str], seed: int) -> Column:
    return hash_uniform("label", *key_cols, purpose="sample", seed=seed)
