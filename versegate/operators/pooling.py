"""Compute song embeddings as weighted means of token vectors.

Joining a vector to every token occurrence would shuffle a few hundred times the corpus size, so
each task looks tokens up in an embedding matrix instead. The vector table is broadcast if its
measured size is small enough. Otherwise it stays distributed: songs are split into blocks, and a
join gives each block only the distinct vectors it needs.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_length,
    col,
    count_if,
    explode,
    expr,
    lower,
    octet_length,
)
from pyspark.sql.types import BinaryType, StructType

from versegate.functions.text import tokens
from versegate.functions.vectors import (
    EMBEDDING_DIMENSION,
    MatrixFunction,
    to_list_array,
    to_matrix,
)
from versegate.sources.workspace import truncate_lineage

MAX_BROADCAST_BYTES = 160 * 1024 * 1024
SONGS_PER_BLOCK = 5_000
# Per-song counts: all tokens, in-vocabulary tokens and distinct in-vocabulary tokens.
TOKEN_COUNTS = ("n_tokens", "n_known", "n_distinct")

_NUMPY_TYPES = {"float": "float32", "double": "float64"}
_BYTES_PER_ELEMENT = {"binary": 1 / 8, "array<float>": 4, "array<double>": 8}
_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Pooling:
    """Token filtering and post-processing options for mean pooling."""

    stop_words: Sequence[str] = ()
    # Truncation limit for models trained with a maximum input length. None disables truncation.
    max_tokens: int | None = None
    # If True, out-of-vocabulary tokens count as zero vectors. Otherwise they are skipped, and a
    # song with no known tokens gets a null embedding.
    unknown_as_zero: bool = False
    # Optional transform applied to the matrix of mean vectors.
    finish: MatrixFunction | None = None
    number_type: str = "double"


@dataclass(frozen=True)
class TokenVectors:
    """A lookup table with one row per ``token``, holding its ``vector`` and optional ``weight``.

    A vector is either a numeric array or a binary value whose bits encode +1 and -1.
    """

    table: DataFrame
    dimension: int = EMBEDDING_DIMENSION
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    songs_per_block: int = SONGS_PER_BLOCK

    def pool(self, songs: DataFrame, how: Pooling = Pooling()) -> DataFrame:
        """Replace ``text`` with ``TOKEN_COUNTS`` and ``pooled``, the mean of the weighted vectors.

        Texts are tokenized in the Python workers, which is far cheaper than serializing each token.
        """
        new_fields = [
            *(f"{name} int" for name in TOKEN_COUNTS),
            f"pooled array<{how.number_type}>",
        ]
        schema = StructType(
            [*songs.drop("text").schema, *StructType.fromDDL(", ".join(new_fields))]
        )
        lowercased = songs.withColumn("text", lower("text"))
        pool_fn = partial(_pool, how, self.dimension)
        broadcast_vectors = self._shared
        if broadcast_vectors is None:
            return self._pool_in_blocks(lowercased, pool_fn, schema)

        def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pool_fn(
                    pa.table(batch), broadcast_vectors.value
                ).to_batches()

        return lowercased.mapInArrow(pool_batches, schema)

    @cached_property
    def _shared(self) -> Broadcast | None:
        """The table as a broadcast variable, or None if it exceeds ``max_broadcast_bytes``."""
        if self._measure() > self.max_broadcast_bytes:
            return None
        return self.table.sparkSession.sparkContext.broadcast(self.table.toArrow())

    def _measure(self) -> float:
        """Estimate the table size in bytes. Raise ValueError on a vector dimension mismatch."""
        dtype = self.table.schema["vector"].dataType
        length = bit_length("vector") if dtype == BinaryType() else array_size("vector")
        row_bytes = (
            octet_length("token") + length * _BYTES_PER_ELEMENT[dtype.simpleString()]
        )
        n_bytes, n_invalid = self.table.agg(
            F.sum(row_bytes + _ROW_OVERHEAD_BYTES),
            count_if(~length.eqNullSafe(self.dimension)),
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} token vectors do not have {self.dimension} numbers."
            )
        return n_bytes or 0

    def _pool_in_blocks(
        self,
        songs: DataFrame,
        pool_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Pool songs in blocks assigned by row position, so duplicate values cannot cause skew."""
        block_id = expr(f"monotonically_increasing_id() div {self.songs_per_block}")
        blocks = truncate_lineage(songs.withColumn("_block", block_id))
        token = explode(tokens("text")).alias("token")
        block_tokens = blocks.select(col("_block").alias("_user"), token).distinct()
        vectors = block_tokens.join(self.table.hint("merge"), "token")

        def pool_block(block_songs: pa.Table, block_vectors: pa.Table) -> pa.Table:
            return pool_fn(block_songs.drop_columns("_block"), block_vectors)

        cogrouped = blocks.groupBy("_block").cogroup(vectors.groupBy("_user"))
        return cogrouped.applyInArrow(pool_block, schema)


def mean_vector(column: str, element_type: str = "double") -> Column:
    """Return an aggregate expression for the element-wise mean of a non-null array column."""
    mean = Summarizer.mean(array_to_vector(col(column)))
    return vector_to_array(mean, _NUMPY_TYPES[element_type])


def first_singular_vector(df: DataFrame, column: str) -> np.ndarray | None:
    """Return the first right singular vector of the non-null vectors, or None if there are none.

    Each task computes a partial Gram matrix, and the partials are summed by row. Only the final
    dimension x dimension matrix is collected and decomposed, giving an exact result in one pass.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectors = (batch[column].drop_null() for batch in batches)
        matrices = (
            to_matrix(chunk).astype(np.float64) for chunk in vectors if len(chunk)
        )
        gram = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(gram):
            yield pa.record_batch(
                {"row": np.arange(len(gram)), "numbers": to_list_array(gram)}
            )

    partials = df.select(column).mapInArrow(
        compute_partial_gram, "row bigint, numbers array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(col("numbers"))))
    gram = partials.groupBy("row").agg(total.alias("numbers")).toArrow().sort_by("row")
    if not gram.num_rows:
        return None
    return np.linalg.eigh(to_matrix(gram["numbers"])).eigenvectors[:, -1]


def _pool(how: Pooling, dimension: int, songs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Mean-pool one batch of songs using the given token vectors."""
    text_idx, flat_tokens = _flatten_tokens(songs["text"].combine_chunks(), how)
    # Sort by token to fix the summation order, so the same tokens give bit-identical results.
    vocab = vectors.filter(pc.is_in(vectors["token"], flat_tokens.unique())).sort_by(
        "token"
    )
    token_idx = pc.index_in(flat_tokens, vocab["token"]).fill_null(-1).to_numpy()
    pair_keys, tf = np.unique(
        (text_idx * len(vocab) + token_idx)[token_idx >= 0], return_counts=True
    )
    song_idx, vocab_idx = np.divmod(pair_keys, len(vocab))

    n_tokens = np.bincount(text_idx, minlength=len(songs))
    n_known = np.bincount(song_idx, tf, minlength=len(songs))
    n_distinct = np.bincount(song_idx, minlength=len(songs))
    weights = (
        vocab["weight"].to_numpy()[vocab_idx] if "weight" in vocab.column_names else 1.0
    )
    sums = _weighted_segment_sum(
        to_matrix(vocab["vector"]), vocab_idx, tf * weights, n_distinct, dimension
    )

    valid_mask = (n_known > 0) | how.unknown_as_zero
    divisors = np.maximum(n_tokens if how.unknown_as_zero else n_known, 1)
    means = sums[valid_mask] / divisors[valid_mask, None]
    pooled = (how.finish(means) if how.finish else means).astype(
        _NUMPY_TYPES[how.number_type]
    )

    result = songs.drop_columns("text")
    for name, counts in zip(TOKEN_COUNTS, (n_tokens, n_known, n_distinct)):
        result = result.append_column(name, pa.array(counts.astype(np.int32)))
    return result.append_column("pooled", to_list_array(pooled, valid_mask))


def _flatten_tokens(texts: pa.Array, how: Pooling) -> tuple[np.ndarray, pa.Array]:
    """Tokenize and filter a batch of texts, returning parallel arrays of text index and token."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    text_idx = token_lists.value_parent_indices().to_numpy()
    flat_tokens = token_lists.flatten()
    skip_mask = pc.is_in(flat_tokens, pa.array(["", *how.stop_words])).to_numpy(
        zero_copy_only=False
    )
    if how.max_tokens is not None:
        positions = (
            np.arange(len(flat_tokens)) - token_lists.offsets.to_numpy()[text_idx]
        )
        skip_mask |= positions >= how.max_tokens
    return text_idx[~skip_mask], flat_tokens.filter(~skip_mask)


def _weighted_segment_sum(
    matrix: np.ndarray,
    row_idx: np.ndarray,
    weights: np.ndarray,
    lengths: np.ndarray,
    dimension: int,
) -> np.ndarray:
    """Sum the weighted matrix rows within consecutive segments of the given lengths."""
    sums = np.zeros((len(lengths), dimension))
    ends = np.cumsum(lengths)
    for index in np.flatnonzero(lengths):
        segment = slice(ends[index] - lengths[index], ends[index])
        sums[index] = weights[segment] @ matrix[row_idx[segment]]
    return sums
