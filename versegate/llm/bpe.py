"""Divide-and-conquer BPE encoding (tree concatenation) and decoding.

A long sequence is split recursively at its midpoint, regardless of token boundaries, and the leaves
are encoded independently. Adjacent nodes are then concatenated level by level: a window around the
boundary is re-encoded, and doubled until its first and last tokens match the existing tokens on the
left and right. The result is exact, because a token sequence is the BPE encoding of its text if and
only if the same holds for every adjacent pair of tokens.

The tree is used at two scales. The leaves of a long text are distributed across tasks. Within a
task, long unbroken pieces are split further, so that their leaves are encoded together in
vectorized operations and the cost stays nearly linear in their length.
"""

from collections.abc import Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from versegate.llm.batches import (
    MemoizedBatchFunction,
    lists_from_offsets,
    get_offsets_and_bytes,
    concat_lists,
    cut,
    merge_by_mask,
    list_offsets,
    apply_batch_udf,
    text_or_empty,
)
from versegate.llm.bpe_vocabulary import Vocabulary

TASK_LEAF_BYTES = 64 * 1024
PIECE_LEAF_BYTES = 32

_TOKENS_TYPE = "array<int>"


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    leaf_bytes: int = TASK_LEAF_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row and return ``keep_cols`` with the token ``ids``.

    The ids match the tokenizers library with ``add_special_tokens=False``; special tokens in the
    text map to their ids. Null or empty text yields no ids. Duplicate rows and null keys are
    preserved, and other columns are dropped. Only texts longer than ``leaf_bytes`` are shuffled;
    the rest are encoded in their input partition. ``round_trip`` adds the same ``decoded`` column
    as ``decode``, without a second Python worker per task.
    """
    encoder = _TreeEncoder(vocabulary, leaf_bytes, round_trip)
    texts_df = docs_df.select(
        struct(*keep_cols).alias("key"), text_or_empty(text_col).alias("text")
    )
    is_long = octet_length("text") > leaf_bytes
    short_df = texts_df.filter(~is_long).select(
        "key", apply_batch_udf(encoder.whole, "text", encoder.result)
    )
    encoded_df = short_df.union(
        _encode_distributed(texts_df.filter(is_long), encoder)
    ).toDF("key", "result")
    key_cols = (
        col("key")[name].alias(name)
        for name in keep_cols
        if name not in encoder.result.names
    )
    return encoded_df.select(*key_cols, "result.*")


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded text, matching the tokenizers library with special tokens kept.

    A vocabulary with a byte-level decoder restores the original text; one without returns its
    tokens joined by spaces. Null and unknown ids are skipped, and a null list yields an empty string.
    """
    ids = coalesce(ids_col, array().cast(_TOKENS_TYPE))
    return encoded_df.withColumn(
        text_col, apply_batch_udf(vocabulary.decode, ids, "string")
    )


def _encode_distributed(texts_df: DataFrame, encoder: "_TreeEncoder") -> DataFrame:
    """Encode each text's leaves across partitions and reassemble the tokens.

    Duplicate rows are encoded once. Texts are keyed by content hash rather than row position, so a
    retried task emits the same leaves.
    """
    distinct_df = texts_df.groupBy("key", "text").agg(F.count("*").alias("copies"))
    text_key = struct("key", sha2("text", 256), "copies").alias("text")
    exploded_leaves = posexplode(
        apply_batch_udf(encoder.leaves, "text", f"array<{_TOKENS_TYPE}>")
    )
    leaves_df = distinct_df.select(text_key, exploded_leaves.alias("place", "symbols"))
    tokens_df = leaves_df.repartition("text", "place").select(
        "text",
        "place",
        apply_batch_udf(encoder.merge, "symbols", _TOKENS_TYPE).alias("tokens"),
    )
    ordered_tokens = sort_array(collect_list(struct("place", "tokens")))["tokens"]
    grouped_df = tokens_df.groupBy("text").agg(ordered_tokens.alias("leaves"))
    result = apply_batch_udf(encoder.join, "leaves", encoder.result).alias("result")
    copy_index = explode(F.sequence(lit(1), "text.copies"))
    return (
        grouped_df.select("text", result)
        .withColumn("copy", copy_index)
        .select("text.key", "result")
    )


class _TreeEncoder:
    """Batch functions for each stage of tree concatenation."""

    def __init__(self, vocabulary: Vocabulary, leaf_bytes: int, round_trip: bool):
        if leaf_bytes < 1:
            raise ValueError("A leaf must hold at least one byte.")
        self._vocabulary = vocabulary
        self._leaf_bytes = leaf_bytes
        self._round_trip = round_trip
        self._tokens_of_pieces = MemoizedBatchFunction(self._merge_pieces)
        self.result = StructType.fromDDL(
            f"ids {_TOKENS_TYPE}" + ", decoded string" * round_trip
        )

    def whole(self, texts: pa.Array) -> pa.StructArray:
        """Encode texts that fit in a single leaf into ``result`` structs."""
        return self._finish(self.merge(self._vocabulary.symbols(texts)))

    def leaves(self, texts: pa.Array) -> pa.ListArray:
        """Convert each text to single-byte tokens and split them recursively into leaves."""
        symbols = _unpack_sequences(self._vocabulary.symbols(texts))
        trees = [_split_into_leaves(sequence, self._leaf_bytes) for sequence in symbols]
        return lists_from_offsets(
            np.cumsum([0, *map(len, trees)]),
            _pack_sequences([*chain.from_iterable(trees)]),
        )

    def merge(self, leaves: pa.ListArray) -> pa.ListArray:
        """Apply BPE merges to each leaf, processing only distinct pieces."""
        symbols = leaves.flatten().to_numpy()
        offsets, pieces = cut(
            list_offsets(leaves), symbols, np.roll(symbols & 1 == 1, 1)
        )
        return concat_lists(offsets, self._tokens_of_pieces(pieces))

    def join(self, trees: pa.ListArray) -> pa.StructArray:
        """Combine the encoded leaves of each text into a ``result`` struct."""
        leaf_counts = np.diff(list_offsets(trees))
        return self._finish(
            self._concatenate(_unpack_sequences(trees.flatten()), leaf_counts)
        )

    def _finish(self, tokens: pa.ListArray) -> pa.StructArray:
        ids = lists_from_offsets(list_offsets(tokens), tokens.flatten().to_numpy() >> 1)
        columns = [ids, self._vocabulary.decode(ids)] if self._round_trip else [ids]
        return pa.StructArray.from_arrays(columns, self.result.names)

    def _merge_pieces(self, pieces: pa.Array) -> pa.ListArray:
        byte_offsets, data = get_offsets_and_bytes(pieces)
        symbols = data.view(np.int32)
        sequences = lists_from_offsets(byte_offsets // symbols.itemsize, symbols)
        is_long = np.diff(list_offsets(sequences)) > PIECE_LEAF_BYTES
        trees = [
            _split_into_leaves(piece, PIECE_LEAF_BYTES)
            for piece in _unpack_sequences(sequences.filter(is_long))
        ]
        leaves = self._vocabulary.merge(_pack_sequences([*chain.from_iterable(trees)]))
        long_piece_tokens = self._concatenate(
            _unpack_sequences(leaves), [*map(len, trees)]
        )
        return merge_by_mask(
            is_long,
            long_piece_tokens,
            self._vocabulary.merge(sequences.filter(~is_long)),
        )

    def _concatenate(
        self, leaves: list[np.ndarray], leaf_counts: Sequence[int]
    ) -> pa.ListArray:
        """Concatenate each tree's encoded leaves pairwise, processing each level as one batch."""
        leaf_iter = iter(leaves)
        trees = [list(islice(leaf_iter, count)) for count in leaf_counts]
        while pending_trees := [nodes for nodes in trees if len(nodes) > 1]:
            pairs = [
                pair for nodes in pending_trees for pair in zip(nodes[::2], nodes[1::2])
            ]
            joined = iter(self._mend(pairs))
            for nodes in pending_trees:
                n_pairs = len(nodes) // 2
                nodes[: 2 * n_pairs] = islice(joined, n_pairs)
        return _pack_sequences([root for (root,) in trees])

    def _mend(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """Concatenate each pair, re-encoding a boundary window that doubles until both ends match."""
        joined, pending, radius = {}, dict(enumerate(pairs)), 2
        while pending:
            windows = [
                np.append(left[-radius:], right[:radius])
                for left, right in pending.values()
            ]
            reencoded = _unpack_sequences(
                self._vocabulary.merge(
                    self._vocabulary.unmerge(_pack_sequences(windows))
                )
            )
            for (index, (left, right)), window in zip(list(pending.items()), reencoded):
                left_matches = radius >= len(left) or window[0] == left[-radius]
                right_matches = radius >= len(right) or window[-1] == right[radius - 1]
                if left_matches and right_matches:
                    joined[index] = np.concatenate(
                        [left[:-radius], window, right[radius:]]
                    )
                    del pending[index]
            radius *= 2
        return [joined[index] for index in range(len(pairs))]


def _split_into_leaves(symbols: np.ndarray, max_size: int) -> list[np.ndarray]:
    if len(symbols) <= max_size:
        return [symbols]
    mid = len(symbols) // 2
    return _split_into_leaves(symbols[:mid], max_size) + _split_into_leaves(
        symbols[mid:], max_size
    )


def _pack_sequences(sequences: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.int32), *sequences])
    return lists_from_offsets(np.cumsum([0, *map(len, sequences)]), values)


def _unpack_sequences(sequences: pa.ListArray) -> list[np.ndarray]:
    return np.split(sequences.flatten().to_numpy(), list_offsets(sequences))[1:-1]
