"""Sparse toxicity features from the words and prefixes associated with a labelled category.

Abusive words make up a small part of a text, so a model over the full vocabulary mostly fits noise.
*Markers* are terms that a G-test finds significantly more frequent in a category's documents than
in the rest. A word's terms are its prefixes and the word itself, so unseen inflections also match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, log, when

from versegate.llm.batches import (
    MemoizedBatchFunction,
    lists_from_offsets,
    limit_arrow_batch_size,
    concat_lists,
    list_offsets,
)

TERM_LENGTHS = (4, 5, 6, 7, 24)
PASSAGE_WORDS = 200
MAX_MARKERS = 20_000
MIN_G_STATISTIC = 8.0
MIN_LIFT = 4.0

_NON_LETTER_PATTERN = r"[^\pL\pM]+"
_WORD_END = " "


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, entries: pa.ListArray, n_columns: int) -> "SparseRows":
        """Build a matrix from one list of (column, value) entries per row."""
        columns, values = (field.to_numpy() for field in entries.flatten().flatten())
        return cls(_parent_indices(entries), columns, values, (len(entries), n_columns))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product, given one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, given one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


class Markers:
    """Vectorises texts into two features per marker: term frequency and peak density.

    Density is the maximum over a sliding window of ``PASSAGE_WORDS`` words, so long texts do not
    dilute it. The window can start at any word, so no passage is split by a fixed boundary. Both
    features saturate and are scaled according to the marker's G statistic (``evidence``), so a
    regularised model favours the most significant markers.
    """

    FEATURES = "array<struct<column: int, value: double>>"

    def __init__(self, terms: pa.Array, g_statistics: np.ndarray):
        self.terms = terms
        self.evidence = g_statistics
        self.n_features = 2 * len(terms)
        self._scales = np.sqrt(g_statistics / g_statistics.max(initial=MIN_G_STATISTIC))
        self._markers_of_tokens = MemoizedBatchFunction(self._look_up)

    @classmethod
    def select(cls, examples: DataFrame, n_categories: int) -> "Markers":
        """Select the top markers across all categories from rows of ``text`` and a ``labels`` array.

        Null labels are treated as 0.
        """
        limit_arrow_batch_size(examples.sparkSession)
        label_names = [f"in_{i}" for i in range(n_categories)]
        label_cols = (coalesce(col("labels")[i], lit(0.0)) for i in range(n_categories))
        labelled_df = examples.select("text", lit(1.0), *label_cols).toDF(
            "text", "in_all", *label_names
        )
        sum_exprs = [
            coalesce(F.sum(name), lit(0.0)).alias(name)
            for name in ("in_all", *label_names)
        ]
        n_docs, *category_sizes = labelled_df.agg(*sum_exprs).first()
        counts_df = (
            labelled_df.mapInArrow(_count_terms, labelled_df.schema)
            .groupBy("text")
            .agg(*sum_exprs)
        )
        score_exprs = (
            _g_statistic(col(name), size, n_docs)
            for name, size in zip(label_names, category_sizes)
        )
        scored_df = counts_df.select(
            "text", greatest(lit(0.0), *score_exprs).alias("evidence")
        )
        ranked_df = scored_df.filter(col("evidence") >= MIN_G_STATISTIC).orderBy(
            desc("evidence"), "text"
        )
        terms, g_statistics = ranked_df.limit(MAX_MARKERS).toArrow().columns
        return cls(terms.combine_chunks(), g_statistics.to_numpy())

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Compute sparse features over each full text, using the ``FEATURES`` schema."""
        tokens = pc.utf8_split_whitespace(texts)
        offsets = list_offsets(tokens)
        token_markers = self._markers_of_tokens(tokens.flatten())
        hit_positions = _parent_indices(token_markers)
        hit_markers = token_markers.flatten().to_numpy()
        hit_rows = offsets.searchsorted(hit_positions, "right") - 1
        rows, markers, counts = _count_distinct_pairs(hit_rows, hit_markers)

        max_hits = _max_hits_per_passage(hit_rows, hit_markers, hit_positions, counts)
        per_hundred_words = (
            100 * max_hits / np.minimum(np.diff(offsets)[rows], PASSAGE_WORDS)
        )

        values = np.column_stack([np.tanh(counts / 2), 2 * np.tanh(per_hundred_words)])
        values *= self._scales[markers, None]
        columns = (2 * markers[:, None] + [0, 1]).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [columns.ravel(), values.ravel()], ["column", "value"]
        )
        return lists_from_offsets(
            2 * np.searchsorted(rows, np.arange(len(texts) + 1)), entries
        )

    def _look_up(self, tokens: pa.Array) -> pa.ListArray:
        terms = _extract_terms(tokens)
        markers = pc.index_in(terms.flatten(), self.terms).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(markers >= 0)
        return lists_from_offsets(
            np.searchsorted(matched_indices, list_offsets(terms)),
            markers[matched_indices],
        )


def _extract_terms(tokens: pa.Array) -> pa.ListArray:
    """Extract terms from each token's runs of letters. Whole-word terms end in ``_WORD_END``."""
    words = pc.split_pattern_regex(
        pc.utf8_lower(tokens.cast(pa.string())), _NON_LETTER_PATTERN
    )
    n_letters = pc.utf8_length(words.flatten()).to_numpy()
    terminated_words = pc.binary_join_element_wise(words.flatten(), _WORD_END, "")
    indices_by_length = [
        np.flatnonzero(n_letters >= min_length)
        for min_length in (1, *TERM_LENGTHS[:-1])
    ]
    terms = [
        pc.utf8_slice_codeunits(terminated_words.take(indices), 0, length)
        for indices, length in zip(indices_by_length, TERM_LENGTHS)
    ]
    token_indices = _parent_indices(words)[np.concatenate(indices_by_length)]
    order = token_indices.argsort(kind="stable")
    offsets = np.searchsorted(token_indices[order], np.arange(len(tokens) + 1))
    return lists_from_offsets(offsets, pa.concat_arrays(terms).take(order))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct terms, summing the other columns over the texts containing them."""
    for batch in batches:
        texts, *label_cols = batch.columns
        tokens = pc.utf8_split_whitespace(texts)
        encoded_tokens = pc.dictionary_encode(tokens.flatten())
        terms = _extract_terms(encoded_tokens.dictionary)
        encoded_terms = pc.dictionary_encode(terms.flatten())
        terms_by_token = lists_from_offsets(
            list_offsets(terms), encoded_terms.indices
        ).take(encoded_tokens.indices)
        terms_by_text = concat_lists(list_offsets(tokens), terms_by_token)
        rows, term_ids, _ = _count_distinct_pairs(
            _parent_indices(terms_by_text), terms_by_text.flatten().to_numpy()
        )
        sums = (
            np.bincount(term_ids, labels.to_numpy()[rows]).astype(float)
            for labels in label_cols
        )
        yield pa.record_batch(
            [encoded_terms.dictionary.cast(texts.type), *sums], batch.schema.names
        )


def _g_statistic(positive_count: Column, category_size: float, n_docs: float) -> Column:
    """Compute a term's G statistic for a category, if its lift there is at least ``MIN_LIFT``."""
    if not 0 < category_size < n_docs:
        return lit(0.0)
    total = col("in_all")
    prior = category_size / n_docs
    negative_count = total - positive_count

    def g_component(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    statistic = g_component(positive_count, total * prior) + g_component(
        negative_count, total * (1 - prior)
    )
    return when(
        positive_count / prior >= MIN_LIFT * negative_count / (1 - prior), statistic
    )


def _max_hits_per_passage(
    rows: np.ndarray, markers: np.ndarray, positions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the maximum hits in any ``PASSAGE_WORDS`` window, per ``_count_distinct_pairs`` pair."""
    order = np.lexsort((positions, markers, rows))
    # Offset the positions of each (row, marker) pair so that no window spans two pairs.
    stride = positions.max(initial=0) + PASSAGE_WORDS
    global_positions = stride * np.arange(len(counts)).repeat(counts) + positions[order]
    window_counts = global_positions.searchsorted(
        global_positions + PASSAGE_WORDS
    ) - np.arange(len(global_positions))
    return np.maximum.reduceat(window_counts, np.cumsum(counts) - counts)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.arange(len(lists)).repeat(np.diff(list_offsets(lists)))


def _count_distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(rows << 32 | columns, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
