"""Exact top-k inner product search using a pivot-based distance index.

Each vector is assigned to an *annulus* (a distance bucket) around its nearest pivot. The triangle
inequality gives a lower bound on the distance from a query to any vector in an annulus, and hence
an upper bound on its score. Each query probes annuli nearest first, with a larger budget on every
pass, and stops when no remaining annulus can match its k-th best score.

Queries and vectors both stay on the executors and are joined in blocks of bounded size. The choice
of pivots affects only how much is pruned, never the results.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
)

from versegate.llm.batches import list_offsets, with_batch_fields
from versegate.llm.fitting import bounded_sample
from versegate.operators.ordering import top_n_per_group
from versegate.sources.tables import create_summary_table
from versegate.sources.workspace import truncate_lineage

log = logging.getLogger(__name__)

MAX_PIVOTS = 512
ANNULI_PER_PIVOT = 8
SAMPLE_ROWS = 8192
SHARD_ROWS = 8192
SHARD_VALUES = 1 << 19
QUERY_BLOCK = 256
INITIAL_SEARCH_BUDGET = 4
SEARCH_BUDGET_GROWTH = 16

_KMEANS_ITERATIONS = 5
_ROUNDING_TOLERANCE = 1e-5
_INT64_LIMITS = np.iinfo(np.int64)
_HIT_SCHEMA = "query_id long, id long, score long"


def quantise(rows: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Return each valid row's ``id`` and integer ``vector``, quantised as ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    values = col(vector_col).cast("array<double>")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return rows.filter(col(id_col).isNotNull() & is_finite).select(
        col(id_col).cast("long").alias("id"),
        transform(values, lambda x: floor(x * scale)).alias("vector"),
    )


@dataclass(frozen=True)
class IndexMetadata:
    """Pivots and per-annulus statistics: row count, inner and outer radii, and maximum norm."""

    pivots: np.ndarray
    sizes: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def next_annuli(
        self, query: np.ndarray, visited: list[int], min_score: int | None
    ) -> np.ndarray:
        """Return unvisited annuli whose score bound is at least ``min_score``, nearest first."""
        point, pivots = _pad_to_same_width(query[None].astype(float), self.pivots)
        query_norm = np.linalg.norm(point)
        pivot_norms = np.linalg.norm(pivots, axis=1)
        distance, product, pivot_norm = (
            values.repeat(ANNULI_PER_PIVOT)
            for values in (_distances(point, pivots), point @ pivots.T, pivot_norms)
        )
        min_distance = np.maximum(
            np.maximum(distance - self.outer, self.inner - distance), 0
        )
        triangle_bound = (query_norm**2 + self.longest**2 - min_distance**2) / 2
        tolerance = _ROUNDING_TOLERANCE * (query_norm + pivot_norm + self.longest) ** 2
        upper_bound = (
            np.minimum(triangle_bound, product + query_norm * self.outer) + tolerance
        )

        is_candidate = self.sizes > 0
        is_candidate[visited] = False
        if min_score is not None:
            is_candidate &= np.maximum(upper_bound, _INT64_LIMITS.min) >= min_score
        nearest_first = np.lexsort((distance, min_distance))
        return nearest_first[is_candidate[nearest_first]]


@dataclass(frozen=True)
class PivotIndex:
    """Materialised ``rows`` (``id``, ``vector``, ``annulus``) and their bounded-size metadata."""

    rows: DataFrame
    directory: IndexMetadata

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int | None = None,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "PivotIndex":
        """Index the output of ``quantise``, fitting pivots on at most ``sample_rows`` rows."""
        n_pivots = min(
            n_pivots or math.isqrt(vectors.count()) // ANNULI_PER_PIVOT + 1, MAX_PIVOTS
        )
        sample = (
            bounded_sample(vectors, sample_rows, "id")
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots, radii = _fit_pivots(_to_matrix(sample).astype(float), n_pivots)

        def assign_annuli(batch: pa.ListArray) -> pa.StructArray:
            points, centroids = _pad_to_same_width(
                _to_matrix(batch).astype(float), pivots
            )
            distances = _distances(points, centroids)
            pivot = distances.argmin(axis=1)
            distance = distances.min(axis=1)
            annulus = pivot * ANNULI_PER_PIVOT + (distance[:, None] > radii[pivot]).sum(
                axis=1
            )
            columns = [
                annulus.astype(np.int32),
                distance,
                np.linalg.norm(points, axis=1),
            ]
            return pa.StructArray.from_arrays(
                columns, ["annulus", "distance", "length"]
            )

        schema = "annulus int, distance double, length double"
        indexed_df = truncate_lineage(
            with_batch_fields(vectors, assign_annuli, col("vector"), schema)
        )
        agg_exprs = count("*"), F.min("distance"), F.max("distance"), F.max("length")
        annulus_stats = np.zeros((len(agg_exprs), len(pivots) * ANNULI_PER_PIVOT))
        for annulus, *values in indexed_df.groupBy("annulus").agg(*agg_exprs).collect():
            annulus_stats[:, annulus] = values
        return cls(
            indexed_df.select("id", "vector", "annulus"),
            IndexMetadata(pivots, *annulus_stats),
        )

    def search(
        self, queries: DataFrame, k: int, exclude_self: bool = True
    ) -> DataFrame:
        """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``id``, ``score``.

        ``queries`` is the output of ``quantise``. With ``exclude_self``, a query never matches its
        own id. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them
        all. Duplicate rows count once, and queries are deduplicated by id, keeping the smallest
        vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. The
        result is empty if the index or ``queries`` is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        pending_df = queries.groupBy(col("id").alias("query_id")).agg(
            F.min("vector").alias("vector")
        )
        pending_df = pending_df.withColumn("seen", array().cast("array<int>"))
        top_k_df = create_summary_table(
            queries.sparkSession, [], f"{_HIT_SCHEMA}, position int"
        )
        budget = INITIAL_SEARCH_BUDGET
        while True:
            kth_df = top_k_df.filter(col("position") == k).selectExpr(
                "query_id", "score AS to_beat"
            )
            routed_df = truncate_lineage(
                self._route(pending_df.join(kth_df, "query_id", "left"), budget)
            )
            n_queries, n_probes = routed_df.agg(count("*"), F.sum(size("next"))).first()
            if not n_queries:
                return top_k_df.select(
                    "query_id", col("position").alias("rank"), "id", "score"
                )
            log.info("%d queries expand %d annuli", n_queries, n_probes)
            hits_df = self._scan(
                routed_df, math.ceil(n_queries / QUERY_BLOCK), k, exclude_self
            )
            hits_df = hits_df.unionByName(top_k_df.drop("position"))
            top_k_df = truncate_lineage(
                top_n_per_group(hits_df, ["query_id"], [desc("score"), col("id")], k)
            )
            pending_df = routed_df.select(
                "query_id", "vector", concat("seen", "next").alias("seen")
            )
            budget *= SEARCH_BUDGET_GROWTH

    def _route(self, queries: DataFrame, budget: int) -> DataFrame:
        """Return unfinished queries, each with up to ``budget`` annuli to probe in ``next``."""
        metadata = self.directory

        def select_annuli(batch: pa.StructArray) -> pa.StructArray:
            vectors, visited, min_scores = batch.flatten()
            states = zip(
                _to_matrix(vectors), visited.to_pylist(), min_scores.to_pylist()
            )
            annuli = [
                metadata.next_annuli(*state)[:budget].tolist() for state in states
            ]
            return pa.StructArray.from_arrays(
                [pa.array(annuli, pa.list_(pa.int32()))], ["next"]
            )

        state = struct("vector", "seen", "to_beat")
        routed_df = with_batch_fields(queries, select_annuli, state, "next array<int>")
        return routed_df.filter(size("next") > 0)

    def _scan(
        self, routed_df: DataFrame, n_blocks: int, k: int, exclude_self: bool
    ) -> DataFrame:
        """Score each query block against every shard of the annuli it probes."""
        n_dims = max(self.directory.pivots.shape[1], 1)
        shard_rows = min(SHARD_ROWS, math.ceil(SHARD_VALUES / n_dims))
        n_shards = np.ceil(self.directory.sizes / shard_rows).astype(np.int32)
        shard_counts = pa.table(
            {"annulus": np.arange(len(n_shards), dtype=np.int32), "n_shards": n_shards}
        )
        shard_counts = broadcast(routed_df.sparkSession.createDataFrame(shard_counts))
        probes_df = routed_df.select(
            explode("next").alias("annulus"), "query_id", "vector", "to_beat"
        )
        layout_df = broadcast(
            probes_df.select("annulus").distinct().join(shard_counts, "annulus")
        )

        shards_df = (
            self.rows.join(layout_df, "annulus")
            .withColumn("shard", pmod(F.hash("id", "vector"), "n_shards"))
            .repartition("annulus", "shard")
            .distinct()
            .groupBy("annulus", "shard")
            .agg(collect_list(struct("id", "vector")).alias("members"))
        )
        query_blocks_df = (
            probes_df.groupBy("annulus", pmod(F.hash("query_id"), lit(n_blocks)))
            .agg(collect_list(struct("query_id", "vector", "to_beat")).alias("askers"))
            .join(layout_df, "annulus")
            .withColumn("shard", explode(sequence(lit(0), col("n_shards") - 1)))
        )

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_block, shard in zip(*batch.columns):
                    yield _top_k_in_tile(
                        query_block.values, shard.values, k, exclude_self
                    )

        tiles_df = query_blocks_df.join(shards_df.hint("merge"), ["annulus", "shard"])
        return tiles_df.select("askers", "members").mapInArrow(score_tiles, _HIT_SCHEMA)


def _top_k_in_tile(
    query_block: pa.StructArray, shard: pa.StructArray, k: int, exclude_self: bool
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits in a shard, dropping any below its current k-th score."""
    query_ids, queries, min_scores = query_block.flatten()
    ids, vectors = shard.sort(by="id").flatten()
    query_ids = query_ids.to_numpy()
    ids = ids.to_numpy()
    scores = _inner_products(
        *_pad_to_same_width(_to_matrix(queries), _to_matrix(vectors))
    )
    is_hit = scores >= min_scores.fill_null(_INT64_LIMITS.min).to_numpy()[:, None]
    if exclude_self:
        is_hit &= query_ids[:, None] != ids
    if len(ids) > k:
        kth_score = np.partition(
            np.where(is_hit, scores, _INT64_LIMITS.min), -k, axis=1
        )[:, [-k]]
        is_above = is_hit & (scores > kth_score)
        is_tied = is_hit & (scores == kth_score)
        remaining_slots = k - is_above.sum(axis=1, keepdims=True)
        is_hit = is_above | is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots
        )
    rows, columns = np.nonzero(is_hit)
    hits = [query_ids[rows], ids[columns], scores[rows, columns]]
    return pa.record_batch(hits, names=["query_id", "id", "score"])


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that can hold every partial sum."""
    left = queries.astype(float)
    right = vectors.astype(float)
    max_magnitude = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    if max_magnitude < 2**52:
        return (left @ right.T).astype(np.int64)
    if max_magnitude < 2**62:
        return queries @ vectors.T
    bigint_products = queries.astype(object) @ vectors.astype(object).T
    return bigint_products.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return k-means centroids and the radii that split each cluster into equal-frequency annuli."""
    points = sample if len(sample) else np.zeros((1, 0))
    pivots = points[:n_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _distances(points, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = points[nearest == pivot].mean(axis=0)
    distances = _distances(points, pivots)
    nearest = distances.argmin(axis=1)
    quantiles = np.arange(1, ANNULI_PER_PIVOT) / ANNULI_PER_PIVOT
    radii = np.zeros((len(pivots), len(quantiles)))
    for pivot in np.unique(nearest):
        radii[pivot] = np.quantile(distances[nearest == pivot, pivot], quantiles)
    return pivots, radii


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ pivots.T, 0))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        (
            np.pad(matrix, ((0, 0), (0, padding)))
            if (padding := width - matrix.shape[1])
            else matrix
        )
        for matrix in matrices
    ]
