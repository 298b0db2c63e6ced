"""Hamming distance self-join for 64-bit codes, using the generalised pigeonhole principle.

Split the bits into ``m`` parts and give each part a threshold of -1 or more. If the thresholds sum
to ``d - m + 1``, two codes within distance ``d`` are within the threshold in at least one part. Any
such allocation is exact, so each code uses the one with the lowest estimated cost: a part in which
its value is frequent gets -1 and is skipped, and a part in which it is rare gets a larger search
radius. Grouping correlated bits into the same part amplifies these differences in selectivity.

Cost estimates come from statistics over all codes. They affect performance but never the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from versegate.llm import crowds
from versegate.llm.batches import limit_arrow_batch_size, list_offsets
from versegate.llm.components import to_star_edges
from versegate.sources.workspace import truncate_lineage

BITS = 64
TILE_CODES = 1024
# Skew handling starts once a bucket needs this many tiles on both axes. Affects performance only.
CROWD_TILES = 16
MAX_BROADCAST_BUCKETS = 100_000
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

_HISTOGRAM_BITS = 13
_PROBES_PER_BATCH = 100_000
_BUCKET_COLUMNS = ("part", "key")
_ENTRY_SCHEMA = "part int, key long, node long, code long"


def find_spanning_edges(
    codes: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_codes: int = TILE_CODES,
) -> DataFrame:
    """Return edges (``high``, ``low``) that span the graph of all pairs within ``max_distance``.

    ``codes`` has one row per ``node``, should be deduplicated on ``code``, and is read several
    times. Buckets with more than ``tile_codes`` codes are split into tiles and distributed across
    tasks. For heavily skewed buckets, pairs already known to be connected are skipped.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must lie between 0 and {BITS - 1}.")
    limit_arrow_batch_size(codes.sparkSession)
    codes = codes.select("node", "code")
    plan = ProbePlan.fit(codes, max_distance, n_parts)
    entries = _build_bucket_entries(codes, plan)
    grids = _compute_tile_grids(entries, tile_codes)
    if grids.filter(least("n_rows", "n_columns") >= CROWD_TILES).isEmpty():
        return _compare(entries, grids, max_distance)

    hot_codes = (
        entries.join(grids, [*_BUCKET_COLUMNS], "left_semi")
        .select("node", "code")
        .distinct()
    )
    roots = crowds.approximate_components(hot_codes, max_distance)
    # Only the larger node of a pair emits the edge, so a code needs the same ID in every bucket.
    relabelled = codes.join(roots, "node", "left").selectExpr(
        "coalesce(root, node) AS node", "code"
    )
    entries = _build_bucket_entries(truncate_lineage(relabelled), plan)
    hot_groups = crowds.largest_group_per_bucket(
        entries.join(grids, [*_BUCKET_COLUMNS], "left_semi"), _BUCKET_COLUMNS
    )
    entries = crowds.isolate_hot_groups(
        entries.join(_materialize_bucket_stats(hot_groups), [*_BUCKET_COLUMNS], "left")
    )
    remaining_edges = _compare(
        entries, _compute_tile_grids(entries, tile_codes), max_distance
    )
    return roots.toDF("high", "low").unionByName(remaining_edges)


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into runs short enough to build a histogram for each.

    ``shares[run][value, r]`` is the fraction of codes at distance ``r`` from ``value`` in that run.
    """

    runs: Sequence[Sequence[int]]
    shares: Sequence[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """All bit positions in this part."""
        return [bit for run in self.runs for bit in run]

    def share_within(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the selectivity for each code and threshold, assuming independent runs."""
        pmf, *run_pmfs = (
            table[_extract_bits(codes, run)]
            for run, table in zip(self.runs, self.shares)
        )
        for run_pmf in run_pmfs:
            convolved = [
                (pmf[:, : r + 1] * run_pmf[:, r::-1]).sum(axis=1)
                for r in range(len(run_pmf.T))
            ]
            pmf = np.column_stack(convolved)
        return pmf.cumsum(axis=1)

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` bits of this part."""
        subsets = (
            bits for n in range(threshold + 1) for bits in combinations(self.bits, n)
        )
        return np.fromiter(map(_bitmask, subsets), np.int64)


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics for choosing thresholds. Its size is fixed."""

    parts: Sequence[BitPartition]
    n_codes: int
    max_distance: int

    @classmethod
    def fit(
        cls, codes: DataFrame, max_distance: int, n_parts: int | None = None
    ) -> "ProbePlan":
        """Partition the bits and build their histograms. Larger inputs get fewer, wider parts."""
        n_codes, correlations = _bit_correlations(codes)
        groups = group_bits(
            correlations, n_parts or _choose_part_count(n_codes, max_distance)
        )
        runs = [
            [
                run.tolist()
                for run in np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
            ]
            for bits in groups
        ]
        histograms = iter(_histograms(codes, [run for part in runs for run in part]))

        def build_next_distance_table() -> np.ndarray:
            return _histogram_mass_by_distance(
                next(histograms) / max(n_codes, 1), max_distance
            )

        parts = [
            BitPartition(part, [build_next_distance_table() for _ in part])
            for part in runs
        ]
        return cls(parts, n_codes, max_distance)

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Choose thresholds per code and part to minimise estimated candidate and probe cost."""
        costs = []
        for part in self.parts:
            n_probes = np.array(
                [
                    _hamming_ball_size(len(part.bits), r)
                    for r in range(self.max_distance + 1)
                ]
            )
            search_cost = (
                self.n_codes * part.share_within(codes) + PROBE_COST * n_probes
            )
            costs.append(np.column_stack([np.zeros(len(codes)), search_cost]))
        return allocate_thresholds(costs) - 1

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a probe row for every bucket within a code's threshold in each part."""
        for batch in batches:
            nodes, codes = (column.to_numpy() for column in batch.columns)
            for part_idx, thresholds in enumerate(self.thresholds(codes).T):
                for rows, keys in _generate_probe_keys(
                    self.parts[part_idx], codes, thresholds
                ):
                    columns = [
                        np.full(len(rows), part_idx, np.int32),
                        keys,
                        nodes[rows],
                        codes[rows],
                    ]
                    yield pa.record_batch(
                        columns, names=[*_BUCKET_COLUMNS, "node", "code"]
                    )


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Allocate each row's threshold budget across parts at minimum cost, by dynamic programming.

    ``costs[part][row, units]`` is the cost of allocating ``units`` of the budget to that part.
    """
    n_rows, width = costs[0].shape
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : total + 1] + min_cost[:, total::-1] for total in range(width)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_cost = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(n_rows, width - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)])


def group_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Build evenly sized parts by greedily adding the most correlated unassigned bit to each."""
    r_squared = np.square(correlations)
    np.fill_diagonal(r_squared, 0)
    unassigned, parts = list(range(BITS)), []
    for width in _split_evenly(BITS, n_parts):
        part = [
            unassigned.pop(
                r_squared[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(r_squared[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(part)
    return parts


def _choose_part_count(n_codes: int, max_distance: int) -> int:
    def estimate_cost_per_random_code(n_parts: int) -> float:
        parts = zip(
            _split_evenly(BITS, n_parts),
            _split_evenly(max_distance + 1 - n_parts, n_parts),
        )
        return sum(
            _hamming_ball_size(bits, radius) * (PROBE_COST + n_codes / 2**bits)
            for bits, radius in parts
        )

    return min(range(1, max_distance + 2), key=estimate_cost_per_random_code)


def _bit_correlations(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes and the correlation matrix of their bits.

    An extra bit that is always set provides the row count in the same pass.
    """

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1))
            bits[:, :BITS] = batch["code"].to_numpy()[:, None] >> np.arange(BITS) & 1
            partial_counts += bits.T @ bits
        cells = np.flatnonzero(np.triu(partial_counts))
        yield pa.record_batch([cells, partial_counts.flat[cells]], names=["cell", "n"])

    pair_counts = codes.select("code").mapInArrow(
        count_bit_pairs, "cell long, n double"
    )
    cells, counts = pair_counts.groupBy("cell").sum("n").toArrow().columns
    cooccurrence = np.zeros((BITS + 1, BITS + 1))
    cooccurrence.flat[cells.to_numpy()] = counts.to_numpy()
    n_codes = int(cooccurrence[BITS, BITS])
    joint_probs = np.maximum(cooccurrence, cooccurrence.T)[:BITS, :BITS] / max(
        n_codes, 1
    )
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), np.finfo(float).eps))
    return n_codes, covariances / np.outer(stddevs, stddevs)


def _histograms(codes: DataFrame, runs: Sequence[Sequence[int]]) -> list[np.ndarray]:
    value_counts = (
        codes.select(_explode_masked_codes(runs))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    run_ids, values, counts = (column.to_numpy() for column in value_counts.columns)
    return [
        np.bincount(
            _extract_bits(values[run_ids == i], run),
            counts[run_ids == i],
            1 << len(run),
        )
        for i, run in enumerate(runs)
    ]


def _histogram_mass_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the histogram mass at each Hamming distance from each value, one bit at a time."""
    values = np.arange(len(histogram))
    table = np.zeros((len(histogram), max_distance + 1), np.float32)
    table[:, 0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[:, 1:] += table[values ^ 1 << bit, :-1]
    return table


def _generate_probe_keys(
    part: BitPartition, codes: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of (row indices, bucket keys) for all keys within each code's threshold."""
    base_keys = codes & _bitmask(part.bits)
    for threshold in np.unique(thresholds[thresholds >= 0]):
        rows = np.flatnonzero(thresholds == threshold)
        masks = part.flips(threshold)
        chunk_size = max(_PROBES_PER_BATCH // len(masks), 1)
        for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
            yield chunk.repeat(len(masks)), (base_keys[chunk, None] ^ masks).ravel()


def _build_bucket_entries(codes: DataFrame, plan: ProbePlan) -> DataFrame:
    """Return a row for each bucket a code belongs to or probes, distinguished by ``probes``."""
    keys = _explode_masked_codes([part.bits for part in plan.parts])
    members = codes.select(
        keys.alias(*_BUCKET_COLUMNS), "node", "code", lit(False).alias("probes")
    )
    probes = codes.mapInArrow(plan.probes, _ENTRY_SCHEMA).withColumn(
        "probes", lit(True)
    )
    return members.unionByName(probes)


def _compute_tile_grids(entries: DataFrame, tile_codes: int) -> DataFrame:
    """Return the grid size (``n_rows``, ``n_columns``) of each bucket that needs multiple tiles."""
    is_probe = col("probes")
    grids = entries.groupBy(*_BUCKET_COLUMNS).agg(
        ceil(count_if(is_probe) / tile_codes).alias("n_rows"),
        ceil(count_if(~is_probe) / tile_codes).alias("n_columns"),
    )
    return _materialize_bucket_stats(grids.filter(greatest("n_rows", "n_columns") > 1))


def _materialize_bucket_stats(stats: DataFrame) -> DataFrame:
    """Materialize per-bucket statistics and add a broadcast hint if they are small enough."""
    stats = truncate_lineage(stats)
    return broadcast(stats) if stats.count() <= MAX_BROADCAST_BUCKETS else stats


def _compare(entries: DataFrame, grids: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect each probe to the members of its bucket within ``max_distance``."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            edges = np.hstack(
                [
                    np.empty((2, 0), np.int64),
                    *_verify_candidate_pairs(tiles, max_distance),
                ]
            )
            yield pa.record_batch([*to_star_edges(edges)], names=["high", "low"])

    return _build_tiles(entries, grids).mapInArrow(verify_tiles, "high long, low long")


def _build_tiles(entries: DataFrame, grids: DataFrame) -> DataFrame:
    """Group probes (``askers``) and ``members`` into tiles that cover every pair in each bucket.

    An oversized bucket is salted into a grid: each probe is replicated across one row of tiles and
    each member across one column.
    """
    is_probe = col("probes")
    entry = struct("node", "code")

    def explode_tile_indices(count_col: str, is_salted: Column) -> Column:
        n = greatest(count_col, lit(1))
        salt = array(pmod(xxhash64("node", "code"), n))
        return explode(when(is_salted, salt).otherwise(sequence(lit(0), n - 1)))

    tiles = (
        entries.join(grids, list(_BUCKET_COLUMNS), "left")
        .withColumn("row", explode_tile_indices("n_rows", is_probe))
        .withColumn("column", explode_tile_indices("n_columns", ~is_probe))
        .repartition(*_BUCKET_COLUMNS, "row", "column")
        .groupBy(*_BUCKET_COLUMNS, "row", "column")
        .agg(
            collect_list(when(is_probe, entry)).alias("askers"),
            collect_list(when(~is_probe, entry)).alias("members"),
        )
    )
    has_pair = array_max("askers.node") > array_min("members.node")
    return tiles.filter(has_pair).select("askers", "members")


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each tile's edges. Pairs are found from both ends, so only the larger node emits."""
    for (probes, probe_codes), (members, member_codes) in zip(
        *map(_unpack_nodes_and_codes, tiles.columns)
    ):
        is_match = np.bitwise_count(probe_codes[:, None] ^ member_codes) <= max_distance
        rows, columns = divmod(
            np.flatnonzero(is_match & (probes[:, None] > members)), len(members)
        )
        if len(rows):
            edges = np.stack([probes[rows], members[columns]])
            yield to_star_edges(edges) if len(rows) > len(probes) else edges


def _unpack_nodes_and_codes(
    entries: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    nodes, codes = (field.to_numpy() for field in entries.flatten().flatten())
    offsets = list_offsets(entries)[1:-1]
    return zip(np.split(nodes, offsets), np.split(codes.view(np.uint64), offsets))


def _explode_masked_codes(groups: Sequence[Sequence[int]]) -> Column:
    """Explode each code into one row per bit group, with the group index and the masked code."""
    return posexplode(
        array(*(col("code").bitwiseAND(_bitmask(bits)) for bits in groups))
    )


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << i for i, bit in enumerate(bits))


def _hamming_ball_size(n_bits: int, radius: int) -> float:
    return float(sum(math.comb(n_bits, r) for r in range(radius + 1)))


def _split_evenly(total: int, n: int) -> list[int]:
    return [(total + i) // n for i in reversed(range(n))]
