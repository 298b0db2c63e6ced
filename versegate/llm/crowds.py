"""Skew handling for hot buckets dominated by near-duplicate codes.

Millions of slightly different codes may share a bucket. Nearly all belong to one connected
component, and comparing nodes that are already connected is redundant. Codes in hot buckets are
therefore first linked to their neighbours in a few sort orders, using a linear number of
comparisons. The exact search then skips only the pairs within each bucket's largest group.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from versegate.llm.components import smallest_reachable

# Each sort order rotates the code by a different number of bits.
ROTATIONS = (0, 16, 32, 48)
RUN_CODES = 512


def approximate_components(codes: DataFrame, max_distance: int) -> DataFrame:
    """Compute approximate connected components of (``node``, ``code``) rows.

    Returns each ``node`` that is connected to a smaller one, with its ``root``. Every edge used is
    within ``max_distance``, but some qualifying edges may be missed.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RUN_CODES):
                yield _build_hub_edges(batch.slice(start, RUN_CODES), max_distance)

    rotated = expr("shiftleft(code, turn) | shiftrightunsigned(code, 64 - turn)")
    sorted_codes = codes.withColumn("turn", explode(lit([*ROTATIONS]))).orderBy(
        "turn", rotated
    )
    edges = sorted_codes.select("node", "code").mapInArrow(
        generate_edges, "high long, low long"
    )
    return smallest_reachable(edges)


def largest_group_per_bucket(entries: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Return the most frequent ``node`` in each bucket as the ``crowd`` column."""
    sizes = entries.groupBy(*bucket, "node").count()
    return sizes.groupBy(*bucket).agg(
        F.max(struct("count", "node"))["node"].alias("crowd")
    )


def isolate_hot_groups(entries: DataFrame) -> DataFrame:
    """Move the probes of each hot group (``crowd``) to a separate bucket with a negative ``part``.

    Only members outside the hot group are replicated to that bucket. All other probes are still
    compared with every member. Buckets with a null ``crowd`` are unchanged.
    """
    part = col("part")
    is_probe = col("probes")
    is_hot = col("node") == col("crowd")
    original_part = when(is_probe & is_hot, None).otherwise(part)
    target_parts = array(original_part, when(is_probe == is_hot, -1 - part))
    return entries.withColumn("part", explode(array_compact(target_parts))).drop(
        "crowd"
    )


def _build_hub_edges(run: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Link each code to its highest-degree neighbour within ``max_distance``; drop self-loops."""
    nodes = run["node"].to_numpy()
    codes = run["code"].to_numpy().view(np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    hubs = nodes[(adjacency * adjacency.sum(axis=0, dtype=np.uint16)).argmax(axis=1)]
    edges = np.stack([np.maximum(nodes, hubs), np.minimum(nodes, hubs)])
    return pa.record_batch([*edges[:, nodes != hubs]], names=["high", "low"])
