import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import table, collect_sorted_rows
from versegate.llm import crowds, hamming, simhash
from versegate.llm.components import to_star_edges, smallest_reachable

CODE_SCHEMA = "node bigint, code bigint"


def make_clustered_codes(n_codes: int) -> dict[int, int]:
    """Generate chains of similar codes, a dense cluster, and codes that share half their bits."""
    rng, codes = random.Random(0), [0, 2**64 - 1]
    while len(codes) < n_codes:
        base_code = rng.choice(
            [codes[1], codes[-1], rng.getrandbits(64), rng.getrandbits(32)]
        )
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return {node: code - (code >> 63 << 64) for node, code in enumerate(set(codes))}


@pytest.mark.parametrize(
    ("distance", "n_parts", "tile_codes"),
    [(4, None, 1024), (4, 3, 16), (2, 6, 40), (0, None, 16)],
)
def test_spanning_edges_match_brute_force_components(
    spark, distance, n_parts, tile_codes
):
    codes = make_clustered_codes(700)
    codes_df = table(spark, CODE_SCHEMA, codes.items())
    edges = collect_sorted_rows(
        hamming.find_spanning_edges(codes_df, distance, n_parts, tile_codes)
    )
    assert brute_force.connected_components(
        codes, edges
    ) == brute_force.near_duplicate_components(codes, distance)


def test_hot_group_pruning_preserves_components_and_reduces_comparisons(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    code_node_pairs = set()
    original_compare = hamming._compare
    bit_flips = (
        rng.sample(range(63), rng.choice([2, 2, 3, 3, 4, 7])) for _ in range(1200)
    )
    centers = [0, 0, 0, 0, 0x3FF]
    hot_codes = {
        rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    values = sorted({*hot_codes, *make_clustered_codes(200).values()})
    codes = dict(enumerate(rng.sample(values, len(values))))

    def compare_spy(entries, *args):
        bucket_counts = entries.groupBy("part", "key").agg(
            count_if("probes"), count("*")
        )
        pair_counts.extend(
            n_probes * (total - n_probes)
            for *_, n_probes, total in collect_sorted_rows(bucket_counts)
        )
        code_node_pairs.update(collect_sorted_rows(entries.select("code", "node")))
        return original_compare(entries, *args)

    monkeypatch.setattr(hamming, "_compare", compare_spy)
    hamming.find_spanning_edges(
        table(spark, CODE_SCHEMA, codes.items()), 4, tile_codes=100
    )
    n_baseline_pairs = sum(pair_counts)
    pair_counts.clear()
    code_node_pairs.clear()
    monkeypatch.setattr(hamming, "CROWD_TILES", 2)
    monkeypatch.setattr(crowds, "RUN_CODES", 100)
    edges = collect_sorted_rows(
        hamming.find_spanning_edges(
            table(spark, CODE_SCHEMA, codes.items()), 4, tile_codes=50
        )
    )
    assert brute_force.connected_components(
        codes, edges
    ) == brute_force.near_duplicate_components(codes, 4)
    assert len(code_node_pairs) == len(
        codes
    ), "a code has different names in different buckets"
    assert sum(pair_counts) < 0.6 * n_baseline_pairs


def test_hot_group_isolation_skips_only_intra_group_pairs(spark):
    rows = [(0, node, is_probe, 1) for node in (1, 2) for is_probe in (False, True)]
    entries = table(spark, "part int, node bigint, probes boolean, crowd bigint", rows)
    isolated = collect_sorted_rows(crowds.isolate_hot_groups(entries))
    candidate_pairs = [
        (a[1], b[1])
        for a, b in product(isolated, isolated)
        if a[0] == b[0] and a[2] > b[2]
    ]
    assert sorted(candidate_pairs) == [(1, 2), (2, 1), (2, 2)]


def test_probe_plan_groups_correlated_bits_and_skips_skewed_part(spark):
    rng = random.Random(1)
    correlated_bits = range(0, 64, 4)
    mask = sum(1 << bit for bit in correlated_bits)
    codes = [rng.getrandbits(63) & ~mask | mask * (n % 2) for n in range(6000)]
    plan = hamming.ProbePlan.fit(
        table(spark, CODE_SCHEMA, enumerate(codes)), 4, n_parts=4
    )
    assert sorted(plan.parts[0].bits) == list(correlated_bits)
    thresholds = plan.thresholds(np.array(codes))
    assert (thresholds[:, 0] == -1).all() and (
        thresholds.sum(axis=1) == 4 - 4 + 1
    ).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(2).random((3, 40, 6))
    candidates = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, allocation in enumerate(hamming.allocate_thresholds(list(costs))):
        assert tuple(allocation) == min(
            candidates, key=lambda units: costs[range(3), row, units].sum()
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_edges = pairwise(rng.sample(range(150), 150))
    star_edges = ((999, node) for node in range(200, 300))
    random_edges = (rng.sample(range(-200, 0), 2) for _ in range(130))
    edges = [
        (max(edge), min(edge)) for edge in (*path_edges, *star_edges, *random_edges)
    ]
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            smallest_reachable(table(spark, "high bigint, low bigint", edges))
        )
        == expected
    )
    assert [tuple(edge) for edge in to_star_edges(np.array(edges).T).T] == expected


def test_assigns_fingerprints_and_groups_to_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(8, 60_000) + " one more", None),
        (21, "WORD", None),
    ]
    codes_by_text = {text: brute_force.simhash(text) for _, text, _ in rows}
    codes_by_id = {
        doc_id: codes_by_text[text] for doc_id, text, _ in rows if doc_id is not None
    }
    roots = brute_force.near_duplicate_components(codes_by_id, 4)
    assert (roots[3], roots[7], roots[20], roots[21]) == (1, 6, 8, 4)

    groups = collect_sorted_rows(
        simhash.near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    actual = [(doc_id, code % 2**64, root) for doc_id, code, root in groups]
    expected = [
        (doc_id, codes_by_text[text], roots.get(doc_id)) for doc_id, text, _ in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(spark):
    docs = with_conflicting_columns(documents(spark))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -(2**62),
        1,
        4,
        5,
        6,
        8,
        9,
    ]


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
