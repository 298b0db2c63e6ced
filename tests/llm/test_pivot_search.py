import re
from math import inf, nan

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns
from tests.support.comparing import table, collect_sorted_rows
from versegate.llm import pivot_search
from versegate.llm.pivot_search import PivotIndex, quantise

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def run_search(spark, rows, query_ids, k: int, **options) -> list[tuple]:
    index = PivotIndex.build(table(spark, VECTOR_SCHEMA, rows), **options)
    return collect_sorted_rows(
        index.search(
            table(spark, VECTOR_SCHEMA, [r for r in rows if r[0] in query_ids]), k
        )
    )


def test_search_on_clustered_vectors_is_exact_and_prunes_most_annuli(spark, job_log):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 1000, (16, 12))
    points = (
        centres[rng.integers(16, size=1500)] + rng.normal(0, 30, (1500, 12))
    ).astype(int)
    vectors = dict(enumerate(points.tolist()))
    query_ids = range(0, 1500, 50)
    actual = run_search(spark, vectors.items(), query_ids, 10, n_pivots=40)
    assert actual == brute_force.top_k(vectors, query_ids, 10)
    n_visits = sum(map(int, re.findall(r"expand (\d+) annuli", job_log.text)))
    assert n_visits < 0.25 * len(query_ids) * 40 * pivot_search.ANNULI_PER_PIVOT


def test_handles_ties_and_duplicates_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "SHARD_ROWS", 16)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 4)
    points = np.random.default_rng(1).integers(-2, 3, (300, 4))
    points[::3] = [2, 2, 0, 1]
    vectors = dict(enumerate(points.tolist(), start=-100))
    query_ids = range(-100, 200, 20)
    rows = [*vectors.items(), *list(vectors.items())[:50]]
    assert run_search(spark, rows, query_ids, 7) == brute_force.top_k(
        vectors, query_ids, 7
    )


def test_handles_fewer_than_k_candidates_of_mixed_dimension_and_magnitude(spark):
    vectors = {
        0: [3, -1],
        1: [],
        2: [5],
        3: [1, 1, 9],
        4: [2**30 + 1, 7],
        5: [2**62, -(2**62)],
    }
    assert run_search(spark, vectors.items(), vectors, 10) == brute_force.top_k(
        vectors, vectors, 10
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]], ids=["no vectors", "only the query"])
def test_returns_no_results_without_candidates(spark, rows):
    assert run_search(spark, rows, [0], 3) == []


def test_quantise_drops_rows_with_null_or_non_finite_values(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, None),
        (2, [None]),
        (3, [nan]),
        (4, [-inf]),
        (None, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id int, embedding array<float>", rows)
    )
    assert collect_sorted_rows(
        quantise(embeddings_df, "vec_id", "embedding", 1024)
    ) == [(0, [512, -1])]
