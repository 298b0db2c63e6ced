import math
import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support.comparing import records, table, collect_sorted_rows
from versegate.llm import mixing, recipe
from versegate.operators import ordering

WEIGHTS = {"hot": 3.0, "up": 2.5, "full": 9.0, None: 0.5}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "up", "full", None, "unwanted"], [12, 3, 1, 3, 1], k=3000
    )
    lengths = [math.ceil(rng.lognormvariate(3, 1)) for _ in sources]
    return documents(
        spark, [(n, "la " * lengths[n], source) for n, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def planned(docs) -> list[dict]:
    return records(mixing.plan_mix(docs, WEIGHTS, budget=0.6).orderBy("doc_id"))


def filter_by_source(rows: list[dict], source) -> list[dict]:
    return [row for row in rows if row["source"] == source]


def test_sampling_rates_and_copy_counts_meet_target_sizes(planned):
    sizes = {
        s: sum(row["size"] for row in filter_by_source(planned, s))
        for s in [*WEIGHTS, "unwanted"]
    }
    for source, target in brute_force.compute_target_sizes(
        sizes, WEIGHTS | {"unwanted": 0}, 0.6, 2
    ).items():
        rows = filter_by_source(planned, source)
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert rows[0]["target"] == pytest.approx(target)
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, abs=0.1
        )
        assert sum(row["copies"] * row["size"] for row in rows) == pytest.approx(
            target, abs=5
        )
    assert all(
        abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= 2 for row in planned
    )


@pytest.mark.parametrize(("source", "sign"), [("hot", -1), ("up", 1)])
def test_sampling_rates_are_exponential_in_document_size(planned, source, sign):
    uncapped_rows = [
        row for row in filter_by_source(planned, source) if row["rate"] < 2
    ]
    tilts = [math.log(row["rate"]) / row["size"] for row in uncapped_rows]
    assert tilts == pytest.approx([tilts[0]] * len(tilts)) and tilts[0] * sign > 0


def test_mix_is_independent_of_partitioning(docs, planned, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 50)
    repartitioned_df = with_conflicting_columns(docs.repartition(5, "text"))
    mixed_df = mixing.mix(repartitioned_df, WEIGHTS, budget=0.6)
    assert mixed_df.dtypes == repartitioned_df.dtypes
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(mixed_df.select("doc_id"))
    )
    assert copy_counts == {
        row["doc_id"]: row["copies"] for row in planned if row["copies"]
    }


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(
    docs, planned, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 3)
    assert (
        records(mixing.plan_mix(docs, WEIGHTS, budget=0.6).orderBy("doc_id")) == planned
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "\uffff", "😀", None]
    weighted_df = mixing.cyclic_weights(3, 1, 2, 5)(
        table(spark, "source string", zip(reversed(sources)))
    )
    assert dict(collect_sorted_rows(weighted_df.select("source", "weight"))) == dict(
        zip(sources, [3, 1, 2, 5, 3, 1])
    )


def test_zero_length_power_gives_uniform_rate_per_source(docs):
    rows = filter_by_source(
        records(mixing.plan_mix(docs, WEIGHTS, 0.6, length_power=0)), "hot"
    )
    (rate,) = {row["rate"] for row in rows}
    assert rate == pytest.approx(rows[0]["target"] / rows[0]["source_size"])


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (30, None, "wordless")]
    planned = records(
        mixing.plan_mix(
            with_conflicting_columns(documents(spark, rows)), **recipe.MIX_CONFIG
        )
    )
    assert Counter(row["doc_id"] for row in planned) == Counter(row[0] for row in rows)
    assert all(row["size"] == len(brute_force.words(row["text"])) for row in planned)
    assert {row["copies"] for row in planned if not row["size"]} == {1}
    assert filter_by_source(planned, "wordless")[0]["target"] == 0
    assert len({row["copies"] for row in planned if row["doc_id"] == 6}) == 1


def test_empty_input_produces_empty_output(spark):
    assert mixing.mix(documents(spark, []), **recipe.MIX_CONFIG).isEmpty()


def shares(spark, total: float, weights: list[float], limits: list[int]) -> list[float]:
    rows = [
        (n, float(weight), limit)
        for n, (weight, limit) in enumerate(zip(weights, limits))
    ]
    sources_df = table(spark, "n int, weight double, limit bigint", rows)
    return [
        target
        for *_, target in collect_sorted_rows(
            mixing.allocate_capped_targets(total, sources_df)
        )
    ]


def test_excess_is_redistributed_within_limits(spark):
    assert shares(spark, 100, [6, 3, 1, 0], [10, 40, 99, 99]) == [10, 40, 50, 0]
    assert shares(spark, 100, [1, 0], [10, 99]) == [10, 0]


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="finite and not negative"):
        shares(spark, 100, [1, weight], [10, 10])
