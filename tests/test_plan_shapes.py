"""Check that physical plans scale: pruned scans, few shuffles and no row-at-a-time Python UDFs."""

import re

import pytest

from versegate.queries import (
    embeddings,
    evaluation,
    inference,
    preparation,
    sampling,
    terms,
)

FORBIDDEN_PLAN_NODES = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
)


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain_query(query, mode: str = "simple") -> str:
        query(spark, folders["tiny"]).explain(mode=mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (preparation.clean_lyrics, 0),
        (preparation.dedup_clean_lyrics, 1),
        (sampling.split_by_text_hash, 0),
        (sampling.sample_by_fraction, 0),
        (terms.hashed_term_counts, 0),
        (terms.tfidf_by_term, 0),
        (embeddings.mean_pool_token_vectors, 0),
        (inference.toxic_threshold_decisions, 0),
        (inference.score_with_supplied_model, 0),
        (evaluation.confusion_matrix, 1),
        (evaluation.classification_report, 1),
        (evaluation.auc_roc_exact, 4),
    ],
)
def test_plan_has_expected_shuffles_and_no_forbidden_nodes(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def test_deduplication_cleans_once_and_partially_aggregates_before_shuffle(plan_of):
    plan = plan_of(preparation.dedup_clean_lyrics, "formatted")
    assert "ReadSchema: struct<song_id:bigint,text:string,explicit:string>" in plan
    assert plan.count("http|www") == 1
    assert "partial_min" in plan and "SortAggregate" not in plan


def test_decision_rule_pushes_down_model_filter(plan_of):
    assert "EqualTo(model,zero_shot)" in plan_of(
        inference.zero_shot_decisions, "formatted"
    )


def test_embedding_scan_prunes_nested_metadata(plan_of):
    assert "metadata" not in plan_of(
        embeddings.extract_sentence_embeddings, "formatted"
    )
