"""Tests for toxicity classification. All abusive words are made up."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support.comparing import records, table, collect_sorted_rows
from versegate.llm import toxicity
from versegate.llm.marker_terms import PASSAGE_WORDS, Markers, SparseRows

INSULTS = ["Grobnik", "grobniks", "zwerk"]
THREATS = ["krushya", "smyte"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def example(seed: int) -> tuple[str, int, int]:
    has_insult = seed % 5 == 0
    has_threat = seed % 7 == 0
    toxic_words = [INSULTS[seed % 3]] * has_insult + [THREATS[seed % 2]] * has_threat
    return (
        f"{generate_text(seed, 60)} {'! '.join(toxic_words)}",
        int(has_insult),
        int(has_threat),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    examples = [example(seed) for seed in range(400)]
    rows = [
        (doc_id, *labels, max(labels)) for doc_id, (_, *labels) in enumerate(examples)
    ]
    edge_cases = [
        (400, None, None, None),
        (401, None, 0, 7),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        rows[0],
    ]
    docs = texts(spark, *(text for text, *_ in examples), None, "")
    return with_conflicting_columns(docs), table(spark, LABEL_SCHEMA, rows + edge_cases)


@pytest.fixture(scope="module")
def chain(corpus) -> toxicity.ClassifierChain:
    return toxicity.train(*corpus, ["insult", "threat", "toxic"])


def test_predicts_categories_for_held_out_documents(spark, chain):
    examples = [example(seed) for seed in range(1000, 1140)]
    for row in records(chain.score(texts(spark, *(text for text, *_ in examples)))):
        _, has_insult, has_threat = examples[row["doc_id"]]
        scores = dict(row["category_scores"])
        assert (scores["insult"] > 0.5, scores["threat"] > 0.5) == (
            has_insult,
            has_threat,
        )
        assert row["toxic"] == (row["toxicity"] > 0.5) == bool(has_insult or has_threat)


def test_detects_unseen_word_forms_and_toxicity_at_end_of_long_text(spark, chain):
    docs = texts(
        spark,
        f"{generate_text(1, 40)} (GROBNIKISH)",
        generate_text(2, 20_000) + " grobnik zwerk" * 20,
    )
    assert chain.drop_toxic(docs).isEmpty()


def compute_densities(*input_texts: str) -> list[list[float]]:
    markers = Markers(pa.array(["grob", "zwer"]), np.array([50.0, 50.0]))
    rows = markers.features(pa.array(input_texts)).to_pylist()
    return [[entry["value"] for entry in row[1::2]] for row in rows]


def test_passage_density_is_independent_of_position_and_padding():
    passage = f"grobnik zwerk {'la ' * 197}grobnik "
    padded_texts = (
        "la " * offset + passage + "la " * (1200 - offset) for offset in range(1201)
    )
    assert compute_densities(*padded_texts) == compute_densities(passage) * 1201


def test_density_does_not_accumulate_across_passages_markers_or_texts():
    padding = "la " * (PASSAGE_WORDS - 1)
    [[baseline]] = compute_densities(f"grobnik {padding}")
    actual = compute_densities(
        f"grobnik {padding}grobnik", f"grobnik zwerk {padding}", "", padding
    )
    assert actual == [[baseline], [baseline, baseline], [], []]


def test_edge_case_documents_are_non_toxic_and_unchanged(spark, chain):
    docs = with_conflicting_columns(documents(spark))
    assert collect_sorted_rows(chain.drop_toxic(docs)) == collect_sorted_rows(docs)
    assert collect_sorted_rows(chain.score(docs).select("toxic")) == [(False,)] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert chain.score(documents(spark, [])).isEmpty()


def test_splits_coarse_label_into_subcategories(spark, corpus):
    model = toxicity.train(*corpus, ["toxic"], n_kinds=2, max_examples=350)
    docs = texts(
        spark,
        *(f"{generate_text(3, 60)} {word}" for word in ("grobnik", "zwerk", "smyte")),
    )
    scores = [dict(row["category_scores"]) for row in records(model.score(docs))]
    assert all(row["toxic"] > 0.5 for row in scores)
    assert {row["kind_1"] > row["kind_2"] for row in scores} == {True, False}


def test_chain_trained_without_labels_keeps_all_documents(spark, corpus):
    untrained = toxicity.train(corpus[0], table(spark, LABEL_SCHEMA, []), n_kinds=2)
    assert untrained.drop_toxic(corpus[0]).count() == corpus[0].count()


def test_chain_downweights_overfitted_upstream_classifier():
    rows = np.arange(200)
    target = np.random.default_rng(0).integers(2, size=200).astype(float)
    one_feature_per_row = SparseRows(rows, rows, np.ones(200), (200, 200))
    predictive_feature = SparseRows(rows, 0 * rows, target, (200, 1))
    overfitted_weight, predictive_weight = (
        toxicity.fit_chain(features, np.column_stack([target, target]))[-1][-2]
        for features in (one_feature_per_row, predictive_feature)
    )
    assert overfitted_weight < 0.1 and predictive_weight > 3


def test_save_and_load_preserves_scores(spark, chain, tmp_path):
    chain.save(f"{tmp_path}/model.json")
    loaded = toxicity.ClassifierChain.load(f"{tmp_path}/model.json")
    docs = texts(spark, *(example(seed)[0] for seed in range(8)))
    assert records(loaded.score(docs)) == records(chain.score(docs))
