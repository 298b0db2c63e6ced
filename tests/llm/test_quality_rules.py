from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import documents, generate_text, texts, with_conflicting_columns
from tests.support.comparing import records, collect_sorted_rows
from versegate.llm import quality_rules
from versegate.llm.queries import REPORTED_MEASURES
from versegate.llm.text_measures import Measure, TextMeasures

# Synthetic low-quality texts, each keyed by a rule that only that text violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 40).replace("\n", " ")] * 2),
    "odd_word_length": " ".join(word * 3 for word in generate_text(3).split()),
    "many_symbols": generate_text(4).replace(" ", "# "),
    "mostly_not_letters": " ".join(map(str, range(1000, 1100))),
    "shouting": generate_text(5).upper(),
    "repeated_lines": "".join(
        f"{generate_text(n, 2)}\ncontinue-reading\n" for n in range(40)
    ),
}


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "b", "é#", " ", " ", "\n", "\r", "\xa0", "\x1c", "😀"])
    )
)
def test_measures_match_reference_implementation(fragments):
    text = "".join(fragments)
    measures = TextMeasures(text=text)
    assert {
        name: measures[name] for name in REPORTED_MEASURES
    } == brute_force.compute_text_statistics(text)


def test_rules_reject_low_quality_text_and_keep_prose(spark):
    docs = texts(
        spark,
        *LOW_QUALITY_TEXTS.values(),
        *(generate_text(n, 50 + n) for n in range(30)),
    )
    results = collect_sorted_rows(
        quality_rules.apply_quality_rules(docs, sample_rows=5).drop("text")
    )
    assert [row[1:] for row in results] == [
        (False, name) for name in LOW_QUALITY_TEXTS
    ] + [(True, None)] * 30


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark))
    rows = records(quality_rules.apply_quality_rules(docs, report=REPORTED_MEASURES))
    assert len(rows) == docs.count()
    for row in rows:
        assert {
            name: row[name] for name in REPORTED_MEASURES
        } == brute_force.compute_text_statistics(row["text"])
        assert row["kept"] == (row["n_words"] >= 50)
    assert quality_rules.apply_quality_rules(documents(spark, [])).isEmpty()


def test_rules_are_ordered_by_new_rejections_per_marginal_cost():
    dependencies = {
        "cheap": "text",
        "overlapping": "text",
        "dear": "words",
        "shares_work": "words",
    }
    rules = {
        name: Measure((dependency,), bool) for name, dependency in dependencies.items()
    }
    costs = defaultdict(lambda: 1.0, overlapping=2.0, words=50.0)
    violations = (
        [{"cheap", "overlapping", "dear"}] * 4
        + [{"dear"}] * 3
        + [{"shares_work"}, set()]
    )

    def get_rule_order(*report: str) -> list[str]:
        return [
            step.rule
            for step in quality_rules.order_rules(rules, costs, violations, report)
        ]

    assert get_rule_order() == ["cheap", "dear", "shares_work", "overlapping"]
    assert get_rule_order("n_words") == ["dear", "shares_work", "cheap", "overlapping"]


def test_expensive_rule_runs_last_and_skips_rejected_documents(spark):
    def expensive_rule(text: str) -> bool:
        assert text != "not in the sample"
        return sum(range(200_000)) > 0

    rules = {
        "costly": Measure(("text",), expensive_rule),
        "cheap": Measure(("text",), bool),
    }
    docs = texts(spark, "not in the sample", *map(str, range(50)))
    result_df = quality_rules.apply_quality_rules(docs, rules, sample_rows=3)
    assert set(collect_sorted_rows(result_df.select("rejected_by"))) == {("cheap",)}


def test_rejects_rule_name_that_shadows_a_measure(spark):
    with pytest.raises(ValueError, match="n_words"):
        quality_rules.apply_quality_rules(
            texts(spark), {"n_words": Measure(("text",), bool)}
        )
