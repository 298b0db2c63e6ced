"""Quality rules, evaluated as a cascade that short-circuits on the first rejection.

Rule order affects cost, but not whether a document passes. ``plan_cascade`` profiles every rule on
a sample and prioritises those that reject the most documents per second.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from versegate.llm.batches import text_or_empty, with_row_fields
from versegate.llm.fitting import bounded_sample
from versegate.llm.text_measures import MEASURES, Measure, TextMeasures

log = logging.getLogger(__name__)

SAMPLE_ROWS = 1000

# Each rule is a predicate that returns True to reject a document.
Rules = Mapping[str, Measure]

BASE_RULES: Rules = {
    "too_short": Measure(("n_words",), lambda n_words: n_words < 50),
    "repeated_phrases": Measure(
        ("n_repeat_words", "n_words"), lambda n, n_words: 2 * n > n_words
    ),
}
RULES: Rules = {
    **BASE_RULES,
    "odd_word_length": Measure(
        ("word_chars", "n_words"),
        lambda n_chars, n_words: not 2 * n_words <= n_chars <= 12 * n_words,
    ),
    "many_symbols": Measure(
        ("n_symbols", "n_words"), lambda n, n_words: n > 0.2 * n_words
    ),
    "mostly_not_letters": Measure(
        ("n_digits", "n_punctuation", "word_chars"),
        lambda n_digits, n_punctuation, n_chars: n_digits + n_punctuation
        > 0.5 * n_chars,
    ),
    "shouting": Measure(
        ("n_capital_words", "n_words"), lambda n, n_words: n > 0.4 * n_words
    ),
    "repeated_lines": Measure(
        ("dup_line_bytes", "line_bytes"), lambda n, total: n > 0.3 * total
    ),
}

_MIN_COST_SECONDS = 1e-9


class Step(NamedTuple):
    """A cascade step: a rule with its rejection rate and incremental cost at that position."""

    rule: str
    rejects: float
    seconds: float


def apply_quality_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    report: Sequence[str] = (),
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column for each measure in ``report``.

    Other measures are computed only as needed, up to the first failed rule. Sampling affects only
    rule order, so ``kept`` is deterministic, while ``rejected_by`` may name any rule the document
    fails. Null or empty texts have no words and fail as too short, duplicate rows get the same
    result, and empty input produces empty output.
    """
    rule_order = [
        step.rule for step in plan_cascade(docs, rules, report, text_col, sample_rows)
    ]
    log.info("Quality rules run in the order %s", rule_order)

    def evaluate_rules(text: str) -> tuple:
        measures = TextMeasures(text=text)
        failed_rule = next(
            (name for name in rule_order if measures.apply(rules[name])), None
        )
        return *(measures[name] for name in report), failed_rule is None, failed_rule

    fields = [
        *(f"{name} long" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_row_fields(
        docs, evaluate_rules, text_or_empty(text_col), ", ".join(fields)
    )


def plan_cascade(
    docs: DataFrame,
    rules: Rules = RULES,
    report: Sequence[str] = (),
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[Step]:
    """Order the rules by their cost and selectivity on at most ``sample_rows`` documents."""
    if conflicts := rules.keys() & {"text", *MEASURES}:
        raise ValueError(f"Rules may not be named like measures: {sorted(conflicts)}")
    registry = {**MEASURES, **rules}
    eval_order = _resolve_dependencies([*rules], registry)

    def profile_rules(text: str) -> tuple:
        measures, timings = TextMeasures(text=text), []
        for name in eval_order:
            start_time = time.perf_counter()
            measures[name] = measures.apply(registry[name])
            timings.append(time.perf_counter() - start_time)
        return [name for name in rules if measures[name]], timings

    sample_df = bounded_sample(
        docs.select(text_or_empty(text_col).alias("text")), sample_rows, "text"
    )
    schema = "broken array<string>, seconds array<double>"
    profiles = (
        with_row_fields(sample_df, profile_rules, col("text"), schema)
        .drop("text")
        .collect()
    )
    avg_seconds = {
        name: sum(row.seconds[i] for row in profiles) / max(len(profiles), 1)
        for i, name in enumerate(eval_order)
    }
    return order_rules(
        rules, avg_seconds, [set(row.broken) for row in profiles], report
    )


def order_rules(
    rules: Rules,
    avg_seconds: Mapping[str, float],
    violations: list[set[str]],
    report: Sequence[str] = (),
) -> list[Step]:
    """Order the rules greedily by rejections per second.

    ``violations`` holds the failed rules for each sampled document. A rule's rejection rate covers
    only documents that pass earlier rules, and its cost excludes measures already computed.
    """
    registry = {**MEASURES, **rules}
    computed = set(_resolve_dependencies(report, registry))
    steps = []

    def estimate_step(rule: str) -> Step:
        rejection_rate = sum(rule in names for names in violations) / max(
            len(violations), 1
        )
        pending = (
            name
            for name in _resolve_dependencies([rule], registry)
            if name not in computed
        )
        return Step(
            rule,
            rejection_rate,
            max(sum(avg_seconds[name] for name in pending), _MIN_COST_SECONDS),
        )

    while candidates := [estimate_step(rule) for rule in rules if rule not in computed]:
        best = max(
            candidates, key=lambda step: (step.rejects / step.seconds, -step.seconds)
        )
        steps.append(best)
        computed.update(_resolve_dependencies([best.rule], registry))
        violations = [names for names in violations if best.rule not in names]
    return steps


def _resolve_dependencies(
    names: Sequence[str], registry: Mapping[str, Measure]
) -> list[str]:
    """Return ``names`` and their transitive dependencies in topological order."""
    resolved = []
    for name in names:
        if name != "text":
            resolved += [*_resolve_dependencies(registry[name].needs, registry), name]
    return list(dict.fromkeys(resolved))
