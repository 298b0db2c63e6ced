"""Classification metrics as SQL expressions over the counts ``tp``, ``fp``, ``fn`` and ``tn``.

Explicit is the positive class. Every ratio is 0 when its denominator is zero.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from versegate.functions.labels import CLEAN, EXPLICIT, LABELS

Formulas = Mapping[str, str]

# Confusion matrix cells as (label, prediction).
OUTCOMES = {
    "tp": (EXPLICIT, EXPLICIT),
    "fp": (CLEAN, EXPLICIT),
    "fn": (EXPLICIT, CLEAN),
    "tn": (CLEAN, CLEAN),
}
N_ROWS = "(tp + fp + fn + tn)"
CLASS_METRICS = ("precision", "recall", "f1")
QUALITY_METRICS = (
    "accuracy",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
    "f1_macro",
    "f1_explicit",
    "f1_not_explicit",
    "auc_roc",
)
PUBLISHED_DECIMALS = 4
SMOKE_TEST_MARKER = "single_row_smoke_test"


def as_columns(formulas: Formulas) -> dict[str, Column]:
    """Convert SQL formulas to a column mapping for ``withColumns``."""
    return {name: expr(formula) for name, formula in formulas.items()}


def as_structs(records: Iterable[Formulas]) -> Column:
    """Build an array column with one struct per set of formulas."""
    struct_fields = (
        ", ".join(f"{formula} AS {name}" for name, formula in r.items())
        for r in records
    )
    return expr(f"array({', '.join(f'struct({fields})' for fields in struct_fields)})")


def count_outcomes(prediction_col: str = "prediction") -> Formulas:
    """Return aggregates for the confusion matrix, ignoring non-binary labels and predictions."""
    return {
        name: f"count_if(label = {label} AND {prediction_col} = {predicted})"
        for name, (label, predicted) in OUTCOMES.items()
    }


def class_measures(label: int) -> Formulas:
    """Return formulas for the precision, recall, F1 and support of one class."""
    true_pos, false_pos, false_neg = (
        ("tp", "fp", "fn") if label == EXPLICIT else ("tn", "fn", "fp")
    )
    return {
        "precision": _ratio(true_pos, f"{true_pos} + {false_pos}"),
        "recall": _ratio(true_pos, f"{true_pos} + {false_neg}"),
        "f1": _ratio(f"2 * {true_pos}", f"2 * {true_pos} + {false_pos} + {false_neg}"),
        "support": f"({true_pos} + {false_neg})",
    }


def macro_metrics() -> Formulas:
    """Return formulas for the macro-averaged metrics and total support."""
    clean, explicit = map(class_measures, LABELS)
    means = {name: f"({clean[name]} + {explicit[name]}) / 2" for name in CLASS_METRICS}
    return {**means, "support": N_ROWS}


def weighted_metrics() -> Formulas:
    """Return formulas for the support-weighted average metrics and total support."""
    per_class = [class_measures(label) for label in LABELS]
    means = {
        name: _ratio(
            " + ".join(
                f"{metrics[name]} * {metrics['support']}" for metrics in per_class
            ),
            N_ROWS,
        )
        for name in CLASS_METRICS
    }
    return {**means, "support": N_ROWS}


def summary_metrics(null_if_absent: bool = True) -> Formulas:
    """Return formulas for accuracy, weighted precision and recall, and all F1 scores.

    With ``null_if_absent``, F1 is null for a class with no rows, and all metrics are null for an
    empty table. Otherwise these are 0.
    """

    def null_if_empty(row_count: str, metric: str) -> str:
        return f"if({row_count} > 0, {metric}, NULL)" if null_if_absent else metric

    weighted = weighted_metrics()
    f1_clean, f1_explicit = (
        null_if_empty(c["support"], c["f1"]) for c in map(class_measures, LABELS)
    )
    return {
        "accuracy": null_if_empty(N_ROWS, _ratio("tp + tn", N_ROWS)),
        **{
            f"{name}_weighted": null_if_empty(N_ROWS, weighted[name])
            for name in CLASS_METRICS
        },
        "f1_macro": f"({f1_clean} + {f1_explicit}) / 2",
        "f1_explicit": f1_explicit,
        "f1_not_explicit": f1_clean,
    }


def published_metrics() -> Formulas:
    """Round summary metrics to four decimals. Smoke tests (at most one row) get null metrics."""
    is_skipped = "n_rows <= 1"
    metrics = {
        name: f"if({is_skipped}, NULL, round({name}, {PUBLISHED_DECIMALS}))"
        for name in QUALITY_METRICS
    }
    reason = f"if({is_skipped}, '{SMOKE_TEST_MARKER}', NULL)"
    return {**metrics, "evaluation_skipped": is_skipped, "evaluation_reason": reason}


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
