"""Rules that convert external classifier outputs into explicit-or-clean predictions.

Each output row has ``song_id``, ``model``, the ground-truth ``label`` and nested ``annotations``.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
)

from versegate.functions.annotations import (
    class_probabilities,
    class_probability,
    top_class,
)
from versegate.functions.labels import CLEAN, EXPLICIT, as_prediction, argmax_name
from versegate.operators.layout import with_column_computed_once

# Toxicity categories, in tie-breaking order.
CATEGORIES = ("obscene", "insult", "severe_toxic", "identity_hate", "threat", "toxic")
# Candidate labels for zero-shot classification; the first one means explicit.
CANDIDATE_LABELS = ("explicit", "clean")
THRESHOLD = 0.5
UNDECIDED_SCORE = 0.5
NO_TRIGGER = "clean_below_threshold"


def apply_threshold(
    df: DataFrame,
    scores: Column,
    categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``prediction``, ``trigger_label`` and ``score`` from an array of category scores.

    The maximum score is compared with the threshold; the first category with it is the trigger.
    """
    max_score = array_max("_scores")
    trigger = argmax_name(categories, col("_scores"))
    decisions = with_column_computed_once(df, "_scores", scores).withColumns(
        {
            "prediction": as_prediction(max_score >= threshold),
            "trigger_label": when(max_score >= threshold, trigger).otherwise(
                NO_TRIGGER
            ),
            "score": max_score,
        }
    )
    return decisions.drop("_scores")


class Detector(ABC):
    """Base class for explicit-content detectors that need no training on the corpus."""

    @abstractmethod
    def inputs(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns this detector reads."""

    @abstractmethod
    def decide(self, df: DataFrame) -> DataFrame:
        """Replace the columns used for classification with ``prediction`` and ``score``."""

    def settings(self) -> dict:
        """Return the detector's class name and fields as a JSON-compatible dict."""
        return {"detector": type(self).__name__, **vars(self)}

    def with_threshold(self, threshold: float) -> Self:
        """Return a copy of this detector with the given category score threshold."""
        if not hasattr(self, "threshold"):
            raise ValueError(f"{type(self).__name__} has no threshold.")
        return replace(self, threshold=threshold)


@dataclass(frozen=True)
class DecisionRule(Detector):
    """Base class for rules that convert the outputs of one ``model`` into predictions."""

    model: str

    def inputs(self, df: DataFrame) -> DataFrame:
        model_outputs = df.filter(col("model") == self.model)
        return model_outputs.select("song_id", "model", "label", "annotations")

    def decide(self, df: DataFrame) -> DataFrame:
        return self._decide(self.inputs(df))

    @abstractmethod
    def flags(self) -> Column:
        """Return the condition that flags a song as explicit; null is treated as false."""

    @abstractmethod
    def _decide(self, outputs: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class ZeroShotRule(DecisionRule):
    """Predict explicit if the top class exactly matches the first candidate label."""

    model: str = "zero_shot"
    candidate_labels: Sequence[str] = CANDIDATE_LABELS

    def flags(self) -> Column:
        return top_class() == self.candidate_labels[0]

    def _decide(self, outputs: DataFrame) -> DataFrame:
        score = coalesce(
            class_probability(self.candidate_labels[0]), lit(UNDECIDED_SCORE)
        )
        return _select_decisions(outputs, self.flags(), top_class(), score)


@dataclass(frozen=True)
class ToxicityRule(DecisionRule):
    """Predict explicit if the lowercased top class is in ``toxic_labels``."""

    model: str = "toxicity"
    toxic_labels: Sequence[str] = ("toxic",)
    score_keys: Sequence[str] = ("toxic", "toxicity")

    def flags(self) -> Column:
        return lower(top_class()).isin(*self.toxic_labels)

    def _decide(self, outputs: DataFrame) -> DataFrame:
        score = coalesce(
            *map(class_probability, self.score_keys), as_prediction(self.flags())
        )
        return _select_decisions(outputs, self.flags(), lower(top_class()), score)


@dataclass(frozen=True)
class ThresholdRule(DecisionRule):
    """Predict explicit if any category's probability (0 if missing) meets the threshold."""

    model: str = "categories"
    categories: Sequence[str] = CATEGORIES
    threshold: float = THRESHOLD

    def flags(self) -> Column:
        return array_max(class_probabilities(self.categories)) >= self.threshold

    def _decide(self, outputs: DataFrame) -> DataFrame:
        scores = class_probabilities(self.categories)
        decisions = apply_threshold(outputs, scores, self.categories, self.threshold)
        predicted_class = lower(top_class()).alias("prediction_str")
        return decisions.select(
            "song_id", "label", "prediction", predicted_class, "trigger_label", "score"
        )


RULES = (ZeroShotRule(), ToxicityRule(), ThresholdRule())


def trigger_breakdown(decisions: DataFrame) -> DataFrame:
    """Return the row count, true label counts and mean score per ``trigger_label``."""
    return decisions.groupBy("trigger_label").agg(
        count("*").alias("n_rows"),
        count_if(col("label") == EXPLICIT).alias("n_explicit"),
        count_if(col("label") == CLEAN).alias("n_clean"),
        avg("score").alias("mean_score"),
    )


def alerts(decisions: DataFrame) -> DataFrame:
    """Return one row per flagged song and trigger category, with its ``max_score``."""
    flagged = decisions.filter(col("prediction") == EXPLICIT)
    return flagged.groupBy("song_id", "trigger_label").agg(
        F.max("score").alias("max_score")
    )


def compute_agreement(
    outputs: DataFrame, rules: Sequence[DecisionRule] = RULES
) -> DataFrame:
    """Return ``n_songs`` and ``n_explicit`` for each combination of detector predictions.

    A prediction is explicit if any output flags the song, clean if none do, missing if none exist.
    """
    models = [rule.model for rule in rules]

    def aggregate_prediction(rule: DecisionRule) -> Column:
        matches_model = col("model") == rule.model
        return F.max(when(matches_model, as_prediction(rule.flags()))).alias(rule.model)

    def format_prediction(model: str) -> Column:
        prediction = col(model)
        class_name = when(prediction == EXPLICIT, "explicit").when(
            prediction == CLEAN, "clean"
        )
        return class_name.otherwise("missing").alias(model)

    songs = (
        outputs.filter(col("model").isin(models))
        .groupBy("song_id")
        .agg(
            *map(aggregate_prediction, rules),
            bool_or(col("label") == EXPLICIT).alias("is_explicit"),
        )
    )
    return songs.groupBy(*map(format_prediction, models)).agg(
        count("*").alias("n_songs"), count_if("is_explicit").alias("n_explicit")
    )


def _select_decisions(
    outputs: DataFrame, is_flagged: Column, predicted_class: Column, score: Column
) -> DataFrame:
    return outputs.select(
        "song_id",
        "label",
        as_prediction(is_flagged).alias("prediction"),
        predicted_class.alias("prediction_str"),
        score.alias("score"),
    )
