"""Queries that classify songs with pretrained models or training-free detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from versegate.functions.annotations import class_probability, top_class
from versegate.functions.metrics import QUALITY_METRICS
from versegate.operators import decisions
from versegate.operators.decisions import (
    DecisionRule,
    ThresholdRule,
    ToxicityRule,
    ZeroShotRule,
)
from versegate.operators.evaluation import threshold_sweep
from versegate.plans.inference import annotate_songs, predict_in_batches, run_detector
from versegate.plans.resources import DETECTORS
from versegate.queries.tables import Tables
from versegate.sources import filesystem
from versegate.sources.tables import create_summary_table

BATCHES = 4


def zero_shot_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each zero-shot model annotation to an explicit or clean prediction.

    The top class, ``prediction_str``, determines the prediction. ``score`` is the explicit-class
    probability, falling back to 0.5 if it is missing or invalid.
    """
    return ZeroShotRule().decide(Tables(spark, sf_dir).read("class_annotations"))


def binary_toxicity_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each binary toxicity model annotation to an explicit or clean prediction.

    The lower-cased top class, ``prediction_str``, determines the prediction. ``score`` is the
    toxic-class probability, falling back to the prediction if it is missing or invalid.
    """
    return ToxicityRule().decide(Tables(spark, sf_dir).read("class_annotations"))


def toxic_threshold_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag annotations whose highest toxicity category probability is at least 0.5.

    ``score`` is that probability, and ``trigger_label`` is its category or
    ``clean_below_threshold``. The model's top class is included but does not affect the prediction.
    """
    return ThresholdRule().decide(Tables(spark, sf_dir).read("class_annotations"))


def infer_zero_shot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the zero-shot model's predictions for the labelled songs and return their metrics.

    Returns one row with ``n_rows``, accuracy, weighted precision and recall, all F1 scores and AUC.
    """
    return _evaluate_rule(ZeroShotRule(), Tables(spark, sf_dir))


def infer_binary_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the toxicity model's predictions for the labelled songs and return their metrics.

    Returns one row with the same schema as ``infer_zero_shot``.
    """
    return _evaluate_rule(ToxicityRule(), Tables(spark, sf_dir))


def infer_toxic_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save threshold predictions and trigger labels for the labelled songs and return metrics.

    Returns one row with the same schema as ``infer_zero_shot``.
    """
    return _evaluate_rule(ThresholdRule(), Tables(spark, sf_dir))


def trigger_label_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each toxicity category triggers a flag, broken down by true label.

    Returns ``n_rows``, the explicit and clean counts, and ``mean_score`` per ``trigger_label``.
    """
    return decisions.trigger_breakdown(toxic_threshold_decisions(spark, sf_dir))


def toxic_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate thresholds from 5% to 95% to compare candidates such as 0.5 and 0.6.

    Returns the confusion counts and explicit-class precision, recall and F1 per ``percent``, in
    steps of five.
    """
    return threshold_sweep(toxic_threshold_decisions(spark, sf_dir))


def detector_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise per-song agreement between the zero-shot, toxicity and threshold detectors.

    Each detector's prediction is explicit, clean or missing. For each combination of predictions,
    ``n_songs`` counts all songs and ``n_explicit`` counts those labelled explicit.
    """
    return decisions.compute_agreement(Tables(spark, sf_dir).read("class_annotations"))


def zero_shot_by_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the test songs by cosine similarity to each label's word list, without training.

    ``prediction_str`` is the more similar label, and ``score`` is a softmax over both similarities.
    A song without a vector gets a null ``prediction_str`` and a score of 0.5.
    """
    tables = Tables(spark, sf_dir)
    return DETECTORS["zero_shot"](tables.resources).decide(tables.spread("test_lyrics"))


def lexicon_threshold_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the test songs by lexicon match rate and report the triggering category.

    ``score`` is the highest fraction of tokens matching one category; songs are flagged at 2% or
    above. Input is truncated to 512 tokens to match the models this baseline is compared with.
    """
    tables = Tables(spark, sf_dir)
    return DETECTORS["lexicon"](tables.fixed_length_resources).decide(
        tables.spread("test_lyrics")
    )


def score_with_supplied_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict six toxicity category probabilities for each test song with a pretrained model.

    Returns one row per song and ``category``. Input is truncated to 512 tokens, matching the limit
    used to train the model.
    """
    tables = Tables(spark, sf_dir)
    detector = DETECTORS["threshold"](tables.fixed_length_resources)
    exploded_scores = explode(map_from_arrays(lit(list(detector.categories)), "pooled"))
    scored_df = detector.category_scores(
        tables.spread("test_lyrics").select("song_id", "text")
    )
    return scored_df.select("song_id", exploded_scores.alias("category", "probability"))


def batched_inference_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test songs in four batches appended to one table, so a long run can resume.

    Returns each song's ``batch``, its highest category probability as ``score``, and the
    ``prediction`` at a threshold of 0.5.
    """
    tables = Tables(spark, sf_dir)
    predictions = predict_in_batches(
        tables.spread("test_lyrics"),
        filesystem.fingerprint(spark, tables.path("test_lyrics")),
        tables.new_output("batches"),
        DETECTORS["threshold"](tables.fixed_length_resources),
        BATCHES,
    )
    return predictions.select("song_id", "label", "batch", "prediction", "score")


def pretrained_classifier_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each test song's toxicity with a pretrained transformer and save the annotations.

    Returns ``top_class`` and each category's maximum probability over all windows of the song.
    """
    tables = Tables(spark, sf_dir)
    classifier = tables.with_pretrained("categories").pretrained_classifier()
    output = tables.new_output("annotations")
    annotations_df = annotate_songs(
        spark, tables.path("test_lyrics"), output, classifier, "categories"
    )
    probability_cols = (
        class_probability(name).alias(name) for name in decisions.CATEGORIES
    )
    return annotations_df.select(
        "song_id", "label", top_class().alias("top_class"), *probability_cols
    )


def pretrained_zero_shot_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run zero-shot classification on the test songs with a pretrained entailment (NLI) model.

    ``score`` is the probability of explicit versus clean in the song's highest-scoring window, and
    ``prediction_str`` is explicit at 0.5 or above. Predictions and metrics are saved.
    """
    tables = Tables(spark, sf_dir)
    name = "zero_shot_onnx"
    detector = DETECTORS[name](tables.with_pretrained("zero_shot"))
    output = tables.new_output(name)
    return run_detector(
        spark, tables.path("test_lyrics"), output, detector, name
    ).predictions


def _evaluate_rule(rule: DecisionRule, tables: Tables) -> DataFrame:
    annotations_path = tables.path("class_annotations")
    output = tables.new_output(rule.model)
    result = run_detector(tables.spark, annotations_path, output, rule, rule.model)
    schema = ", ".join(
        ["n_rows bigint", *(f"{name} double" for name in QUALITY_METRICS)]
    )
    return create_summary_table(tables.spark, [result.quality], schema)
