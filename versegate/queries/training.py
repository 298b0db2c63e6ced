"""Queries that train classifiers on the prepared corpus, compare them and reuse saved models.

Unless noted otherwise, a ``train_`` query returns each test song's ``song_id``, ``label``,
``prediction`` and ``score``. The score is the probability that the song is explicit, and the
prediction is 1.0 when it exceeds 0.5. Test songs are never used to fit a model.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versegate.models.classifiers import FAMILIES, naive_bayes_log_odds
from versegate.models.song_model import SongModel
from versegate.models.term_weights import term_weights
from versegate.models.tfidf import N_BUCKETS, fitted_tfidf
from versegate.operators.evaluation import build_classification_report, outcome_counts
from versegate.plans import comparison, training
from versegate.plans.inference import classify_catalogue, rescore, store_classified
from versegate.queries.tables import Tables


def train_word2vec_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the baseline MLP on Word2Vec vectors learned from the corpus and averaged per song.

    Layer sizes are 128, 64, 32 and 2. Every test song is scored.
    """
    return _predict_with_network(Tables(spark, sf_dir), "word2vec")


def train_sentence_encoder_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an MLP on precomputed embeddings from a frozen sentence encoder.

    Layer sizes are 512, 256, 128 and 2. Songs without a valid stored embedding are excluded.
    """
    return _predict_with_network(Tables(spark, sf_dir), "encoder")


def train_pooled_token_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an MLP on mean-pooled frozen token vectors.

    Layer sizes are 512, 256, 128 and 2. Songs with no in-vocabulary tokens are excluded.
    """
    return _predict_with_network(Tables(spark, sf_dir), "pooled")


def train_tuned_encoder_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an MLP on sentence embeddings that downweight frequent words.

    Songs are embedded as in ``remove_common_direction``, with the weights and common direction
    fitted on the training songs only.
    """
    return _predict_with_network(Tables(spark, sf_dir), "tuned")


def train_sampled_deep_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a network on a small stratified sample and predict hard labels for the full test set.

    The sample is 2.52% of each class. ``prediction_str`` is the class name, and ``score`` equals
    ``prediction``. Songs without a valid stored embedding are excluded.
    """
    tables = Tables(spark, sf_dir)
    output_dir = tables.new_output("sampled")
    result = training.train_network_on_sample(
        tables.corpus, output_dir, "encoder", tables.resources
    )
    return result.predictions


def train_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train multinomial naive Bayes on TF-IDF features and return the test songs' log odds.

    Songs with positive ``log_odds`` are predicted explicit.
    """
    tables = Tables(spark, sf_dir)
    with fitted_tfidf(tables.spread("train_lyrics"), tables.stop_list()) as (
        encoder,
        train_df,
    ):
        return naive_bayes_log_odds(
            train_df, encoder.features(tables.spread("test_lyrics")), N_BUCKETS
        )


def train_logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train logistic regression on TF-IDF features and score the test songs.

    The L2 penalty is 0.01.
    """
    return _predict_with_tfidf(Tables(spark, sf_dir), "logistic_regression")


def train_linear_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a linear SVM on TF-IDF features and score the test songs.

    The L2 penalty is 0.01. ``score`` is the signed margin; songs above 0 are predicted explicit.
    """
    return _predict_with_tfidf(Tables(spark, sf_dir), "linear_svm")


def train_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a random forest on TF-IDF features and score the test songs.

    Uses 100 trees with a maximum depth of 10.
    """
    return _predict_with_tfidf(Tables(spark, sf_dir), "random_forest")


def train_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train gradient-boosted trees on TF-IDF features and score the test songs.

    Uses 50 trees with a maximum depth of 5.
    """
    return _predict_with_tfidf(Tables(spark, sf_dir), "boosted_trees")


def logistic_term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit logistic regression to convergence and return the coefficient of each term.

    Covers each ``term`` in at least five songs (``df``). ``weight`` is the change in the log odds
    of being explicit when the term is present. An additional row holds the intercept.
    """
    tables = Tables(spark, sf_dir)
    return term_weights(tables.spread("train_lyrics"), tables.stop_list())


def compare_tfidf_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare test metrics for five classifier families trained on the same TF-IDF features.

    Returns one row per ``model`` with confusion counts, accuracy, F1 scores and, except for
    margin-based models, AUC. Training times are written to the metrics file.
    """
    tables = Tables(spark, sf_dir)
    output_dir = tables.new_output("classifiers")
    return comparison.compare_classifiers(tables.corpus, output_dir, tables.resources)


def compare_representations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the more expensive frozen embeddings with Word2Vec trained on the corpus.

    Returns one row per ``representation``, evaluated on the ``n_test`` songs that all four can
    score. ``f1_gain`` is the improvement in weighted F1 over Word2Vec.
    """
    tables = Tables(spark, sf_dir)
    output_dir = tables.new_output("representations")
    return comparison.compare_representations(
        tables.corpus, output_dir, tables.resources
    )


def sample_size_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the quality lost by training on a stratified sample instead of the full corpus.

    Returns test confusion counts and weighted F1 for logistic regression fitted on 2.52%, 20% and
    100% of the training songs.
    """
    tables = Tables(spark, sf_dir)
    return comparison.compare_sample_sizes(tables.corpus, tables.resources)


def select_word2vec_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the lean, baseline or broad Word2Vec hyperparameters using held-out training songs.

    Returns one row per ``setting`` with the training and validation sizes, the learned ``n_terms``
    and ``n_weights``, confusion counts, weighted F1 and whether it was ``chosen`` and saved.
    """
    tables = Tables(spark, sf_dir)
    output_dir = tables.new_output("selection")
    return comparison.select_skip_gram(
        tables.corpus.train, output_dir, tables.resources
    )


def score_newly_encoded_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the raw catalogue with the pretrained encoder and score it with a saved classifier.

    Returns one row per raw row. ``status`` is either ``scored`` or the reason ``prediction`` and
    ``score`` are null: ``no_text`` or ``too_short``.
    """
    tables = Tables(spark, sf_dir)
    resources = tables.with_pretrained("encoder")
    model_dir = tables.new_output("classifier")
    training.train_and_save_network(tables.corpus.train, model_dir, "onnx", resources)
    return store_classified(
        tables.path("songs_raw"), model_dir, tables.new_output("scores"), resources
    )


def classify_raw_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the raw catalogue with logistic regression, including unlabelled songs.

    Every raw row with at least five words after cleaning is scored. ``label`` is null where the
    explicit flag is missing or invalid.
    """
    tables = Tables(spark, sf_dir)
    return classify_catalogue(
        _fit_tfidf_model(tables, "logistic_regression"), tables.read("songs_raw")
    )


def rescore_saved_text_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the Word2Vec classifier's confusion matrix before and after a save/load round trip.

    Returns one row for each of the four cells, where ``n_before`` and ``n_songs`` must match.
    ``support`` counts the scored songs with that row's label.
    """
    return _compare_reloaded_predictions(Tables(spark, sf_dir), "word2vec")


def rescore_saved_embedding_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sentence embedding classifier's confusion matrix before and after reloading.

    The output schema matches ``rescore_saved_text_model``.
    """
    return _compare_reloaded_predictions(Tables(spark, sf_dir), "encoder")


def _predict_with_network(tables: Tables, representation: str) -> DataFrame:
    output_dir = tables.new_output(representation)
    result = training.train_network(
        tables.corpus, output_dir, representation, tables.resources
    )
    return result.predictions


def _fit_tfidf_model(tables: Tables, family: str) -> SongModel:
    train_df = tables.spread("train_lyrics")
    return training.fit_tfidf_model(train_df, tables.stop_list(), FAMILIES[family])


def _predict_with_tfidf(tables: Tables, family: str) -> DataFrame:
    return _fit_tfidf_model(tables, family).predict(tables.spread("test_lyrics"))


def _compare_reloaded_predictions(tables: Tables, representation: str) -> DataFrame:
    output_dir = tables.new_output(representation)
    result = training.train_network(
        tables.corpus, output_dir, representation, tables.resources
    )
    before_df = build_classification_report(outcome_counts(result.predictions))
    after_df = rescore(tables.spark, tables.corpus.test, output_dir, tables.resources)
    return before_df.join(after_df, ["label", "prediction"]).select(
        "label",
        "prediction",
        F.sum(after_df.n_rows).over(Window.partitionBy("label")).alias("support"),
        before_df.n_rows.alias("n_before"),
        after_df.n_rows.alias("n_songs"),
    )
