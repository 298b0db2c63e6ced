"""Queries that run each operator on a full table with production settings.

Every query takes ``(spark, sf_dir)``. The data directory contains ``documents`` (``doc_id``,
``text``, ``source``), ``labels`` for some of them (``quality``, ``toxic``), ``pages`` (``page_id``,
``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from versegate.llm import (
    html_extraction,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    recipe,
    simhash,
    url_filter,
    urls,
)
from versegate.llm.pivot_search import PivotIndex, quantise
from versegate.llm.recipe import table
from versegate.llm.url_filter import ALLOW, BLOCK, UrlRule
from versegate.sources.workspace import truncate_lineage

VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NEIGHBOURS = 10
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SITE_RULES = (
    UrlRule("org/", ALLOW),
    UrlRule("example.org/es/", BLOCK),
    UrlRule("example.org/en/1", BLOCK),
    UrlRule("com/fr/", ALLOW),
    UrlRule("com/de/", BLOCK),
)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip every document through BPE encoding and decoding.

    Returns ``doc_id``, ``n_tokens``, and SHA-256 digests of the token ids and the decoded text.
    """
    return recipe.tokenise(table(spark, sf_dir, "documents")).drop("ids")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of every page, using a model trained on the crawl itself.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    pages = table(spark, sf_dir, "pages")
    model = html_extraction.train(html_extraction.build_weakly_labelled_data(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return html_extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", n_chars
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, using a classifier chain trained on the labelled subset.

    Returns ``doc_id``, the ``toxic`` flag, ``score`` and the chain's ``category_scores``.
    """
    docs = table(spark, sf_dir, "documents")
    scored_df = recipe.fit_toxicity_chain(docs, table(spark, sf_dir, "labels")).score(
        docs
    )
    return scored_df.select(
        "doc_id", "toxic", col("toxicity").alias("score"), "category_scores"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself.

    Returns ``query_id``, ``rank``, the neighbour's ``vec_id`` and the integer ``score``.
    """
    vectors = quantise(
        table(spark, sf_dir, "embeddings"), "vec_id", "embedding", VECTOR_SCALE
    )
    index = PivotIndex.build(vectors)
    hits_df = index.search(index.rows.filter(col("id") % QUERY_STRIDE == 0), NEIGHBOURS)
    return hits_df.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's contribution to a weighted mix of sources.

    Returns word counts per ``doc_id``: its ``size``, its ``source_size``, the source's ``target``
    and the amount sampled from the document, including repeats (``taken``).
    """
    plan_df = mixing.plan_mix(table(spark, sf_dir, "documents"), **recipe.MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document.

    Returns ``doc_id``, the ``REPORTED_MEASURES``, ``base_failed`` (too short or too repetitive) and
    ``kept`` (passed all rules).
    """
    results_df = quality_rules.apply_quality_rules(
        table(spark, sf_dir, "documents"), report=REPORTED_MEASURES
    )
    base_checks = (
        rule.compute(*map(col, rule.needs))
        for rule in quality_rules.BASE_RULES.values()
    )
    base_failed = greatest(*base_checks).alias("base_failed")
    return results_df.select("doc_id", *REPORTED_MEASURES, base_failed, "kept")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 4.

    Returns ``doc_id``, the hexadecimal ``fingerprint`` and ``component_id``, the smallest id in the
    connected component.
    """
    groups_df = simhash.near_duplicate_groups(table(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by URL, using the site rules and falling back to the blocklist.

    Returns ``page_id``, the raw ``host`` and ``path``, the matching site ``rule`` and the
    ``verdict``. If no site rule matches, ``unwanted_pattern`` holds the blocklist pattern, if any,
    that matched the canonical URL.
    """
    screened_df = url_filter.apply_url_rules(
        table(spark, sf_dir, "pages"), url_filter.DEFAULT_BLOCKLIST
    )
    screened_df = screened_df.selectExpr(
        "page_id", "url", "rule AS pattern", "verdict AS by_pattern"
    )
    has_no_rule = col("rule").isNull()
    return url_filter.apply_url_rules(
        screened_df, SITE_RULES, split=urls.as_written
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        when(has_no_rule, col("by_pattern")).otherwise(col("verdict")).alias("verdict"),
        when(has_no_rule, col("pattern")).alias("unwanted_pattern"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII and secrets in every document.

    Returns ``doc_id``, counts of e-mail addresses, IP addresses, card numbers and phone numbers,
    the SHA-256 of those spans, and all ``spans``, each formatted as ``kind:start:end``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [recogniser.kind for recogniser in pii.BASE_RECOGNISERS]
    return pii.detect_pii(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained on 80% of the labels.

    Returns ``doc_id``, ``held_out`` (excluded from training), ``score`` and the ``predicted``
    label.
    """
    features_df = quality_classifier.with_statistics(table(spark, sf_dir, "documents"))
    held_out = (crc32(col("doc_id").cast("string")) % QUALITY_FOLDS == 0).alias(
        "held_out"
    )
    docs = truncate_lineage(features_df.select("doc_id", held_out, "statistics"))
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    train_df = docs.filter(~col("held_out")).join(labels, "doc_id")
    model = quality_classifier.train(train_df, "quality")
    return model.score(docs, QUALITY_THRESHOLD).drop("statistics")
