"""Five-stage pipeline that converts raw documents to token ids for language model training.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the previous stage's full
output. All but the last preserve the ``documents`` schema. ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``.

Every stage reads untruncated text, treats null text as empty, and passes other columns through
unchanged, regardless of name. Rows with a null id are never treated as duplicates, repeated rows
are deduplicated in the second stage, and a null source is treated as a separate source.
"""

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from versegate.llm import mixing, pii, recipe, simhash
from versegate.session import build_session, labelled
from versegate.sources.filesystem import require_no_overlap
from versegate.sources.tables import log_shape, read_table, spread, store
from versegate.sources.workspace import job_scratch, create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data in ``sf_dir`` and drop the documents it flags."""
    train_docs, labels = (
        recipe.table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return recipe.fit_toxicity_chain(train_docs, labels).drop_toxic(spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(spread(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and secrets. Texts with no matches, including nulls, are left unchanged."""
    redacted_df = pii.redact(spread(docs).select(struct("*").alias("doc"), "text"))
    redacted_doc = col("doc").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", n_chars)
    doc = when(size("spans") > 0, redacted_doc).otherwise(col("doc"))
    return redacted_df.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their id."""
    return mixing.mix(spread(docs), **recipe.MIX_CONFIG)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ids with digests of the ids and text."""
    return recipe.tokenise(spread(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``write_stages`` into a new folder below ``spark.checkpoint.dir``."""
    return run_pipeline(spark, sf_dir, create_scratch_folder(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the final stage's output.

    Each stage overwrites a Parquet table named after it under ``output``, and the next stage reads
    that table. Empty input produces empty output.
    """
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        require_no_overlap(spark, f"{output}/{name}", sf_dir)
        with labelled(spark, name), job_scratch(spark, name):
            docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
            log_shape(name, docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("versegate").setLevel(logging.INFO)
    run_pipeline(build_session("corpus pipeline"), arguments.tables, arguments.output)
