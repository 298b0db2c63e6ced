"""Production settings shared by the predefined queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from versegate.llm import bpe, mixing, toxicity
from versegate.llm.bpe_vocabulary import Vocabulary
from versegate.sources.tables import read_table, spread

TOKENIZER_FILE = "word_bpe_49k.json"
TOXIC_CLUSTERS = 4
MIX_CONFIG = {"weights": mixing.cyclic_weights(3, 1, 2), "budget": 1.5, "max_copies": 2}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a full table from the data directory, partitioned for expensive per-row processing."""
    return spread(read_table(spark, f"{sf_dir}/{name}.parquet"))


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Fit a classifier chain on binary ``toxic`` labels: lexical clusters first, then toxicity."""
    return toxicity.train(docs, labels, ("toxic",), TOXIC_CLUSTERS)


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise each document with the production BPE vocabulary.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``. The digests of
    the space-separated ids and the decoded text let consumers validate a shard against their own
    tokenizer. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    vocabulary = Vocabulary(Path(resolved_dir) / TOKENIZER_FILE)
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
