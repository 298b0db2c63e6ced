"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Texts are read once, and only ids and fingerprints are shuffled to find the groups. Fingerprints are
deduplicated first, so exact copies add nothing to the cost of the search.
"""

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, when

from versegate.llm.batches import apply_batch_udf, text_or_empty
from versegate.llm.components import smallest_reachable
from versegate.llm.hamming import BITS, find_spanning_edges
from versegate.sources.workspace import truncate_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words forms a single shingle. Null or
    blank texts have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return apply_batch_udf(fingerprint_batch, text_or_empty(text_col), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component is labelled with its smallest id. Null and blank texts therefore share a component.
    Duplicate rows are preserved, rows with a null id create no edges and have no component, and
    other columns are ignored. Empty input produces empty output.
    """
    doc_id = col(id_col).cast("long")
    simhash = fingerprint(text_col, shingle_words)
    fingerprints_df = truncate_lineage(
        docs.select(doc_id.alias("id"), simhash.alias("code"))
    )
    valid_df = fingerprints_df.filter(col("id").isNotNull())
    nodes_df = truncate_lineage(valid_df.groupBy("code").agg(F.min("id").alias("node")))
    roots_df = smallest_reachable(find_spanning_edges(nodes_df, max_distance))
    groups_df = nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return fingerprints_df.join(groups_df, "code", "left").select(
        col("id").alias(id_col),
        col("code").alias("fingerprint"),
        when(col("id").isNotNull(), col("root")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are deduplicated, keeping the text that sorts first. Rows with a null id
    belong to no group and are always kept.
    """
    groups_df = near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    doc_id, component_id = (groups_df[i] for i in (0, -1))
    canonical_df = docs.join(
        groups_df.filter(doc_id == component_id).select(id_col), id_col, "left_semi"
    )
    row_num_col = f"place_{uuid.uuid4().hex}"
    id_window = Window.partitionBy(id_col).orderBy(text_col)
    ranked_df = canonical_df.withColumn(row_num_col, row_number().over(id_window))
    null_id_df = docs.filter(col(id_col).isNull())
    return null_id_df.unionByName(
        ranked_df.filter(col(row_num_col) == 1).drop(row_num_col)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch_words = words[start : start + _SHINGLE_BATCH_SIZE + width - 1]
        shingles = map(
            b" ".join, zip(*(batch_words[offset:] for offset in range(width)))
        )
        digests = b"".join(
            [xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in shingles]
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
