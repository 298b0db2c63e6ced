"""End-to-end pipeline tests on synthetic documents with a fake toxic term and fake PII."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import records, table
from tests.test_lost_executors import simulate_executor_loss
from versegate.sources import workspace
from versegate.sources.tables import store

TOXIC, CLEAN = range(100, 130), range(130, 230)
ORIGINAL, NEAR_COPY, PRIVATE = 300, 301, 302
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((n, f"{generate_text(n)} grobnik", "a") for n in TOXIC),
    *((n, generate_text(n), "abc"[n % 3]) for n in CLEAN),
    (ORIGINAL, generate_text(300, 3000), "b"),
    (NEAR_COPY, f"{generate_text(300, 3000)} again", "c"),
    (PRIVATE, "Write to me@example.com soon", ""),
]


def write_tables(spark, folder, rows) -> str:
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n in TOXIC)) for n in (*TOXIC, *CLEAN) if rows and n % 2]
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_applies_all_stages_despite_executor_loss(
    spark, tmp_path, shared_folder, monkeypatch
):
    def store_after_executor_loss(df, path):
        simulate_executor_loss(spark)
        return store(df, path)

    for module in (corpus_pipeline, workspace):
        monkeypatch.setattr(module, "store", store_after_executor_loss)
    input_dir = write_tables(spark, tmp_path, ROWS)
    token_rows = records(corpus_pipeline.run(spark, input_dir))
    (output_dir,) = shared_folder.iterdir()
    input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    raw, non_toxic, deduplicated, masked, mixed = (
        {row["doc_id"]: row for row in records(df)} for df in (input_df, *stage_dfs)
    )

    assert raw.keys() - non_toxic.keys() == {*TOXIC}
    assert non_toxic.keys() - deduplicated.keys() == {2, 3, 7, NEAR_COPY}
    redacted = deduplicated[PRIVATE] | {"text": "Write to [EMAIL] soon", "n_chars": 21}
    assert masked == deduplicated | {PRIVATE: redacted}
    assert all(row == masked[doc_id] for doc_id, row in mixed.items())

    def count_words(rows) -> int:
        return sum(len((row["text"] or "").split()) for row in rows)

    mixed_rows = records(stage_dfs[-1])
    assert count_words(mixed_rows) == pytest.approx(
        1.5 * count_words(masked.values()), rel=0.3
    )
    assert Counter(row["doc_id"] for row in token_rows) == Counter(
        row["doc_id"] for row in mixed_rows
    )
    assert all(row["n_tokens"] == len(row["ids"]) for row in token_rows)


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
