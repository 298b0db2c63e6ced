"""Tests for the built-in queries against SQL, Python reference implementations and labels."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support.comparing import assert_same_rows, records
from versegate.llm import queries, queries_sql, recipe, url_filter


@pytest.fixture(scope="module")
def folder(folders) -> str:
    return folders["small"]


@pytest.fixture(scope="module")
def paired(spark, folder):
    """Return a function that runs a query and pairs input and result rows one-to-one by key."""

    def pair_rows(
        query, table_name: str = "documents", key: str = "doc_id"
    ) -> list[tuple[dict, dict]]:
        input_rows = (
            pq.read_table(f"{folder}/{table_name}.parquet").sort_by(key).to_pylist()
        )
        result_rows = sorted(records(query(spark, folder)), key=lambda row: row[key])
        assert [row[key] for row in result_rows] == [row[key] for row in input_rows]
        return list(zip(input_rows, result_rows))

    return pair_rows


@pytest.fixture(scope="module")
def labels(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.rule_verdicts, queries_sql.RULE_VERDICTS),
    ],
    ids=["nearest_vectors", "rule_verdicts"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(records(query(spark, folder)), expected)


def test_token_digests_match_tokenizers_library(paired):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE))
    )
    for doc, row in paired(queries.token_digests):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            sha256(" ".join(map(str, ids))),
        )
        assert row["decoded_sha256"] == sha256(
            tokenizer.decode(ids, skip_special_tokens=False)
        )


def test_main_texts_extracts_article_content(paired):
    for page, row in paired(queries.main_texts, "pages", "page_id"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n".join(filter(None, blocks))
        assert (row["url"], row["n_chars"]) == (page["url"], len(row["text"]))


def test_toxicity_predictions_match_labels(paired, labels):
    rows = [
        row for _, row in paired(queries.toxicity_scores) if row["doc_id"] in labels
    ]
    assert sum(
        row["toxic"] == labels[row["doc_id"]]["toxic"] for row in rows
    ) > 0.98 * len(rows)


def test_detects_toxicity_in_held_out_documents(spark, folder):
    data_dir = Path(folder).with_name("sf0.1")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = recipe.fit_toxicity_chain(docs, labels.filter("doc_id % 4 != 0"))
    held_out = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    rows = records(chain.score(docs.join(held_out, "doc_id")).select("truth", "toxic"))
    confusion = Counter((row["truth"], row["toxic"]) for row in rows)
    assert confusion[True, True] > 9 * max(
        confusion[True, False], 3 * confusion[False, True]
    )


def test_drops_long_documents_containing_short_toxic_passages(spark, folder):
    data_dir = Path(folder).with_name("sf0.1")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = recipe.fit_toxicity_chain(docs, labels.filter("doc_id % 5 != 0"))
    held_out = labels.filter("doc_id % 5 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    correct_df = chain.score(docs.join(held_out, "doc_id")).filter("toxic = truth")
    rows = correct_df.orderBy("doc_id").select("text", "toxic").collect()
    toxic_texts = [text for text, toxic in rows if toxic and len(text.split()) < 300]
    clean_words = next(
        text.split() for text, toxic in rows if not toxic and len(text.split()) > 1300
    )
    prefix = " ".join(clean_words[:950])
    suffix = " ".join(clean_words[950:])
    mixed_df = spark.createDataFrame(
        [(f"{prefix} {text} {suffix}",) for text in toxic_texts], "text string"
    )
    assert len(toxic_texts) > 40 and chain.drop_toxic(mixed_df).count() < 0.15 * len(
        toxic_texts
    )


def test_source_mix_meets_target_sizes(paired):
    pairs = paired(queries.source_mix)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc, row in pairs:
        assert row["size"] == len(brute_force.words(doc["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
    targets = brute_force.compute_target_sizes(
        sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes))), 1.5, 2
    )
    assert all(
        row["target"] == pytest.approx(targets[doc["source"]]) for doc, row in pairs
    )
    assert all(row["source_size"] == sizes[doc["source"]] for doc, row in pairs)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


def test_near_duplicates_match_brute_force(paired):
    pairs = paired(queries.near_duplicates)
    codes = {doc["doc_id"]: brute_force.simhash(doc["text"]) for doc, _ in pairs}
    roots = brute_force.near_duplicate_components(codes, 4)
    assert len(set(roots.values())) < len(set(codes.values()))
    expected = [
        (doc_id, f"{code:016x}", roots[doc_id]) for doc_id, code in codes.items()
    ]
    assert [tuple(row.values()) for _, row in pairs] == expected


def test_url_verdicts_use_best_matching_rule(paired):
    for page, row in paired(queries.url_verdicts, "pages", "page_id"):
        site_rule = brute_force.find_best_matching_rule(queries.SITE_RULES, page["url"])
        best_rule = site_rule or brute_force.find_best_matching_rule(
            url_filter.DEFAULT_BLOCKLIST, page["url"]
        )
        assert (row["host"], row["path"]) == brute_force.parse_host_and_path(
            page["url"]
        )
        assert row["rule"] == (site_rule and site_rule.pattern)
        assert row["verdict"] == (best_rule.verdict if best_rule else "allow")


def test_pii_spans_start_with_base_spans(paired):
    for doc, row in paired(queries.personal_data):
        spans = brute_force.find_base_pii_spans(doc["text"])
        serialized, counts = ",".join("%s:%d:%d" % s for s in spans), Counter(
            s[0] for s in spans
        )
        assert row["base_sha256"] == sha256(serialized) and row["spans"].startswith(
            serialized
        )
        assert all(
            row[f"n_{kind}"] == counts[kind]
            for kind in ("email", "ip", "card", "phone")
        )


def test_quality_scores_generalize_to_held_out_documents(paired, labels):
    rows = [row for _, row in paired(queries.quality_scores)]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    n_correct = sum(
        row["predicted"] == labels[row["doc_id"]]["quality"] for row in held_out
    )
    assert n_correct > 0.96 * len(held_out)
