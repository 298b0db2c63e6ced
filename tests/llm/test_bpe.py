import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    texts,
    with_conflicting_columns,
)
from tests.support.comparing import table, collect_sorted_rows
from versegate.llm import bpe
from versegate.llm.bpe_vocabulary import Vocabulary

# Synthetic text fragments, chosen so that splitting between them changes the encoding.
TEXT_FRAGMENTS = [
    *[
        "a",
        "a" * 81,
        "ab" * 50,
        "the",
        "ing",
        "'s",
        "'",
        "ll",
        "!",
        "...",
        ",",
        "1",
        "23",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\0",
        "\x1c",
        "é",
        "e\u0301",
        "\u0301",
        "ß",
        "İ",
    ],
    *[
        "Σ",
        "東京",
        "😀",
        "\u1100",
        "\u1161",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ],
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(str(path))


def expected(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_chunked_encoding_matches_reference_tokenizer(spark, both):
    vocabulary, tokenizer = both
    rng = random.Random(1)
    values = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(600)
    ]
    encoded_df = bpe.encode(texts(spark, *values), vocabulary, leaf_bytes=13)
    actual = [
        row[1:] for row in collect_sorted_rows(bpe.decode(encoded_df, vocabulary))
    ]
    assert actual == [expected(tokenizer, text) for text in values]
    if tokenizer.decoder:
        assert [decoded for _, decoded in actual] == values


def test_encodes_edge_cases_and_long_texts_without_whitespace(spark, both):
    vocabulary, tokenizer = both
    long_word = "".join(random.Random(2).choices("acgt", k=150_001))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(20, long_word, None)] * 3,
        (21, "!" * 70_001, None),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary, round_trip=True
    )
    expected_rows = [(doc_id, *expected(tokenizer, text)) for doc_id, text, _ in rows]
    assert sorted(collect_sorted_rows(encoded_df), key=str) == sorted(
        expected_rows, key=str
    )
    assert not collect_sorted_rows(bpe.encode(documents(spark, []), vocabulary))


def test_decode_skips_unknown_ids_and_handles_truncated_utf8(spark, both):
    vocabulary, tokenizer = both
    truncated_ids = tokenizer.encode("😀\u0800", add_special_tokens=False).ids[:-1]
    df = table(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [65, None, -1, 10**6], truncated_ids]),
    )
    decoded = [text for *_, text in collect_sorted_rows(bpe.decode(df, vocabulary))]
    assert decoded == ["", "", tokenizer.decode([65]), tokenizer.decode(truncated_ids)]


@pytest.mark.parametrize(
    ("part", "change"),
    [("model", {"ignore_merges": True}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(get_tokenizer_path("byte_bpe_50k").read_text(encoding="utf-8"))
    config[part].update(change)
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary(tmp_path / "tokenizer.json")
