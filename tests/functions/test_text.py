import random

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from tests.support import brute_force as plain
from tests.support.comparing import evaluate_expression, table, collect_sorted_rows
from versegate.functions import text
from versegate.operators.corpus import with_clean_text

# Synthetic fragments that are randomly concatenated to generate dirty text.
TEXT_FRAGMENTS = [
    *"[[]]\n\n\r\t\x0b\f\x1c\x85\xa0\u2003\u2028\u3000\u200b   ",
    *"aZ9'’_-.ÀÉ×ÿŸœßẞİΣK\u0301😀",
    *("http", "HTTP://", "www", "ww", "[Verse 1]", "word"),
]


@pytest.fixture(scope="module")
def dirty_texts() -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)
    ]


def cleaned(spark, texts) -> list[str]:
    df = with_clean_text(table(spark, "position int, text string", enumerate(texts)))
    return [result for _, result in collect_sorted_rows(df)]


def test_cleaning_removes_tags_urls_and_symbols(spark):
    cases = {
        "[Chorus] Hey HTTP://x.example/a b": "hey b",
        "a [multi\nline] b": "a multi line b",
        "a [nested [tag] stays] b": "a stays b",
        "www": "www",
        "awwwx y": "a y",
        "http[tag]word": "http word",
        "É×÷ÿŸ œ": "é×÷ÿÿ",
        "don't  stop\r\nnow, don’t": "don't stop now don t",
        "": "",
        None: "",
    }
    assert cleaned(spark, cases) == list(cases.values())


def test_cleaning_matches_python_reference_on_random_texts(spark, dirty_texts):
    expected = [plain.cleaned(raw_text) for raw_text in dirty_texts]
    assert cleaned(spark, dirty_texts) == expected


def test_cleaning_does_not_truncate_long_text(spark):
    long_texts = [
        "Word, [tag] " * 100_000 + "!" * 100_000 + "end",
        "word " * 100_000 + "end",
    ]
    assert cleaned(spark, long_texts) == [long_texts[1]] * 2
    assert evaluate_expression(
        spark, text.word_count(col("value")), long_texts[1:]
    ) == [100_001]


@pytest.mark.parametrize("min_words", [0, 1, 5])
def test_has_min_words_checks_word_count(spark, min_words):
    texts = [" ".join(["é"] * n) for n in range(7)]
    long_enough = text.has_min_words(col("value"), min_words)
    assert evaluate_expression(spark, long_enough, texts) == [
        n >= min_words for n in range(7)
    ]


def test_tokens_match_python_reference_on_random_texts(spark, dirty_texts):
    expected = [plain.tokens(raw_text) for raw_text in dirty_texts]
    assert evaluate_expression(spark, text.tokens("value"), dirty_texts) == expected


def test_split_on_whitespace_matches_mllib_tokenizer(spark):
    df = table(
        spark, "text string", [(" A  b ",), ("",), (" \n",), ("a\xa0b\r\nÉ\x0b\fc",)]
    )
    expected = Tokenizer(inputCol="text", outputCol="tokens").transform(df)
    actual = df.withColumn("tokens", text.split_on_whitespace(col("text")))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_is_one_of_handles_special_characters(spark):
    words = ["don't", "back\\slash", "${spark.app.name}", "'); --", "😀"]
    actual = evaluate_expression(
        spark, text.is_one_of("value", words), [*words, "dont", "tests"]
    )
    assert actual == [True] * len(words) + [False, False]
    assert evaluate_expression(spark, text.is_one_of("value", []), ["word"]) == [False]
