import itertools

import pytest

from tests.support.comparing import table, collect_sorted_rows
from versegate.operators.corpus import build_corpus, deduplicate


def test_deduplicate_keeps_smallest_id_and_label_with_nulls_last(spark):
    pairs = list(itertools.product([1, 2, None], [0, 1]))
    groups = {
        str(group): group for group in itertools.combinations_with_replacement(pairs, 3)
    }
    rows = [(text, *pair) for text, group in groups.items() for pair in reversed(group)]
    songs = table(spark, "text string, song_id bigint, label int", rows)

    expected = [
        (text, *group[0], 3, len({label for _, label in group}) == 2)
        for text, group in groups.items()
    ]
    assert collect_sorted_rows(deduplicate(songs)) == sorted(expected)


def test_column_lookup_is_case_insensitive_and_id_is_optional(spark):
    schema = "`Top.Genre` string, TEXT string, Explicit boolean"
    raw_df = table(spark, schema, [("", "A b c d e", True)])
    assert collect_sorted_rows(build_corpus(raw_df)) == [("a b c d e", None, 1)]


def test_missing_column_error_lists_available_columns(spark):
    with pytest.raises(ValueError, match=r"explicit.*\['text', 'flag'\]"):
        build_corpus(table(spark, "text string, flag string", []))
