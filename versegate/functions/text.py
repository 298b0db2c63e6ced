"""Cleaning and tokenizing lyrics with built-in expressions only."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    when,
)

MIN_WORDS = 5
MODEL_INPUT_TOKENS = 512

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
# Unicode white space plus the separators U+001C to U+001F, as the body of a character class.
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# What a cleaned word may hold: a-z, 0-9, the apostrophe and U+00C0 to U+00FF. Java matches a
# class of single characters by table lookup, three times as fast as the same class in ranges.
WORD_CHARACTERS = (
    string.ascii_lowercase + string.digits + "'" + "".join(map(chr, range(192, 256)))
)

# What cleaning takes out of a lyric.
SECTION_TAG_PATTERN = r"\[[^\n\]]*+\]"
URL_PATTERN = rf"(?:http|www)[^{WHITE_SPACE}]+"
# Words that already stand one space apart. Matching these in one go beats matching word by word.
WORD_SEQUENCE_PATTERN = rf"[{WORD_CHARACTERS}]+(?: [{WORD_CHARACTERS}]+)*+"

_SQL_ESCAPES = {ord(special): rf"\u{ord(special):04x}" for special in "\\'$"}


def remove_section_tags(text: Column) -> Column:
    """A text with a space in place of each one-line tag in brackets, such as ``[Chorus]``."""
    return _replace_with_space(text, SECTION_TAG_PATTERN, only_if=text.contains("["))


def remove_urls(text: Column) -> Column:
    """A lower-case text with a space in place of each web address, also inside a word."""
    return _replace_with_space(
        text, URL_PATTERN, only_if=text.contains("http") | text.contains("www")
    )


def normalize_words(text: Column) -> Column:
    """The words of a lower-case text, joined by single spaces. Any other character parts words."""
    return array_join(regexp_extract_all(text, lit(WORD_SEQUENCE_PATTERN), 0), " ")


def word_count(cleaned: Column) -> Column:
    """The number of words in a cleaned text, counted without splitting it."""
    spaces = octet_length(cleaned) - octet_length(replace(cleaned, lit(" ")))
    return when(cleaned == "", 0).otherwise(spaces + 1)


def has_min_words(cleaned: Column, min_words: int = MIN_WORDS) -> Column:
    """Whether a cleaned text goes on after its word number ``min_words - 1``."""
    if min_words < 1:
        return lit(True)
    return substring_index(cleaned, " ", min_words - 1) != cleaned


def split_on_whitespace(text: Column) -> Column:
    """Lower-case pieces between single ASCII white space characters, as MLlib's ``Tokenizer``.

    Empty pieces stay, except at the end. Unlike ``Tokenizer``, null gives null, not an error.
    """
    body = rtrim(text, lit(ASCII_WHITE_SPACE))
    only_white_space = (body == "") & (text != "")
    return when(only_white_space, array()).otherwise(split(lower(body), r"\s"))


def tokens(text: Column | str) -> Column:
    """The non-empty lower-case pieces between ASCII white space."""
    return array_remove(split(lower(text), r"\s"), "")


def is_one_of(column: str, words: Collection[str]) -> Column:
    """Whether a column holds one of many words. ``isin`` would call the JVM once per word."""
    return expr(_build_in_predicate(column, words))


def remove_words(column: str, unwanted: Collection[str]) -> Column:
    """A column of word arrays without the unwanted words; order and repeats are kept."""
    if not unwanted:
        return col(column)
    return expr(
        f"filter({column}, word -> NOT {_build_in_predicate('word', unwanted)})"
    )


def _replace_with_space(text: Column, pattern: str, only_if: Column) -> Column:
    """A plain search is several times cheaper than the pattern, and spares many texts from it."""
    return when(only_if, regexp_replace(text, pattern, " ")).otherwise(text)


def _build_in_predicate(name: str, words: Collection[str]) -> str:
    literals = ", ".join(f"'{word.translate(_SQL_ESCAPES)}'" for word in words)
    return f"({name} IN ({literals}))" if words else "false"
