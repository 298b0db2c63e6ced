"""Text statistics, computed lazily and cached on first access.

A *word* is a run of characters other than ASCII whitespace. *Lines* are split on line feeds, and
blank lines are ignored.
"""

import string
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3


class Measure(NamedTuple):
    """A function and the measures it depends on. The root dependency is ``text``."""

    needs: tuple[str, ...]
    compute: Callable


def _char_count_measure(characters: str) -> Measure:
    target_bytes = characters.encode("ascii")
    return Measure(
        ("utf8",), lambda utf8: len(utf8) - len(utf8.translate(None, target_bytes))
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a duplicate n-gram of length ``REPEAT_WINDOW``."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_duplicate = np.fromiter(map(counts.get, ngrams), np.int32, len(ngrams)) > 1
    return int(
        np.count_nonzero(np.convolve(is_duplicate, np.ones(REPEAT_WINDOW, bool)))
    )


def _count_bytes(lines) -> int:
    return sum(map(len, lines))


MEASURES = {
    "utf8": Measure(("text",), lambda text: text.encode()),
    "words": Measure(("utf8",), lambda utf8: utf8.split()),
    "lines": Measure(
        ("utf8",), lambda utf8: [line for line in utf8.split(b"\n") if line.strip()]
    ),
    "n_words": Measure(("words",), len),
    "n_lines": Measure(("lines",), len),
    "n_spaces": _char_count_measure(string.whitespace),
    "n_symbols": _char_count_measure(SYMBOLS),
    "n_digits": _char_count_measure(string.digits),
    "n_punctuation": _char_count_measure(string.punctuation),
    "word_chars": Measure(
        ("text", "n_spaces"), lambda text, n_spaces: len(text) - n_spaces
    ),
    "n_distinct_words": Measure(("words",), lambda words: len(set(words))),
    "n_short_words": Measure(
        ("words",), lambda words: sum(map(SHORT_WORD_BYTES.__ge__, map(len, words)))
    ),
    "n_capital_words": Measure(
        ("text",), lambda text: sum(map(str.isupper, text.split()))
    ),
    "n_repeat_words": Measure(("words",), _count_repeated_words),
    "n_dup_lines": Measure(("lines",), lambda lines: len(lines) - len(set(lines))),
    "line_bytes": Measure(("lines",), _count_bytes),
    "dup_line_bytes": Measure(
        ("lines",), lambda lines: _count_bytes(lines) - _count_bytes(set(lines))
    ),
}


class TextMeasures(dict):
    """A lazy cache of one text's measures by name, e.g. ``TextMeasures(text="a b")["n_words"]``."""

    def __missing__(self, name: str):
        self[name] = self.apply(MEASURES[name])
        return self[name]

    def apply(self, measure: Measure):
        """Evaluate ``measure`` on this text, computing its dependencies as needed."""
        return measure.compute(*[self[name] for name in measure.needs])
