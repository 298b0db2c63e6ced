"""Allow or block URLs using glob rules, all matched in a single pass over each URL.

A rule has the form ``host/path``. It matches that host and its subdomains, with the rule's path as
a prefix of the URL's path. ``*`` matches any sequence of characters and ``?`` matches one, within
either the host or the path. A trailing ``$`` anchors the end of the path. Rules are matched against
canonical URLs, so they must be written without ports, percent-encoding or Punycode.

The rules are compiled into one Shift-And automaton, with one bit per character of each rule. A bit
is set while the input consumed so far matches the rule up to that character, so each input
character advances all rules at once with a shift and two masks over a few 64-bit words.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from versegate.llm.batches import text_or_empty, with_batch_fields
from versegate.llm.urls import canonical, lower_ascii

ALLOW, BLOCK = "allow", "block"
MAX_MASK_BYTES = 64 * 1024 * 1024

# This character never appears in a host or path, so it can mark the end of a canonical URL.
_END_MARKER = "#"
_STATE_WORDS_PER_BATCH = 1 << 18


class UrlRule(NamedTuple):
    """A glob rule. Precedence is by highest ``priority``, then longest pattern, then list order."""

    pattern: str
    verdict: str
    priority: int = 0


# Host names and downloads that are typical of gambling, adult, pharma, advertising and spam sites.
DEFAULT_BLOCKLIST = tuple(UrlRule(pattern, BLOCK, priority=-1) for pattern in """
        *casino*/ *poker*/ *betting*/ *-bets.*/ *porn*/ xxx/ adult.*/ adult-*/ *viagra*/ *pills.*/
        ads.*/ ads-*/ *adserver*/ spam-*/ *linkfarm*/ */*.exe$ */*.apk$ */*.torrent$
    """.split())


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_BLOCKLIST,
    default: str = ALLOW,
    url_col: str = "url",
    split: Callable[[str], tuple[str, str]] = canonical,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, top-ranked matching ``rule`` (or null) and ``verdict``.

    ``split`` extracts the host and path; pass ``urls.as_written`` to skip canonicalisation. Both
    are empty if the URL is null or has no ``://``. An empty path matches no rule, and unmatched
    URLs get the ``default`` verdict. Duplicate rows get the same verdict; empty input gives empty
    output.
    """
    ranked_rules = sorted(rules, key=lambda rule: (-rule.priority, -len(rule.pattern)))
    automaton = GlobAutomaton([rule.pattern for rule in ranked_rules])
    patterns = pa.array([*(rule.pattern for rule in ranked_rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ranked_rules), default])

    def match_batch(urls: pa.Array) -> pa.StructArray:
        parts = [split(url) for url in urls.to_pylist()]
        hosts = [host for host, _ in parts]
        paths = [path for _, path in parts]
        match_indices = automaton.first_fit(hosts, paths)
        columns = [pa.array(hosts, pa.string()), pa.array(paths, pa.string())]
        columns += [patterns.take(match_indices), verdicts.take(match_indices)]
        return pa.StructArray.from_arrays(columns, ["host", "path", "rule", "verdict"])

    output_schema = "host string, path string, rule string, verdict string"
    return with_batch_fields(pages, match_batch, text_or_empty(url_col), output_schema)


class GlobAutomaton:
    """A Shift-And automaton that matches globs against canonical URLs of the form ``.host/path#``.

    For each character, ``_advance`` marks the states it transitions into and ``_stay`` marks those
    with a self-loop, which precede a ``*``. Characters that occur in no pattern share one mask row.
    """

    def __init__(self, patterns: Sequence[str]):
        globs = [list(_tokenise_pattern(pattern)) for pattern in patterns]
        alphabet = sorted(
            {"/", *(char for glob in globs for char, _ in glob)} - {"*", "?"}
        )
        self._code_points = np.array([*map(ord, alphabet)], np.uint32)
        n_states = sum(1 + sum(char != "*" for char, _ in glob) for glob in globs)
        n_words = n_states // 64 + 1
        if 2 * 8 * n_words * (len(alphabet) + 1) > MAX_MASK_BYTES:
            raise ValueError(
                f"The masks of these rules need more than {MAX_MASK_BYTES} bytes."
            )
        self._advance, self._stay = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        self._last_states = np.zeros(len(globs), np.int64)

        row_by_char = {char: row for row, char in enumerate(alphabet)}
        host_rows = np.arange(len(alphabet) + 1) != row_by_char["/"]
        state = 0
        for index, glob in enumerate(globs):
            _set_bit(self._start, ..., state)
            for char, is_host in glob:
                rows = row_by_char.get(char, host_rows if is_host else ...)
                state += char != "*"
                _set_bit(self._stay if char == "*" else self._advance, rows, state)
            _set_bit(self._accept, ..., state)
            self._last_states[index] = state
            state += 1

    def first_fit(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Return the index of each URL's first matching pattern, or the pattern count if none."""
        urls = [f".{host}{path}{_END_MARKER}" for host, path in zip(hosts, paths)]
        longest_first = np.argsort([-len(url) for url in urls])
        match_indices = np.empty(len(urls), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._start), 1)
        for start in range(0, len(urls), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            match_indices[batch_indices] = self._lowest_accepted(
                self._run([urls[index] for index in batch_indices])
            )
        return match_indices

    def _run(self, urls: list[str]) -> np.ndarray:
        """Scan URLs in lockstep and return their final states. Input must be sorted longest first."""
        lengths = np.array([len(url) for url in urls])
        offsets = np.cumsum(lengths) - lengths
        code_points = np.frombuffer("".join(urls).encode("utf-32-le"), np.uint32)
        rows = np.searchsorted(self._code_points, code_points)
        rows[self._code_points.take(rows, mode="clip") != code_points] = len(
            self._code_points
        )

        states = np.tile(self._start, (len(urls), 1))
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            active_rows = rows[offsets[:n_active] + step]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = (
                shifted & self._advance[active_rows] | active & self._stay[active_rows]
            )
        return states

    def _lowest_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        state = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.searchsorted(self._last_states, np.where(bits != 0, state, np.inf))


def _tokenise_pattern(pattern: str) -> Iterator[tuple[str, bool]]:
    """Expand a rule into a glob over full canonical URLs, yielding ``(char, is_host)`` pairs."""
    host, _, path = pattern.partition("/")
    path = path[:-1] + _END_MARKER if path.endswith("$") else f"{path}*{_END_MARKER}"
    yield from ((char, True) for char in f"*.{lower_ascii(host)}")
    yield from ((char, False) for char in f"/{path}")


def _set_bit(masks: np.ndarray, rows, state: int) -> None:
    masks[rows, state // 64] |= np.uint64(1 << state % 64)
