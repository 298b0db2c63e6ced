"""Detection and redaction of personally identifiable information (PII).

A regular expression finds candidate spans, a validator (checksum or range check) filters them, and
context words adjust their scores. Spans that meet the threshold are reported. All patterns run in
linear time, even on long runs of letters or digits.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from versegate.llm.batches import text_or_empty, with_row_fields

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release order invoice serial isbn sku checksum".split()
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, score: double>>"
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """A detection rule for one type of PII.

    The span is the pattern's ``value`` group if it has one, otherwise the whole match. ``clues``
    is a prefilter: texts containing none of these substrings are skipped. If the base ``score`` is
    below the threshold, a match needs one of the ``context`` words nearby to be reported.
    """

    kind: str
    clues: Sequence[str]
    pattern: "re.Pattern | regex.Pattern"
    confirms: Callable[[str], bool]
    score: float
    context: Sequence[str]

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost, non-overlapping match that passes validation."""
        if not any(substring in text for substring in self.clues):
            return
        for match in self.pattern.finditer(text):
            start, end = match.span(self.pattern.groupindex.get("value", 0))
            if self.confirms(text[start:end]):
                left_context = text[max(start - CONTEXT_CHARS, 0) : start]
                context_words = set(
                    _WORD_PATTERN.findall(
                        f"{left_context} {text[end : end + CONTEXT_CHARS]}".lower()
                    )
                )
                boost = 0 if context_words.isdisjoint(self.context) else CONTEXT_BOOST
                penalty = (
                    0
                    if context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
                    else CONTEXT_PENALTY
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + boost, 1) - penalty, 2),
                )


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether the IBAN's check digits (third and fourth characters) pass the mod-97 check."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable:
    def is_valid(value: str) -> bool:
        digits = _NON_DIGIT_PATTERN.sub("", value)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return is_valid


def _is_ipv4(value: str) -> bool:
    return all(
        (len(octet.lstrip("0")), octet.lstrip("0")) <= (3, "255")
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_not_word_or_date(value: str) -> bool:
    return any(map(str.isdigit, value)) and (
        len(value) > 12 or any(map(str.isalpha, value))
    )


_DIGITS = "0123456789"
_CARD_WORDS = "card credit debit visa mastercard amex karte carte tarjeta".split()
_PHONE_WORDS = (
    "phone telephone tel call mobile cell fax telefon téléphone teléfono".split()
)
_IP_ADDRESS_WORDS = "ip address host client server".split()

# These four score high enough to meet the default threshold even with the context penalty.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
        0.9,
        "email mail contact write".split(),
    ),
    Recogniser(
        "ip",
        _DIGITS,
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.75,
        _IP_ADDRESS_WORDS,
    ),
    Recogniser(
        "card",
        _DIGITS,
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _make_digit_validator(16, 19, passes_luhn),
        0.85,
        _CARD_WORDS,
    ),
    Recogniser(
        "phone",
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_validator(8, 15),
        0.75,
        _PHONE_WORDS,
    ),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        _DIGITS,
        re.compile(
            r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}"
            r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b"
        ),
        passes_mod_97,
        0.85,
        "iban bank account konto compte cuenta".split(),
    ),
    Recogniser(
        "short_card",
        _DIGITS,
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _make_digit_validator(13, 15, passes_luhn),
        0.4,
        _CARD_WORDS,
    ),
    Recogniser(
        "local_phone",
        _DIGITS,
        re.compile(r"[+(0-9](?:[ ().-]{0,2}[0-9])++"),
        lambda value: value[0] != "+"
        and 7 <= len(_NON_DIGIT_PATTERN.sub("", value)) <= 12,
        0.2,
        _PHONE_WORDS,
    ),
    Recogniser(
        "ssn",
        "-",
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.55,
        "ssn social security".split(),
    ),
    Recogniser(
        "ipv6",
        ":",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        0.65,
        _IP_ADDRESS_WORDS,
    ),
    Recogniser(
        "access_key",
        ("AKIA", "ASIA", "ghp_", "gho_"),
        re.compile(r"\b(?:A[KS]IA[A-Z0-9]{16}|gh[po]_[A-Za-z0-9]{36})\b"),
        bool,
        0.85,
        "key access token".split(),
    ),
    Recogniser(
        "secret",
        "=:",
        re.compile(r"""[=:] {0,3}["']?(?!//)(?P<value>[A-Za-z0-9_+/-]{8,}+)"""),
        _is_not_word_or_date,
        0.35,
        "password passwd pwd secret token key apikey".split(),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, ordered by recogniser, then start.

    Spans of different types may overlap. Null or empty text has no spans, duplicate rows get the
    same spans, and empty input produces empty output.
    """

    def detect_spans(text: str) -> tuple:
        return (_find_spans(text, recognisers, threshold),)

    return with_row_fields(docs, detect_spans, text_or_empty(text_col), _SPANS_SCHEMA)


def redact(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans`` as in ``detect_pii``, and a ``redacted`` column with those spans masked.

    Masks have the form ``[EMAIL]``. Overlapping spans are merged and use the mask of the earliest
    span, with ties broken by the longest. Null text is redacted to an empty string.
    """

    def redact_text(text: str) -> tuple:
        spans = _find_spans(text, recognisers, threshold)
        parts = []
        cursor = 0
        for kind, start, end, _ in sorted(
            spans, key=lambda span: (span.start, -span.end)
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return spans, "".join([*parts, text[cursor:]])

    return with_row_fields(
        docs, redact_text, text_or_empty(text_col), f"{_SPANS_SCHEMA}, redacted string"
    )


def _find_spans(
    text: str, recognisers: Sequence[Recogniser], threshold: float
) -> list[Span]:
    candidates = (span for recogniser in recognisers for span in recogniser.spans(text))
    return [span for span in candidates if span.score >= threshold]
