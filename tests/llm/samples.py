"""Synthetic test documents covering ordinary prose and edge cases."""

import random

from pyspark.sql.functions import lit

from tests.support.comparing import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ba ko mi ru sel tan vé po li dor nu ash".split()
STOP_WORDS = "the of and to a in is it".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    """key count ids tokens place size rate copies target score kept label labels
    features draw code node root id part host path rule verdict spans statistics items pages
    toxic toxicity fingerprint component_id vector annulus doc redacted""".split()
)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0])
    return "".join(words).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, "Word", None),
    (5, "É\u00a0é 東京 😀\x00\x1c\x85 İ\u2028x", "b"),
    (6, generate_text(6), "b"),
    (6, generate_text(6), "b"),
    (7, generate_text(6), ""),
    (8, generate_text(8, 60_000), "a"),
    (9, "x" * 200_000, "b"),
    (-(2**62), generate_text(10), "a"),
    (None, generate_text(11), None),
]


def documents(spark, rows=EDGE_CASE_DOCUMENTS):
    return table(spark, DOCUMENT_SCHEMA, rows)


def texts(spark, *values):
    return table(spark, "doc_id bigint, text string", enumerate(values))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("in the way") for name in CONFLICTING_COLUMNS})
