"""Main text extraction from web pages, using a conditional random field (CRF) over leaf blocks.

Whether a block is main content depends on its neighbours as much as on the block itself: a short
line is kept between two paragraphs but dropped between two menus. The model scores whole block
sequences from their ancestor tags and text, and Viterbi decoding finds the best labels per page.
"""

import math
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, struct, xxhash64

from versegate.llm.batches import text_or_empty, with_row_fields
from versegate.llm.crf import ChainCrf
from versegate.llm.fitting import distinct_sample
from versegate.llm.html_augmentation import generate_synthetic_page
from versegate.llm.html_blocks import Page
from versegate.llm.html_features import N_STEPS, Layout
from versegate.sources.workspace import truncate_lineage

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_BLOCKS = 500
SAMPLED_PAGES = 300
AUGMENTED_PAGES = 1500

_ITEMS_SCHEMA = "items array<struct<features: array<string>, step: int, label: int>>"
_MAX_WORD_LENGTH = 30


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the main content blocks of each full page, joined by newlines.

    Character references are decoded, ``<br>`` ends a block, and whitespace within a block is
    collapsed to a single space. Null or empty HTML, or a page with no main content, yields an empty
    string. Duplicate rows get the same text, and empty input produces empty output.
    """

    def extract_text(html: str) -> tuple:
        layout = Layout(html)
        labels = model.decode(layout.features(), layout.steps())
        return (
            "\n".join(
                block.text for block, label in zip(layout.blocks, labels) if label
            ),
        )

    return with_row_fields(pages, extract_text, text_or_empty(html_col), "text string")


def train(labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> ChainCrf:
    """Fit the model on up to ``max_pages`` distinct rows of ``html`` and ground-truth ``text``.

    A block is labelled as main content if it aligns with a line of ``text``. Rows with null text
    and pages with more than ``MAX_TRAINING_BLOCKS`` blocks are skipped. Raises ``ValueError`` if
    some pages contain text but none of them remain. If no page contains text, the resulting model
    extracts nothing.
    """

    def build_sequence(page: dict) -> tuple:
        layout = Layout(page["html"])
        if len(layout.blocks) > MAX_TRAINING_BLOCKS:
            return ([],)
        texts = [block.text for block in layout.blocks]
        labels = [0] * len(layout.blocks)
        lines = [" ".join(line.split()) for line in page["text"].split("\n")]
        for start, _, size in SequenceMatcher(
            None, texts, lines, False
        ).get_matching_blocks():
            labels[start : start + size] = [1] * size
        return (list(zip(layout.features(), layout.steps(), labels)),)

    valid_df = labelled_df.filter(col("text").isNotNull())
    valid_df = valid_df.select(
        *(text_or_empty(name).alias(name) for name in ("html", "text"))
    )
    sample_df = distinct_sample(valid_df, max_pages)
    features_df = with_row_fields(
        sample_df, build_sequence, struct("html", "text"), _ITEMS_SCHEMA
    )
    sequences = features_df.select(xxhash64("html").alias("draw"), "items").toArrow()
    sequences = sequences.sort_by("draw")["items"].combine_chunks()
    if not len(sequences.flatten()) and _has_text(labelled_df):
        raise ValueError(
            f"No page to learn from: one needs a known text and 1 to {MAX_TRAINING_BLOCKS} blocks."
        )
    return ChainCrf.fit(sequences, N_STEPS)


def build_weakly_labelled_data(
    pages: DataFrame,
    n_sampled: int = SAMPLED_PAGES,
    n_augmented: int = AUGMENTED_PAGES,
    html_col: str = "html",
) -> DataFrame:
    """Build weakly labelled examples for ``train`` from an unlabelled crawl.

    Samples ``n_sampled`` distinct pages and labels those that explicitly mark up their article.
    Words from all sampled pages are also used to generate about ``n_augmented`` synthetic pages.
    Raises ``ValueError`` if the crawl contains text but the sample does not.
    """
    html_df = pages.select(text_or_empty(html_col).alias("html"))
    sample_df = truncate_lineage(distinct_sample(html_df, n_sampled))
    layouts_per_page = math.ceil(n_augmented / max(sample_df.count(), 1))

    def generate_examples(page: dict) -> tuple:
        layout = Layout(page["html"])
        words = [word for block in layout.blocks for word in block.text.split()]
        words = [word[:_MAX_WORD_LENGTH] for word in words]
        seeds = range(page["seed"], page["seed"] + layouts_per_page) if words else ()
        original_example = (page["html"], layout.declared_text())
        return (
            [
                original_example,
                *(generate_synthetic_page(words, seed) for seed in seeds),
            ],
        )

    html_with_seed = struct("html", xxhash64("html").alias("seed"))
    schema = "pages array<struct<html: string, text: string>>"
    augmented_df = with_row_fields(sample_df, generate_examples, html_with_seed, schema)
    examples = truncate_lineage(
        augmented_df.select(inline("pages")).filter(col("text").isNotNull())
    )
    if examples.filter(col("text") != "").isEmpty() and _has_text(html_df):
        raise ValueError(
            f"No page to learn from among {n_sampled} sampled ones: sample more."
        )
    return examples


def _has_text(pages: DataFrame) -> bool:
    def has_text_blocks(html: str) -> tuple:
        return (bool(Page(html).blocks),)

    flagged_df = with_row_fields(
        pages, has_text_blocks, text_or_empty("html"), "shows_text boolean"
    )
    return not flagged_df.filter("shows_text").isEmpty()
