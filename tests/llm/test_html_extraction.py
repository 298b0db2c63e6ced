"""Tests for HTML main-text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support.comparing import table, collect_sorted_rows
from versegate.llm import html_extraction
from versegate.llm.crf import ChainCrf
from versegate.llm.html_augmentation import generate_synthetic_page
from versegate.llm.html_blocks import Page

TITLE = "Harbour reopens after the storm"
FIRST_PARAGRAPH = "The harbour opened again on Monday, a week after waves had torn away its outer wall."
SECOND_PARAGRAPH = "Engineers expect the repairs to last until spring, and ferries will run less often."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"{TITLE}\n{FIRST_PARAGRAPH}\nNobody was hurt.\n{SECOND_PARAGRAPH}"
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
COMMENT_TEXT = "I have lived by this harbour for thirty years and never saw anything like it before."
COMMENTS = f"<h3>Comments</h3>{f'<div><b>A reader</b><p>{COMMENT_TEXT}</p></div>' * 8}"
LAYOUTS = [
    f"""<header><h1>The Daily Tide</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}
    <footer>Filed under weather</footer><section id=comments>{COMMENTS}</section></article>
    <aside><p>{COMMENT_TEXT}</p></aside></main><footer>&copy; The Daily Tide</footer>""",
    f"""<div class=cookieBanner>We use cookies to improve this site.</div><div id=menu>{NAV_LINKS}</div>
    <div class="post-body">{ARTICLE}<div class=ad>Buy a boat today.</div></div>
    <div class=comment-list>{COMMENTS}</div><form><p>Subscribe to our letter.</p></form>""",
    f"<div>{NAV_LINKS}</div><div>{ARTICLE}</div><div>{NAV_LINKS}</div><div>&copy; The Daily Tide</div>",
    f"<form><div class=has-sidebar><div>{ARTICLE}</div><div class=sidebar>{NAV_LINKS}</div></div>",
    f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE}<tr><td>&copy; The Daily Tide</table>",
    ARTICLE,
]


def pages(spark, *html_pages):
    return table(spark, "page_id bigint, html string", enumerate(html_pages))


def extract_texts(df, model) -> list[str]:
    extracted_df = html_extraction.extract_main_text(df, model).select(
        "page_id", "text"
    )
    return [text for _, text in collect_sorted_rows(extracted_df)]


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    crawl_df = pages(
        spark,
        None,
        "",
        *(f"<article><p>{generate_text(n)}</article>" for n in range(20)),
    )
    return html_extraction.train(
        html_extraction.build_weakly_labelled_data(with_conflicting_columns(crawl_df))
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<p><b>a<br>b<p>c <i>d</i>e</b></p></p>f", ["a", "b", "c de", "f"]),
        (
            "<P title='a>b'>1 &lt; 2 &amp;amp; 3 < 4&#x21;&nbsp;\n ok",
            ["1 < 2 &amp; 3 < 4! ok"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
        ("<b><div>one</b> block</div>", ["one block"]),
        (
            "<div>a<span hidden><div>no</div></span>b<svg/>c<button>no</button></div>",
            ["abc"],
        ),
        ("<div style='display: none'><p>no</div><p>cut <a href='x", ["cut"]),
        ("&#" + "9" * 5000 + "; &#00065;", ["\ufffd A"]),
    ],
)
def test_parsed_blocks_match_browser_rendering(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_extracts_main_text_from_unseen_layouts(spark, model):
    assert extract_texts(pages(spark, *LAYOUTS), model) == [MAIN_TEXT] * len(LAYOUTS)


def test_precision_and_recall_on_held_out_blocks(spark, model):
    html_pages, ground_truth = zip(
        *(
            generate_synthetic_page(generate_text(n).split(), seed=n)
            for n in range(100, 300)
        )
    )
    actual = [
        set(text.split("\n"))
        for text in extract_texts(pages(spark, *html_pages), model)
    ]
    expected = [set(text.split("\n")) for text in ground_truth]
    true_positives = sum(len(a & b) for a, b in zip(actual, expected))
    assert true_positives > 0.96 * max(sum(map(len, actual)), sum(map(len, expected)))


def test_handles_edge_case_pages(spark, model):
    lines = [f"{FIRST_PARAGRAPH} {i}" for i in range(20_000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(lines)}</article>"
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE}" + "<a " * 20_000
    df = pages(
        spark,
        None,
        "",
        "<",
        "<p>Hi",
        f"<nav>{NAV_LINKS}</nav>",
        ARTICLE,
        ARTICLE,
        nested_page,
        long_page,
    )
    expected = ["", "", "<", "Hi", "", *[MAIN_TEXT] * 3, "\n".join(lines)]
    assert (
        extract_texts(
            with_conflicting_columns(df).withColumn("text", df.page_id), model
        )
        == expected
    )


def test_model_trained_on_empty_input_extracts_no_text(spark):
    untrained = html_extraction.train(
        html_extraction.build_weakly_labelled_data(pages(spark))
    )
    assert extract_texts(pages(spark), untrained) == []
    assert extract_texts(pages(spark, ARTICLE), untrained) == [""]


def test_duplicate_pages_do_not_change_training_data(spark):
    unique_df = pages(
        spark, *(f"<article><p>{generate_text(n)}</article>" for n in range(5))
    )
    duplicated_df = unique_df.crossJoin(spark.range(4000))
    expected, actual = (
        html_extraction.build_weakly_labelled_data(df)
        for df in (unique_df, duplicated_df)
    )
    assert extract_texts(pages(spark, ARTICLE), html_extraction.train(actual)) == [
        MAIN_TEXT
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_train_deduplicates_labelled_pages(spark):
    unique_df = table(
        spark, "html string, text string", [(page, MAIN_TEXT) for page in LAYOUTS]
    )
    duplicated_df = unique_df.crossJoin(spark.range(2000))
    assert html_extraction.train(duplicated_df, max_pages=4) == html_extraction.train(
        unique_df, max_pages=4
    )


def test_raises_when_input_has_text_but_no_usable_training_page(spark):
    blank_pages = [f"<script>{i}</script>" for i in range(500)]
    assert html_extraction.build_weakly_labelled_data(
        pages(spark, *blank_pages)
    ).isEmpty()
    with pytest.raises(ValueError, match="No page to learn from"):
        html_extraction.build_weakly_labelled_data(
            pages(spark, ARTICLE, *blank_pages), n_sampled=2
        )
    for unusable_row in (
        (ARTICLE, None),
        ("<p>a" * (html_extraction.MAX_TRAINING_BLOCKS + 1), "a"),
    ):
        with pytest.raises(ValueError, match="No page to learn from"):
            html_extraction.train(
                table(spark, "html string, text string", [unusable_row])
            )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    for _ in range(30):
        weights, transitions = rng.normal(size=7), rng.normal(size=(3, 2, 2))
        steps = rng.integers(3, size=7)

        def score(labels) -> float:
            return (
                weights @ labels + transitions[steps, [0, *labels[:-1]], labels].sum()
            )

        crf = ChainCrf(
            {str(n): weight for n, weight in enumerate(weights)}, transitions.tolist()
        )
        decoded = crf.decode([[str(n)] for n in range(7)], steps)
        assert tuple(decoded) == max(product((0, 1), repeat=7), key=score)


def test_crf_learns_label_transitions():
    def make_sequence(first_feature: str, label: int) -> list[dict]:
        tail = [{"features": ["same"], "step": 1, "label": label}] * 3
        return [{"features": [first_feature], "step": 0, "label": label}, *tail]

    crf = ChainCrf.fit(
        pa.array([make_sequence("on", 1), make_sequence("off", 0), []] * 20), n_steps=2
    )
    for first_feature, label in (("on", 1), ("off", 0)):
        assert (
            crf.decode([[first_feature], *[["same"]] * 5], [0, *[1] * 5]) == [label] * 6
        )


def test_model_save_load_round_trip(model, tmp_path):
    with pytest.raises(FileNotFoundError, match="ChainCrf"):
        ChainCrf.load(f"{tmp_path}/model.json")
    model.save(f"{tmp_path}/model.json")
    assert ChainCrf.load(f"{tmp_path}/model.json") == model
