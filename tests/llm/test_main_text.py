"""Tests for main text extraction. All pages, including their comments and ads, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from velolake.llm import lstm, queries
from velolake.llm.html_blocks import split_into_blocks
from velolake.llm.main_text import extract_main_text, fit_labeller

PAGES_SCHEMA = "page_id long, url string, html string"
TITLE = "The harbour gets a new bridge"
ONE = "Work began on Monday, and the council expects the first cyclists to cross in two years."
SECOND_PARAGRAPH = (
    "Until then the ferry will run every ten minutes. Tickets stay at their old price."
)
ARTICLE_TEXT = f"{TITLE} {ONE} {SECOND_PARAGRAPH}"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS = "<a href=/>Home</a> <a href=/a>Sport</a> <a href=/b>Weather</a>"
READER_COMMENT = (
    "I have waited for this since I was a child, and I will believe it when I see it."
)
LAYOUTS = {
    "tags": f"""<header><h1>The Daily Gull</h1><nav>{NAV_LINKS}</nav></header>
        <main><article>{ARTICLE_HTML}<footer>{NAV_LINKS}</footer></article>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form><label>Your name</label></form><footer>© Gull""",
    "names": f"""<body class="has-sidebar"><div id="cookieNotice">We store cookies here.</div>
        <div class="topNav">{NAV_LINKS}</div><div class="xq-7 post-content"><h1>{TITLE}</h1>
        <p>{ONE}<div class="ad">Boats at half price, this week only.</div><p>{SECOND_PARAGRAPH}</div>
        <div class="comment"><p>{READER_COMMENT}</p></div><div id="sidebar"><p>{READER_COMMENT}</p></div>""",
    "bare": f"""<div>{NAV_LINKS}</div><div><div>{ARTICLE_HTML}</div><div><h3>Comments</h3>
        <div><div>Kim wrote:</div><p>{READER_COMMENT}</p><a href=#>Reply</a></div></div></div>
        <div>© Copyright The Daily Gull</div>""",
}
HTML_FRAGMENTS = '< > </ <! <![ <!-- p li tr td b svg & &# ; = " ? x ] \x00'.split()


def extract_block_texts(page):
    return [block.text for block in split_into_blocks(page)]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_labeller(
        with_conflicting_columns(queries.read_table(spark, sample_dir, "pages"))
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> un<b>bro</b>ken\n\t line<br>next <p>two", ["unbroken line next", "two"]),
        (
            "<p>&lt;a&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy 1 < 2",
            ["<a> &amp; éé © 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>a<!-- <p>x -->b',
            ["ab"],
        ),
        ('<div hidden>x</div><p style="display: none">y<p title="a>b">z', ["z"]),
        ("</div><![if x]>a<![bad b>c<a hre", ["ac"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f &am",
            [*"abcde", "f &am"],
        ),
    ],
)
def test_splits_pages_into_visible_blocks(page, blocks):
    assert extract_block_texts(page) == blocks


def test_blocks_record_dom_path_and_link_density():
    nav_block, text_block = split_into_blocks(
        '<nav class="topBar"><a>ab</a>cd</nav><p><b>x<p>y'
    )[::2]
    assert (nav_block.path, nav_block.link_share) == ({"nav", ".top", ".bar"}, 0.5)
    assert text_block.path == {"p"}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_only_trimmed_non_empty_blocks(fragments):
    assert all(
        text and text == text.strip()
        for text in extract_block_texts("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in lstm.init_weights(5, 3, rng).items()
    }
    inputs = 9 * rng.normal(size=(9, 5))
    labels = rng.integers(2, size=9)
    bounds = np.array([0, 2, 2, 8, 9])

    def compute_loss(name, delta):
        predicted = lstm.predict(
            weights | {name: weights[name] + delta}, inputs, bounds
        )
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, inputs, bounds, labels
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        finite_diff = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert np.sum(gradient * perturbation) == pytest.approx(finite_diff, rel=1e-4)


def test_predictions_use_bidirectional_context_within_page_only():
    rng = np.random.default_rng(1)
    weights = lstm.init_weights(4, 3, rng)
    bounds = np.array([0, 2, 7, 9])
    inputs = rng.normal(size=(9, 4))
    perturbed = inputs + 5 * (np.arange(9) == 4)[:, None]
    is_changed = lstm.predict(weights, inputs, bounds) != lstm.predict(
        weights, perturbed, bounds
    )
    assert np.flatnonzero(is_changed).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert labeller.main_texts([split_into_blocks(LAYOUTS[layout])]) == [ARTICLE_TEXT]


def test_extracts_text_from_edge_case_long_and_duplicate_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS}</nav>{'<div>' * 5000}<article>{ARTICLE_HTML}{f'<p>{ONE}' * 15_000}</article>"
    expected = {
        None: "",
        "": "",
        "<p> </p>": "",
        f"<nav>{NAV_LINKS}</nav>": "",
        LAYOUTS["tags"]: ARTICLE_TEXT,
    }
    expected[long_page] = ARTICLE_TEXT + f" {ONE}" * 15_000
    rows = [(None, None, page) for page in expected] * 2
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    actual = extract_main_text(pages.withColumn("text", pages["url"]), labeller)
    assert actual.columns == [*pages.columns, "text"]
    assert_same_rows(actual.select("html", "text"), [*expected.items()] * 2)


def test_fits_usable_labeller_on_empty_input(spark):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    labeller = fit_labeller(empty_df)
    assert extract_main_text(empty_df, labeller).collect() == []
    assert labeller.main_texts([split_into_blocks(LAYOUTS["tags"])]) == [ARTICLE_TEXT]


def test_extracts_articles_from_mostly_held_out_sample_pages(spark, large_dir):
    result = queries.page_texts(spark, large_dir)
    assert "Exchange" not in get_physical_plan(result)
    actual = collect_by_id(result, "page_id")
    for page_id, page in collect_by_id(
        queries.read_table(spark, large_dir, "pages"), "page_id"
    ).items():
        article = "".join(
            re.findall(r"(?s)<article>(.*)</article>", page["html"] or "")
        )
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        assert list(actual[page_id].values()) == [page_id, page["url"], text, len(text)]
