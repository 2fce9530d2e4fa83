"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, site_style
from tallyhouse.llm.html_regions import Page
from tallyhouse.llm.inputs import PAGES
from tallyhouse.llm.site_style import extract_main_text
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import pages, generate_prose

LONG_TEXT = generate_prose(0, 30_000)

# (HTML, expected main text) pairs for single-page sites.
STANDALONE_PAGES = [
    (None, ""),
    ("", ""),
    (
        "<b>te</b>xt, 1 < 2 &amp;&#x1F600;&eacute; &lt;p&gt;",
        "text, 1 < 2 &\U0001f600é <p>",
    ),
    ("<nav><a href=/>Home</a></nav><footer>Legal</footer>", ""),
    (
        "<title>t</title><script>a<b'</p>'</script><P title='>'>a\n b<br>c<!--x--><p>d",
        "a b c d",
    ),
    ("<p>cut off<script>var a", "cut off"),
    ("<div>" * 3_000 + "deep", "deep"),
    (
        f"<article><p>{LONG_TEXT}</article><aside>{LONG_TEXT} {LONG_TEXT}</aside>",
        LONG_TEXT,
    ),
    (
        "<header><h1>Site</h1></header><div class='cookie-bar'>We use cookies.</div><article>"
        "<header><h1>Title</h1></header><p>One<span class=ad>Buy <span>it</span> now</span>"
        "<ul><li>Two<li>Three</ul><table><tr><td>4<td>five</table><div hidden>No</div>"
        "<form><label>Email<input></label></form><p>See <a href=x>this</a>.</p>"
        f"<section id=comments><article>{generate_prose(1, 99)}</article></section></article>",
        "Title One Two Three 4 five See this.",
    ),
    (
        "<form><div class=has-sidebar><main><p>Kept</main><div class=sidebar>No</div></div>",
        "Kept",
    ),
]


def make_unmarked_page(n):
    """Return the HTML and expected main text of a page without semantic markup.

    Its longest block is boilerplate, detectable only by comparison with the site's other pages.
    """
    markup = (
        f"<div class=a><a href=1>{generate_prose(100 + n, 9)}</a></div><div class=b>{generate_prose(1, 200)}</div>"
        f"<div class=c><h1>{generate_prose(200 + n, 4)}</h1></div><div class=d>{generate_prose(300 + n, 6)}</div>"
        f"<div class=e id=post-{n}><p>{generate_prose(400 + n, 60)}"
        f"<div class=f>Read {n} times. Thanks!</div>"
        "<p>A line that every article ends with.</div>"
    )
    return markup, f"{generate_prose(200 + n, 4)} {generate_prose(400 + n, 60)}"


BOILERPLATE_TEXT = "Sign up for our newsletter, which 12,000 readers get."

# Page templates. Both the lead ({0}) and the longer body ({1}) belong to the article.
LAYOUTS = [
    '<article class="post comments-open"><p>{0}<p>{1}</article>',
    '<div class="content-sidebar-wrap"><div><p>{0}<p>{1}</div><div class=sidebar>{2}</div></div>',
    "<form><div><p>{0}<p>{1}</div><input name=q><button>Search</button></form>",
    "<article><p>{1}<section id=related-work><p>{0}</section><div class=ad-box>{2}</div></article>",
    '<div class=post><p>{0}<div class="text"><p>{1}</div></div>',
    "<div class=intro><h1>{0}</h1></div><div class=text><p>{1}</div>",
    "<section><h1>{0}</h1></section><section><p>{1}</section><div id=comments><p>{2}</div>",
    "<div class=post><div>{0}</div><div>{1}</div></div>",
    f"<article><p>{{0}}<p>{BOILERPLATE_TEXT}<p>{{1}}</article>",
    f"<article><p>{{0}}<p>{{1}}<div class=box><p>{BOILERPLATE_TEXT}</div></article>",
]


def generate_layout_pages(layouts):
    """Yield 20 pages per layout, varying the number of paragraphs in the lead."""
    for site_id, layout in enumerate(layouts):
        for n in range(20):
            lead = [generate_prose(1_000 * n + part, 8) for part in range(1 + n % 4)]
            body = layout.format(
                "<br>".join(lead),
                generate_prose(50 + n, 200),
                generate_prose(80 + n, 300),
            )
            passages = {"{0}": " ".join(lead), "{1}": generate_prose(50 + n, 200)}
            expected_text = " ".join(
                passages[placeholder] for placeholder in re.findall(r"{[01]}", layout)
            )
            markup = (
                f"<nav><a href=/>Home</a></nav>{body}<div>All rights reserved.</div>"
            )
            yield 100 * site_id + n, f"http://site{site_id}.test/{n}", markup, expected_text


def test_extracts_full_article_from_each_layout(spark):
    rows = list(generate_layout_pages(LAYOUTS))
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, [row[:3] for row in rows]))
    )
    assert actual == [(page_id, url, text) for page_id, url, _, text in rows]


def test_removing_boilerplate_inside_article_tag_requires_style_tree(
    spark, monkeypatch
):
    original_style_tree = site_style.style_tree
    overrides = {"importance": F.lit(1.0), "leaves": F.slice("leaves", 1, 0)}
    monkeypatch.setattr(
        site_style,
        "style_tree",
        lambda df: original_style_tree(df).withColumns(overrides),
    )
    rows = [row[:3] for row in generate_layout_pages(LAYOUTS[-2:])]
    assert all(
        BOILERPLATE_TEXT in text
        for *_, text in collect_sorted_rows(extract_main_text(pages(spark, rows)))
    )


def test_article_duplicated_across_most_pages_is_not_boilerplate(spark):
    parts = [
        [generate_prose(max(n, 40) + 100 * part, 20) for part in range(3)]
        for n in range(50)
    ]
    layout = "<div><p>{}<ul><li>{}</ul><p>{}"
    rows = [(n, "http://a.test/", layout.format(*parts[n])) for n in range(50)]
    actual = collect_sorted_rows(extract_main_text(pages(spark, rows)))
    assert [text for *_, text in actual] == list(map(" ".join, parts))


def test_node_importance_matches_counter_based_reference(spark):
    rows = [row[:3] for row in generate_layout_pages(LAYOUTS[-3:])]
    style_counts = defaultdict(Counter)
    phrase_counts = defaultdict(Counter)
    for _, url, markup in rows:
        page = Page(url.split("/")[2], markup)
        for index, region in enumerate(page.regions):
            text = re.sub(
                "[0-9]",
                "",
                ".".join(
                    text for region_index, text in page.blocks if region_index == index
                ),
            )
            style_counts[region.node][tuple(region.style)] += 1
            phrase_counts[region.node].update(
                {part.strip() for part in text.split(".")} - {""}
            )

    def compute_diversity(counts, size_fn, page_count):
        weighted_entropies = [
            (n * size_fn(item), math.log(n, page_count + 4))
            for item, n in counts.items()
        ]
        return 1 - sum(w * entropy for w, entropy in weighted_entropies) / max(
            sum(w for w, _ in weighted_entropies), 1
        )

    expected = {
        node: 0.9
        * compute_diversity(
            phrase_counts[node], lambda phrase: len(phrase.encode()), counts.total()
        )
        + 0.1 * compute_diversity(counts, lambda _: 1, counts.total())
        for node, counts in style_counts.items()
    }
    tree_df = site_style.style_tree(site_style.extract_observations(pages(spark, rows)))
    assert dict(collect_sorted_rows(tree_df, "node", "importance")) == pytest.approx(
        expected, abs=1e-6
    )


def test_extracts_main_text_from_synthetic_sites(spark):
    cases = [
        *((f"http://lone{n}.test/", page) for n, page in enumerate(STANDALONE_PAGES)),
        *((f"http://Unmarked.test/{n}", make_unmarked_page(n)) for n in range(12)),
        *[
            (
                "http://copies.test/",
                ("<div><p>Always the same.</div>", "Always the same."),
            )
        ]
        * 5,
        (None, ("<p>No address", "No address")),
    ]
    rows = [(i or None, url, *page) for i, (url, page) in enumerate(cases)]
    rows.append(rows[-1])
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, [row[:3] for row in rows]).repartition(3))
    )
    assert actual == [(page_id, url, text) for page_id, url, _, text in rows]


@pytest.fixture(scope="module")
def articles(spark, sample_inputs):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = collect_sorted_rows(PAGES.read(spark, sample_inputs))
    return [
        (page_id, url, extract_article_text(markup)) for page_id, url, markup in rows
    ]


def test_extracts_articles_from_sample_pages(spark, sample_inputs, articles):
    actual = collect_sorted_rows(queries.main_texts(spark, sample_inputs))
    assert actual == [(*row, len(row[2])) for row in articles]


def test_style_tree_finds_articles_without_semantic_markup(
    spark, sample_inputs, articles
):
    generic_html = F.regexp_replace(
        "html", '<(/?)(?:nav|article|footer|div class="ad")>', "<$1div>"
    )
    actual = collect_sorted_rows(
        extract_main_text(
            PAGES.read(spark, sample_inputs).withColumn("html", generic_html)
        )
    )
    assert len(set(actual) & set(articles)) >= 0.95 * len(articles)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    "unclosed", ["<", "<a ", "<a b='", '<a b="', "<!--", "<script>", "</p", "&"]
)
def test_unclosed_markup_is_parsed_in_linear_time(unclosed):
    assert len(Page("site", unclosed * 200_000).blocks) <= 1
