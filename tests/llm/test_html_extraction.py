from __future__ import annotations

import html
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kickstand.llm import jobs
from kickstand.llm.html_blocks import split_page
from kickstand.llm.html_extraction import extract_main_text, fit_block_tree
from kickstand.llm.labelled_pages import generate_labelled_pages
from kickstand.operators.frames import create_small_dataframe
from tests.comparing import rows
from tests.llm.corpus import LONG_TEXT, generate_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
LABELLED_SCHEMA = "html string, main_text string"

FIRST, SECOND, THIRD, OTHER = (
    " ".join(generate_prose(seed, 45).split()) for seed in range(4)
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title {FIRST} Short. {SECOND}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>All about us</a><li><a href=/b>Shop</a></ul>"

# Layouts absent from the labelled training pages, mapped to their expected main text.
PAGES = {
    f"<header>{NAV_LINKS_HTML}<p>{OTHER}</p></header><main>{ARTICLE_HTML}</main><aside>{OTHER}</aside>": ARTICLE_TEXT,
    f"<div class='cookieBanner'>{OTHER}</div><div class='entry-content'>{ARTICLE_HTML}</div>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<ol class=comment-list><li><p>{OTHER}</ol></article>": ARTICLE_TEXT,
    f"<body class=has-sidebar><div id=content>{ARTICLE_HTML}</div><form>{OTHER}</form>": ARTICLE_TEXT,
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© A publisher</div>": ARTICLE_TEXT,
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{FIRST}<br><br>{SECOND}<td>{NAV_LINKS_HTML}</table>": f"{FIRST} {SECOND}",
    f"<article><p>{FIRST}<div class=ad-slot>{OTHER}</div><p>{THIRD}": f"{FIRST} {THIRD}",
    f"<article>{ARTICLE_HTML}<script>'<p>{OTHER}</p>'</script><!-- {OTHER} --></article>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<p hidden>{OTHER}</p><p style='display: none'>x</p></article>": ARTICLE_TEXT,
    "<article><p> a&amp;lt;\n\t&#x1F600;&eacute;<b>b</b>c<br>d </p></article>": "a&lt; 😀ébc d",
    f"<form id=page><p>{OTHER}</p><article>{ARTICLE_HTML}</article></form>": ARTICLE_TEXT,
    f"<div class=skip-to-content><a href=#a>Skip</a></div>{ARTICLE_HTML}{NAV_LINKS_HTML}": ARTICLE_TEXT,
    f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER}</footer>": "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def run_extraction(spark, tree, pages: list[tuple]) -> list[tuple]:
    return rows(
        extract_main_text(
            with_conflicting_columns(create_small_dataframe(spark, pages, PAGE_SCHEMA)),
            tree,
        )
    )


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    ]
    assert sorted(rows(jobs.page_texts(spark, sample))) == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_exact_match_rate_on_held_out_pages(spark, tree):
    held_out = dict(rows(generate_labelled_pages(spark, seed=1)))
    actual = run_extraction(
        spark, tree, [(n, page, page) for n, page in enumerate(held_out)]
    )
    assert sum(text == held_out[page] for _, page, text in actual) >= 0.9 * len(
        held_out
    )


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    actual = run_extraction(
        spark, tree, [(n, page, page) for n, page in enumerate(PAGES)]
    )
    assert {page: text for _, page, text in actual} == PAGES


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark, tree):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    nested_page = "<div>" * 50_000 + f"<article>{ARTICLE_HTML}"
    pages = [
        (None, None, None),
        (1, "", ""),
        (2, "u", long_page),
        *[(3, "u", nested_page)] * 2,
    ]
    expected = ["", "", " ".join(LONG_TEXT.split()), ARTICLE_TEXT, ARTICLE_TEXT]
    assert Counter(run_extraction(spark, tree, pages)) == Counter(
        (*page[:2], text) for page, text in zip(pages, expected)
    )
    assert run_extraction(spark, tree, []) == []


@pytest.mark.parametrize(
    "broken",
    ["</p></div>", "<![bogus[x]]>", "<a href", f"&#{'9' * 5000};", "<p class>", "<!--"],
)
def test_malformed_markup_preserves_preceding_text(broken):
    assert split_page(f"<p>kept</p>{broken}")[0][0] == "kept"


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "</", "<", "&a", "<b>", "<title>"]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    split_page(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_tag_parsing_matches_browser_behaviour():
    page = """<P title="a > b" id='<p>'>1 < 2 <svg/>and<SCRIPT>'</b>'</script > 3<br/>x<!x>y"""
    assert [block[0] for block in split_page(page)] == ["1 < 2 and 3 xy"]


def test_computes_block_word_count_and_link_density():
    (block,) = split_page("<p>one <a href=/>two six</a> <a name=x>ten</a></p>")
    assert block[:3] == ("one two six ten", 4, 0.5)


def test_custom_tree_classifies_by_neighbouring_block_features(spark):
    def make_page(main_text: str, boilerplate: str) -> str:
        blocks = [main_text, "<a href=/>next</a>", "gap", boilerplate, "gap"]
        return "<p>".join(["gap", *blocks])

    labelled_df = create_small_dataframe(
        spark, [(make_page("m m m", "o o o"), "m m m")] * 8, LABELLED_SCHEMA
    )
    actual = run_extraction(
        spark, fit_block_tree(labelled_df), [(1, None, make_page("a b c", "d e f"))]
    )
    assert actual == [(1, None, "a b c")]


def test_keeps_all_blocks_without_training_data(spark):
    tree = fit_block_tree(
        create_small_dataframe(spark, [(None, None)], LABELLED_SCHEMA)
    )
    assert run_extraction(spark, tree, [(1, None, "<nav>a</nav>b")]) == [
        (1, None, "a b")
    ]
