"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import re
import time

import pytest

from starloom.llm.dom import PageParser
from starloom.llm.jobs import page_texts
from starloom.llm.style_tree import extract_main_text
from tests import datasets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import make_dataframe, prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
# These templates have no semantic tags or class names, so the article can only be found by comparing pages.
UNLABELLED_LAYOUTS = {
    "plain": "<div>{menu}</div><div>{fixed}</div><div><h1>{title}</h1>{body}</div><div>Page {n} of our site</div>",
    "classed": '<div class="x1"><div class="k7">{fixed}</div><div class="zq"><div class="t"><h1>{title}</h1></div>'
    '<div class="b">{body}<div class="m">Sign up for our letter, like {n} others</div></div></div></div>',
    "table": "<table><tr><td>{menu}<p>{fixed}<td><h1>{title}</h1>{body}<td>{teaser}</table>",
    "flat": '<div class="u">{fixed}</div><h1>{title}</h1>{body}<p class="v">Visitor number {n}</p>{menu}',
    "lines": '<div id="a">{menu}</div><div id="b"><h1>{title}</h1>{lines}</div><div id="c">{fixed}</div>',
    "talk": '<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{body}</div><div class="c">{remarks}</div>',
    "beside": '<div class="u">{fixed}</div><div class="w"><h2 class="h">{title}</h2><div>{body}</div></div>',
    "logo": '<div class="a"><h1>Our site</h1></div><div class="b"><h2>{title}</h2>{body}</div><div>{teaser}</div>',
}
# These templates use semantic tags or class names, so a single page is enough.
LABELLED_LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    '<div class="ad-slot">{teaser}</div><footer>Tags</footer></article>'
    '<section id="comments"><article><p>{fixed}</article></section></main><aside>{teaser}</aside>',
    "form": '<form id="all"><div class="topMenu">{menu}</div><div><div class="story"><h1>{title}</h1>{body}</div></div>'
    "<button>Go</button></form>",
    "wrapped": '<div class="sidebar-left"><div class="post tag-social"><h1>{title}</h1>{body}</div>'
    '<div class="sidebar">{fixed}</div></div><div class="cookie-notice">{fixed}</div>',
    "parts": '<div class="nav">{menu}</div><h1>{title}</h1><div class="text">{blocks}</div>'
    '<div class="ad">{teaser}</div>',
}


def page(template: str, n: int, article: int | None = None) -> tuple[str, str]:
    """Render a page from a template and return its HTML and expected article text."""
    seed = n if article is None else article
    title, *paragraphs = [
        prose(f"{seed}/{line}", 25 if line else 5) for line in range(3 + seed % 4)
    ]
    fragments = {
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "blocks": "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        "lines": "<br>".join(paragraphs),
        "teaser": prose(f"teaser {n}", 8),
        "remarks": "".join(
            f"<div class=r><b>Guest</b><p>{prose(f'{n}r{k}', 40)}</div>"
            for k in range(n % 4)
        ),
    }
    markup = template.format(
        menu=MENU, fixed=prose("fixed", 150), title=title, n=n, **fragments
    )
    return f"<html><head><title>T</title></head><body>{markup}", "\n".join(
        [title, *paragraphs]
    )


def extract(spark, pages) -> list[str]:
    pages_df = make_dataframe(
        spark,
        [(page_id, url, markup) for page_id, (url, markup) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    return [text for _, _, text in sorted(collect_rows(extract_main_text(pages_df)))]


def assert_articles_found(spark, sites: dict[str, list[tuple[str, str]]]) -> None:
    pages = [
        (f"https://{host}.test/", *site_page)
        for host, site_pages in sites.items()
        for site_page in site_pages
    ]
    actual = extract(spark, [row[:2] for row in pages])
    assert {
        url: text
        for (url, _, expected), text in zip(pages, actual, strict=True)
        if text != expected
    } == {}


@pytest.mark.usefixtures("cluster_plans")
def test_removes_unlabelled_boilerplate_using_entropy(spark):
    assert_articles_found(
        spark,
        {
            host: [page(template, n) for n in range(12)]
            for host, template in UNLABELLED_LAYOUTS.items()
        },
    )


def test_removes_labelled_boilerplate_from_large_sites_single_pages_and_duplicates(
    spark,
):
    sites = {
        host: [page(template, n) for n in range(12)]
        for host, template in LABELLED_LAYOUTS.items()
    }
    sites |= {
        f"single-{host}": [page(template, 3)]
        for host, template in LABELLED_LAYOUTS.items()
    }
    sites |= {
        f"copies-{host}": [page(template, n, article=3) for n in range(3)]
        for host, template in LABELLED_LAYOUTS.items()
    }
    assert_articles_found(spark, sites)


def test_boilerplate_is_detected_per_host(spark):
    def make_two_column_page(left_seed: int, right_seed: int) -> str:
        return f"<div class=l><p>{prose(left_seed)}</div><div class=r><p>{prose(right_seed)}</div>"

    left_pages = [(make_two_column_page(n, 99), prose(n)) for n in range(8)]
    assert_articles_found(
        spark,
        {
            "left": left_pages,
            "right": [(make_two_column_page(99, n), prose(n)) for n in range(8)],
        },
    )


def test_article_after_many_unlabelled_siblings_excludes_trailing_boilerplate(spark):
    templates = {}
    for num_preceding in (7, 20):
        menus = "<div>{menu}</div>" * num_preceding
        cells = "<td>{menu}" * num_preceding
        templates[f"div{num_preceding}"] = (
            menus
            + "<div><h1>{title}</h1>{body}</div><div><p>{fixed}</div><div>Page {n}</div>"
        )
        templates[f"td{num_preceding}"] = (
            "<table><tr>" + cells + "<td><h1>{title}</h1>{body}<td><p>{fixed}</table>"
        )
        templates[f"lines{num_preceding}"] = (
            menus + "<div>{title}<br>{lines}</div><div>{fixed}</div>"
        )
    assert_articles_found(
        spark,
        {
            host: [page(template, n) for n in range(12)]
            for host, template in templates.items()
        },
    )


def test_long_article_in_unlabelled_containers_is_fully_extracted(spark):
    def make_long_page(n: int, wrapper: str) -> tuple[str, str]:
        lines = [prose(f"{n}/{line}", 25) for line in range(40 + n)]
        blocks = [
            f"<div><p>{line}</div>" if i == 9 + n else f"<div>{line}</div>"
            for i, line in enumerate(lines)
        ]
        return (
            f"<{wrapper}><h1>{lines[0]}</h1>{''.join(blocks[1:])}</{wrapper}><div>{MENU}</div>",
            "\n".join(lines),
        )

    assert_articles_found(
        spark,
        {
            wrapper: [make_long_page(n, wrapper) for n in range(12)]
            for wrapper in ("div", "form")
        },
    )


def test_keeps_paragraphs_and_table_headers_shared_across_articles(spark):
    shared = "<h2>Method</h2><p>Stir well.</p><ul><li>Salt</ul><table><tr><th>Grams<tr><td>{n}</table>"
    pages = [
        page(f"<div>{{fixed}}</div><div><h1>{{title}}</h1>{{body}}{shared}</div>", n)
        for n in range(9)
    ]
    recipes = [
        (markup, f"{text}\nMethod\nStir well.\nSalt\nGrams\n{n}")
        for n, (markup, text) in enumerate(pages)
    ]
    assert_articles_found(spark, {"recipes": recipes})


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a&nbsp;&amp;\n <b>b</b>c &lt;p&gt; &#x1F642;<p>1 < 2<br/>x",
            ["a & bc <p> 🙂", "1 < 2", "x"],
        ),
        (
            'a<script>"</p>"</script>b<!-- <p>c -->d<style>p{}</style><img alt="e > f">',
            ["abd"],
        ),
        (
            "<P>a<SPAN hidden>b<span>c</span>d</SPAN>e<select><option>f</select><svg/>g",
            ["aeg"],
        ),
        ('<div style="display: none"><p>a</div>b</span></div>c<a href="cut', ["bc"]),
        (f"&#{'9' * 5_000}; &amp; &#{'0' * 5_000}65;", ["� & A"]),
        ("<!DOCTYPE html>a<!-- cut off", ["a"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html(markup, blocks):
    assert [block.text for block in PageParser("", markup, {}).blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>x</b></li>", "<a title='", "<script ", "<!--", "< ", '<p a="b" c=']
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    PageParser("", piece * 40_000, {})
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(prose(line, 30) for line in range(12_000))
    cases = [
        (1, None, None, ""),
        (2, "https://a.test", "", ""),
        (None, None, "just text", "just text"),
        *[(3, "not a url", "<p>twice", "twice")] * 2,
        (4, "HTTP://B.test:80/x", f"<nav>{MENU}</nav><footer>Fine print</footer>", ""),
        (5, "//c.test", "<div>" * 3_000 + "deep", "deep"),
        (6, "d.test/x", "<p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = with_clashing_columns(
        make_dataframe(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert extract(spark, []) == []


def test_sample_data_text_matches_article_elements(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in datasets.read(sample_dir, "pages")
    ]
    assert_same_rows(
        page_texts(spark, sample_dir), [(*row, len(row[2])) for row in expected]
    )
