"""Tests for HTML template inference and article extraction. All sites and pages are synthetic."""

import html
import re
from collections import Counter, defaultdict

import pytest

from punchcard.llm import html_template, queries
from punchcard.llm.html_page import read_page
from punchcard.llm.html_slots import Template, extract_main_text
from punchcard.sources.literals import literal_table
from tests.llm.corpora import sort_rows, prose, collect_sorted_rows, stored

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>x = "</p><p>no";</script></head>
        <body><header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<div class="ad-slot">{aside}</div><section id="comments">
        {comments}</section></article><aside>{aside}</aside></main><form>Your name</form>
        <footer>{aside}</footer>""",
    "named": """<div class="page with-sidebar"><div id="topMenu">{menu}</div><div
        class="cookie-notice">We use cookies.</div><div class="post post-{n}"><h1>{title}</h1>
        <div class="entry">{body}</div></div><div class="sidebar"><p>{aside}</p></div>
        <div class="comments">{comments}</div></div>""",
    "cryptic": """<div class="a1">{menu}</div><div class="a2">Welcome to the site that has all of
        the news that you could want, from morning to night.</div><div class="a3"><div class="a4">
        <h1>{title}</h1>{body}<p class="a7">Thank you for reading this.</p></div><div class="a5">
        <p>{aside}</p></div><div class="a6"><h3>Readers say</h3>{comments}</div></div>""",
    "tables": """<table><tr><td>{menu}<tr><td><p>{aside}<td><h1>{title}</h1>{body}
        <tr><td>All rights reserved.</table>""",
    "plain": """<div><div>{menu}</div></div><div><h1>{title}</h1></div><div>{body}</div>
        <div><p>{aside}</p></div>""",
}


def page(layout, n):
    """Return a page's HTML and article text. Every fifth article is shorter than its sidebar."""
    paragraphs = [prose(100 * n + k, 45) for k in range(n % 5 * 2)] or [prose(n, 4)]
    title = prose(-n - 1000, 5)
    source = LAYOUTS[layout].format(
        n=n,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(f'<a href="/{k}">{prose(n + k, 2)}</a> ' for k in range(6)),
        aside=prose(n + 5000, 30),
        comments="".join(
            f"<div><b>Reader</b><p>{prose(n + k, 25)}</div>" for k in range(n % 3)
        ),
    )
    return source, " ".join([title, *paragraphs])


def make_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string, host int, template int, text int"
    return literal_table(spark, [(*row, 1, 2, 3) for row in rows], schema).repartition(
        3
    )


def extract_article_rows(spark, rows):
    return collect_sorted_rows(
        html_template.extract_articles(make_pages_df(spark, rows)), "page_id", "text"
    )


def alone(source):
    return extract_main_text(read_page(source), Template.of([]))


def test_extracts_articles_from_all_layouts(spread_out):
    sites = [(layout, layout) for layout in LAYOUTS] + [
        ("mixed", "cryptic"),
        ("mixed", "tables"),
    ]
    pages = [(host, *page(layout, n)) for host, layout in sites for n in range(15)]
    rows = [
        (n, f"https://{host}.example/{n}", source)
        for n, (host, source, _) in enumerate(pages)
    ]
    assert extract_article_rows(spread_out, rows) == sort_rows(
        (n, row[2]) for n, row in enumerate(pages)
    )


def test_inferred_template_improves_extraction_on_unseen_pages(spark):
    source, article = page("cryptic", 20)
    assert alone(source) != article
    crawl_rows = [
        (n, "http://Site.example:80/a", page("cryptic", n)[0]) for n in range(15)
    ]
    templates_df = html_template.infer_templates(make_pages_df(spark, crawl_rows))
    unseen_df = make_pages_df(spark, [(1, "https://site.example?b", source)])
    assert collect_sorted_rows(
        html_template.extract_articles(unseen_df, templates_df), "text"
    ) == [(article,)]


def test_shared_article_text_is_not_treated_as_boilerplate(spark):
    bodies = [
        f"{n} <p>An often quoted line.</p>" if n % 4 else f"{n} <p>x</p>"
        for n in range(12)
    ]
    rows = [
        (n, "http://a.example", f"<article>{text}</article>")
        for n, text in enumerate(bodies)
    ]
    duplicate_page = "<div class='x'>Visitor {}</div><article><h1>Same</h1><p>The only story.</p></article>"
    rows += [(n, "http://b.example", duplicate_page.format(n)) for n in range(20, 30)]
    expected = [(n, re.sub("</?p>", "", text)) for n, text in enumerate(bodies)]
    expected += [(n, "Same The only story.") for n in range(20, 30)]
    assert extract_article_rows(spark, rows) == sort_rows(expected)


def test_preserves_recurring_headings_and_content_sections_for_any_host_size(spark):
    body = """<h1>{0}</h1><h2>Ingredients</h2><p>{1}<span class="ad">Buy now</span></p>
        <h2>Method</h2><p>Preheat the oven.</p><section id="related-work"><p>{2}</section>
        <section id="social-history"><p>{3}</section><section id="related-posts">{1}</section>"""
    wrappers = {
        "declared": "<article>{}<p>Enjoy.</p></article>",
        "bare": "<div class=b7>{}</div>",
    }
    menu = "<nav><ul><li><a href='/x'>Home</ul></nav>"
    rows = []
    expected = []
    for name, wrapper in wrappers.items():
        for n_pages in (1, 3, 4, 40):
            for n in range(len(rows), len(rows) + n_pages):
                parts = [prose(10 * n + k, 20) for k in range(4)]
                rows.append(
                    (
                        n,
                        f"//{name}{n_pages}.test",
                        menu + wrapper.format(body.format(*parts)),
                    )
                )
                text = "{} Ingredients {} Method Preheat the oven. {} {}".format(*parts)
                expected.append(
                    (n, text + " Enjoy." * (name == "declared"), n_pages > 1)
                )
    articles_df = html_template.extract_articles(make_pages_df(spark, rows))
    assert collect_sorted_rows(
        articles_df, "page_id", "text", "has_template"
    ) == sort_rows(expected)


def test_equivalence_classes_match_full_occurrence_vectors(spark):
    sources = [page(layout, n)[0] for layout in ("cryptic", "named") for n in range(14)]
    pages = list(map(read_page, sources))
    classes = defaultdict(set)
    token_counts = [
        Counter(node.token for node in parsed_page.elements + parsed_page.blocks)
        for parsed_page in pages
    ]
    for token in set().union(*token_counts):
        classes[tuple(page_counts[token] for page_counts in token_counts)].add(token)
    markup_tokens = {
        element.token for parsed_page in pages for element in parsed_page.elements
    }
    expected = [
        tokens
        for vector, tokens in classes.items()
        if sum(map(bool, vector)) >= 2.8 and tokens & markup_tokens
    ]

    crawl_df = make_pages_df(
        spark, [(n, "//site.example", source) for n, source in enumerate(sources)]
    )
    (row,) = html_template.infer_templates(crawl_df).collect()
    assert sorted(map(sorted, Template.of(row.template).classes)) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>un<b>bro</b>ken &amp;lt; &#233;&nbsp;\n x<br>y<p>1 < 2",
            "unbroken &lt; é x y 1 < 2",
        ),
        (
            "<P TITLE='a>b'>one<!-- <p>no --></div></P><STYLE>p{}</Style><p>two",
            "one two",
        ),
        (
            "<article><p>see <a href=x>this</a><ul><li>a<li><a href=y>b</a></ul>",
            "see this a b",
        ),
        (
            "<p>shown<p hidden>no<p style='display: none'>no<p>too<script>never closed",
            "shown too",
        ),
        (
            "<ul><li><a href=/>Home</a> | <a href=/a>About</a></ul><h2>A</h2><p>b<p>c",
            "A b c",
        ),
        (
            "<div><h1>A</h1><div><p>the first part</div><div><p>b</div>",
            "A the first part b",
        ),
        (
            "<div><div class=a>one</div><div class=b>two</div><div class=c>six</div>",
            "one two six",
        ),
        (
            "<div class='post has-comments'><h2>A</h2><p>b</div><div class=comments>c</div>",
            "A b",
        ),
        (
            "<div class=x><p>a long and unmarked sidebar</div><article>brief</article>",
            "brief",
        ),
        ("<div class=x><p>an unmarked sidebar</div><article></article>", ""),
        (
            "<div class=x><h1>A</h1><p>the story</div><article>teaser</article>",
            "A the story",
        ),
        ("<nav>Home</nav><div><a href='/'>Only links</a></div>", ""),
        ("no markup &#" + "9" * 5000 + "; <a", "no markup �"),
        (
            "<nav><ul><li><a href='/x'>Home</ul></nav><article>the story</article>",
            "the story",
        ),
        ("<a href=/>Home<div><h1>A</h1><p>b <a href=x>c</a></div>", "A b c"),
        (
            "<p>a <b class=ad>buy <b>it</b> now</b>b<i hidden>no</i> <img hidden>c",
            "a b c",
        ),
        (
            "<body class=ads><p>a <b style='display:none'>open<p>b <i class=comment>c</i>",
            "a b c",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:12],
)
def test_handles_malformed_and_unusual_markup(source, text):
    assert alone(source) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(1, 80_000)
    rows = [
        (1, None, "<p>a"),
        (2, "::", None),
        (3, "", ""),
        (None, "http://a.example", long_text),
    ]
    rows += [(4, "http://b.example", "<p>b")] * 6
    assert extract_article_rows(spark, rows) == sort_rows(
        [(1, "a"), (2, ""), (3, ""), (None, long_text), *[(4, "b")] * 6]
    )
    assert extract_article_rows(spark, []) == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_extracts_article_element_text_from_stored_pages(spark, data_dir, scale):
    def build_expected_row(page_id, url, source):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page_id, url, text, len(text)

    pages = stored(data_dir / scale, "pages", "page_id", "url", "html")
    actual = collect_sorted_rows(
        queries.page_articles(spark, data_dir / scale).drop("has_template"), "*"
    )
    assert actual == sort_rows(build_expected_row(*row) for row in pages)
