"""Tests for HTML main text extraction. All sites and pages defined here are synthetic."""

import html
import json
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift.llm import queries
from lakeshift.llm.html_extraction import extract_main_text
from lakeshift.llm.html_slots import extract_article_text
from lakeshift.llm.html_templates import Template, infer_templates, extract_host
from lakeshift.llm.html_tokens import Text, tokenize
from lakeshift.operators import lookup
from lakeshift.sources.parquet import read_dataset
from tests.helpers import assert_rows_equal
from tests.llm.samples import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLES_SCHEMA = "url string, html string, article string"
NO_TEMPLATE = Template(None)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <h1> <a\thref> </a> <nav> <!-- --> < > & x y".split(
    " "
)

DECLARED_LAYOUTS = {
    "semantic": """<header><h1>The site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        <p>By someone</p></header>{body}<aside>{advert}</aside><footer>Share this</footer></article>
        <section id="comments">{comments}</section></main><form><p>Sign up</p></form><footer>{notice}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="cookie-bar">{notice}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class="text">{body}</div>
        <div class="ad">{advert}</div></div>
        <div class="sidebar"><p>{notice}</p></div><div class="comments">{comments}</div></div>""",
    "without article": """<nav>{menu}</nav><main><header><h1>{title}</h1></header><section>{body}</section></main>
        <aside><p>{notice}</p></aside>""",
    "wrapped": """<form id="all"><table><tr><td>{menu}<td><h1>{title}</h1>{body}
        <td class="ads">{advert}</table></form>""",
}
UNDECLARED_LAYOUTS = {
    "opaque": """<div class="q">{menu}</div><div class="w">{notice}</div><div class="e"><h1>{title}</h1>
        <div class="r">{body}<div class="t">Read more on our site</div></div><div class="y">{comments}</div></div>
        <div class="u"><p>{advert}</p></div>""",
    "bare": """<div><div>{menu}</div><div><p>{notice}</p><p>Call us</p></div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div></div>""",
    "broken up": """<div>{menu}</div><div><h1>{title}</h1><div>{opening}</div><div class="z"><p>{advert}</p></div>
        <div>{ending}</div></div><div><p>{notice}</p></div>""",
    "closed by a heading": """<div class="m"><h1>{title}</h1>{body}<h3>What readers say</h3>
        <div class="n"><p>{advert}</p></div></div><div class="o">{notice}</div>""",
    "tabled": """<table><tr><td>{menu}</td><td><h2>{title}</h2>{body}</td><td><p>{notice}</p><p>{advert}</p></td></tr>
        <tr><td>{comments}</td></tr></table>""",
    "labelled advert": """<div class="a"><h1>{title}</h1>{opening}<div class="b"><b>Paid</b><p>{advert}</p></div>
        {ending}</div><div class="d">{notice}</div>""",
    "second-level title": """<div class="a"><h1>The site</h1>{menu}</div><div class="b"><h2>{title}</h2>
        <div class="d">{body}</div></div><div class="e">{notice}</div>""",
    "title in the header": """<div class="page-header"><h1>{title}</h1></div><div class="a">{body}</div>""",
    "flat": """<h1>{title}</h1><div class="k">{rotating}</div>{body}<p>All rights are ours.</p>
        <ul>{menu}</ul>{comments}""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    rng = random.Random(seed)
    title = generate_text(seed, 6)
    paragraphs = [
        generate_text(100 * seed + n, rng.randint(20, 70))
        for n in range(rng.randint(1, 6))
    ]
    comment = '<div class="c"><div class="who">{}</div><p>{}</p></div>'
    parts = {
        "menu": "".join(
            f'<li><a href="/{n}">{generate_text(rng.random(), 2)}</a>' for n in range(6)
        ),
        "notice": generate_text(-1, 120),
        "rotating": generate_text(-2 - seed % 2, 12),
        "advert": generate_text(rng.random(), 12),
        "body": "".join(f"<p>{text}</p>\n" for text in paragraphs),
        "opening": "".join(f"<p>{text}" for text in paragraphs[: len(paragraphs) // 2]),
        "ending": "".join(f"<p>{text}" for text in paragraphs[len(paragraphs) // 2 :]),
        "comments": "".join(
            comment.format(
                generate_text(rng.random(), 2), generate_text(rng.random(), 25)
            )
            for _ in range(rng.randint(0, 5))
        ),
    }
    body = layout.format(number=seed, title=title, **parts)
    return f"<html><body>{body}</body></html>", "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;amp; &#233;&eacute;&#x1F331;&nbsp;z<p>next<br>line",
            "a bold &amp; éé🌱 z\nnext\nline",
        ),
        (
            "<P TITLE='a > b'>1 < 2 &lt;p&gt;</P><!-- <p>no</p> --><SCRIPT>'</p><p>no'</script >",
            "1 < 2 <p>",
        ),
        (
            "<title>no</title><style>p{}</style><p>one<button>no</button> <span hidden>no</span>two<p hidden>no",
            "one two",
        ),
        (
            "<article><p>see <a href=x>this</a> here<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "see this here\na\nb\nc\nd",
        ),
        ("<p>cut off<a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("plain text", "plain text"),
        ("<nav><a href=/>home</a></nav><article></article><footer>ours</footer>", ""),
    ],
)
def test_converts_markup_to_text_blocks(markup, expected):
    assert extract_article_text(markup, NO_TEMPLATE) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_article_text("".join(fragments), NO_TEMPLATE)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


@pytest.mark.parametrize("layout", DECLARED_LAYOUTS)
def test_extracts_article_from_markup_hints_without_template(layout):
    for markup, article in (
        make_page(DECLARED_LAYOUTS[layout], seed) for seed in range(20)
    ):
        assert extract_article_text(markup, NO_TEMPLATE) == article


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0], ids=["broadcast", "shuffled"])
def test_templates_extract_article_without_markup_hints(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    layouts = DECLARED_LAYOUTS | UNDECLARED_LAYOUTS
    pages = [
        (f"https://{name}.example/{n}", *make_page(layouts[name], n))
        for name in layouts
        for n in range(30)
    ]
    for name in UNDECLARED_LAYOUTS:
        assert any(
            extract_article_text(markup, NO_TEMPLATE) != article
            for url, markup, article in pages
            if name in url
        )
    extracted = extract_main_text(
        frame("url string, html string, article string", pages)
    )
    assert_rows_equal(
        extracted.select("url", "text"), [(url, article) for url, _, article in pages]
    )


def find_mismatched_urls(
    frame, pages: list[tuple[str, str, str]], templates=None
) -> list[str]:
    extracted = extract_main_text(frame(ARTICLES_SCHEMA, pages), templates).collect()
    assert sorted(row.url for row in extracted) == sorted(url for url, _, _ in pages)
    return sorted(row.url for row in extracted if row.text != row.article)


def test_layout_on_five_percent_of_host_pages_gets_own_template(frame):
    by_layout = {
        name: [make_page(layout, n) for n in range(600)]
        for name, layout in UNDECLARED_LAYOUTS.items()
    }
    # The last layout pairs use the same elements for different purposes.
    pairs = [
        *pairwise([*by_layout, "opaque"]),
        ("title in the header", "labelled advert"),
    ]
    pairs += [("opaque", "second-level title"), ("second-level title", "opaque")]
    minority = [
        (f"https://{rare}.{common}.example/{n}", *by_layout[rare][n])
        for rare, common in pairs
        for n in range(30)
    ]
    majority = [
        (f"https://{rare}.{common}.example/{n}", *by_layout[common][n])
        for rare, common in pairs
        for n in range(30, 600)
    ]
    assert find_mismatched_urls(frame, minority + majority) == []


def test_handles_hosts_with_only_rare_layouts_or_nested_rare_layouts(frame):
    def make_site_pages(page_numbers: range) -> list[tuple[str, str, str]]:
        opaque, bare, closed = (
            UNDECLARED_LAYOUTS[name]
            for name in ("opaque", "bare", "closed by a heading")
        )
        sections = [
            ("many", f'<div class="{css_class}">{opaque}</div>', 1)
            for css_class in "abcdefghijkl"
        ]
        sections += [
            ("nested", f'<div class="s">{inner}</div>', repeats)
            for inner, repeats in ((opaque, 1), (closed, 10))
        ]
        return [
            (
                f"https://{host}.example/{section}/{repeat}/{n}",
                *make_page(layout, 100 * repeat + n),
            )
            for section, (host, layout, repeats) in enumerate(
                [*sections, ("nested", bare, 110)]
            )
            for repeat in range(repeats)
            for n in page_numbers
        ]

    templates = infer_templates(frame(ARTICLES_SCHEMA, make_site_pages(range(20))))
    assert (
        find_mismatched_urls(frame, 2 * make_site_pages(range(15, 25)), templates) == []
    )


def test_extracts_articles_with_rare_blockquotes_and_duplicates_with_rare_elements(
    frame,
):
    layout = UNDECLARED_LAYOUTS["opaque"]
    quote = generate_text(-7, 20)
    quote_layout = layout.replace("{body}", f"{{body}}<blockquote>{quote}</blockquote>")
    pages = [make_page(layout, n) for n in range(200)] + 4 * [
        make_page(layout + '<div class="player"></div>', 300)
    ]
    pages += [
        (markup, f"{article}\n{quote}")
        for markup, article in (make_page(quote_layout, n) for n in range(200, 206))
    ]
    assert (
        find_mismatched_urls(
            frame, [(f"https://a.example/{n}", *page) for n, page in enumerate(pages)]
        )
        == []
    )


def test_tokens_with_same_occurrence_vector_form_equivalence_class(frame):
    item = "<dt>Name</dt><dd>{}</dd>"
    pages = [
        f"<h1>Our list</h1><dl>{''.join(item.format(generate_text(9 * n + k)) for k in range(n))}</dl>"
        for n in range(5)
    ]
    names = {
        token.id: token.text if isinstance(token, Text) else token.tag
        for token in tokenize(pages[-1])
    }
    rows = [(n, "http://a.example/", markup) for n, markup in enumerate(pages)]
    (template,) = infer_templates(frame(PAGES_SCHEMA, rows)).collect()
    actual = [
        (
            eq_class.pages,
            eq_class.occurrences,
            [names[token.token] for token in eq_class.tokens],
        )
        for eq_class in template.classes
    ]
    assert actual == [
        (5, 5, ["body", "h1", "Our list", "dl"]),
        (4, 10, ["dt", "Name", "dd"]),
    ]


@pytest.mark.parametrize(
    ("order", "valid"),
    [
        ("axyxyb", "abxy"),
        ("axby", "ab"),
        ("ayxb", "ab"),
        ("axxyyb", "ab"),
        ("axy", "xy"),
    ],
)
def test_equivalence_class_is_valid_only_if_ordered_and_nested(order, valid):
    ids = {token.text: token.id for token in tokenize("<br>".join("abxy"))[1:]}
    classes = [
        {
            "pages": 3,
            "occurrences": 3,
            "tokens": [{"token": ids[name]} for name in names],
        }
        for names in ("ab", "xy")
    ]
    assert set(Template(json.dumps(classes)).match(tokenize("<br>".join(order)))) == {
        ids[name] for name in valid
    }


def test_duplicate_articles_and_shared_passages_are_not_treated_as_boilerplate(frame):
    shared = generate_text(-5, 60)
    layout = "<div class='a'><h1>{}</h1>{}</div><div class='b'>Ours</div>"
    articles = {
        f"http://copies.example/{n}": [
            generate_text(1, 5),
            generate_text(2),
            generate_text(3),
        ]
        for n in range(12)
    }
    articles |= {
        f"http://quotes.example/{n}": [
            generate_text(n, 5),
            generate_text(50 + n),
            *[shared][: n % 3],
        ]
        for n in range(30)
    }
    rows = [
        (0, url, layout.format(title, "".join(f"<p>{text}" for text in paragraphs)))
        for url, (title, *paragraphs) in articles.items()
    ]
    expected = [(url, "\n".join(blocks)) for url, blocks in articles.items()]
    assert_rows_equal(
        extract_main_text(frame(PAGES_SCHEMA, rows)).select("url", "text"), expected
    )


def test_extract_host_handles_full_partial_and_null_urls(frame):
    urls = [
        ("HTTP://user:pw@A.Example:80/x@y?z", "a.example:80"),
        ("a.example/x", "a.example"),
        ("/x", ""),
        (None, ""),
    ]
    assert_rows_equal(
        frame("url string", [url[:1] for url in urls]).select("url", extract_host()),
        urls,
    )


def test_handles_null_empty_duplicate_and_large_pages(frame):
    paragraphs = [generate_text(n, 30) for n in range(5000)]
    cases = [(None, ""), ("", ""), ("<p>é🌱", "é🌱"), ("<p>é🌱", "é🌱")]
    cases += [
        ("<p>".join(["", *paragraphs]), "\n".join(paragraphs)),
        ("<div>" * 20_000 + "deep", "deep"),
    ]
    rows = [
        (None, url, markup)
        for url in (None, "http://a.example/")
        for markup, _ in cases
    ]
    pages = frame(PAGES_SCHEMA, rows).withColumns(
        {name: F.lit(1) for name in ("text", "n_chars", "host", "page", "classes")}
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == pages.columns
    assert_rows_equal(
        extracted.select("text", "n_chars", "host"),
        [(text, len(text), 1) for _, text in cases] * 2,
    )
    assert_rows_equal(extract_main_text(frame(PAGES_SCHEMA, [])), [])


def test_extracted_text_matches_article_for_all_sample_pages(spark, data_dir):
    def parse_article(markup: str | None) -> str:
        inner_html = (
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1] if markup else ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_dataset(spark, data_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            parse_article(page.html),
            len(parse_article(page.html)),
        )
        for page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)
