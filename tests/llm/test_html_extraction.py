"""Tests for main text extraction from HTML. All pages and sites are synthetic."""

import pytest

from smeltery.llm.html_pages import Page
from smeltery.llm.html_templates import (
    infer_templates,
    extract_main_text,
    extract_page_text,
    assign_token_slots,
)
from tests.comparison import tuples
from tests.llm.texts import TextGenerator

PAGES_SCHEMA = "page_id bigint, url string, html string"

# The tag and class names in this layout do not distinguish the article from the boilerplate.
DIV_LAYOUT_TEMPLATE = """<html><head><title>{title}</title></head><body>
<div class="a">{links}</div><div class="b"><p>Welcome to our site, which has been here for a great many years.</p></div>
<div class="c"><div class="d"><h1>{title}</h1>{article}<div class="e">Please tell your friends.</div>
<div class="f">{links}</div></div><div class="g">{comments}</div></div><div class="h">{teaser}</div></body></html>"""
TABLE_LAYOUT_TEMPLATE = """<table><tr><td class="l">{links}<td class="m"><h1>{title}</h1><div class="t">{article}</div>{comments}
<tr><td>{teaser}</table>"""

STANDALONE_PAGES = {
    "<article><h1>A &amp; B</h1><p>one\n <b>tw</b>o&#33;<br>three<p>four</article>": "A & B\none two!\nthree\nfour",
    '<script>var t="</p>";</script><style>p{}</style><!-- <p>x</p> --><p>1 &lt; 2 < 3<![odd]>': "1 < 2 < 3",
    "<header><h1>Site</h1></header><nav>Home</nav><main><p>Text</p></main><footer>A far longer footer</footer>": "Text",
    '<article><header><h1>Title</h1></header><p>Text<span class="ad">Buy</span>.<p hidden>No</article>': "Title\nText.",
    '<article><p>Text<div class="cookie-notice">OK?</div><form>Join<button>Go</button></form></article>': "Text",
    '<div><p>Short</div><section id="comments"><article><p>A much longer remark</article></section>': "Short",
    '<form><div class="has-sidebar"><h1>Title</h1><p>Text</p></div><aside>More and more</aside></form>': "Title\nText",
    '<article><p>See <a href="/">this</a><ul><li>1<li>2</ul><table><tr><td>a<td>b</table>': "See this\n1\n2\na\nb",
    "<nav>Home</nav><article></article><footer>Only a footer</footer>": "",
    '<article class="comments-open"><h1>Code</h1><pre>x <span class="comment"># y</span></pre>': "Code\nx # y",
    '<P title="a > b">Upper<svg><path/><text>no</text></svg> case</P><p>cut <a href="': "Upper case\ncut",
    "plain words": "plain words",
    "<div>" * 5000 + "deep": "deep",
    "": "",
}


def site(
    host: str, layout: str, generator: TextGenerator
) -> dict[tuple[str, str], str]:
    """Generate a site's pages as a mapping from (URL, HTML) to the expected article text.

    On the first page, each comment is longer than the article.
    """
    pages, quote = {}, generator.text(12)
    for index in range(12):
        title = generator.text(4)
        paragraphs = (
            [generator.text(60) for _ in range(index % 5 + 1)] + [quote] * (index % 2)
            if index
            else ["brief"]
        )
        html = layout.format(
            title=title,
            article="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            links=" ".join(
                f'<a href="/">{word}</a>'
                for word in generator.words(generator.randint(3, 9))
            ),
            comments="".join(
                f'<div class="i"><p>{generator.text(30)}</p></div>'
                for _ in range((index + 2) % 4)
            ),
            teaser=generator.text(15),
        )
        pages[f"https://{host}/{index}", html] = "\n".join([title, *paragraphs])
    return pages


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_templates_extract_articles_where_single_page_extraction_fails(
    frame, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("smeltery.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    expected = site("one.example.com", DIV_LAYOUT_TEMPLATE, TextGenerator(14)) | site(
        "two.example.com", TABLE_LAYOUT_TEMPLATE, TextGenerator(15)
    )
    pages_df = frame(
        [(page_id, *page) for page_id, page in enumerate(expected)], PAGES_SCHEMA
    ).repartition(5)
    extracted = tuples(
        extract_main_text(pages_df, infer_templates(pages_df)), "page_id", "text"
    )
    assert extracted == list(enumerate(expected.values()))
    assert all(
        extract_page_text(Page(html), {}, {}) != text
        for (_, html), text in list(expected.items())[:12]
    )


def count_extraction_mismatches(frame, expected: dict[tuple[str, str], str]) -> int:
    pages_df = frame(
        [(page_id, *page) for page_id, page in enumerate(expected)], PAGES_SCHEMA
    ).repartition(5)
    extracted = tuples(
        extract_main_text(pages_df, infer_templates(pages_df)), "page_id", "text"
    )
    assert len(extracted) == len(expected)
    return len(set(enumerate(expected.values())) - set(extracted))


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_infers_separate_template_for_rare_layout_on_large_host(
    frame, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("smeltery.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    expected = site("example.com", DIV_LAYOUT_TEMPLATE, TextGenerator(14))
    for seed in range(5):
        expected |= site("example.com", TABLE_LAYOUT_TEMPLATE, TextGenerator(seed))
    assert count_extraction_mismatches(frame, expected) == 0


@pytest.mark.parametrize(
    "shared_frame",
    ["", '<div class="x"></div><div class="y">' * 4],
    ids=["outer", "inner"],
)
def test_infers_separate_templates_for_six_equally_common_layouts(frame, shared_frame):
    expected = {}
    for seed, prefix in enumerate("klmnop"):
        layout = DIV_LAYOUT_TEMPLATE.replace('class="', f'class="{prefix}').replace(
            "<body>", f"<body>{shared_frame}"
        )
        expected |= site("example.com", layout, TextGenerator(seed))
    assert count_extraction_mismatches(frame, expected) == 0


def test_pages_with_unique_outer_layouts_fall_back_to_shared_template(frame):
    expected = {}
    for index, ((url, html), text) in enumerate(
        site("example.com", DIV_LAYOUT_TEMPLATE, TextGenerator(14)).items()
    ):
        expected[
            url, html.replace("<body>", f'<body><div class="x{"y" * index}"></div>')
        ] = text
    for seed in range(5):
        expected |= site("example.com", TABLE_LAYOUT_TEMPLATE, TextGenerator(seed))
    assert count_extraction_mismatches(frame, expected) == 0


@pytest.mark.parametrize("html", STANDALONE_PAGES, ids=range(len(STANDALONE_PAGES)))
def test_extracts_text_without_template(html):
    assert extract_page_text(Page(html), {}, {}) == STANDALONE_PAGES[html]


@pytest.mark.parametrize(
    ("tokens", "valid"),
    [
        ([10, 20, 99, 21, 20, 21, 11, 12], {10, 11, 12, 20, 21}),
        ([10, 20, 21, 21, 20, 11, 12], {10, 11, 12}),
        ([10, 20, 11, 21, 12], {10, 11, 12}),
    ],
    ids=["nested", "out of order", "overlapping"],
)
def test_only_ordered_and_nested_classes_are_valid(tokens, valid):
    slots = assign_token_slots(
        tokens, {token: token // 10 for token in tokens if token < 99}
    )
    assert {
        token for token, (_, is_fixed) in zip(tokens, slots, strict=True) if is_fixed
    } == valid


def test_preserves_text_of_edge_case_rows_and_duplicate_articles(frame):
    long_text = TextGenerator(16).text(200_000)
    rows = [
        (
            n,
            "http://copies.example.com/",
            f"<nav>{n}</nav><article><p>Same</article>",
            "Same",
        )
        for n in range(4)
    ]
    rows += [
        (4, None, "<p>No address", "No address"),
        (None, "::", None, ""),
        (6, "", "", ""),
    ] * 2
    rows += [(7, "http://copies.example.com/long", f"<p>{long_text}", long_text)]
    schema = f"{PAGES_SCHEMA}, wanted string, text int, host int, classes int, page int"
    pages_df = frame([(*row, 1, 2, 3, 4) for row in rows], schema)
    extracted_df = extract_main_text(pages_df, infer_templates(pages_df))
    assert tuples(extracted_df, "page_id", "text", "host") == tuples(
        pages_df, "page_id", "wanted", "host"
    )


def test_empty_table(frame):
    assert extract_main_text(
        frame([], PAGES_SCHEMA), infer_templates(frame([], PAGES_SCHEMA))
    ).isEmpty()
