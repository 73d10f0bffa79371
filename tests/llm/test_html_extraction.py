"""Tests for HTML main text extraction. All pages here, including their comments and notices, are synthetic."""

import html
import re

import pytest

from footfall.llm.html_extraction import extract_main_text
from footfall.llm.queries import page_texts
from tests.building import collect_tuples
from tests.llm.corpus import (
    preserves_clashing_columns,
    read_sample_table,
    table,
    with_clashing_columns,
)


def paragraph(subject: str) -> str:
    return " ".join(
        [
            f"The {subject} is one of the things that we have to look at in the course of this year."
        ]
        * 3
    )


FIRST, SECOND, OTHER = map(paragraph, ["harbour", "market", "other matter"])
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a></ul>"
KEYWORDS = (
    "shoes boots sandals slippers trainers loafers wellingtons clogs moccasins brogues"
)

PAGES = {
    "semantic markup": (
        f"<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>Title</h1><p>By me</header><p>{FIRST}"
        f"<aside>{OTHER}</aside><p>Short.<div class='ad-slot'>{OTHER}</div><p>{KEYWORDS}<form><p>{OTHER}</form>"
        f"<article>{OTHER}</article></article><section id=userComments><p>{OTHER}</section>"
        f"<article>{OTHER}</article></main><p>{OTHER}",
        ["Title", FIRST, "Short.", KEYWORDS],
    ),
    "class names": (
        f"<body class=sidebar><div class=cookiebar>{OTHER}</div><div class='post has-comments'><h2>Title</h2>"
        f"<p>{FIRST}</p><p>The end.</p><h3>Related</h3>{LINKS}</div><div role=complementary>{OTHER}</div>",
        ["Title", FIRST, "The end."],
    ),
    "no hints": (
        f"<div>Welcome</div>{LINKS}<div><h2>Title</h2><p>{FIRST}<p>Between.<p>{SECOND}<p>Last.</div>"
        f"<div>Elsewhere</div>{LINKS}<div>Lost</div><div>{KEYWORDS}</div><div>&copy; {OTHER}</div>",
        ["Title", FIRST, "Between.", SECOND, "Last."],
    ),
    "only the layout sets the article apart": (
        f"<div>{OTHER}</div>{LINKS}<div><h1>Title</h1><p>{KEYWORDS}<p>{FIRST} {FIRST} {FIRST}</div>"
        f"<div><p>{SECOND}</div><div><h3>Your say</h3><p>{OTHER}</div>",
        ["Title", KEYWORDS, f"{FIRST} {FIRST} {FIRST}", SECOND],
    ),
    "a headline in its own box, in a column named after its neighbour": (
        f"<div class=sidebar-layout><main><div class=entry-header><a href=/><h1>Title</h1></a>Today</div><p>{FIRST}",
        ["Title", FIRST],
    ),
    "comments that only a heading announces": (
        f"<article><h1>Title</h1><p>{FIRST}<div><h3>2 Comments</h3><h4>A reader</h4><p>{OTHER}</div><p>{SECOND}"
        f"<h2>Kommentare (1)</h2><p>{OTHER}<h2>Comments in code</h2><p>{FIRST}</article>",
        ["Title", FIRST, SECOND, "Comments in code", FIRST],
    ),
    "more comments than article, without any names": (
        f"{LINKS}<h1>Title</h1><p>{FIRST}<h2>Reader comments</h2>"
        + f"<div><p>{OTHER}</div>" * 5,
        ["Title", FIRST],
    ),
    "adverts within lines and custom elements": (
        f"<app-root><article><h1>Title</h1><p>{FIRST}<span class='ad-label'><b>Buy now</span> <span class=comment>Stays"
        f"</span><i style='visibility: hidden'>no</i></p><amp-ad>{OTHER}</amp-ad>"
        f"<cookie-banner><p>{OTHER}</cookie-banner><p>{SECOND}</article></app-root>",
        ["Title", f"{FIRST} Stays", SECOND],
    ),
    "a table for layout": (
        f"<table><tr><td>{LINKS}<td>{FIRST}<br> <br>{SECOND}<br>More<tr><td>Imprint",
        [FIRST, f"{SECOND} More"],
    ),
    "only a short article": (f"{LINKS}<p>{FIRST[:90]}</p>{LINKS}", [FIRST[:90]]),
    "a form around everything": (
        f"<form><nav>{OTHER}</nav><h1>Title</h1><p>{FIRST}<p>{SECOND}</form>",
        ["Title", FIRST, SECOND],
    ),
    "inline markup and references": (
        "<title>No</title><article><p>  a<b>b</b>&amp;&#x41;&eacute;&nbsp;\n&lt;p&gt; <a href=/x>link</a><!-- no -->"
        "<script>'</p>'</script><style>p{}</style><span hidden>no</span><button>No</button></i></article>",
        ["ab&Aé <p> link"],
    ),
    "a teaser beside unmarked prose": (
        f"<article><p>Teaser</p></article>{LINKS}<p>{FIRST}",
        [FIRST],
    ),
    "furniture only": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", []),
    "broken markup": (
        f"</div><![odd]><?x?><!--><P <b title='>'>{FIRST} 1 < 2<svg/>.<a href='",
        [f"{FIRST} 1 < 2."],
    ),
    "hostile markup": (
        f"<article>&#{'9' * 5000};&#{'0' * 5000}65;" + "<a " * 200_000,
        ["\ufffdA"],
    ),
    "deep and long": (
        "<div>" * 20_000 + f"<p>{FIRST}<p>Short." * 10_000,
        [FIRST, "Short."] * 10_000,
    ),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list:
    rows = [(name, page, "old") for name, (page, _) in PAGES.items()]
    pages = table(spark, rows * 2, "name string, html string, text string")
    return extract_main_text(with_clashing_columns(pages)).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [
        "\n\n".join(PAGES[name][1])
    ] * 2


def test_preserves_other_columns_and_handles_empty_input(spark, extracted):
    assert preserves_clashing_columns(extracted)
    assert extract_main_text(table(spark, [], "html string")).isEmpty()


def test_extracts_full_articles_from_sample_pages(spark, corpus_dir):
    def extract_article(page: str) -> str:
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = read_sample_table(corpus_dir, "pages").itertuples(index=False)
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(collect_tuples(page_texts(spark, corpus_dir))) == sorted(expected)
