"""Test main text extraction on hand-written HTML pages. All articles and comments are synthetic."""

import pytest

from civitide.llm.extraction import extract_main_text
from tests.llm.corpus import documents
from tests.support import physical_plan, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"

LONG_TEXT = " ".join(
    ["The river is wide at the bend, and the boats that cross it are slow."] * 4
)
MEDIUM_TEXT = "It was late in the day when the ferry came in, and the town was already asleep by then."
KEYWORDS = "cheap boats, ferry tickets, river cruises, harbour hotels, sailing lessons, dock hire"
LINKS = "<p><a href='/a'>Home</a> | <a href='/b'>Archive</a></p>"

CASES = {
    "furniture around a marked article": (
        f"""<html><head><title>Site</title><style>p {{}}</style>
        <script>var t="</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{LINKS}</nav>
        <div class="cookie-notice">{LONG_TEXT}</div><p>{LONG_TEXT}</p><!-- hidden -->
        <article><header><h1><a href="/self">Ferries</a></h1></header><p><b>{LONG_TEXT}<br><p>Yes.</p>
        <div class="ad">{LONG_TEXT}</div><p>{KEYWORDS}</p>{LINKS}<form><p>{MEDIUM_TEXT}</p></form>
        <section id="comments"><article><p>{LONG_TEXT}</p></article></section></article>
        <aside>{LONG_TEXT}</aside><footer>&copy; {LONG_TEXT}</footer>""",
        ["Ferries", LONG_TEXT, "Yes.", KEYWORDS],
    ),
    "short blocks follow their decided neighbours": (
        f"{LINKS}<p>Log in</p>{LINKS}<h2>Boats</h2><p>{LONG_TEXT}<p>So it goes.<p>{LONG_TEXT}<p>Share{LINKS}",
        ["Boats", LONG_TEXT, "So it goes.", LONG_TEXT],
    ),
    "a nearly good block needs one good neighbour": (
        f"<div>{MEDIUM_TEXT}</div>{LINKS}<div>{MEDIUM_TEXT} Too.</div><div>Well.</div><div>{LONG_TEXT}</div>",
        [f"{MEDIUM_TEXT} Too.", "Well.", LONG_TEXT],
    ),
    "a short block stays with a good sibling": (
        f"<div><p>Menu</div><div><p>By Ann<p>{LONG_TEXT}<p>The end.</div><div><p>Imprint</div>",
        ["By Ann", LONG_TEXT, "The end."],
    ),
    "a brief article without a good block": (
        f"{LINKS}<div><h1>Late</h1><p>{MEDIUM_TEXT}</div>{LINKS}",
        ["Late", MEDIUM_TEXT],
    ),
    "a layout that names its sidebar": (
        f"<div class='sidebar-left'><p>{LONG_TEXT}<main>{MEDIUM_TEXT}</main></div>",
        [MEDIUM_TEXT],
    ),
    "few stop words make a block bad": (
        f"<p>{LONG_TEXT}<p>{KEYWORDS}<p>{LONG_TEXT}",
        [LONG_TEXT, LONG_TEXT],
    ),
    "a label between lists of links goes even in an article": (
        f"<main><p>{LONG_TEXT}{LINKS}<p>See also{LINKS}</main>",
        [LONG_TEXT],
    ),
    "references, white space and inline markup": (
        """<article><p> a&amp;b &lt;i&gt;\n\t&#233;&#x20AC;&nbsp; un<em>broken</em> one<br>two
        <br> <br>three<span hidden>no</span> <button>Go</button><ul><li>x<li>y</ul></article>""",
        ["a&b <i> é€ unbroken one two", "three", "x", "y"],
    ),
    "a page inside one form": (
        f"<form><p>Search<main>{MEDIUM_TEXT}</main></form>",
        [MEDIUM_TEXT],
    ),
    "broken markup": (
        f"</div></p><![junk]><article>1 < 2 {MEDIUM_TEXT}</b>",
        [f"1 < 2 {MEDIUM_TEXT}"],
    ),
    "an endless reference": (f"<main>a &#{'9' * 5000}; b", ["a \ufffd b"]),
    "a very long and deeply nested page": (
        "<article>" + "<div>Line." * 50_000,
        ["Line."] * 50_000,
    ),
    "plain text": (LONG_TEXT, [LONG_TEXT]),
    "only furniture": (f"<nav>{LINKS}</nav>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    rows = [(None, name, html) for name, (html, _) in CASES.items()]
    return dict(
        to_sorted_tuples(
            extract_main_text(documents(spark, rows, PAGES_SCHEMA)), "url", "text"
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == "\n\n".join(CASES[name][1])


def test_preserves_row_count_without_shuffle(spark):
    pages_df = spark.range(2).selectExpr(
        "7L page_id", "string(NULL) url", f"'{LONG_TEXT}' html", "1 text"
    )
    extracted_df = extract_main_text(pages_df, keep=["page_id", "url", "text"])
    assert to_sorted_tuples(extracted_df) == [(7, None, LONG_TEXT)] * 2
    assert "Exchange" not in physical_plan(extracted_df)
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()
