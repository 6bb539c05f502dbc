"""Tests for main text extraction from synthetic HTML pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TextGenerator, with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted_rows
from vaultmart.llm.html_extraction import extract_main_text, main_text

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
PARAGRAPHS = [
    TextGenerator(seed).text(size) for seed, size in enumerate([70, 2, 90, 40])
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n\n".join(["Title", *PARAGRAPHS])
LINKS = "<ul>" + "<li><a href=/>Another page</a>" * 12 + "</ul>"
FRAGMENTS = "< > </ <! <![ <? & &# <a> <p> </p> <li> <td> <nav> </div> <div> x".split()
COMMENT_TEXT = TextGenerator(9).text(150)


def test_text_density_finds_article_without_semantic_markup():
    html = f"""
        <div><div>The Daily Site</div>{LINKS}</div><div>We use cookies. <a href=/>Agree</a></div>
        <div><div><h1>Title</h1>{BODY}</div><div><h3>More</h3>{LINKS}</div></div>
        <div><div><a href=/>bob</a><p>Nice one.</p></div>
        <div><a href=/>eve</a><p>No.</p></div></div>
        <div>&copy; The Daily Site</div>
    """
    assert main_text(html) == ARTICLE


def test_extracts_full_article_split_across_containers():
    html = f"{LINKS}<div><div>{BODY}</div></div><div>Buy now</div><div><div>{BODY}</div></div>"
    assert main_text(html) == "\n\n".join(PARAGRAPHS * 2)


@pytest.mark.parametrize("box", ["main", "div"])
@pytest.mark.parametrize("menu", ["", LINKS], ids=["bare", "menu"])
@pytest.mark.parametrize("title", ["<h1>Title</h1>", "<div><h1>Title</h1></div>"])
@pytest.mark.parametrize("cut", [6, 2, 7])
def test_extracts_full_article_split_unevenly_by_ad(box, menu, title, cut):
    texts = [TextGenerator(seed).text(40) for seed in range(8)]
    first, second = (
        "".join(f"<p>{text}" for text in part) for part in (texts[:cut], texts[cut:])
    )
    content = f"{title}<div>{first}</div><div class=ad>Buy now</div><div>{second}</div>"
    html = f"{menu}<{box}>{content}</{box}><div>&copy; The Daily Site</div>"
    assert main_text(html) == "\n\n".join(["Title", *texts])


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside><p>{COMMENT_TEXT}</p></aside>",
        f"<section id=comments><article><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</article></section>",
        f"<div class='box cookieNotice'>{COMMENT_TEXT}</div>",
        f"<div style='display: none'>{COMMENT_TEXT}</div>",
        f"<p style='visibility: hidden'>{COMMENT_TEXT}</p>",
        "<form><label>Mail</label><input><button>Send</button></form>",
        "<script>var end = '</p></article>';</script><style>p {}</style><!-- note -->",
        LINKS,
    ],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    html = f"<header>Site</header>{furniture}<article><h1>Title</h1>{furniture}{BODY}</article>"
    assert main_text(f"<div class=has-sidebar>{html}{furniture}</div>") == ARTICLE


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600;&nbsp; c", ["a &amp; <b> é😀 c"]),
        (
            "<p> one\n\t<b>t</b>wo<br>three <a href=/>four</a></p>",
            ["one two three four"],
        ),
        (
            "<article><p><b>open<br><p>next<ul><li>a<li>b</ul>c",
            ["open", "next", "a", "b", "c"],
        ),
        ("<p>before <span class=ad>buy <b>it</b></span>after</p>", ["before after"]),
        (
            f"<article><header><h1>Title</h1></header><div>{BODY}</div></article>",
            [ARTICLE],
        ),
        ("one<br>line<br> <br>two", ["one line", "two"]),
        (
            f"<form><div class=sidebar-left><h1>Title</h1>{BODY}<aside>x</aside></form>",
            [ARTICLE],
        ),
        (
            f"<header><h1>Site</h1><p>Motto</header><div><h2>Title</h2>{BODY}</div>",
            [ARTICLE],
        ),
        ("<p>1 < 2 " + "<a " * 50_000, ["1 < 2"]),
        ("<p>cut" + "<!--" * 50_000, ["cut"]),
        (
            f"<div class=header><h1>Site</h1>{BODY}</div><article><h1>Brief</article>",
            ["Brief"],
        ),
        ("just text", ["just text"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<nav><a href=/>Home</a></nav>", []),
        ("<p>&#" + "9" * 5000 + "; <![odd]> x", ["\ufffd x"]),
    ],
    ids=range(15),
)
def test_splits_blocks_and_decodes_entities(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "densest",
    [
        f"<blockquote>{BODY}</blockquote>",
        f"<section>{BODY}</section>",
        f"<div><div>{BODY}</div></div>",
        "<ul>" + "".join(f"<li>{paragraph}" for paragraph in PARAGRAPHS) + "</ul>",
    ],
    ids=["quotation", "section", "box", "list"],
)
def test_keeps_text_around_densest_element(densest):
    text = f"<h1>Title</h1><p>Lead.</p>{densest}<section><h2>Last</h2><p>End.</p></section>"
    html = f"{LINKS}<p>We use cookies.</p><div>{text}</div><p>&copy; The Daily Site</p>"
    assert main_text(html) == "\n\n".join(
        ["Title", "Lead.", *PARAGRAPHS, "Last", "End."]
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<pre>x = 1 <span class=hljs-comment># why</span></pre>", "x = 1 # why"),
        ("<h2 id=related-work>Related work</h2>", "Related work"),
        ("<h2><span id=Social_life>Social life</span></h2>", "Social life"),
        ("<p>one <button><div>Click</div></button> block</p>", "one block"),
        ("<p>text<noscript><p>Enable scripts</p></noscript>", "text"),
    ],
)
def test_distinguishes_boilerplate_from_similar_content(markup, text):
    html = f"<article class='post comments-open'><h2>Title</h2>{BODY}{markup}</article>"
    assert main_text(html) == f"{ARTICLE}\n\n{text}"


def test_extracts_article_from_form_wrapper_when_footer_has_h1():
    cell = "<br><br>".join(PARAGRAPHS)
    page = f"<form><table><tr><td><h1>Title</h1>{cell}</table></form>"
    assert main_text(f"{page}<div class=footer><h1>Site</h1><p>Motto</div>") == ARTICLE


def test_h1_and_h3_in_deeply_nested_boilerplate_have_comparable_runtime():
    def measure_cpu_time(heading: str) -> float:
        start = time.process_time()
        main_text(
            "<div>" * 5000
            + "<div class=ad>"
            + f"<{heading}>a</{heading}><p>b</p>" * 5000
        )
        return time.process_time() - start

    assert measure_cpu_time("h1") < 8 * measure_cpu_time("h3")


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_extracts_full_text_for_every_row(spark):
    rows = [
        (1, "u", None),
        (None, None, ""),
        *[(2, "v", "<p>twice")] * 2,
        (3, "w", BODY * 2000),
    ]
    texts = ["", "", "twice", "twice", "\n\n".join(PARAGRAPHS * 2000)]
    result = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    )
    assert collect_sorted_rows(result) == sort_rows(
        (*row[:2], text) for row, text in zip(rows, texts)
    )
    assert extract_main_text(create_df(spark, PAGE_SCHEMA, [])).count() == 0
