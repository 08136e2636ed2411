import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_multiset, with_conflicting_columns
from tickertide.llm import queries
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.html_extraction import extract_main_text, extract_page_text
from tickertide.sources.tables import create_local_table

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_PARAGRAPH = "The mill stood by the river, old and grey, for many years. Nobody, it seems, came there."
ARTICLE_HTML = f"<h1>Title</h1><p>{ARTICLE_PARAGRAPH}</p><p>{ARTICLE_PARAGRAPH}</p>"
# Synthetic reader comment.
COMMENT_HTML = "<p>I read this twice, and I must say, it is wrong. The mill, as I recall, was red.</p>"
MENU_HTML = "".join(f'<li><a href="/{i}">Section {i}, and more.</a>' for i in range(30))


def test_query_returns_exact_article_text(spark, small):
    expected = Counter()
    for page in read_corpus_table(spark, small, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id, page.url, text, len(text)] += 1
    assert collect_multiset(queries.main_texts(spark, small)) == expected


def test_density_ratios_find_article_without_semantic_markup():
    page = f"""<body><div class=a><ul>{MENU_HTML}</ul></div><div class=b>Buy shoes now!</div>
        <div class=c><h1>Title</h1><div class=f>Lead</div><div class=d><p>{ARTICLE_PARAGRAPH}<p>Short<p>{ARTICLE_PARAGRAPH}
        <ul><li>one<li>two</ul><table><tr><td>x<td>y</table></div></div>
        <div class=g><div class=h><p>Nice one, thanks!</div><div class=h><p>{ARTICLE_PARAGRAPH}</div></div>
        <div class=e><p>All rights reserved.</p></div>"""
    assert (
        extract_page_text(page)
        == f"Title Lead {ARTICLE_PARAGRAPH} Short {ARTICLE_PARAGRAPH} one two x y"
    )


def test_removes_marked_boilerplate_regardless_of_length():
    page = f"""<body class="with-sidebar"><header><h1>Site</h1></header>
        <div class="cookie-notice">{ARTICLE_PARAGRAPH}</div><div class="sidebar-left">
        <form><main><article class="post tag-social">
        <header><h1><a href="/">Title</a></h1></header><p>Brief.<span class=ad>Buy!</span></p>
        <aside>{ARTICLE_PARAGRAPH}</aside><p hidden>{ARTICLE_PARAGRAPH}<p>End</p><form><p>{ARTICLE_PARAGRAPH}</p></form>
        <section id="readerComments"><article><p>{ARTICLE_PARAGRAPH * 9}</p></article></section>
        </article></main></form></div><footer>{ARTICLE_PARAGRAPH}</footer>"""
    assert extract_page_text(page) == "Title Brief. End"


@pytest.mark.parametrize(
    "box", ["Buy shoes now!", "<p>Buy shoes now!</p>", "<div>Read on</div>"]
)
def test_removes_unmarked_low_density_block_inside_article(box):
    page = f"<article>{ARTICLE_HTML}<div class=x>{box}</div><p>{ARTICLE_PARAGRAPH}</p></article>"
    assert (
        extract_page_text(page)
        == f"Title {ARTICLE_PARAGRAPH} {ARTICLE_PARAGRAPH} {ARTICLE_PARAGRAPH}"
    )


def test_keeps_short_article_elements():
    code = "a.b; " * 500
    page = f"""<article><h1>Title</h1><div class=a>Lead</div><p>{ARTICLE_PARAGRAPH}<p>Short<p class=b>End</p>
        <div class=c><h2>Part</h2></div><div class=d><table><tr><td><div>x</div><td>y</table></div>
        <ul><li>{ARTICLE_PARAGRAPH}<div>one</div></ul><div class=e><pre>f()</pre></div></article>"""
    assert (
        extract_page_text(page)
        == f"Title Lead {ARTICLE_PARAGRAPH} Short End Part x y {ARTICLE_PARAGRAPH} one f()"
    )
    assert (
        extract_page_text(
            f"<article><pre>{code}</pre><div><p>{ARTICLE_PARAGRAPH}</div>"
        )
        == code + ARTICLE_PARAGRAPH
    )


LAYOUTS = {
    "named for its sidebar": (
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar>{COMMENT_HTML}"
    ),
    "two wrappers": f"<div class=nav-open><div class=sidebar-right>{ARTICLE_HTML}</div></div><div>2020.",
    "named for its state": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "all in a form": f"<form><div class=menu>{COMMENT_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "layout table": f"<table><tr><td><a href=/>Home</a><td>{ARTICLE_HTML}<td>Buy now!</table>",
    "title apart": f"<div class=post-header><h1>Title</h1></div><div><p>{ARTICLE_PARAGRAPH}<p>{ARTICLE_PARAGRAPH}</div>",
    "comments under a heading": f"<div>{ARTICLE_HTML}<h3><b>2 Comments</b></h3>{COMMENT_HTML * 2}</div>",
    "comment count under the title": ARTICLE_HTML.replace(
        "</h1>", "</h1><h4>2 Comments</h4>"
    ),
    "comments as inner articles": f"<article>{ARTICLE_HTML}<div>{f'<article>{COMMENT_HTML}</article>' * 2}",
    "comments with a title": f"<div>{ARTICLE_HTML}</div><div id=comments><h1>Talk</h1>{COMMENT_HTML * 9}</div>",
    "site name in the sidebar": f"<div id=side><h1>Site</h1>{COMMENT_HTML * 9}</div><article>{ARTICLE_HTML}",
    "embedded extras": f"<article>{ARTICLE_HTML}<div class=advertising>Buy!</div><video>Too old.</video>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_common_layouts(layout):
    assert (
        extract_page_text(LAYOUTS[layout])
        == f"Title {ARTICLE_PARAGRAPH} {ARTICLE_PARAGRAPH}"
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|[^<]+", "<main>".join(LAYOUTS.values())))
    )
)
def test_arbitrary_markup_yields_normalized_text_without_tags(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split()) and "<" not in text


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&amp;b &#233;&#x41; &lt;p&gt;&nbsp;\n c", "a&b éA <p> c"),
        (
            "<P>un<b>bro</b>ken<br>line<!-- <p>no --> <i title='>'>end",
            "unbroken line end",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><p>1 < 2</div></b><p>cut <a hre',
            "1 < 2 cut",
        ),
        ("plain text", "plain text"),
        (f"<nav>{ARTICLE_PARAGRAPH}</nav><ul>{MENU_HTML}</ul>", ""),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=[
        "references",
        "inline",
        "broken",
        "bare",
        "no article",
        "huge reference",
        "deep",
    ],
)
def test_parses_markup_leniently(page, text):
    assert extract_page_text(page) == text


def test_handles_edge_case_rows(spark):
    long_text = " ".join([ARTICLE_PARAGRAPH] * 20_000)
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<p>🙂"), (2, "u", "<p>🙂")]
    pages = create_local_table(
        spark, [*rows, (3, "u", f"<p>{ARTICLE_PARAGRAPH}" * 20_000)], PAGES_SCHEMA
    )
    assert collect_multiset(
        extract_main_text(with_conflicting_columns(pages.withColumn("text", pages.url)))
    ) == {
        (1, None, "", 0): 1,
        (None, "u", "", 0): 1,
        (2, "u", "🙂", 1): 2,
        (3, "u", long_text, len(long_text)): 1,
    }


def test_empty_table(spark):
    assert (
        extract_main_text(create_local_table(spark, [], PAGES_SCHEMA)).collect() == []
    )
