import time

import pytest

from ridgeway.llm.html_text import extract_text, main_text
from ridgeway.sources.tables import read_table

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, many of them, on this site, for reasons, always.</div>
<div class="layout"><div class="sidebar"><p>Read also, if you like, these, those, and others, too.</p></div>
<article><h1>A &amp; B</h1><script>var t="</p>";</script><p>First, with <b>bold</b>
 text,&nbsp;and <a href="/x">a link</a>.<p>Second<br>line.<ul><li>one<li>two</ul><form>Sign up, now</form>
<table><tr><td>1<td>2</table><section class="comments"><p>Great, great, great, I say, really great.</p></section>
</article></div><footer>&copy; 2020</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE).split("\n") == [
        "A & B",
        "First, with bold text, and a link.",
        "Second line.",
        "one",
        "two",
        "1",
        "2",
    ]


def test_container_is_found_without_article_element():
    long = "Some running text, with commas, that goes on, and on, for a while. " * 3
    page = (
        "<div id=top><a href=1>One</a> <a href=2>Two</a></div>"
        f"<div id=story><h2>Head</h2><p>{long}</p><p>{long}</p><p>End.</p></div>"
        "<div id=links><p><a href=3>Three, four, five</a></p></div>"
    )
    assert main_text(page).split("\n") == ["Head", long.strip(), long.strip(), "End."]


@pytest.mark.parametrize("page", ["", " ", "<", "<p", "</div></p>", "<!-- x", "<script>a", "<nav>menu</nav>"])
def test_pages_without_text(page):
    assert main_text(page).strip() in ("", "<", "<p")


def test_deep_nesting():
    assert main_text("<div>" * 5000 + "deep, deep text" + "</div>" * 5000) == "deep, deep text"


def test_every_page_of_the_table(spark, small_dir):
    pages = read_table(spark, small_dir, "pages")
    rows = {r.page_id: r for r in extract_text(pages).collect()}
    for page in pages.collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        words = [w for w in rows[page.page_id].text.split()]
        assert rows[page.page_id].n_chars == len(rows[page.page_id].text)
        assert words and all(w.replace("&", "&amp;") in article for w in words[:50])
        assert "©" not in rows[page.page_id].text


def test_null_and_repeated_pages(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (2, "u", "<p>a</p>", "y")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, ""), (1, ""), (2, "a")]


def test_short_parts_of_plain_pages_are_kept():
    long = "<p>" + "A long sentence, with commas, and more of it. " * 20 + "</p>"
    parts = f"<h1>Title</h1><section><h2>One</h2>{long}</section><section><p>The end.</p></section>"
    links = "<div><a href=a>Home</a> <a href=b>News</a></div>"
    text = main_text(f"<body>{links}<div>{parts}</div><div><div><p>A note.</p></div></div></body>")
    assert text.split("\n")[:2] == ["Title", "One"] and text.split("\n")[3:] == ["The end.", "A note."]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "header-fixed"])
def test_layout_names_do_not_remove_the_article(tag, name):
    story = f"<{tag}><p>{'The story, told at length. ' * 9}</p></{tag}>"
    page = f"<div class='{name}'>{story}<div class='left-sidebar'><p>Aside.</p></div><div class=comments><p>Nice.</p></div></div>"
    assert main_text(page) == ("The story, told at length. " * 9).strip()


# Text of pages made up for the tests below.
PROSE = "The river rose again in the night, and by morning the lower road was under water."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        # Two parts of one story, and another story whose headline is a link.
        (
            f"<main><h1>Flood</h1><article><p>{PROSE}</p></article><article><h2>Later</h2><p>{PROSE} {PROSE}</p></article>"
            f"<article><h2><a href='/x'>Elsewhere</a></h2><p>{PROSE}</p></article></main>",
            f"Flood\n{PROSE}\nLater\n{PROSE} {PROSE}",
        ),
        (f"<body><article><p>{PROSE}</p></article><article><p>Dry.</p></article><p>Imprint.</p></body>", f"{PROSE}\nDry."),
        # Names of article parts that also name page furniture.
        (
            f"<article><p>{PROSE}</p><section class='share price'><p>Shares fell.</p></section>"
            "<section class='search-results-analysis'><h2>Search</h2><p>Nobody was found.</p></section>"
            "<div class='share-buttons'><a href='/f'>Send</a></div><div class='search'>Find it.</div></article>",
            f"{PROSE}\nShares fell.\nSearch\nNobody was found.",
        ),
        # The header of the page goes, that of the article stays.
        (
            f"<header><p>Daily</p></header><article><header class='entry-header'><h1>Flood</h1><p>A lead.</p></header><p>{PROSE}</p>"
            "<footer>Tags</footer></article>",
            f"Flood\nA lead.\n{PROSE}",
        ),
        # Reader comments within the article.
        (f"<article><p>{PROSE}</p><div class='comment-list'><article><p>{PROSE}</p></article></div></article>", PROSE),
    ],
)
def test_whole_articles_are_kept(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("tag", ["div", "b", "li", "section"])
def test_deep_pages_take_seconds(tag):
    begun = time.process_time()
    text = main_text(f"<{tag}>word, </i></p>" * 20_000)
    assert text.count("word") == 20_000
    assert time.process_time() - begun < 20
