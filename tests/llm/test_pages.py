"""Main text of small web pages made up for these tests."""

import pytest

from vigil.llm import pages

LONG = "A paragraph of running text that goes on for quite a while, as they do in articles."


@pytest.mark.parametrize("html, text", [
    (None, []), ("", []), ("<p> \n</p>", []),
    # An article keeps its heading and short paragraphs; what is not part of it goes.
    (f"<header>Site</header><article class='post comments-open'><header><h1>Title</h1></header><p>Short.</p><p>{LONG}</p><div class='ad'>{LONG}</div>"
     f"<form><p>{LONG}</p></form><section id=comments><p>{LONG}</p></section><footer>More</footer></article><aside>{LONG}</aside><footer>&copy; Site</footer>",
     ["Title", "Short.", LONG]),
    # References, white space and inline elements inside a block; end tags left out.
    ("<article><p>5 &lt; 6 &amp;\n\n <b>caf&eacute;</b>s<br>end<p><b>Next<ul><li>one<li>two</ul></article>", ["5 < 6 & cafés end", "Next", "one", "two"]),
    # Without an article element the lines with much text and few tags tell where it is.
    (f"<html><head><title>T</title><body><div><a href=a>Home</a> <a href=b>About</a></div><div><h1>Title</h1><p>{LONG}<p>{LONG}<p>Fin.</div>"
     "<div><a href=c>Next page</a></div><div>Imprint</div>", ["Title", LONG, LONG, "Fin."]),
    (f"<div class=cookie-notice>{LONG}</div><main><h2>T</h2><p>x</p></main>", ["T", "x"]),
    (f"<article><script>if (a < b) '</p>{LONG}'</script><style>p {{}}</style><!-- {LONG} --><p>x</p></article>", ["x"]),
    # Pages that break off.
    ("<article><p>cut off here <a href='x", ["cut off here"]), ("<article><p>a<!-- never closed", ["a"]), ("a < b & c", ["a < b & c"]),
])
def test_main_text(html, text):
    assert pages.main_text(html or "") == "\n\n".join(text)


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", f"<article><p>é{LONG}</p></article>", 0), (1, "u", f"<article><p>é{LONG}</p></article>", 0), (2, None, None, 0), (3, "v", "<p>w " * 50_000, 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted((r["page_id"], r["n_chars"]) for r in pages.extract_pages(table).collect())
    assert found == [(1, len(LONG) + 1), (1, len(LONG) + 1), (2, 0), (3, 3 * 50_000 - 2)]
    assert pages.extract_pages(table.where("false")).count() == 0
