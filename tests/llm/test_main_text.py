"""Main text of pages.  All pages are made up for the test."""

import pytest

from starforge.llm import main_text

PAGES = {
    "furniture": (
        '<head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>'
        '<nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div><article><header><h1>Big&nbsp;news &amp; more</h1></header>'
        '<p>First <b>bo</b>ld<br>line.<p>Second\n  line.<script>var x="</p>";</script><aside>Ad</aside></article>'
        '<section id="comments"><article>Nice!</article></section><form>Mail <input></form><footer>&copy; Us</footer>',
        "Big news & more First bold line. Second line."),
    "no article": ("<div><p>Just<p>text</div><footer>end</footer>", "Just text"),
    "damaged": ('<body><p>a < b &amp c<img alt="x > y">d</b></div><p>e<!-- never closed <p>f', "a < b & cd e"),
    "unclosed script": ("<p>x</p><script>if (a < b) {", "x"),
    "table": ("<main><table><tr><td>1<td>2<tr><td>3</table></main>", "1 2 3"),
    "plain": ("no markup", "no markup"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_text_of_page(name):
    html, text = PAGES[name]
    assert main_text.text_of_page(html, set()) == text


def test_deep_and_long_pages():
    assert main_text.text_of_page("<div>" * 50_000 + "deep", set()) == "deep"
    words = " ".join(f"w{i}" for i in range(200_000))
    assert main_text.text_of_page(f"<article><p>{words}</article>", set()) == words
    assert main_text.text_of_page('<a b="' * 20_000, set()) == ""


def test_template_is_found_by_its_entropy(spark):
    def page(i: int, slogan: str, intro: str) -> str:
        return f"<div class=slogan>{slogan}</div><div class=intro>{intro}</div><div class=story><p>Story {i} tells of {i * i}.</div>"

    pages = [(i, f"https://a.test/{i}", page(i, f"Buy {i % 3}", f"Intro {i}")) for i in range(150)]
    pages += [(i, f"http://B.test:80/{i}", page(i, f"Slogan {i % 2}", "Always the same")) for i in range(150, 300)]
    # a large group of copies must not pass for a template
    pages += [(i, "https://a.test/copy", page(-1, "Buy 1", "Intro")) for i in range(300, 380)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[7] == "Intro 7 Story 7 tells of 49." and texts[200] == "Story 200 tells of 40000."
    assert texts[350] == "Intro Story -1 tells of 1."
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == len(pages)


def test_odd_rows(spark):
    rows = [(None, None, None, 1), (1, None, "<p>x", 2), (1, "not an address", "<p>x", 3), (2, "http://h/", "", 4)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, site int")).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found) == [(0, "", 0), (1, "x", 1), (1, "x", 1), (2, "", 0)]
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
