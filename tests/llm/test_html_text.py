import time

import re
from html import unescape

import pytest

from sitrep.llm.html_text import extract_text, main_text

WORDS = "Plain words of an article that go on for a while, as articles do. "


@pytest.mark.parametrize("html, wanted", [
    ("", ""), ("just text &amp; more", "just text & more"), ("<nav><a href=x>Menu</a></nav>", ""),
    (f"<body><nav><ul><li><a>A</a></ul></nav><div class='ad'>Buy this now, {WORDS}</div><article><h1>Head</h1><p>One.<br><p>{WORDS}"
     f"</p></article><footer>&copy; us</footer>", f"Head One. {WORDS.strip()}"),
    (f"<div id=page><div class=sidebar-left>{WORDS}</div><div><h2>Title of it</h2><div><p>{WORDS}<p>B<b>o</b>ld\n text</div></div>"
     f"<div id='comments'><p>{WORDS * 3}</p></div></div>", f"Title of it {WORDS}Bold text"),
    (f"<p>{WORDS}<script>if (a < b) '</p>'</script><style>p{{}}</style><!-- no <p> --> end", f"{WORDS}end"),
    ("<p>1 < 2 &lt;b&gt; &nbsp; &#233;<p hidden>not seen</p>", "1 < 2 <b> é"),
    (f"<article><p>{WORDS}<form><input><p>Your name</form><p>x</article><p class=cookie-notice>We use cookies", f"{WORDS}x"),
])
def test_main_text(html, wanted):
    assert main_text(html) == wanted


LINKS = "<ul>" + "<li><a href=x>Another page to read</a>" * 40 + "</ul>"


@pytest.mark.parametrize("html", [
    f"<div><div>{f'<p>{WORDS * 9}' * 6}</div><div><p>{WORDS * 9}</div></div>",
    f"<div><div><p>Short start.</div><div>{f'<p>{WORDS * 9}' * 6}</div>{LINKS}<div><h2>End</h2><p>{WORDS}</div><div>Bye.</div></div>",
    f"<div><div>{f'<p>{WORDS}' * 6}</div></div><div>{LINKS}<div><p>With <a href=x>a link</a>, {WORDS}</div></div><div><p>Last.</div>",
])
def test_articles_split_over_plain_sections_stay_whole(html):
    assert main_text(html) == main_text(f"<article>{html.replace(LINKS, '')}</article>")


def test_pages_hold_the_whole_article(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_text(pages).collect():
        article = re.search("<article>(.*)</article>", html[r.page_id], re.S)[1]
        blocks = unescape(re.sub("<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", ""))
        assert r.text == " ".join(blocks.split())


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x", "y"), (1, "<p>a", "x", None), (None, "<p>" + "b " * 100_000, None, None), (1, "<p>a", "x", None)],
                                  "page_id long, html string, text string, row string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "row", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.n_chars) for r in found.collect()) == [(0, 199_999), (1, 0), (1, 1), (1, 1)]
    assert extract_text(pages.limit(0)).count() == 0
    assert main_text("<div>" * 3000 + "deep") == "deep" and main_text('<a "' * 2000) == ""


@pytest.mark.parametrize("frame", ['<div class="site no-sidebar">', '<div id="page" class="has-cookie-notice">', '<section class="with-menu">'])
def test_a_class_of_the_frame_takes_no_article(frame):
    page = f"{frame}<div class='sidebar'>Latest news</div><article><p>{'The text. ' * 30}</p></article><div class='comments'>Nice!</div>"
    assert main_text(f"<html><body>{page}</body></html>") == ("The text. " * 30).strip()
    assert main_text(page.replace("article", "main")) == ("The text. " * 30).strip()


def test_broken_pages_take_linear_time():
    took = []
    for n in (4_000, 32_000):
        start = time.process_time()
        assert main_text("<div>" * n + "some text " * 20 + "</section>" * n + "</b>" * n)
        took.append(time.process_time() - start)
    assert took[1] < 24 * took[0]
