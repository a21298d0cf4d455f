from __future__ import annotations

import html
import re
import time

from cardpulse.llm.page_text import main_text, page_texts
from tests.conftest import scale_dir

PAGE = """<!DOCTYPE html><html><head><title>T &amp; C</title><style>p{{}}</style></head><body class="single widget-on">
<header><h2>The Daily Page</h2></header><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you and for us all.</div>
<div id="{main}"><h1>A   title</h1><p>First <b>bo</b>ld paragraph, which has a fair number of words in it &amp; more.
</p><p>Short.<p>Unclosed<br>and broken; still, this one too goes on for quite a while before it ends.</p>
<script>var t = "</p>";</script><div class="ad">Buy this now!</div><ul><li>One</li><li>Two&nbsp;three</li></ul>
<p>The last paragraph closes the article with some further words that nobody needs.</p>
<section id="comments"><p>First! I have read all of this article and have a lot to say about it here.</p></section></div>
<aside>More from us: lorem ipsum</aside><form><label>Mail</label><input name="m"></form><footer>&copy; us</footer></body></html>"""

TEXT = ("A title First bold paragraph, which has a fair number of words in it & more. Short. Unclosed and broken; still, this one too goes on for "
        "quite a while before it ends. One Two three The last paragraph closes the article with some further words that nobody needs.")


def test_article_without_the_rest():
    assert main_text(PAGE.format(main="story")) == TEXT
    assert main_text(PAGE.format(main="story").replace('<div id="story">', "<article>").replace("</section></div>", "</section></article>")) == TEXT


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == main_text("<p> \n </p>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<p>a</p></div></p><p>b") == "a b"
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_malformed_declarations_are_skipped():
    for odd in ("<![foo[x]]>", "<![if IE]>", "<![CDATA[x]]>", "<!foo>", "<![>", "<!>", "<?php x ?>", "</>", "</ x>"):
        assert main_text(f"<article><p>One</p>{odd}<p>two</p></article>").removesuffix("two").strip() in ("One", "One ]]>"), odd
    assert main_text("<p>One<![foo[x") in ("One", "One <![foo[x", "One<![foo[x")


def test_time_grows_with_the_page_and_not_with_its_depth():
    def seconds(depth):
        page, begin = "".join(f"<div>text {i} " for i in range(depth)), time.process_time()
        assert main_text(page).startswith("text 0 text 1 ")
        return time.process_time() - begin

    assert seconds(10_000) < 5


LONG = "a long paragraph with a great many words and no tags in it " * 20


def test_headings_and_sections_beside_the_longest_text_stay():
    long = LONG.strip()
    menu = '<div><a href="/">Home</a></div>'
    body = f"<h1>Title</h1><div><p>{LONG}</p></div><div><h2>More</h2><p>Short end.</p></div>"
    for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post">', "</div>"), ("<div>", "</div>"), ("", "")):
        assert main_text(f"<body>{menu}{start}{body}{end}</body>") == f"Title {long} More Short end."
    assert main_text(f"<main><h1>Title</h1><article><p>{LONG}</p></article></main>") == f"Title {long}"
    assert main_text(f"<main><article><p>{LONG}</p></article><article><p>Next one</p></article></main>") == long


def test_names_made_from_titles_are_no_page_furniture():
    page = (f'<article><p>{LONG}</p><h2 id="related-work">Related work</h2><p>One.</p><section id="search-methods"><h2>Search methods</h2><p>Two.</p>'
            '</section><div class="section" id="login"><p id="notice">Three.</p></div><div id="related-posts">Read on</div></article>')
    assert main_text(page) == f"{LONG}Related work One. Search methods Two. Three."


def test_elements_without_an_end_tag_end_where_the_next_begins():
    for page in ('<p class="ad">Buy<p>{}', '<p class="ad">Buy<div>{}</div>', '<ul><li class="ad">Buy<li>{}</ul>', '<dl><dt class="ad">Buy<dd>{}</dl>',
                 '<table><tr><td class="ad">Buy<td>{}</table>', '<table><tr class="ad"><td>Buy<tr><td>{}</table>'):
        assert main_text(f"<article>{page.format(LONG)}</article>") == LONG.strip()
    assert main_text(f'<article><p>{LONG}</p><ul><li class="menu"><ul><li>Home</li><li>News</li></ul>Other</li></ul></article>') == LONG.strip()


def test_stored_pages_give_their_article_element(spark):
    pages = spark.read.parquet(f"{scale_dir('odd')}/pages.parquet")
    found = (re.search(r"<article>(.*?)</article>", p.html or "", re.S) for p in pages.collect())
    bodies = [re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", m[1])) if m else "" for m in found]
    assert sorted(r.text for r in page_texts(pages).collect()) == sorted(" ".join(html.unescape(b).split()) for b in bodies)


def test_articles_in_wrappers_that_look_like_page_furniture():
    article = f"<article><h1>Title</h1><p>{LONG}</p></article>"
    for start, end in (("<form>", "</form>"), ('<div class="with-sidebar">', "</div>"), ('<form id="aspnet"><div class="has-menu">', "</div></form>")):
        page = f'<body>{start}<nav>Home</nav><div class="menu">News</div>{article}<div class="sidebar">More</div><aside><h1>Ads</h1></aside>{end}</body>'
        assert main_text(page) == f"Title {LONG.strip()}"
        assert main_text(page.replace("article>", "div>")) == f"Title {LONG.strip()}"
    teasers = '<div class="related"><article><h1>Next</h1></article></div><div class="comments"><article class="comment">First!</article></div>'
    assert main_text(article + teasers) == f"Title {LONG.strip()}"
    assert main_text('<div class="comments"><article class="comment">First!</article></div>') == ""
