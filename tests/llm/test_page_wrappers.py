"""Main text of made-up pages, with and without an article element."""

from __future__ import annotations

import json

from streakscore.llm.page_wrappers import _bare, add_wrapper, align, extract_main_text, main_texts, parse, whole_wrapper

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=/a>A</a></li><li><a href=/b>B</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies</div>
<div class=ad>Buy</div>{open}<h1>Title &amp; {n}</h1><p>One <b>bo</b>ld<br>word{n}</p><p>Two &lt;3 &eacute;</p><form>Mail</form><section id="comments"><p>Nice!</p></section>{close}
<div><a href="/1">First link</a> <a href="/2">Second link</a></div><p>Terms of this site</p><footer>&copy; x</footer></body></html>"""


def page(n, main):
    tag = ("<article>", "</article>") if main else ("<div class=text>", "</div>")
    return PAGE.replace("{open}", tag[0]).replace("{close}", tag[1]).replace("{n}", str(n))


def test_main_text(spark):
    rows = [(i, f"http://{'a' if i < 10 else 'b'}.com/{i}", page(i, i < 10), "x") for i in range(20)]
    rows += [(30, None, None, "x"), (31, "u", "", "x"), (32, "http://a.com", "plain <b>te</b>xt &am", "x"), (33, "http://a.com/", page(33, True)[:520], "x")]
    rows += [(34, "http://c.com", "<div>" * 3000 + "deep", "x"), (35, "http://c.com", "<article>" + "<p>word" * 30_000, "x")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    text = {r.page_id: r.text for r in extract_main_text(docs).collect()}
    for i in range(20):
        assert text[i] == f"Title & {i} One bold word{i} Two <3 é"
    assert (text[30], text[31], text[32], text[34]) == ("", "", "plain text &am", "deep")
    assert text[35] == " ".join(["word"] * 30_000)
    assert text[33].startswith("Title & 33")
    assert extract_main_text(docs.limit(0)).count() == 0


def test_wrapper_decides_inside_and_outside_articles(spark):
    fixed = '<article><h1>Title {n}</h1><div class="house-style">Written by our team</div><p>Words {n}</p></article>'
    beside = "<article><p>Teaser {n}</p></article><div class=text><p>Long story number {n} of this site</p></div>"
    rows = [(i, f"http://a.com/{i}", fixed.replace("{n}", str(i))) for i in range(8)]
    rows += [(i, f"http://b.com/{i}", beside.replace("{n}", str(i))) for i in range(10, 18)]
    rows += [(20, "http://c.com/", beside.replace("{n}", "20"))]
    rows += [(i, f"http://d.com/{i}", fixed) for i in range(30, 38)]
    text = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [text[i] for i in range(8)] == [f"Title {i} Words {i}" for i in range(8)]
    assert all(text[i] == f"Teaser {i} Long story number {i} of this site" for i in (*range(10, 18), 20))
    assert text[30] == "Title {n} Written by our team Words {n}"


def test_classes_that_tell_of_a_layout():
    text = lambda page: [parse(page)[1][i] for i in main_texts(parse(page)[0], None)]
    for page in (
        "<body class='single right-sidebar'><p>Words</p></body>",
        "<div class='content no-sidebar'><p>Words</p></div>",
        "<article class='post category-social'><p>Words</p></article>",
        "<div class='page with-menu sidebar'><article><p>Words</p></article></div>",
        "<article><p>Words</p></article><div class=comments><article>Nice!</article></div><div class='left-sidebar'>Other</div>",
    ):
        assert text(page) == ["Words"], page


def test_end_tags_of_deep_elements():
    text = lambda page: [parse(page)[1][i] for i in main_texts(parse(page)[0], None)]
    deep = "<div>" * 70 + "deep<nav>menu</nav><p>one<p>two" + "</div>" * 70
    page = f"<div><article>{deep}<p>rest</p></article></div><p>x</p>"
    assert text(page) == ["deep", "one", "two", "rest"]


def test_alignment():
    streams = [parse(x)[0][8] for x in ("<h1>a</h1><p>b</p><p>c</p>", "<h1>a</h1><table></table><p>d</p>", "<dl><dt>1<dd>2<dt>3<dd>4</dl>")]
    merged = align(streams[0], streams[1], 1)
    assert [(x[0], x[1], x[2]) for x in merged] == [("h1", False, False), ("table", True, False), ("p", False, True)]
    assert merged[0][6] != -1 and merged[2][6] == -1
    assert [(x[0], x[2]) for x in streams[2][0][8]] == [("dt", True), ("dd", True)]


def test_articles_keep_links_and_copies_their_titles(spark):
    news = (
        '<div class="teaser">Read {n} next</div><div class=date>May {n}</div><article><h1>Title {n}</h1><p>Words {n} of the story, which goes on</p>'
        '<p><a href="/x">Source {n}</a></p><ul><li><a href="/y">Paper {n}</a></li></ul><p>By our team</p></article>'
        '<div class="comment-list"><p>Nice {n}!</p></div><div class="sidebar-left"><p>Other {n}</p></div>'
    )
    # Three quarters of the host's pages are copies of one.
    numbers = [7] * 30 + list(range(10, 20))
    plain = news.replace("article>", "div>").replace('<div class="teaser">Read {n} next</div><div class=date>May {n}</div>', "")
    rows = [(i, "http://a.com/x", news.replace("{n}", str(n))) for i, n in enumerate(numbers)]
    rows += [(100 + i, "http://b.com/x", plain.replace("{n}", str(n))) for i, n in enumerate(numbers)]
    rows += [(200, "http://c.com/x", news.replace("{n}", "5"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    text = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    story = "Title {n} Words {n} of the story, which goes on Source {n}{list}"
    for i, n in enumerate(numbers):
        assert text[i] == story.format(n=n, list=f" Paper {n}")
        assert text[100 + i] == story.format(n=n, list="")
    assert text[200] == story.format(n=5, list=" Paper 5 By our team")


def test_layout_named_after_its_sidebar():
    page, texts = parse("<div class='page sidebar-left'><h1>Title</h1><p>Many words of text</p></div><div class='sidebar-left'>Other</div>")
    assert [texts[i] for i in main_texts(page, None)] == ["Title", "Many words of text"]


def test_wrapper_stays_small():
    sums, sizes = [], []
    for n in range(4096):
        name = "".join(chr(97 + int(x)) for x in str(n))
        add_wrapper(sums, _bare(parse(f"<nav>Menu</nav><div id='{name}'><h1>T{n}</h1><p class='{name}'>Words</p></div><p>End</p>")[0], n))
        if n in (1023, 4095):
            sizes.append(len(json.dumps(sums)))
    assert sizes[1] < sizes[0] + 100
    assert [x[0] for x in whole_wrapper(sums)[8]] == ["nav", "p"]
