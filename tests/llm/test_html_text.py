"""Extraction on made-up pages."""

import tracemalloc

from ledgerlens.llm.html_text import extract_text, main_text

LONG = "This sentence belongs to the article and is long enough to count. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{x:y}}</style><script>var a="</p>";</script></head><body>
<header>Site name and a slogan</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="ad">{LONG}</div><div id="cookie-notice">We use cookies</div>
<article><header><h1>Title &amp; more</h1></header><p><b>{LONG}<br><p>Short.</p><p>caf&eacute;
  &lt;b&gt; x</p><form>Mail <input></form><aside>Aside</aside><p>{LONG}</p></article>
<section class="comments"><p>{LONG}</p></section><footer>&copy; site {LONG}</footer>"""


def test_article_only():
    body = " ".join(LONG.split())
    assert main_text(PAGE) == "\n".join(["Title & more", body, "Short.", "café <b> x", body])


def test_pages_without_structure():
    assert main_text("just text\n here") == "just text here"
    assert main_text("<p>one<p>two") == "one\ntwo"
    assert main_text("<div><div>" + LONG + "</div></div></div></p><script>unclosed") == " ".join(LONG.split())


def test_wrappers_named_after_what_is_around_the_article():
    body = " ".join(LONG.split())
    for name in ("layout has-sidebar", "no-sidebar", "widget-content"):
        for tag in ("article", "main", "div"):
            page = f'<div class="{name}"><{tag}><p>{LONG}<span class="share">Share</span> end</p></{tag}></div><div class="sidebar">Links</div>'
            assert main_text(page) == body + " end"
    talk = f'<div class="comments"><p>{LONG * 5}</p></div>'
    assert main_text(f"<main><article><p>{LONG}</p></article>{talk}</main>") == body


def test_nothing_around_a_long_section_is_lost():
    body = " ".join((LONG * 8).split())
    for inner in ("div", "section", "blockquote"):
        long = f"<{inner}><p>{LONG * 8}</p><p>{LONG * 8}</p></{inner}>"
        want = ["Title", "A lead.", body, body, "The end."]
        assert main_text(f"<p>Site</p><article><h1>Title</h1><p>A lead.</p>{long}<p>The end.</p></article>") == "\n".join(want)
    short = " ".join(LONG.split())
    page = f"<div><section><p>{LONG}</p></section><section><p>{LONG * 8}</p><p>{LONG * 8}</p></section></div>"
    assert main_text(page) == "\n".join([short, body, body])


def test_a_form_around_the_whole_page():
    body = " ".join(LONG.split())
    for tag in ("article", "main", "div"):
        page = f'<body><form action="/"><nav>Menu</nav><{tag}><h1>Title</h1><p>{LONG}</p><form><p>Mail</p></form></{tag}></form></body>'
        assert main_text(page) == "Title\n" + body


def test_names_that_repeat_a_heading():
    body = " ".join(LONG.split())
    page = (f'<article><h2 id="search">Search</h2><p>{LONG}</p><section id="related-work"><h2 id="related-work">Related work</h2>'
            f'<p class="notice">Mind the step.</p><p>{LONG}</p></section><div class="notice">We use cookies</div></article>')
    assert main_text(page) == "\n".join(["Search", body, "Related work", "Mind the step.", body])
    listed = "".join(f'<article class="post category-search"><p>{LONG}</p></article>' for _ in range(3))
    assert main_text(f"<body>{listed}</body>") == "\n".join([body] * 3)


def test_reader_comments_after_the_article():
    body = " ".join(LONG.split())
    talk = f"<div><p>{LONG}</p><p>{LONG}</p></div>"
    assert main_text(f"<body><article><h1>Title</h1><p>{LONG}</p></article>{talk}</body>") == "Title\n" + body
    assert main_text(f"<main><h1>Title</h1><p>A lead.</p><article><p>{LONG}</p></article>{talk}</main>") == "Title\nA lead.\n" + body
    nested = f'<article class="comment"><p>{LONG}</p></article>'
    assert main_text(f"<article><p>{LONG}</p>{nested * 3}</article>") == body
    teaser = "<article><p>Read this too</p></article>"
    assert main_text(f"<body><div><p>{LONG}</p><p>{LONG}</p></div><div>{teaser * 2}</div></body>").startswith(body + "\n" + body)


def test_elements_left_open():
    body = " ".join(LONG.split())
    assert main_text(f'<div><p class="notice">Cookies<p>{LONG}<p>{LONG}</div>') == body + "\n" + body
    assert main_text(f'<ul><li class="ad">Buy<li>{LONG}<li>{LONG}</ul>') == body + "\n" + body
    cells = 20_000
    for tag in ("<td>", "<li>", "<div>", "<tr><td>", "<table><td>", "<p class=notice>x<p>"):
        tracemalloc.start()
        text = main_text("<table>" + f"{tag}some words " * cells)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert text.count("some words") == cells
        assert peak < 2_000 * cells, tag


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, PAGE), (3, PAGE), (4, "<" * 1000)], "page_id long, html string")
    rows = {r.page_id: r.text for r in extract_text(df.selectExpr("*", "7 as text")).collect()}
    assert rows[1] == rows[2] == "" and rows[3].startswith("Title & more")
    assert extract_text(df.limit(0)).count() == 0
