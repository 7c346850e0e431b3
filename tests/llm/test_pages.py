"""Main text of made-up pages."""

import time

from cairn.llm import html_text

PAGE = """<html><head><title>Menu</title><style>p{}</style></head><body class="no-sidebar"><div id="wrap">
<header><h2>Site</h2><ul class=menu><li><a href=1>Home</a><li><a>About</a></ul></header>
<div class="cookie-notice">We use cookies. Accept all of them, please, for they are good.</div><!-- <p>old</p> -->
<div class="content has-sidebar"><h1>Title &eacute; &amp; more</h1><p>First paragraph of the article,
long   enough to count.<p>Second <a href=x>linked</a> one.<script>var t = "</p>";</script><ul><li>one<li>two</ul>
<div class="share">Share this</div></div><div class=sidebar><p>Popular posts and more text that is quite long</div>
<section id="comments"><p>Nice article! I agree with all the things that you said here and more.</p></section>
<form><label>Name</label></form><footer>(c) me</footer></div></body></html>"""


def test_article_without_its_surroundings():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "Title é & more", "First paragraph of the article, long enough to count.", "Second linked one.", "one", "two"]


def test_every_section_without_an_article_element():
    long = [f"Paragraph {i} " + "of running text " * 18 for i in range(5)]
    parts = ["<section>" + "".join(f"<p>{x}</p>" for x in xs) + "</section>" for xs in (long[:3], long[3:])]
    menu = "<div><ul>" + "<li><a href=x>Some other page</a></li>" * 9 + "</ul></div>"
    expected = ["Headline", *[x.strip() for x in long[:3]], "Part two", *[x.strip() for x in long[3:]]]
    for page in (f"<body><nav>Menu</nav><div><h1>Headline</h1>{parts[0]}<h2>Part two</h2>{parts[1]}</div></body>",
                 f"<body>{menu}<div><div><h1>Headline</h1></div>{parts[0]}{menu}<h2>Part two</h2><div>{parts[1]}</div></div>{menu}</body>"):
        assert html_text.main_text(page).split("\n\n") == expected
    assert html_text.main_text(f"<body><div><h1>Headline</h1>{parts[0]}{parts[1]}<p>The end.</p></div></body>").endswith("The end.")


def test_wrappers_around_the_article_are_not_noise():
    texts = ["Headline", *[f"Paragraph {i} " + "of running text " * 9 + "ends." for i in range(3)]]
    body = f"<h1>{texts[0]}</h1>" + "".join(f"<p>{x}</p>" for x in texts[1:])
    talk = "<div class=comments>" + "<div class=comment><article><p>" + "I agree with all of this. " * 40 + "</p></article></div></div>"
    around = "<nav><a href=x>Home</a></nav>{}<div class=sidebar><p>Popular posts and other things</p></div><footer>(c) me</footer>"
    for inner in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>", f"<main>{body}{talk}</main>",
                  f"<div>{body}</div>{talk.replace('article', 'div')}"):
        for wrapper in ("<div>{}</div>", "<form action=x>{}</form>", '<div class="page-with-sidebar">{}</div>',
                        '<div class="sidebar-layout">{}</div>', '<form><div class="widget-page">{}</div></form>'):
            page = "<body>" + wrapper.format(around.format(inner)) + "</body>"
            assert html_text.main_text(page).split("\n\n") == texts, page
    for outer in ("article", "main"):
        page = f"<body><{outer}><form><div class=sidebar-layout>{body}</div></form></{outer}></body>"
        assert html_text.main_text(page).split("\n\n") == texts


def test_sections_named_after_their_subject_stay():
    # Made-up article: class names hold words that also mark menus, adverts and comments.
    names = ["related-work", "social-history", "menu-planning", "search-results", "ad-hoc-queries", "comment-analysis"]
    prose = {name: f"This part is about {name} and says so in a sentence of usual length." for name in names}
    sections = "".join(f"<section class='{name}'><h2>About</h2><p>{x}</p></section>" for name, x in prose.items())
    noise = ("<div class=comments><div class='comment-7'><p>I agree with every word of this long article, thank you.</p></div></div>"
             "<div class='related-posts'><a href=x>Another article with a long headline to click on</a></div>"
             "<div class='menu-main-en'><ul><li><a href=x>Home</a><li><a href=y>All of our other pages</a></ul></div>"
             "<div class='banner-spring'><b>Sale</b> <i>now</i></div>")
    for outer in ("article", "main"):
        page = f"<body><nav>Menu</nav><{outer}><h1>Title</h1>{sections}{noise}</{outer}></body>"
        assert html_text.main_text(page).split("\n\n") == ["Title", *[x for p in prose.values() for x in ("About", p)]]


def test_time_grows_with_the_page_when_tags_stay_open():
    def seconds(n):
        page = "<article>" + "<b>" * n + "<p>word</p>" * n + "<i>" * n + "<li>x</li>" * n
        began = time.process_time()
        assert html_text.main_text(page).count("word") == n
        return time.process_time() - began

    seconds(100)
    assert seconds(16000) < 10 * max(seconds(4000), 0.01)  # 16 times as long if it grew with the square


def test_broken_and_odd_pages(spark):
    made = {1: None, 2: "", 3: "plain & simple < text", 4: "<p>a<br>b</p><p><b>c", 5: "<script>x", 6: "<div>" * 3000 + "deep",
            7: "<article><p>" + "long " * 50000 + "</article><p class=ad>buy"}
    pages = spark.createDataFrame([(i, "u", h, 1) for i, h in made.items()] + [(1, "u", None, 1)],
                                  "page_id long, url string, html string, n_chars int")
    rows = html_text.extract(pages).collect()
    assert len(rows) == 8 and all(r["n_chars"] == len(r["text"]) for r in rows)
    found = {r["page_id"]: r["text"] for r in rows}
    assert found == {1: "", 2: "", 3: "plain & simple < text", 4: "a b\n\nc", 5: "", 6: "deep", 7: ("long " * 50000).strip()}
    assert html_text.extract(pages.limit(0)).collect() == []
