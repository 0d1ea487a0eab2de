from pulseroll.llm.html_extraction import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{x}}</style><script>var t="</p>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/{n}">Menu {n}</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title &amp; {n}</h1><div class="ad">Buy<div>now</div></div><p>First  <b>bo</b>ld&nbsp;text<br>line {n}<p>Second &lt;p&gt;
<form><input name=q>Search</form></p><section id="comments"><p>Nice!</p></section></article><aside>More</aside><footer>&copy; {n}</footer></body></html>"""


def test_main_text(spark):
    rows = [(n, f"https://site.example/{n}", PAGE.format(n=n), n) for n in range(6)]
    rows += [(6, None, None, 0), (7, "x", "", 0), (8, "http://plain.example/", "just  text <i>here</i><p>and", 0), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    got = extract_text(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        article = f"Title & {r.page_id}\nFirst bold text line {r.page_id}\nSecond <p>"
        assert r.text == {6: "", 7: "", 8: "just text here\nand"}.get(r.page_id, article)
    assert extract_text(pages.limit(0)).count() == 0


def test_pages_that_differ_from_their_site(spark):
    rows = [(n, f"https://site.example/{n}", PAGE.format(n=n)) for n in range(19)]
    rows.append((19, "https://site.example/about", "<body><nav>Menu</nav><div><h1>About</h1><p>Who we are</div><footer>End</footer></body>"))
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[19] == "About\nWho we are" and got[3].startswith("Title & 3\n")


def test_comments_are_not_the_article():
    site = frozenset({"<article comment>", "<article >", "<main >"})
    for name in ("comment", "c1"):
        comments = f"<article class={name}>Nice</article><article class={name}>Thanks a lot for all of this</article>"
        text = main_text(f"<body><main><h1>Title</h1><p>Long text</p>{comments}</main></body>", site)
        assert text.startswith("Title\nLong text") and ("Nice" in text) == (name == "c1")
    assert main_text("<aside><article>More</article></aside><p>Text of the page", site) == "Text of the page"


def test_names_that_do_not_make_a_frame():
    body = ("<h2 id='search'>Search</h2><section id='related-work'>Earlier work</section><figure><img><figcaption>A figure</figcaption></figure>"
            "<p class='notice'>Note<p>Next<ul><li class='ad'>Buy<li>Item</ul><div class='related-posts'>More</div><div class='cookie-notice'>OK</div>")
    text = "Search\nEarlier work\nA figure\nNote\nNext\nItem"
    for page in (f"<article>{body}</article>", body):
        for wrapper in ("div class='page with-sidebar'", "div class='sidebar'", "form"):
            assert main_text(f"<body><{wrapper}>{page}</{wrapper.split()[0]}></body>", frozenset()) == text


def test_text_that_a_site_repeats(spark):
    page = "<body><div class=top><a href=/>Home</a> <a href=/new>New</a></div><div><h2>Title {n}</h2><p>Text {n}</div><div>All rights reserved</div>"
    rows = [(n, "https://plain.example/", page.format(n=n)) for n in range(5)] + [(5, "https://plain.example/", page.format(n=0))] * 90
    rows += [(6, "https://single.example/", "<p>Only page"), (7, "https://single.example/", "<p>Only page")]
    for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        n = r.page_id % 5
        assert r.text == ("Only page" if r.page_id > 5 else f"Title {n}\nText {n}")
