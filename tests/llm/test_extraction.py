"""The article is found and nothing else; templates come from the host's pages."""

import random
import time
from collections import Counter, defaultdict

from roadspeed.llm import extraction

#: A made-up page with the parts that surround an article.
PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Home {n}</a></li></ul></nav><!-- ad <p>x</p> --><div class="ad">Buy {n}</div>
<article><h1>Head {n}</h1><p><b>First &amp; {n}<br><p>Second   <i>it</i>alic
line &lt;b&gt;</p><div class="cookie-notice">ok?<div>x</div></div><form>name</form><section id="comments"><p>me too</p></section>
<p>Shared line.</p></article><aside>more</aside><footer>&copy; h</footer></body></html>"""
TEXT = "Head {n}\nFirst & {n}\nSecond italic line <b>\nShared line."
#: A made-up page whose host marks no article.
BARE = "<html><body><div>My site</div><div>Text {n}</div><div>More {n}</div><header>x</header></body></html>"


def test_texts(spark):
    pages = [(i, f"http://h.org/{i}", PAGE.format(n=i), "x", "y") for i in range(6)] * 2
    pages += [(10 + i, f"http://bare.org/{i}", BARE.format(n=i), "x", "y") for i in range(4)]
    pages += [(20, None, None, "x", "y"), (21, "", "", "", ""), (22, "http://one.org/", "just & text <", "", ""),
              (23, "http://h.org/cut", "<article><p>cut of&am", "", ""), (24, None, "<p>" + "long " * 50_000, "", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text string, frames string")
    rows = extraction.extract(df.repartition(3)).collect()
    assert len(rows) == len(pages)
    got = {r.row.page_id: r.text for r in rows}
    for i in range(6):
        assert got[i] == TEXT.format(n=i)
    for i in range(4):
        assert got[10 + i] == f"Text {i}\nMore {i}"
    assert (got[20], got[21], got[22], got[23]) == ("", "", "just & text <", "cut of&am")
    assert len(got[24]) == 249_999
    assert extraction.extract(df.limit(0)).count() == 0


def test_template(spark):
    rows = [("h", i, PAGE.format(n=i)) for i in range(5)] + [("few", 1, PAGE)]
    (r,) = extraction.deduce_templates(spark.createDataFrame(rows, "host string, page long, html string")).collect()
    key = extraction.key
    assert r.host == "h" and {key(t) for t in ("<article >", "<nav >", "<footer >")} <= set(r.frames) and key("<b >") not in r.frames
    assert key("=© h") in r.fixed and key("=Head 1") not in r.fixed


def test_elements_around_and_in_the_article_stay():
    def text(page):
        return extraction.main_text(page, set(), set())

    article = "<article><p>One</p><section id='related-work'><p>Two</section><section id='search-algorithms'>Three</section></article>"
    for around in ("has-sidebar", "sidebar", "page search"):
        assert text(f"<body><div class='{around}'><nav>x</nav>{article}</div><p>y") == "One\nTwo\nThree"
    assert text("<div class='related'><article>Other</article></div><article>Own</article>") == "Own"
    assert text("<main class='search'>Found</main>") == "Found"


def test_skipped_elements_without_closing_tags_end():
    def text(page):
        return extraction.main_text(page, set(), set())

    assert text("<article><p class='ad'>Buy<p>One<ul><li class='share'>x<ul><li>y</ul><li>Two</ul><p>Three</article>") == "One\nTwo\nThree"
    assert text("<div><p class=ad>Buy</div>One<table><tr><td class=ad>Buy<td>Two<tr class=ad><td>x<tr><td>Three</table>Four") == "One\nTwo\nThree\nFour"
    assert text("<div><span class='ad'>Buy</div><p>One</b></p></div>Two") == "One\nTwo"


def test_notices_and_headlines_in_the_article():
    page = ("<article><header><h1>Title</h1><p>By me</p></header><p>We use cookies. Accept?</p><p>Shared.</p><p>Body</p></article>"
            "<header><h1>Site</h1></header>")
    fixed = {extraction.key(f"={t}") for t in ("We use cookies. Accept?", "Shared.")}
    assert extraction.main_text(page, set(), fixed) == "Title\nShared.\nBody"
    assert extraction.main_text(page, set(), set()) == "Title\nWe use cookies. Accept?\nShared.\nBody"


def test_odd_markup_takes_linear_time():
    def text(page):
        return extraction.main_text(page, set(), set())

    started = time.monotonic()
    for part in ("<div ", '<a b="', "<a '>'", "<div>", "<p>", "</b>", "<!--", "<script ", "<ul><li>", "<table><td>", "<article class=ad>"):
        text("<article><p>x</p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 120
    assert text('<p>One</p><a title="x>Two</a><p>Three') == "One\nTwo\nThree"
    assert text("<p>One <b>two</b> 1 < 2 <a hre") == "One two 1 < 2"


def random_page(rng, names, length):
    return "".join(rng.choice(("<{}>", "</{}>", "<{}>", "text {} ")).format(rng.choice(names)) for _ in range(length))


def test_template_equals_direct_deduction(spark):
    """Compare with whole occurrence vectors, gathered for every token."""
    rng = random.Random(4)
    names = ["div", "p", "b", "nav", "h1"]
    rows = []
    for host in ("a", "b", "c"):
        frame = [random_page(rng, names, 12) for _ in range(3)]
        rows += [(host, i, frame[0] + f"<i>{i}</i>" * rng.randint(0, 2) + frame[1] + random_page(rng, names, rng.randint(0, 2)) + frame[2]) for i in range(8)]
    expected = {}
    for host in ("a", "b", "c"):
        vectors = defaultdict(lambda: [0] * 8)
        for _, i, page in (r for r in rows if r[0] == host):
            for kind, token, name in extraction.tokens(page):
                if kind != "text" or token.strip():
                    vectors[(kind, f"={extraction.plain(token)}" if kind == "text" else token, name)][i] += 1
        common = {t: tuple(v) for t, v in vectors.items() if sum(map(bool, v)) >= 0.9 * 8}
        frames = [t for (kind, t, name), v in common.items() if kind == "start" and common.get(("end", f"</{name}>", name)) == v]
        fixed = [t for (kind, t, _), v in common.items() if kind == "text" and max(v) == 1]
        expected[host] = Counter(map(extraction.key, frames)), Counter(map(extraction.key, fixed))
    got = extraction.deduce_templates(spark.createDataFrame(rows, "host string, page long, html string")).collect()
    assert {r.host: (Counter(r.frames), Counter(r.fixed)) for r in got} == {h: e for h, e in expected.items()}
    assert any(e[0] for e in expected.values()) and any(e[1] for e in expected.values())
