"""Main text of web pages; all pages are made up for these tests."""

import random

from clickscope.llm import page_text
from clickscope.llm.page_trees import PageTree, Shape, align

LAYOUT = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var a = "</p>";</script></head><body>
<div id="top"><a href="/">Home</a> <a href="/news">News</a> <a href="/{n}">Page {n}</a></div>
<div class="cookie-notice">We use cookies.</div>
<div class="col"><div class="text"><h1>{title}</h1><p>Follow our news every day</p>{body}</div></div>
<div><p>Written by the editors</p></div>
<div class="comments"><article class="comment"><p>I disagree {n}</p></article></div>
<form><label>Search</label><input></form><footer>&copy; {n}</footer></body></html>"""


def paragraphs(seed):
    generator = random.Random(seed)
    return [" ".join(generator.choices("river stone cloud tree house light".split(), k=12)) + f" {seed}." for _ in range(seed % 4 + 1)]


def test_text_common_to_a_host_is_left_out(spark):
    pages, expected = [], {}
    for n in range(20):
        own = paragraphs(n)
        pages.append((n, f"https://One.example/{n}", LAYOUT.format(n=n, title=f"Title {n}", body="".join(f"<p>{p}" for p in own)), "clash"))
        expected[n] = " ".join([f"Title {n}", *own])
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, text string").repartition(4)
    found = {r.page_id: r.text for r in page_text.extract(rows).collect()}
    assert found == expected


def test_texts_that_only_copies_share_stay(spark):
    html = "<body><nav>Menu</nav><article><h1>Same</h1><p>Twice the same page.</p></article></body>"
    other = "<article><p>Another page, {}.</p></article>"
    pages = [(n, "http://two.example/", html) for n in range(30)] + [(n, "http://two.example/", other.format(n)) for n in range(30, 33)]
    pages += [(40, None, html), (41, "::no address::", None), (42, "http://three.example", ""), (42, "http://three.example", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = [(r.page_id, r.text) for r in page_text.extract(rows).collect()]
    assert len(found) == len(pages) and {text for n, text in found if n in range(30) or n == 40} == {"Same Twice the same page."}
    assert {text for n, text in found if n in (41, 42)} == {""}
    assert page_text.extract(rows.limit(0)).count() == 0


def test_broken_and_unusual_markup():
    for html, text in [
        ("plain text &amp; more &am", "plain text & more &am"),
        ("<article><p><b>bold<br>line<p>next</p>tail</article><footer>no</footer>", "bold line next tail"),
        ("<article>a<b>b</b>c <i>d</i>\n\n e<ul><li>one<li>two</ul></article>", "abc d e one two"),
        ("<article><p class=ad>buy<p>kept</article>", "kept"),
        ("<article><header><h1>T</h1></header><aside>no<p>no</article><p>after", "T"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
        ("<article>" + "<p>word</p>" * 20_000 + "</article>", " ".join(["word"] * 20_000)),
    ]:
        assert page_text.main_text(html) == text


def test_trees_are_matched_in_order_by_most_shared_nodes():
    def tree(html):
        return PageTree(html).root.shape.kids

    assert align(tree("<h1>a</h1><div><p>b</div><p>c"), tree("<div>x</div><h1>a</h1><ul><li>y</ul><div><p>b</div>")) == [(0, 1), (1, 3)]
    stored = PageTree("<article><p>a</article>").root.shape
    assert Shape.load(stored.dump()) == stored
