"""Main text of pages that were made up here, and the cut against all labellings."""

import random
from itertools import product

import pytest

from docstage.llm.main_text import extract_main_text, main_text, source_side

PAGES = {
    "article between other parts": (
        """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style></head><body><header><a href=/>Site</a></header>
        <nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice"><p>We use cookies to make this site work for you, please accept.</p></div>
        <article><header><h1>Fish &amp; chips</h1></header><p>One  <b>two</b>\n three.<br>four<p>Short.<script>var t="</p>";</script>
        <aside>See also this long text about other fish in other seas.</aside><ul><li>salt</li><li>vinegar</li></ul></article>
        <section id="comments"><article class="comment"><p>I liked this text very much, thank you for it.</p></article></section>
        <form><p>Your name</p></form><footer>&copy; Site</footer></body>""",
        "Fish & chips\nOne two three. four\nShort.\nsalt\nvinegar"),
    "no article element": (
        """<body class="has-sidebar"><div id="page-menu"><div class="col"><h1>Title of it</h1>
        <p>First paragraph of the text, which is long enough to be seen as text by anybody who reads.</p><p>Short one.</p>
        <div class="ad">Buy this!</div><p>Last paragraph with a <a href=x>link</a> in the middle of a longer sentence that goes on.</div>
        <div class=sidebar><ul><li><a href=1>one story about things</a><li><a href=2>another</a></ul></div><div>© all rights reserved</div></div>""",
        "Title of it\nFirst paragraph of the text, which is long enough to be seen as text by anybody who reads.\nShort one.\n"
        "Last paragraph with a link in the middle of a longer sentence that goes on."),
    "cut off in a tag": ("<article><p>All of it.</p><p cla", "All of it."),
    "only a menu": ("<nav><p>Home</p></nav>", ""),
    "unclosed comment": ("<article>a<!-- b </article>", "a"),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(400):
        n = rng.randrange(1, 8)
        scores = [rng.randrange(-9, 10) for _ in range(n)]
        edges = [(a, b, rng.randrange(1, 8)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4]

        def cost(kept):
            wrong = sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k)
            return wrong + sum(c for a, b, c in edges if kept[a] != kept[b])

        found = cost(source_side(scores, edges))
        assert found == min(map(cost, product((False, True), repeat=n)))


def test_table_with_odd_rows(spark):
    long = "<article>" + "<p>A few words here.</p>" * 20_000
    pages = [(1, None, "x"), (2, "", None), (2, "", None), (None, "<main>é&nbsp;&lt;b&gt;</main>", "y"), (4, long, "z")]
    table = spark.createDataFrame(pages, "page_id long, html string, text string")
    out = extract_main_text(table)
    assert out.columns == ["page_id", "text", "_text"]
    got = sorted((r.page_id or 0, r.text or "", r._text) for r in out.collect())
    assert got == [(0, "y", "é <b>"), (1, "x", ""), (2, "", ""), (2, "", ""), (4, "z", "\n".join(["A few words here."] * 20_000))]
    assert extract_main_text(table.limit(0)).count() == 0
