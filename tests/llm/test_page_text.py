"""Main texts of invented pages, with and without marked articles, and the alignment of trees."""

from __future__ import annotations

import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from rebound.llm import page_text, page_tree

PAGE = """<!DOCTYPE html><html lang="en"><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/x">{0}</a></li></ul></nav><div class="ad">Buy {0}</div><div id="cookie-notice">We use cookies</div>
<article><h1>Title {0} &amp; more</h1><p><b>First&nbsp; {0}<br><p>Second
   <i>{0}</i> &lt;end&gt;.</p><ul><li>one {0}<li><a href="/y">two {0}</a></ul></article>
<section class="comments"><article><p>Nice, {0}</p></article></section><form><p>Search</p><input></form><aside>Side {0}</aside><footer>&copy; {0}</footer>"""


def test_marked_articles(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(f"w{i}"), "x") for i in range(20)]
    rows += [(100, None, None, None), (101, "http://a.example", "", "x"), (102, "no address", "<p>only this", "x"), (None, "http://b.example", "a < b", "x"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, tree string").repartition(3)
    found = page_text.extract_texts(pages).collect()
    assert len(found) == len(rows)
    want = {i: f"Title w{i} & more\nFirst w{i}\nSecond w{i} <end>.\none w{i}\ntwo w{i}" for i in range(20)}
    assert {r.page_id: r.text for r in found} == want | {100: "", 101: "", 102: "only this", None: "a < b"}
    assert all(r.n_chars == len(r.text) for r in found)
    assert page_text.extract_texts(pages.limit(0)).count() == 0


def test_template_without_telling_names_is_learned(spark):
    dice = random.Random(2)
    words = ["".join(dice.choices("abcdefgh", k=6)) for _ in range(300)]
    line = lambda: " ".join(dice.choices(words, k=12))

    def page(body, host):
        extra = "<div>Summer sale</div>" if dice.random() < 0.5 else ""
        blocks = "".join(f"<p>{text}</p>" for text in body)
        return f"<div><div>Welcome to {host}</div>{extra}<ul><li><a>Home</a><li><a>News</a></ul><div>{blocks}<p>Read more on {host}</p></div><div>All rights reserved</div></div>"

    bodies = [[line() for _ in range(dice.randint(2, 9))] for _ in range(30)]
    near = [[*bodies[0][:-1], line()] for _ in range(15)]  # one host has mostly near copies of one text
    rows = [(i, "http://a.example/p", page(b, "a"), b) for i, b in enumerate(bodies)]
    rows += [(100 + i, "http://b.example/p", page(b, "b"), b) for i, b in enumerate([*near, *bodies[1:3]])]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n") for r in page_text.extract_texts(pages).collect()}
    for i, _, _, body in rows:
        template = [] if i < 100 else ["Welcome to b", "Read more on b", "All rights reserved"]
        assert [t for t in found[i] if t != "Summer sale"] == [*template[:1], *body, *template[1:]]


def test_alignment_is_the_largest_one():
    """Against all ways to choose matching children in order."""

    def largest(a, b):
        if a[0] != b[0] or isinstance(a[1], str) != isinstance(b[1], str):
            return 0
        if isinstance(a[1], str):
            return int(a[1] == b[1])
        pairs = [(i, j) for i in range(len(a[1])) for j in range(len(b[1]))]
        size = {p: largest(a[1][p[0]], b[1][p[1]]) for p in pairs}
        chains = (c for n in range(min(len(a[1]), len(b[1])) + 1) for c in combinations(pairs, n))
        rising = (c for c in chains if all(x[0] < y[0] and x[1] < y[1] for x, y in zip(c, c[1:], strict=False)))
        return 1 + max(sum(size[p] for p in c) for c in rising)

    dice = random.Random(3)

    def tree(depth):
        return [dice.choice("xy"), dice.choice("12") if depth == 0 or dice.random() < 0.4 else [tree(depth - 1) for _ in range(dice.randint(0, 3))]]

    for _ in range(200):
        a, b = ["r", [tree(2), tree(1), tree(1)]], ["r", [tree(2), tree(1)]]
        size, common = page_tree.align(a, b)
        count = lambda node: 1 if isinstance(node[1], str) else 1 + sum(map(count, node[1]))
        assert size == count(common) == largest(a, b)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<div>", "</div>", "<ul>", "<li>", "<script>", "</script>", "<!--", "-->", "<![CDATA[", "<!", "<?x", "&amp", "&#0;", "<article>", "</article>", "<td>", "<a", ">", "text", "\x00", "<form>"])))
def test_any_markup_is_read(pieces):
    page_text.content_blocks(page_tree.read_page("".join(pieces)), None)


def test_deep_nesting_keeps_its_text():
    assert page_text.content_blocks(page_tree.read_page("<div>" * 5000 + "deep" + "</div>after" * 5000), None)[0] == "deep"
