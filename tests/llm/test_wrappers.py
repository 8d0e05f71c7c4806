"""Main texts of made-up pages, on hosts with templates of their own."""

from __future__ import annotations

from reelstats.llm.markup import read_page
from reelstats.llm.wrappers import _shape, _tree, main_text, match_trees

FRAME = """<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head><body>
<nav><ul><li><a href=/>no {i}</a><li>no</ul></nav><header class=top>no {i}</header><div class="cookie-notice">no {i}</div>
<article class="post-{i}"><header><h1>Title {i}</h1></header><p>First &amp; <b>bold</b>,<br>then&nbsp;{i}
 more<p hidden>no<p>Last &lt;{i}&gt;<aside>no</aside></article>
<div id="comments"><article><p>no {i}</p></article></div><form><p>no</form><footer>no {i}</footer></body></html>"""
PLAIN = """<div id=w><div><b>Our site</b></div><div><a href=x>Link {i}</a> <a href=y>Link</a></div>{extra}
<div>Text {i} goes on.<ul><li>One {i}<li>Two</ul></div><div>All rights reserved.</div></div>"""


def made_pages():
    pages, want = [], []
    for i in range(12):
        pages.append((f"http://a.example/{i}?q", FRAME.format(i=i)))
        want.append(f"Title {i}\nFirst & bold, then {i} more\nLast <{i}>")
        extra = "<div>Extra.</div>" if i % 4 == 3 else ""
        pages.append((f"https://B.example/{i}", PLAIN.format(i=i, extra=extra)))
        want.append("\n".join([*["Extra."] * bool(extra), f"Text {i} goes on.", f"One {i}", "Two"]))
        pages.append(("https://copies.example", "<h1>Same</h1><p>text"))
        want.append("Same\ntext")
    odd = [
        (None, None, ""), ("x", "", ""), (None, "only text", "only text"), ("y", "<p>cut off <a hre", "cut off"), ("y", "1 < 2 <!-- never ends", "1 < 2"),
        ("deep", "<div>" * 3000 + "low" + "</div>" * 3000, "low"), ("long", "<p>word " * 20_000, "\n".join(["word"] * 20_000)),
        ("wide", "".join(f"<div class=k{chr(97 + i % 26)}{chr(97 + i // 26)}>w</div>" for i in range(600)), "\n".join("w" * 600)),
        ("quote", "<p title=\"a>b\">in</p><p title='>out", "in\nout"),
    ]
    return pages + [o[:2] for o in odd] * 2, want + [o[2] for o in odd] * 2


def test_made_up_pages(spark, monkeypatch):
    pages, want = made_pages()
    rows = [(i, url, page, "clash", 1) for i, (url, page) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host int").repartition(3)
    for most in (10**6, 0):
        monkeypatch.setattr("reelstats.llm.wrappers.MOST_SHARED_TEXTS", most)
        found = {r["page_id"]: r["text"] for r in main_text(table).collect()}
        assert [found[i] for i in range(len(pages))] == want


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_trees_match_around_a_new_element():
    page = "<div>{}<div>t</div><div>u<ul><li>v</ul></div></div>"
    new, old = (_tree(_shape(read_page(page.format(x))[0])) for x in ("<div><p>n</div>", ""))
    matched = match_trees(new, old)
    own, other = new.children[0].children, old.children[0].children
    assert matched[own[2].path] == other[1].path and len(matched) == 6
