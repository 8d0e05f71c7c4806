"""URL rules and the page archive, on made-up pages."""

from __future__ import annotations

import gzip
import re

import numpy as np

from reelstats.llm import archive, urls
from reelstats.session import Workspace

BODY = "made-up page " * 20


def test_longest_rule_decides(spark):
    rules = [urls.Rule("com/", "allow"), urls.Rule("a.com/en/", "block"), urls.Rule("www.a.com/en/", "allow")]
    cases = {
        "http://A.com/en/x?q": ("a.com", "/en/x", "a.com/en/", "block"),
        "http://x.a.com/en/": ("x.a.com", "/en/", "a.com/en/", "block"),
        "https://www.a.com/en/é#t": ("www.a.com", "/en/é", "www.a.com/en/", "allow"),
        "http://ba.com/en/": ("ba.com", "/en/", "com/", "allow"),
        "http://b.org/.a.com/en/": ("b.org", "/.a.com/en/", None, "other"),
        "http://a.com": ("a.com", "", None, "other"),
        "a.com/en/": ("", "", None, "other"),
        "http://a.com/" + "y" * 9000: ("a.com", "/" + "y" * 9000, "com/", "allow"),
        None: ("", "", None, "other"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge(pages, rules, "other").collect()}
    assert found == dict(enumerate(cases.values()))


def test_globs_match_like_regular_expressions():
    globs = ["a*b", "a**b", "?é?", "**", "x" * 70 + "*"]
    texts = ["ab", "a/b", "axxb", "zéy", "/éy", "", "x" * 75, "日é本"]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    for glob in globs:
        pattern = re.escape(glob).replace(r"\*\*", ".*").replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        found = urls.Automaton([glob]).first_match(np.frombuffer(b"".join(data), np.uint8), offsets)
        assert [f == 0 for f in found] == [bool(re.fullmatch(pattern, t)) for t in texts]


def test_archive_gives_every_record_back(spark, scratch):
    rows = [(5, "u", BODY), (3, "u", BODY), (9, "v", BODY), (1, None, "short"), (2, "w", "short"), (4, "x", None), (4, "x", None)]
    workspace = Workspace(spark, scratch)
    archive.store(spark.createDataFrame(rows, "page_id long, url string, html string"), workspace)
    records = archive.restore(workspace)
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in records.collect()) == sorted((i, b or "") for i, _, b in rows)
    kinds = {r.page_id: (r.kind, r.ref) for r in records.select("page_id", archive.field("WARC-Type").alias("kind"), archive.field("WARC-Refers-To").alias("ref")).collect()}
    assert kinds[3] == ("response", None) and kinds[5] == kinds[9] == ("revisit", "<urn:page:3>") and kinds[2][0] == "response"
    assert workspace.read("payloads").where("length(payload) > 100").count() == 1

    archive.write_warc(records.coalesce(1), workspace.path("warc"))
    files = spark.read.format("binaryFile").load(workspace.path("warc/*.gz")).collect()
    data, found = gzip.decompress(files[0].content), 0
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        data, found = rest[size + 4 :], found + 1
    assert found == len(rows)
