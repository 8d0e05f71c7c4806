"""Main text of web pages by wrapper induction: what a host's pages share is template, what varies is content.

Each page is a tree of element kinds.  The trees of a host are aligned with its
most common one by simple tree matching, so that nodes at the same place of
the template are one slot, whatever else differs.  A slot with the same text on
nearly all pages is template.  From what varies, lists of links are left out,
elements that by their tag or name stand beside the text (menus,
adverts, notices, comments, ...), and everything outside the
article or main element, if the page has one with text.

Null and empty pages have no text.  A null url counts as a host of its own, as
does each host however few its pages; a slot needs ``LEAST_PAGES`` to be judged
constant.  If a page's text is the same as on the host's other pages, these are
copies of each other, and it is kept.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import bound_batches
from reelstats.llm.markup import Block, Node, digest, read_page
from reelstats.session import Workspace

#: A slot is judged constant on this many pages at least, if its most common text is on so large a share of them.
LEAST_PAGES = 10
CONSTANT_SHARE = 0.9
#: Wrappers are sent to all executors up to this many template texts, else joined by shuffle.
MOST_SHARED_TEXTS = 1_000_000


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def _shape(node: Node) -> list:
    return [node.tag, node.names, node.path, [_shape(child) for child in node.children.values()]]


class Tree(NamedTuple):
    """A page's kinds of elements, read back from its shape."""

    tag: str
    names: str
    path: int
    children: list[Tree]


def _tree(shape: list) -> Tree:
    return Tree(*shape[:3], [_tree(child) for child in shape[3]])


def match_trees(tree: Tree, reference: Tree) -> dict[int, int]:
    """Simple tree matching: nodes of ``tree`` (by path) with those of ``reference`` they correspond to.

    Roots match if their tags do; their children match in order so that as many
    nodes as possible correspond, those with equal names twice as gladly.
    """
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def weight(a: Tree, b: Tree) -> int:
        if a.tag != b.tag:
            return 0
        table = [[0] * (len(b.children) + 1)]
        for x in a.children:
            row = [0]
            for j, y in enumerate(b.children):
                row.append(max(row[j], table[-1][j + 1], table[-1][j] + weight(x, y)))
            table.append(row)
        tables[a.path, b.path] = table
        return 1 + (a.names == b.names) + table[-1][-1]

    weight(tree, reference)
    found, todo = {}, [(tree, reference)]
    while todo:
        a, b = todo.pop()
        found[a.path] = b.path
        table, i, j = tables[a.path, b.path], len(a.children), len(b.children)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((a.children[i], b.children[j]))
    return found


def slot_texts(page: str) -> tuple[Node, dict[int, list[Block]]]:
    """The page's tree and, for every kind of element with text of its own, that text's blocks."""
    tree, blocks = read_page(page)
    found = defaultdict(list)
    for block in blocks:
        if not block.beside:
            found[block.path].append(block)
    return tree, found


def _digest(blocks: list[Block]) -> int:
    return digest("\n".join(b.text for b in blocks))


_TEXTS = pa.schema([("host", pa.string()), ("shape", pa.string()), ("texts", pa.map_(pa.int64(), pa.int64()))])


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's shape and a digest of the text in every kind of element."""
    for batch in batches:
        shapes, texts = [], []
        for page in batch.column("html"):
            tree, found = slot_texts(page.as_py())
            shapes.append(json.dumps(_shape(tree), separators=(",", ":")))
            texts.append([(path, _digest(own)) for path, own in found.items()])
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(shapes, pa.string()), pa.array(texts, _TEXTS.field("texts").type)], schema=_TEXTS)


_PLACES = pa.schema([("host", pa.string()), ("shape", pa.int64()), ("path", pa.int64()), ("slot", pa.int64())])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a shape its slot: the matching node of the host's most common shape, else itself."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            tree = _tree(json.loads(row["form"]))
            matched = {} if row["form"] == row["reference"] else match_trees(tree, _tree(json.loads(row["reference"])))
            todo = [tree]
            while todo:
                node = todo.pop()
                todo += node.children
                rows.append({"host": row["host"], "shape": row["shape"], "path": node.path, "slot": matched.get(node.path, node.path)})
        yield pa.RecordBatch.from_pylist(rows, _PLACES)


def induce_wrappers(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """(host, text): digests of the texts that are template on the host's pages."""
    observed = pages.select(host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")).mapInArrow(
        _observe, "host string, shape string, texts map<long, long>"
    )
    observed = workspace.write(observed, "observed").withColumn("form", F.col("shape")).withColumn("shape", F.xxhash64("shape"))
    shapes = workspace.write(observed.groupBy("host", "shape").agg(F.first("form").alias("form"), F.count("*").alias("pages")), "shapes")
    common = shapes.groupBy("host").agg(F.max(F.struct("pages", "form")).alias("most")).select("host", F.col("most.form").alias("reference"))
    placed = shapes.join(common, "host").mapInArrow(_align, "host string, shape long, path long, slot long")

    texts = observed.select("host", "shape", F.explode("texts").alias("path", "text"))
    texts = texts.groupBy("host", "shape", "path", "text").agg(F.count("*").alias("pages"))
    texts = texts.join(placed, ["host", "shape", "path"]).groupBy("host", "slot", "text").agg(F.sum("pages").alias("pages"))
    slots = texts.groupBy("host", "slot").agg(F.sum("pages").alias("pages"), F.max(F.struct("pages", "text")).alias("most"))
    constant = (F.col("pages") >= LEAST_PAGES) & (F.col("most.pages") >= CONSTANT_SHARE * F.col("pages"))
    return workspace.write(slots.where(constant).select("host", "most.text").distinct(), "template")


def _content(page: str, template: set[int]) -> str:
    _, found = slot_texts(page)
    varying = {path: own for path, own in found.items() if not template or _digest(own) not in template} or found
    blocks = []
    for own in varying.values():
        menu = 2 * sum(b.linked for b in own) > sum(len(b.text) for b in own) and not own[0].heading
        blocks += [] if menu else own
    blocks = [b for b in blocks if b.main] or blocks
    return "\n".join(b.text for b in sorted(blocks, key=lambda b: b.at))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html"), batch.column("template").to_pylist(), strict=True)
        texts = pa.array([_content(page.as_py() or "", set(template)) for page, template in pages], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def main_text(pages: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """page_id, url and ``text``: each page's article, a line for each block, white space made single spaces.

    ``pages`` has page_id, url and html; other columns are ignored.  Repeated rows are pages of their own.
    """
    workspace = workspace or Workspace.create(pages.sparkSession, "main-text")
    bound_batches(pages.sparkSession)
    template = induce_wrappers(pages, workspace)
    wrappers = template.groupBy("host").agg(F.collect_set("text").alias("template"))  # fewer than its pages have kinds of elements
    wrappers = F.broadcast(wrappers) if template.count() <= MOST_SHARED_TEXTS else wrappers
    known = pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).join(wrappers, "host", "left")
    known = known.select("page_id", "url", "html", F.coalesce("template", F.array().cast("array<long>")).alias("template"))
    types = dict(pages.dtypes)
    return known.mapInArrow(_extract, f"page_id {types['page_id']}, url {types['url']}, text string")
