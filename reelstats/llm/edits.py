"""Edit-aware token counts: a segment tree over each document's pieces of text.

A document is cut into leaves of some hundred characters, always before a
single space between words, where no token can reach across.  The tree keeps
each leaf's tokens and, above them, the sums of its subtrees.  An edit touches
some leaves; they are encoded again, with their neighbours where the edit has
changed what stands at a border, and only the sums above them are renewed.

The tree is a column beside the text, so counting and editing need no shuffle.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from reelstats.llm.batches import bound_batches
from reelstats.llm.tokens import encoder

LEAF = 400

#: ``leaves``: characters of each leaf; ``sums``: the tree of token counts, root first, leaves last.
TREE = StructType([StructField("leaves", ArrayType(IntegerType())), StructField("sums", ArrayType(LongType()))])
EDIT = StructType([StructField("at", IntegerType()), StructField("removed", IntegerType()), StructField("inserted", StringType())])
EDITED = StructType([StructField("text", StringType()), StructField("tree", TREE), StructField("encoded_chars", LongType())])
_TREE = pa.struct([("leaves", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))])


def _border(text: str, at: int) -> bool:
    """Whether tokens always end at ``at``: before a single space between two words."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def _cut(text: str, start: int, end: int) -> list[int]:
    """Lengths of leaves for text[start:end], whose ends are borders."""
    out = []
    while end - start > 2 * LEAF:
        at = text.find(" ", start + LEAF, end)
        while at >= 0 and not _border(text, at):
            at = text.find(" ", at + 1, end)
        if at < 0:
            break
        out.append(at - start)
        start = at
    return [*out, end - start]


def _tree(counts: np.ndarray) -> np.ndarray:
    """Sums of all subtrees: node i has the children 2 i + 1 and 2 i + 2; the leaves fill a power of two."""
    level = np.zeros(1 << max(0, len(counts) - 1).bit_length(), np.int64)
    level[: len(counts)] = counts
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    return np.concatenate(levels[::-1])


def _renew(sums: np.ndarray, leaf: int, count: int) -> None:
    """Set one leaf and the sums on the way to the root."""
    node = len(sums) // 2 + leaf
    change = count - sums[node]
    while True:
        sums[node] += change
        if not node:
            return
        node = (node - 1) // 2


def _count(path: str, texts: list[str]) -> np.ndarray:
    found = [np.diff(t.offsets) for t in encoder(path).encode(pa.array(texts, pa.large_string()))]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def token_tree(path: str) -> Callable[[Column | str], Column]:
    """A function of a text column: its tree, for a tokenizer file.  ``sums[0]`` is the text's token count."""

    bound_batches()

    def run(column: pa.Array) -> pa.Array:
        texts = [x.as_py() or "" for x in column]
        leaves = [_cut(t, 0, len(t)) for t in texts]
        parts = []
        for text, sizes in zip(texts, leaves, strict=True):
            ends = np.cumsum(sizes).tolist()
            parts += [text[b - n : b] for b, n in zip(ends, sizes, strict=True)]
        counts = np.split(_count(path, parts), np.cumsum([len(x) for x in leaves])[:-1])
        return pa.array([{"leaves": a, "sums": _tree(c).tolist()} for a, c in zip(leaves, counts, strict=True)], _TREE)

    return arrow_udf(run, TREE)


def _edit(text: str, leaves: list[int], counts: list[int | None], edits: list[dict]) -> str:
    """The edited text.  ``leaves`` and ``counts`` are changed too; leaves to encode again have no count."""
    for edit in sorted(edits, key=lambda e: (e["at"], e["removed"]), reverse=True):
        at = min(max(edit["at"], 0), len(text))
        gone = min(max(edit["removed"], 0), len(text) - at)
        new = edit["inserted"] or ""
        text = text[:at] + new + text[at + gone :]
        ends = np.cumsum(leaves)
        first = min(int(np.searchsorted(ends, at, "right")), len(leaves) - 1)
        last = max(first, min(int(np.searchsorted(ends, at + gone, "left")), len(leaves) - 1))
        leaves[first : last + 1] = [sum(leaves[first : last + 1]) + len(new) - gone]
        counts[first : last + 1] = [None]
    i, start = 0, 0
    while i < len(leaves) - 1:
        end = start + leaves[i]
        if None in counts[i : i + 2] and not _border(text, end):
            leaves[i : i + 2], counts[i : i + 2] = [leaves[i] + leaves[i + 1]], [None]
            if i:  # the leaf before meets changed text now
                i -= 1
                start -= leaves[i]
        else:
            i, start = i + 1, end
    return text


def edit_text(path: str) -> Callable[[Column | str, Column | str, Column | str], Column]:
    """A function of text, its tree and an array of edits: the new text and tree, as ``EDITED``.

    An edit replaces ``removed`` characters from place ``at`` on.  Edits are made
    from the last to the first, so places are those of the old text; what lies
    outside the text is ignored.
    """
    kind = pa.struct([("text", pa.string()), ("tree", _TREE), ("encoded_chars", pa.int64())])

    def run(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        rows, parts = [], []
        for text, tree, changes in zip(texts, trees, edits, strict=True):
            old = tree.as_py()
            leaves = list(old["leaves"])
            counts: list[int | None] = old["sums"][len(old["sums"]) // 2 :][: len(leaves)]
            new = _edit(text.as_py() or "", leaves, counts, changes.as_py() or [])
            sizes, known, at = [], [], 0
            for size, count in zip(leaves, counts, strict=True):
                cut = [size] if count is not None else _cut(new, at, at + size)
                for n in cut:
                    if count is None:
                        parts.append(new[at : at + n])
                    sizes.append(n)
                    known.append(count)
                    at += n
            rows.append((new, old, sizes, known))
        fresh, out = iter(_count(path, parts).tolist()), []
        for new, old, sizes, known in rows:
            again = [i for i, count in enumerate(known) if count is None]
            sums = np.array(old["sums"], np.int64)
            before = sums[len(sums) // 2 :].tolist()
            if len(sizes) == len(old["leaves"]) and all(n is None or n == m for n, m in zip(known, before, strict=False)):
                for leaf in again:
                    _renew(sums, leaf, next(fresh))
            else:  # the leaves have moved: add the known counts up anew
                sums = _tree(np.array([next(fresh) if count is None else count for count in known], np.int64))
            chars = sum(sizes[i] for i in again)
            out.append({"text": new, "tree": {"leaves": sizes, "sums": sums.tolist()}, "encoded_chars": chars})
        return pa.array(out, kind)

    return arrow_udf(run, EDITED)
