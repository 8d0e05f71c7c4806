"""Substring dedup: passages that an earlier document has too, found by hashes of blocks.

Every document is cut into reference blocks whose borders depend only on the
words near them: each window of ``WINDOW`` words has an anchor, the smallest
hash of the ``GRAM``-word runs inside it, and neighbouring windows with the
same anchor form a block.  Equal passages are therefore cut alike wherever
they stand.  The index holds each distinct block with the first document, by
doc_id, that has it.

A block that an earlier document has too is repeated whole.  Where a repeated
passage ends, blocks share their anchor but not all their words; there, and only
there, single windows are looked up, which gives the passage's exact end.  The
words of all repeated blocks and windows are duplicate spans.

Texts are only hashed, never paired: a passage in very many documents costs
one row per document, and joins on it can be split.  Null and blank texts, and
those shorter than a window, have no spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import bound_batches
from reelstats.llm.words import mix, pieces, run_rows, runs, slices
from reelstats.session import Workspace

WINDOW = 50
GRAM = 20


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of each run of ``n`` consecutive values."""
    size = 1
    while size * 2 <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (n - size)], values[n - size :]) if n > size else values


def _windows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, content hash) of every run of ``WINDOW`` words."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return _smallest(runs(hashes, GRAM), WINDOW - GRAM + 1), runs(hashes, WINDOW)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reference blocks: document, anchor, content, first word, number of windows."""
    for batch in batches:
        ids, at = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
        for text in slices(batch.column("text")):
            words = pieces(text)
            starts, rows = run_rows(words.offsets, WINDOW)
            if len(starts):
                anchors, contents = (x[starts] for x in _windows(words.hashes))
                first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])))
                yield pa.record_batch(
                    [pa.array(ids[at + rows[first]].astype(np.int64)), pa.array(anchors[first].view(np.int64)),
                     pa.array(np.add.reduceat(mix(contents), first).view(np.int64)),
                     pa.array((starts[first] - words.offsets[rows[first]]).astype(np.int32)),
                     pa.array(np.diff(np.append(first, len(starts))).astype(np.int32))],
                    names=["doc_id", "anchor", "content", "at", "n"],
                )
            at += len(text.offsets) - 1


def _border_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single windows of the listed blocks: document, anchor, content, first word."""
    for batch in batches:
        ids, row = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
        listed = batch.column("blocks").to_pylist()
        for text in slices(batch.column("text")):
            words = pieces(text)
            anchors, contents = _windows(words.hashes)
            wanted, rows = [], []
            for k, (base, end) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)):
                spans = [np.arange(b["at"], b["at"] + b["n"]) for b in listed[row + k]]
                if spans:
                    # the index names a block's first place only; the text may hold it again
                    own = contents[base : end - WINDOW + 1]
                    found = np.flatnonzero(np.isin(own, own[np.concatenate(spans)]))
                    wanted.append(base + found)
                    rows.append(np.full(len(found), k))
            if wanted:
                w, r = np.concatenate(wanted), np.concatenate(rows)
                yield pa.record_batch(
                    [pa.array(ids[row + r].astype(np.int64)), pa.array(anchors[w].view(np.int64)),
                     pa.array(contents[w].view(np.int64)), pa.array((w - words.offsets[r]).astype(np.int32))],
                    names=["doc_id", "anchor", "content", "at"],
                )
            row += len(text.offsets) - 1


def repeated_blocks(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """(doc_id, at, n): ``n`` windows from word ``at`` on that an earlier document also has.

    Written to ``workspace``.  The hashes of all blocks, many times as large, are
    removed before it returns, so they take no disk while texts are cut.
    """
    found, workspace = workspace, Workspace.create(docs.sparkSession, "repeated-blocks")
    blocks = workspace.write(
        docs.select("doc_id", "text").mapInArrow(_blocks, "doc_id long, anchor long, content long, at int, n int"), "blocks"
    )
    key = ["anchor", "content"]
    index = blocks.groupBy(key).agg(
        F.min(F.struct("doc_id", "at", "n")).alias("owner"), F.max("doc_id").alias("last")
    )
    index = workspace.write(index, "index")
    copied = index.where("last > owner.doc_id").select(*key, F.col("owner.doc_id").alias("owner"))
    whole = blocks.join(copied, key).where("doc_id > owner").select("doc_id", "at", "n")

    unlike = index.groupBy("anchor").agg(F.min("content").alias("c"), F.max("content").alias("d")).where("c < d")
    borders = index.join(unlike.select("anchor"), "anchor").select("owner.*")
    borders = borders.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("blocks"))  # of one document
    windows = workspace.write(
        docs.select("doc_id", "text").join(borders, "doc_id").mapInArrow(
            _border_windows, "doc_id long, anchor long, content long, at int"
        ),
        "border-windows",
    )
    earliest = windows.groupBy(key).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("last > owner")
    single = windows.join(earliest, key).where("doc_id > owner").select("doc_id", "at", F.lit(1).alias("n"))
    repeated = found.write(whole.union(single), "repeated")
    for name in ("blocks", "index", "border-windows"):
        workspace.drop(name)
    return repeated


def _cut(separator: bytes | None):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, row = batch.column("found").to_pylist(), 0
            kept_text, n_words, n_removed, spans = [], [], [], []
            for text in slices(batch.column("text")):
                words = pieces(text)
                total = len(words.starts)
                change = np.zeros(total + 1, np.int32)
                for k, base in enumerate(words.offsets[:-1].tolist()):
                    if listed[row + k]:
                        for found in listed[row + k]:
                            change[base + found["at"]] += 1
                            change[base + found["at"] + found["n"] + WINDOW - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept_text += _rest(text, words, gone, separator)
                sums = np.concatenate(([0], np.cumsum(gone)))[words.offsets]
                n_words += np.diff(words.offsets).tolist()
                n_removed += np.diff(sums).tolist()
                for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[a:b].view(np.int8), [0])))) if b > a else gone[:0]
                    spans.append([{"at": int(s), "n_words": int(e - s)} for s, e in edges.reshape(-1, 2)])
                row += len(text.offsets) - 1
            nulls = batch.column("text").is_null()
            names = [c for c in batch.schema.names if c not in ("text", "found")]
            yield pa.record_batch(
                [*[batch.column(c) for c in names],
                 pa.array([None if null else t for t, null in zip(kept_text, nulls.to_pylist(), strict=True)], pa.string()),
                 pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("at", pa.int32()), ("n_words", pa.int32())])))],
                names=[*names, "text", "n_words", "n_removed", "spans"],
            )

    return cut


def _rest(text, words, gone: np.ndarray, separator: bytes | None) -> list[bytes]:
    """Each text without the words that are gone and, as they stand, the spaces after them."""
    data, offsets = text
    keep = np.ones(len(data), bool)
    if len(words.starts):
        upto = np.append(words.starts[1:], len(data))
        last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
        upto[last] = offsets[1:][np.diff(words.offsets) > 0]
        if separator is None:
            inner = gone
            ends = upto
        else:
            keep[:] = False
            inner, ends = ~gone, words.ends
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, words.starts[inner], 1)
        np.add.at(edge, ends[inner], -1)
        inside = np.cumsum(edge[:-1]) > 0
        keep = ~inside if separator is None else inside
    elif separator is not None:
        keep[:] = False
    if separator is not None:
        data = data.copy()
        after = words.ends[~gone]
        row_end = np.repeat(offsets[1:], np.diff(words.offsets))[~gone]
        after = after[after < row_end]
        data[after] = separator[0]
        keep[after] = True
    sums = np.concatenate(([0], np.cumsum(keep)))[offsets]
    out = data[keep].tobytes()
    parts = [out[a:b] for a, b in zip(sums[:-1].tolist(), sums[1:].tolist(), strict=True)]
    return [p.removesuffix(separator) for p in parts] if separator else parts


def remove_repeats(docs: DataFrame, workspace: Workspace | None = None, separator: str | None = None) -> DataFrame:
    """``docs`` without passages of ``WINDOW`` or more words that a document with a smaller doc_id has.

    Returns the columns of ``docs`` (doc_id, text and any others) with ``text``
    cut, then n_words and n_removed (words of the input) and spans (first word
    and length of each duplicate passage).  White space stays as it is, unless
    ``separator`` (one character) is to join the words that are left.
    Whether a passage repeats is judged on the input, so its first copy stays.
    """
    workspace = workspace or Workspace.create(docs.sparkSession, "repeats")
    bound_batches(docs.sparkSession)
    found = repeated_blocks(docs, workspace).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("__found"))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = F.struct(*others) if others else F.lit(0)
    joined = docs.select("doc_id", kept.alias("rest"), "text").join(found.withColumnRenamed("__found", "found"), "doc_id", "left")
    types = dict(joined.dtypes)
    cut = joined.mapInArrow(
        _cut(separator.encode() if separator else None),
        f"doc_id {types['doc_id']}, rest {types['rest']}, text string, n_words long, n_removed long, "
        "spans array<struct<at: int, n_words: int>>",
    )
    columns = [F.col("rest")[c].alias(c) if c in others else F.col(c) for c in docs.columns]
    return cut.select(*columns, *[F.col(c) for c in ("n_words", "n_removed", "spans") if c not in docs.columns])
