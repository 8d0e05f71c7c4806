"""Packing documents into training sequences of one length, by multiway differencing.

Documents are tokenized and gathered into pools of some hundred windows.  In a
pool the longest documents are set aside; Karmarkar-Karp differencing deals the
others, whole, into near-equal windows, and uses more windows as long as one is
too full.  What then is free in a window is filled with pieces cut from the
documents set aside, and the rest of those is cut into whole windows.  Where
documents fit together badly, as those of just over half a window do, more are
set aside, until their tokens fill all the room.  What is left over goes on to
the next pool, so only a task's last window needs padding.

A task packs the documents of its own input partition as it reads them: there
is no shuffle, and memory holds one pool.  The same partitions give the same
windows when a lost task runs again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelstats.llm.batches import bound_batches
from reelstats.llm.differencing import divide, fill_windows
from reelstats.llm.tokens import encoder

WINDOW = 1024
#: Windows that are filled together.
POOL = 128
#: Share of a pool's tokens that is set aside at first, to be cut to fill windows up.
CUT_SHARE = 0.08

#: A piece: document, its first id there, ids, the document's ids in all.
Piece = tuple[int, int, np.ndarray, int]


def fill(pieces: list[Piece], window: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """(windows, what is left over) of a pool; nothing is left over from the ``last`` one."""
    pieces = sorted(pieces, key=lambda p: (-len(p[2]), p[0], p[1]))
    sizes = [len(p[2]) for p in pieces]
    total = sum(sizes)
    apart, cut = 0, 0
    while apart < len(pieces) and (sizes[apart] >= window or cut < CUT_SHARE * total):
        cut += sizes[apart]
        apart += 1
    full = total // window  # so many windows can be filled; with more, what is set aside falls short of the room
    places, sums = fill_windows(sizes[apart:], window)
    if len(sums) > full:
        apart = bisect_left(range(len(pieces)), True, apart, key=lambda k: full > 0 and divide(sizes[k:], full)[1].max() <= window)
        places, sums = fill_windows(sizes[apart:], window)
    whole, spare = pieces[apart:], pieces[:apart][::-1]
    windows: list[list[Piece]] = [[] for _ in sums]
    for place, piece in zip(places.tolist(), whole, strict=True):
        windows[place].append(piece)

    def take(room: int) -> Iterator[Piece]:
        while room and spare:
            doc, start, ids, n = spare.pop()
            if len(ids) > room:
                spare.append((doc, start + room, ids[room:], n))
                ids = ids[:room]
            room -= len(ids)
            yield doc, start, ids, n

    for held in windows:
        held += take(window - sum(len(p[2]) for p in held))
    while spare and (last or sum(len(p[2]) for p in spare) >= window):
        windows.append(list(take(window)))
    return [w for w in windows if w], spare


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pieces of the documents (doc_id, text), each id in exactly one piece.

    A document's ids are those of its text (null: none) and ``end_id``.  Returns
    doc_id, start (ids before the piece), ids (little-endian unsigned 32-bit),
    length, doc_tokens (ids of the whole document), sequence_id and offset, the
    piece's place there.  Sequences have at most ``window`` ids; a repeated row
    is a document of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        number = TaskContext.get().partitionId() << 40
        end = np.array([end_id], np.uint32)
        pool: list[Piece] = []
        size = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal pool, size, number
            windows, pool = fill(pool, window, last)
            size = sum(len(p[2]) for p in pool)
            rows = []
            for held in windows:
                at = 0
                for doc, start, ids, n in held:
                    rows.append((doc, start, ids.astype("<u4").tobytes(), len(ids), n, number, at))
                    at += len(ids)
                number += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            names = ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            docs_in = iter(batch.column("doc_id").to_pylist())
            for tokens in encode(batch.column("text")):
                for a, b in zip(tokens.offsets[:-1].tolist(), tokens.offsets[1:].tolist(), strict=True):
                    ids = np.concatenate((tokens.ids[a:b], end))
                    pool.append((next(docs_in), 0, ids, len(ids)))
                    size += len(ids)
                    if size >= POOL * window:
                        yield flush(False)
        if pool:
            yield flush(True)

    bound_batches(docs.sparkSession)
    schema = "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
