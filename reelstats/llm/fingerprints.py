"""Document fingerprints: invertible Bloom lookup sketches of paragraphs.

A text's paragraphs (lines, cut after every ``PARAGRAPH_WORDS`` words, and sooner
where a text begins, so that short ones have some too) become
64-bit digests that also hold their length; the k-th copy of a paragraph has a
digest of its own.  A sketch adds every digest to three of its cells.  One
sketch minus another holds only what differs between the versions: cells with a
single digest are read and taken out until none is left.  If that gets stuck,
both sketches are made again, four times as large.

White space does not count, except for line breaks.  Null and blank texts have
an empty sketch; two of those are alike.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from reelstats.llm.batches import bound_batches
from reelstats.llm.words import by_row, mix, pieces, slices

PARAGRAPH_WORDS = 8
#: Cells of the sketch that is kept as a fingerprint, a multiple of three.
CELLS = 24
_LENGTH_BITS = np.uint64(4)
_EARLY_CUTS = (1, 2, 4)
_GROUP = 512


class Digests(NamedTuple):
    """Paragraph digests of several texts and the text of each."""

    rows: np.ndarray
    keys: np.ndarray
    texts: int

    def lengths(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.rows, words_in(self.keys), self.texts)


def words_in(keys: np.ndarray) -> np.ndarray:
    """The length that a digest holds."""
    return (keys & np.uint64((1 << int(_LENGTH_BITS)) - 1)).astype(np.int64)


def digest(column: pa.Array) -> Digests:
    """Digests of all paragraphs of each text."""
    all_rows, all_keys, base = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    for text in slices(column):
        words, lines = pieces(text), pieces(text, b"\n")
        if len(words.starts):
            line = np.searchsorted(lines.starts, words.starts, "right") - 1
            new_line = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
            nth = np.arange(len(line)) - np.repeat(new_line, np.diff(np.append(new_line, len(line))))
            in_text = np.arange(len(line)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
            first = np.flatnonzero((nth % PARAGRAPH_WORDS == 0) | np.isin(in_text, _EARLY_CUTS))
            place = (nth % PARAGRAPH_WORDS + 1).astype(np.uint64)
            hashes = np.add.reduceat(mix(words.hashes + place), first)
            rows = np.searchsorted(words.offsets, first, "right") - 1
            sizes = np.diff(np.append(first, len(line))).astype(np.uint64)
            order = np.argsort(by_row(rows, hashes), kind="stable")
            same = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1]))
            run = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            copy = np.empty(len(order), np.uint64)
            copy[order] = np.arange(len(order)) - run
            all_keys.append((mix(hashes + mix(copy)) >> _LENGTH_BITS << _LENGTH_BITS) | sizes)
            all_rows.append(base + rows)
        base += len(text.offsets) - 1
    return Digests(np.concatenate(all_rows), np.concatenate(all_keys), base)


def _places(rows: np.ndarray, keys: np.ndarray, cells: int) -> np.ndarray:
    """Three cells for each key, in separate thirds of its text's sketch."""
    third = np.uint64(cells // 3)
    return np.stack([(mix(keys + np.uint64(i + cells)) % third).astype(np.int64) + i * int(third) + rows * cells for i in range(3)])


def sketch(found: Digests, cells: int = CELLS) -> np.ndarray:
    """(3, texts * cells): number, sum of digests and sum of their checks in each cell."""
    out = np.zeros((3, found.texts * cells), np.uint64)
    values = (np.uint64(1), found.keys, mix(~found.keys))
    for at in _places(found.rows, found.keys, cells):
        for row, value in zip(out, values, strict=True):
            np.add.at(row, at, value)
    return out


def _peel(left: np.ndarray, texts: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, digest, whether the first sketch has it) of all digests read, and which texts are done."""
    rows, keys, ours = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, bool)]
    one, minus = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF)
    look = np.flatnonzero(left[0])
    while len(look):
        count, total, check = left[:, look]
        total = np.where(count == minus, 0 - total, total)
        check = np.where(count == minus, 0 - check, check)
        single = ((count == one) | (count == minus)) & (mix(~total) == check)
        row, key, own = look[single] // cells, total[single], (count == one)[single]
        _, first = np.unique(by_row(row, key), return_index=True)
        row, key, own = row[first], key[first], own[first]
        if not len(row):
            break
        sign = np.where(own, minus, one)
        places = _places(row, key, cells)
        for at in places:
            for part, value in zip(left, (sign, key * sign, mix(~key) * sign), strict=True):
                np.add.at(part, at, value)
        rows.append(row)
        keys.append(key)
        ours.append(own)
        look = np.unique(places)
        look = look[left[0, look] != 0]
    done = ~left.reshape(3, texts, cells).any(axis=(0, 2))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(ours), done


def differences(a: Digests, b: Digests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, digest, whether ``a`` has it) of all paragraphs in which the texts of ``a`` and ``b`` differ."""
    waiting, cells = np.arange(a.texts), CELLS
    out = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
    while len(waiting):
        number = np.full(a.texts, -1)
        number[waiting] = np.arange(len(waiting))
        again = [Digests(number[d.rows][m], d.keys[m], len(waiting)) for d in (a, b) for m in [number[d.rows] >= 0]]
        rows, keys, ours, done = _peel(sketch(again[0], cells) - sketch(again[1], cells), len(waiting), cells)
        read = done[rows]
        out.append((waiting[rows[read]], keys[read], ours[read]))
        waiting, cells = waiting[~done], cells * 4
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """Share of the words of both texts that lie in paragraphs they have in common."""
    rows, keys, _ = differences(a, b)
    total = a.lengths() + b.lengths()
    return 1 - np.bincount(rows, words_in(keys), a.texts) / np.maximum(total, 1)


def as_text(found: Digests) -> list[str]:
    """Fingerprints: the cells of the smallest sketch in base 64, two counts bytes, eight and four others each."""
    count, total, check = sketch(found).reshape(3, found.texts, CELLS)
    raw = np.concatenate(
        [np.ascontiguousarray(x).view(np.uint8).reshape(found.texts, -1)
         for x in (count.astype("<u2"), total.astype("<u8"), check.astype("<u4"))], axis=1
    )
    return [base64.b64encode(row.tobytes()).decode() for row in raw]


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows (bucket, last, doc_id, text) so that in each bucket, by (last, doc_id), every document but
    the ``last`` one comes before its successor in the whole table; the very last one precedes the first.

    Buckets are ranges of doc_id.  Only their borders, one for each partition, reach the driver.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    borders = np.unique(np.array(ids.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else [], np.int64))
    bucket = arrow_udf(lambda x: pa.array(np.searchsorted(borders, x.to_numpy(zero_copy_only=False), "right").astype(np.int32)), IntegerType())
    heads = {r["b"]: r["head"] for r in ids.groupBy(bucket("doc_id").alias("b")).agg(F.min("doc_id").alias("head")).collect()}
    order = sorted(heads)
    also = {heads[b]: order[i - 1] for i, b in enumerate(order)}

    def places(column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False)
        own = np.searchsorted(borders, values, "right").tolist()
        return pa.array([[b, also[v]] if v in also else [b] for b, v in zip(own, values.tolist(), strict=True)], pa.list_(pa.int32()))

    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(
        F.posexplode(arrow_udf(places, ArrayType(IntegerType()))("doc_id")).alias("last", "bucket"), "doc_id", "text"
    )
    return placed.repartition(n, "bucket").sortWithinPartitions("bucket", "last", "doc_id", F.xxhash64("text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they and the next text are.

    The edited version of a text with n characters ends with the first n // 2
    characters of the next document instead of its own last ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, str]] = []

        def compare(rows: list[tuple[int, int, int, str]]) -> pa.RecordBatch:
            own = [i for i, r in enumerate(rows[:-1]) if not r[1]]
            texts = [r[3] for r in rows]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
            found, new = digest(pa.array(texts, pa.large_string())), digest(pa.array(edited, pa.large_string()))
            number = np.full(len(rows) + 1, -1)
            number[own] = np.arange(len(own))
            following = np.full(len(rows) + 1, -1)
            following[[i + 1 for i in own]] = np.arange(len(own))
            a, b = (Digests(x[found.rows][m], found.keys[m], len(own)) for x in (number, following) for m in [x[found.rows] >= 0])
            return pa.record_batch(
                [pa.array([rows[i][2] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
                 pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                 pa.array(as_text(a), pa.string()), pa.array(as_text(new), pa.string()),
                 pa.array(likeness(a, new)), pa.array(likeness(a, b))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "last", "doc_id")), batch.column("text"), strict=True):
                held.append((*row[:3], row[3].as_py() or ""))
                if len(held) > _GROUP:
                    yield compare(held)
                    held = held[-1:]
        if len(held) > 1:
            yield compare(held)

    bound_batches(docs.sparkSession)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return _with_next(docs).mapInArrow(run, schema)
