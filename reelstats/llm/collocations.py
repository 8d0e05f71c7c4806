"""Phrase collocation mining: word sequences that occur together more often than their parts suggest.

Texts (A-Z lower-cased) are split at punctuation and line ends into pieces, and
those at spaces and tabs into words.  Each language is counted for itself; a
null language is ``und``.  Null and blank texts have no words; repeated rows
count again.

A phrase can only be frequent if its words are, and its parts.  So words are
counted first and the frequent ones numbered; then phrases of 2, 3, ... words,
each time only those whose two longest parts are frequent.  Workers count in
quotient filters, which are dealt out by quotient and merged sorted.

A phrase cut in two scores ``1000 * a * n / (l * r)``, rounded down: its own
count, the language's words, and the counts of its halves.  The cut with the
lowest score decides, at a tie the first.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.batches import bound_batches
from reelstats.llm.quotient import Filter, Lanes, Packing, filters, read_filter, tally
from reelstats.llm.words import Text, pieces, slices
from reelstats.session import Workspace

LONGEST = 5
LEAST_COUNT = 100
#: A phrase is dropped if a longer one around it has at least this many per cent of its count.
CONTAINED_PERCENT = 100
TOP_PHRASES = 2000
UNKNOWN = "und"
#: Frequent words, and frequent phrases, that are sent to all workers at most (8 bytes each).  Beyond it
#: words go by their 64-bit hashes instead of numbers, and phrases are counted whatever their parts.
MOST_SHARED = 4_000_000
#: Phrases that a worker counts before it tallies them, and distinct ones before it passes them on.
TALLIED = 1_000_000
HELD = 4_000_000
#: Words of the corpus for each part of the merged filters.
PART_WORDS = 4_000_000
#: Counted words that a worker holds before it passes them on.
HELD_WORDS = 500_000

_ENDS = b".,;:!?\n\v\f\r"
_BETWEEN = b" \t" + _ENDS
_PLAIN = bytes.maketrans(bytes(range(ord("A"), ord("Z") + 1)) + _ENDS, bytes(range(ord("a"), ord("z") + 1)) + b" " * len(_ENDS))


def _hashes(words: list[bytes]) -> np.ndarray:
    joined = np.frombuffer(b" ".join(words), np.uint8)
    return pieces(Text(joined, np.array([0, len(joined)])), b" ").hashes if words else np.empty(0, np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, word, its hash and how often it was met."""
    totals: defaultdict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, found in totals.items():
            words = list(found)
            yield pa.record_batch(
                [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array(_hashes(words).view(np.int64)), pa.array(list(found.values()), pa.int64())],
                names=["lang", "word", "hash", "f"],
            )
        totals.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            totals[lang].update(text.as_py().translate(_PLAIN).split())
            if sum(map(len, totals.values())) > HELD_WORDS:
                yield from counted()
    yield from counted()


def _numbered(vocabulary: Broadcast | None):
    """Texts as word numbers, those of one language together; 0 where a piece ends or a rare word stands."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, row = np.array(batch.column("lang").to_pylist(), object), 0
            for text in slices(batch.column("text")):
                words = pieces(text, _BETWEEN, lower=True)
                counts = np.diff(words.offsets)
                ends = np.zeros(256, bool)
                ends[list(_ENDS)] = True
                borders = np.cumsum(ends[text.data])[words.starts]
                rows = np.repeat(np.arange(len(counts)), counts)
                new = np.ones(len(rows), bool)
                new[1:] = (borders[1:] != borders[:-1]) | (rows[1:] != rows[:-1])
                own = langs[row : row + len(counts)]
                for lang in sorted(set(own.tolist())):
                    of_lang = (own == lang)[rows]
                    numbers = words.hashes[of_lang]
                    if vocabulary is not None:
                        known = vocabulary.value[lang]
                        at = np.minimum(np.searchsorted(known, numbers), max(len(known) - 1, 0))
                        numbers = np.where(known[at] == numbers, at + 1, 0).astype(np.uint32) if len(known) else np.zeros(len(numbers), np.uint32)
                    numbers = np.insert(numbers, np.flatnonzero(new[of_lang]), 0)
                    needed = np.ones(len(numbers), bool)
                    needed[1:] = (numbers[1:] != 0) | (numbers[:-1] != 0)
                    numbers = numbers[needed]
                    yield pa.record_batch([pa.array([lang]), pa.array([numbers.tobytes()], pa.binary())], names=["lang", "numbers"])
                row += len(counts)

    return encode


def _starts(numbers: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` frequent words follow each other."""
    n = max(len(numbers) - length + 1, 0)
    good = np.ones(n, bool)
    for i in range(length):
        good &= numbers[i : i + n] != 0
    return np.flatnonzero(good)


def _count_phrases(length: int, bits: dict[str, int], part_bits: int, parts: Broadcast | None, kind: type):
    """Filters of the phrases met; with ``parts``, the frequent phrases one word shorter, others are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh: defaultdict[str, list[Lanes]] = defaultdict(list)
        tallied: defaultdict[str, list[tuple[Lanes, np.ndarray]]] = defaultdict(list)
        size: Counter = Counter()

        def settle(lang: str) -> tuple[Lanes, np.ndarray]:
            """Tally what is new, and all of it with what was tallied before."""
            if new := fresh.pop(lang, None):
                tallied[lang].append(tally([np.concatenate(x) for x in zip(*new, strict=True)]))
            if len(tallied[lang]) > 1:
                lanes = [np.concatenate(x) for x in zip(*[t[0] for t in tallied[lang]], strict=True)]
                tallied[lang] = [tally(lanes, np.concatenate([t[1] for t in tallied[lang]]))]
            size[lang] = 0
            return tallied[lang][0]

        def report(lang: str) -> pa.RecordBatch:
            found = filters(Packing(bits[lang], length), *settle(lang), part_bits)
            tallied.pop(lang)
            return pa.RecordBatch.from_pylist([{"lang": lang, **f._asdict()} for f in found], _FILTER)

        for batch in batches:
            for lang, packed in zip(batch.column("lang").to_pylist(), batch.column("numbers"), strict=True):
                numbers = np.frombuffer(packed.as_py(), kind)
                starts = _starts(numbers, length)
                if parts is not None and len(starts):
                    known = parts.value.get(lang, np.empty(0, np.uint64))
                    shorter = _starts(numbers, length - 1)
                    frequent = np.zeros(len(numbers) + 1, bool)
                    keys = Packing(bits[lang], length - 1).pack(numbers, shorter)[0]
                    at = np.searchsorted(known, keys)
                    frequent[shorter] = np.append(known, 0)[at] == keys
                    starts = starts[frequent[starts] & frequent[starts + 1]]
                if len(starts):
                    fresh[lang].append(Packing(bits[lang], length).pack(numbers, starts))
                    size[lang] += len(starts)
                if size[lang] > TALLIED and len(settle(lang)[1]) > HELD:
                    yield report(lang)
        for lang in sorted({*fresh, *tallied}):
            yield report(lang)

    return count


_FILTER = pa.schema([
    ("lang", pa.string()), ("part", pa.int64()), ("size", pa.int64()), ("slot_bits", pa.int64()), ("runs", pa.binary()),
    ("remainders", pa.list_(pa.binary())), ("counts", pa.binary()),
])


def _merge(length: int, bits: dict[str, int], part_bits: int, least: int, vocabulary: Broadcast | None):
    """Merge one part's filters; the frequent phrases as word hashes, with their place in the filter."""

    def merge(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0].as_py()
        packing = Packing(bits[lang], length)
        held = [Filter(**{k: v for k, v in row.items() if k != "lang"}) for row in table.to_pylist()]
        read = [read_filter(packing, f, part_bits) for f in held]
        lanes, counts = tally([np.concatenate(x) for x in zip(*[r[0] for r in read], strict=True)], np.concatenate([r[1] for r in read]))
        often = counts >= least
        lanes = [lane[often] for lane in lanes]
        words = packing.unpack(lanes)
        if vocabulary is not None:
            words = vocabulary.value[lang][words.astype(np.int64) - 1] if len(words) else words
        hashes = pa.ListArray.from_arrays(np.arange(0, words.size + 1, length, dtype=np.int32), pa.array(words.ravel().view(np.int64)))
        return pa.table({
            "lang": pa.array([lang] * len(words), pa.string()), "words": hashes,
            "f": pa.array(counts[often]), "key": pa.array(lanes[0].view(np.int64)),
        })

    return merge


def _shared(table: DataFrame, column: str) -> Broadcast | None:
    """Each language's values in ascending order on all workers, unless there are over ``MOST_SHARED``."""
    if table.count() > MOST_SHARED:
        return None
    found = table.select("lang", column).toPandas()
    values = {lang: np.sort(of_lang.to_numpy(np.int64).view(np.uint64)) for lang, of_lang in found.groupby("lang")[column]}
    return table.sparkSession.sparkContext.broadcast(values)


def frequent_phrases(docs: DataFrame, workspace: Workspace, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(phrases: lang, words (hashes), f), (frequent words: lang, hash, word, f), (lang, n: its words)."""
    bound_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    counted = docs.mapInArrow(_count_words, "lang string, word string, hash long, f long")
    counted = workspace.write(counted.groupBy("lang", "word", "hash").agg(F.sum("f").alias("f")), "word-counts")
    sizes = workspace.write(counted.groupBy("lang").agg(F.sum("f").alias("n")), "sizes")
    words = workspace.write(counted.where(F.col("f") >= least), "words")
    vocabulary = _shared(words, "hash")
    langs = {r["lang"]: r["n"] for r in sizes.collect()}  # a row for each language
    known = {} if vocabulary is None else vocabulary.value
    bits = {lang: 64 if vocabulary is None else max(1, len(known.get(lang, ())).bit_length()) for lang in langs}
    part_bits = max(0, math.ceil(math.log2(max(1, sum(langs.values())) / PART_WORDS)))
    kind = np.uint64 if vocabulary is None else np.uint32

    texts = docs.where(F.col("lang").isin([*known]) if vocabulary is not None else F.lit(True))
    numbers = workspace.write(texts.mapInArrow(_numbered(vocabulary), "lang string, numbers binary"), "numbers")
    phrases = words.select("lang", F.array("hash").alias("words"), "f")
    filter_type = "lang string, part long, size long, slot_bits long, runs binary, remainders array<binary>, counts binary"
    parts = None
    for length in range(2, longest + 1):
        count = _count_phrases(length, bits, part_bits, parts, kind)
        merge = _merge(length, bits, part_bits, least, vocabulary)
        found = numbers.mapInArrow(count, filter_type).groupBy("lang", "part")
        found = workspace.write(found.applyInArrow(merge, "lang string, words array<long>, f long, key long"), f"phrases-{length}")
        if found.isEmpty():
            break
        parts = _shared(found, "key")
        phrases = phrases.union(found.drop("key"))
    return phrases, words, sizes


def _exact(count: str) -> str:
    return f"CAST({count} AS DECIMAL(18, 0))"


def collocations(
    docs: DataFrame, workspace: Workspace | None = None, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP_PHRASES
) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; other columns are ignored.  ``a`` is the
    phrase's count, ``l`` and ``r`` those of its halves at the deciding cut.
    Phrases in a longer one that is as frequent are left out.  Order: score,
    count, then the phrase itself.
    """
    workspace = workspace or Workspace.create(docs.sparkSession, "collocations")
    phrases, words, sizes = frequent_phrases(docs, workspace, least, longest)
    length = F.size("words")

    def part(start: Column, size: Column) -> Column:
        return F.slice("words", start, size)

    cut = phrases.where(length > 1).withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cut = cut.select("lang", "words", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, length - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("words").alias(side), F.col("f").alias(name)), ["lang", side])
    score = f"(CAST(1000 AS DECIMAL(4, 0)) * {_exact('a')} * {_exact('n')}) div ({_exact('l')} * {_exact('r')})"
    scored = cut.join(sizes, "lang").withColumn("score", F.expr(score))
    scored = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")
    around = phrases.where(length > 2).select("lang", F.explode(F.array_distinct(inner)).alias("words"), "f")
    around = around.groupBy("lang", "words").agg(F.max("f").alias("longer"))
    free = scored.join(around, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"))
    )
    spelled = free.select("*", F.posexplode("words").alias("at", "hash")).join(words.select("lang", "hash", "word"), ["lang", "hash"])
    spelled = spelled.groupBy("lang", "words", "a", "n", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    spelled = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    found = spelled.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return found.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
