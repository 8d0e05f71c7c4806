"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document's set holds its distinct ``SHINGLE``-word runs (A-Z lower-cased); a
shorter text counts as one run.  Documents link when their sets' similarity is
at least ``PERCENT`` per cent.

All shingles have one global order: rare ones by hash, then those found in many
documents.  The order is cut into fragments (vertical partitioning).  A pair can
only be similar if it shares a shingle among each document's first ones, which
gives the candidates; their overlap is then counted fragment by fragment and
summed for each pair, so no row ever holds a whole large set.

Large groups stay cheap without dropping a link:

- documents with equal sets are one class, compared once;
- similar sets share not one but many of their first shingles; the more, the
  closer their sizes are;
- classes sharing first shingles are a family.  In each round a class is compared
  with one of a few centres of its family, the one that its size and parity
  sketch (both exact bounds) make most likely, and joins that one's component;
  other centres take their turn in the next round;
- once few pairs are left in different components, each of them that the bounds
  allow is compared, so no link is missed.

Null, empty and blank texts have an empty set and link with nothing.  Repeated
rows are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.batches import bound_batches
from reelstats.llm.links import components
from reelstats.llm.words import mix, pieces, runs, slices
from reelstats.session import Workspace

SHINGLE = 5
PERCENT = 80
#: A shingle found in more than this share of the documents goes to the end of the global order.
FREQUENT = 1 / 500
#: The global order is cut at multiples of 2**(64 - FRAGMENT_BITS).
FRAGMENT_BITS = 4
#: Fragments counted first; they hold a quarter of the shingles that are not frequent.
FIRST_FRAGMENTS = 2
SKETCH_WORDS = 16
#: Classes of a family that its others are compared with in a round.
CENTRES = 8
#: Rounds go on until the pairs left within families are no more than so many for each class, or a round leaves over half of them.
PAIRS_LEFT = 4
#: Tables of two numbers a row are sent to all executors up to so many rows (about 100 bytes each in memory), else joined by shuffle.
BROADCAST_ROWS = 1_000_000
_LAST = np.uint64(1 << 63)


def _sets(column: pa.Array, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as unsigned codes in global order."""
    for text in slices(column):
        words = pieces(text, lower=True)
        codes = runs(words.hashes, SHINGLE) >> np.uint64(1)
        if len(frequent) and len(codes):
            at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
            codes[frequent[at] == codes] |= _LAST
        for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                own = np.sort(codes[a : b - SHINGLE + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                yield runs(words.hashes[a:b], b - a) >> np.uint64(1)
            else:
                yield codes[:0]


def frequent_shingles(docs: DataFrame, share: float = FREQUENT) -> np.ndarray:
    """Codes of shingles found in over ``share`` of all documents, about.

    Every document is read.  Tasks count shingles block by block and report
    those that reach the share in a block, so totals may fall short, never
    exceed.  At most ``mean set size / share`` shingles can qualify, however
    many documents there are.  They only shape the global order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        none = np.empty(0, np.uint64)

        def report() -> pa.RecordBatch:
            codes, found = np.unique(np.concatenate(held), return_counts=True)
            often = found >= max(3, share * len(held))
            return pa.record_batch([pa.array(codes[often].view(np.int64)), pa.array(found[often])], names=["code", "found"])

        size = 0
        for batch in batches:
            for own in _sets(batch.column(0), none):
                held.append(own)
                size += len(own)
                if size > 1_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    least = max(3, int(share * docs.count()))
    found = docs.select("text").mapInArrow(count, "code long, found long").groupBy("code").agg(F.sum("found").alias("found"))
    rows = found.where(F.col("found") >= least).select("code").toPandas()
    return np.sort(rows["code"].to_numpy(np.int64).view(np.uint64))


def _needed(n: Column, m: Column) -> Column:
    """Smallest overlap of sets with ``n`` and ``m`` shingles that reaches the similarity."""
    return F.ceil(PERCENT * (n + m) / F.lit(100.0 + PERCENT) - 1e-9)


def _shared_first(n: Column, m: Column) -> Column:
    """How many of their first shingles sets with ``n`` and ``m`` shingles share at least, if similar."""
    return _needed(n, m) - F.ceil(PERCENT * F.greatest(n, m) / F.lit(100.0) - 1e-9) + 1


def _room(a: str, b: str) -> Column:
    """How many more shingles than the sketches show may be in one set only, if the sets are to be similar."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return n + m - 2 * _needed(n, m) - apart


def _may_link(a: str, b: str) -> Column:
    """Exact bounds: the sizes, and a lower bound of how many shingles only one set has."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (_room(a, b) >= 0)


def _class(own: np.ndarray) -> int | None:
    """A number that equal sets have in common; null for the empty set."""
    return int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0]) if len(own) else None


def _signatures(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """doc_id, class (equal for equal sets, null for empty ones), n and a parity sketch of the set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, sizes, sketches = [], [], []
            for own in _sets(batch.column("text"), frequent.value):
                classes.append(_class(own))
                sizes.append(len(own))
                odd = np.bincount((own & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.int64()), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "class", "n", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, class long, n long, sketch array<long>")


def _first_shingles(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """(class, code, task): the shingles of which similar sets share some.  A task lists each class once."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            classes, codes = [], [np.empty(0, np.uint64)]
            for own in _sets(batch.column("text"), frequent.value):
                key = _class(own)
                if key not in seen:
                    seen.add(key)
                    classes.append(key)
                    codes.append(own[: len(own) - math.ceil(len(own) * PERCENT / 100) + 1])
            keys = np.repeat(np.array(classes, np.int64), [len(c) for c in codes[1:]])
            task = np.full(len(keys), TaskContext.get().partitionId(), np.int32)
            columns = [pa.array(keys), pa.array(np.concatenate(codes).view(np.int64)), pa.array(task)]
            yield pa.record_batch(columns, names=["class", "code", "task"])

    return docs.select("text").mapInArrow(first, "class long, code long, task int")


def _small(table: DataFrame) -> DataFrame:
    """The written table, to be sent to all executors if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _overlaps(
    pairs: DataFrame, classes: DataFrame, docs: DataFrame, frequent: Broadcast, workspace: Workspace, name: str, fragments: range
) -> DataFrame:
    """a, b, and over these fragments of the global order: their overlap, and the size of each one's part."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = workspace.write(members.join(classes, "class").select("class", "doc_id"), f"{name}-documents")
    wanted = _small(wanted)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("class", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
        for batch in batches:
            keys, numbers, codes = [], [], []
            for key, own in zip(batch.column("class").to_pylist(), _sets(batch.column("text"), frequent.value), strict=True):
                ends = [0, *np.searchsorted(own, borders).tolist(), len(own)]
                for i in fragments:
                    keys.append(key)
                    numbers.append(i)
                    codes.append(own[ends[i] : ends[i + 1]].view(np.int64))
            yield pa.record_batch(
                [pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array(codes, pa.list_(pa.int64()))],
                names=["class", "fragment", "codes"],
            )

    parts = texts.mapInArrow(cut, "class long, fragment int, codes array<long>")
    left = parts.select(F.col("class").alias("a"), "fragment", F.col("codes").alias("of_a"))
    right = parts.select(F.col("class").alias("b"), "fragment", F.col("codes").alias("of_b"))
    each = pairs.select("a", "b", F.explode(F.sequence(F.lit(fragments[0]), F.lit(fragments[-1]))).alias("fragment"))
    return (
        each.join(left, ["a", "fragment"])  # both joins read the same shuffled fragments
        .join(right, ["b", "fragment"])
        .groupBy("a", "b", "fragment")  # repeated documents bring a fragment several times
        .agg(*[F.max(x).alias(k) for k, x in (("o", F.size(F.array_intersect("of_a", "of_b"))), ("p", F.size("of_a")), ("q", F.size("of_b")))])
        .groupBy("a", "b")
        .agg(F.sum("o").alias("overlap"), F.sum("p").alias("part_a"), F.sum("q").alias("part_b"))
    )


def _similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame, frequent: Broadcast, workspace: Workspace, name: str) -> DataFrame:
    """The pairs (a, b) of classes whose similarity suffices, by counting overlaps per fragment.

    The first fragments settle most pairs: even if all that is left were shared,
    it would be too little.  Only for the others are the rest counted.
    """
    n = classes.select(F.col("class").alias("a"), "n")
    m = classes.select(F.col("class").alias("b"), F.col("n").alias("m"))
    pairs = workspace.write(pairs, f"{name}-pairs")
    some = _overlaps(pairs, classes, docs, frequent, workspace, f"{name}-first", range(FIRST_FRAGMENTS))
    most = F.col("overlap") + F.least(F.col("n") - F.col("part_a"), F.col("m") - F.col("part_b"))
    open_pairs = some.join(n, "a").join(m, "b").where(most >= _needed(F.col("n"), F.col("m")))
    open_pairs = workspace.write(open_pairs.select("a", "b", "n", "m", F.col("overlap").alias("before")), f"{name}-open")
    rest = _overlaps(open_pairs, classes, docs, frequent, workspace, f"{name}-rest", range(FIRST_FRAGMENTS, 1 << FRAGMENT_BITS))
    total = F.col("before") + F.col("overlap")
    return open_pairs.join(rest, ["a", "b"]).where(total >= _needed(F.col("n"), F.col("m"))).select("a", "b")


def _pairs_left(placed: DataFrame) -> int:
    """Pairs of classes of one family that are in different components, about."""
    sizes = placed.groupBy("pivot", "component").agg(F.count("*").cast("double").alias("k"))
    pairs = sizes.groupBy("pivot").agg(((F.sum("k") * F.sum("k") - F.sum(F.col("k") * F.col("k"))) / 2).alias("pairs"))
    return int(pairs.agg(F.sum("pairs")).first()[0] or 0)


def _stars(placed: DataFrame, step: int) -> DataFrame:
    """(a, b): each class with its likeliest centre in another component, and the centres with each other."""
    turn = Window.partitionBy("pivot").orderBy(F.xxhash64("class", F.lit(step)))
    centres = placed.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= CENTRES)
    met = placed.alias("x").join(centres.alias("y"), "pivot").where(F.col("x.component") != F.col("y.component"))
    met = met.where(_may_link("x", "y")).select(F.col("x.class").alias("a"), F.col("y.class").alias("b"), _room("x", "y").alias("room"))
    best = met.groupBy("a").agg(F.max(F.struct("room", "b")).alias("best")).select("a", "best.b")
    among = met.select("a", "b").join(centres.select(F.col("class").alias("a")).distinct(), "a", "left_semi").where("a < b")
    return best.union(among).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links.

    ``docs`` has doc_id (not null) and text; other columns are ignored.
    """
    workspace = workspace or Workspace.create(docs.sparkSession, "near-duplicates")
    bound_batches(docs.sparkSession)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    signed = workspace.write(_signatures(docs, frequent), "signatures")
    classes = workspace.write(
        signed.where("class IS NOT NULL").groupBy("class").agg(
            F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
        ),
        "classes",
    )
    first = _first_shingles(docs, frequent)
    shared = first.groupBy("code").agg(F.min("class").alias("pivot"), F.max("class").alias("other")).where("pivot < other")
    shared = workspace.write(shared.select("code", "pivot"), "shared")  # grows with the documents
    groups = workspace.write(first.join(shared, "code").groupBy("pivot", "class", "task").agg(F.count("*").alias("c")).groupBy("pivot", "class").agg(F.max("c").alias("common")), "groups")

    sized = workspace.write(groups.join(classes.drop("doc_id"), "class"), "sized")
    links, placed, step = None, sized.withColumn("component", F.col("class")), 0
    most_left, left = PAIRS_LEFT * classes.count(), _pairs_left(placed)
    before = 2 * left
    while left > most_left and 2 * left <= before:
        step += 1
        stars = _stars(placed, step)
        new = workspace.write(_similar(stars, classes, docs, frequent, workspace, f"stars-{step}"), f"star-links-{step}")
        links = new if links is None else links.union(new)
        found = components(links, workspace, f"components-{step}").withColumnsRenamed({"node": "class"})
        placed = sized.join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
        placed = workspace.write(placed, f"placed-{step}")
        before, left = left, _pairs_left(placed)
    split = placed.groupBy("pivot").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    open_groups = placed.join(split.select("pivot"), "pivot")
    # similar sets fall in the same or the next size band; the larger one looks into both
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / PERCENT) + 1e-9)
    x = open_groups.withColumn("band", band)
    y = x.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    apart = (F.col("x.component") != F.col("y.component")) & (
        (F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.class") > F.col("y.class")))
    )
    met = x.alias("x").join(y.alias("y"), ["pivot", "band"]).where(apart & _may_link("x", "y"))
    met = met.groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b")).agg(
        F.sum(F.least("x.common", "y.common")).alias("common"),
        F.first(_shared_first(F.col("x.n"), F.col("y.n"))).alias("least"),
        F.first("x.component").alias("c"), F.first("y.component").alias("d"), F.first(_room("x", "y")).alias("room"),
    )
    met = workspace.write(met.where("common >= least").select("a", "b", "c", "d", "room"), "met")
    # one pair of two components often suffices: the likeliest goes first, the others only if they are still apart
    likeliest = met.groupBy(F.least("c", "d").alias("c"), F.greatest("c", "d").alias("d")).agg(F.max(F.struct("room", "a", "b")).alias("pair"))
    new = workspace.write(_similar(likeliest.select("pair.a", "pair.b"), classes, docs, frequent, workspace, "likeliest"), "likeliest-links")
    joined = components(new.select("a", "b").join(met, ["a", "b"]).select(F.col("c").alias("a"), F.col("d").alias("b")), workspace, "joined")
    for end in ("c", "d"):
        own = joined.select(F.col("node").alias(end), F.col("component").alias("now"))
        met = met.join(own, end, "left").withColumn(end, F.coalesce("now", end)).drop("now")
    rest = met.where("c <> d").select("a", "b").join(likeliest.select("pair.a", "pair.b"), ["a", "b"], "left_anti")
    rest = new.union(workspace.write(_similar(rest, classes, docs, frequent, workspace, "rest"), "rest-links"))
    links = rest if links is None else links.union(rest)

    found = components(links, workspace).withColumnsRenamed({"node": "class"})
    named = classes.select("class", "doc_id").join(found, "class")
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "component").select("class", "component_id")
    alone = classes.select("class", F.col("doc_id").alias("lowest"))
    return (
        signed.select("doc_id", "class", "n")
        .join(alone, "class", "left")
        .join(named, "class", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "lowest", "doc_id").alias("component_id"))
    )
