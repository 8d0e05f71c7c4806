"""Source divergence audit: how differently the sources of a language use words.

A document's text is read as bytes: one ``translate`` lowers A-Z and blanks
everything that separates terms, ``split`` gives the terms and a ``Counter``
their frequencies.  Only counts leave the Python workers.

A language keeps the terms found in at least ``LEAST_DOCUMENTS`` of its
documents.  A group's (source's) share of a term is smoothed, so that terms it
lacks have one too, and scaled to whole numbers: all results are exact.  Two
shares p and q diverge by ``(p - q)**2 / (p + q)``, rounded down; two sources
by the sum over all kept terms.

Null text, language and source count as empty strings.  Repeated rows are
documents of their own.  A source without terms is compared like any other; in
a language that keeps no term all sources are equal.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.batches import bound_batches
from reelstats.session import Workspace

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are multiples of one in so many.
SCALE = 1_000_000_000
#: Added to every count, so that no share is zero.
SMOOTHING = 2
#: Counts that a worker holds before it passes them on.
HELD_TERMS = 500_000
#: Shares (terms times sources) compared in one task.
BLOCK_SHARES = 1_000_000

_UPPER, _LOWER = bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1))
_BLANK = bytes(b for b in range(128) if b not in _UPPER + _LOWER)
TERMS = bytes.maketrans(_UPPER + _BLANK, _LOWER + b" " * len(_BLANK))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term for each language and source met."""
    totals: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in totals.items():
            n, within = len(found), documents[lang, source]
            yield pa.record_batch(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64()),
                 pa.array([within[term] for term in found], pa.int64())],
                names=["lang", "source", "term", "n", "documents"],
            )
        totals.clear()
        documents.clear()

    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            terms = Counter(text.as_py().translate(TERMS).split())
            before = len(totals[lang, source])
            totals[lang, source].update(terms)
            documents[lang, source].update(terms.keys())
            held += len(totals[lang, source]) - before
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def _share(count: str, total: str, terms: str) -> Column:
    """A smoothed share in units of one in ``SCALE``, plus one; decimals keep it exact for any count."""
    above = f"CAST({SCALE} AS DECIMAL(10, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(20, 0))"
    return F.expr(f"1 + coalesce(({above}) div nullif(CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20, 0)), 0), 0)")


def _compare(block: pa.Table) -> pa.Table:
    """Divergence of all sources over one block of a language's terms; rows without a term give the share of an absent one."""
    source, term = block.column("source").combine_chunks().dictionary_encode(), block.column("term").combine_chunks().dictionary_encode()
    row = source.indices.to_numpy()
    column = term.indices.to_numpy(zero_copy_only=False)
    share = block.column("share").to_numpy()
    absent = np.asarray(term.is_null())
    shares = np.empty((len(source.dictionary), len(term.dictionary)), np.int64)
    shares[row[absent]] = share[absent][:, None]
    shares[row[~absent], column[~absent].astype(np.int64)] = share[~absent]
    names = source.dictionary.to_pylist()
    values = [((own - shares) ** 2 // (own + shares)).sum(axis=1) for own in shares]
    n = len(names)
    return pa.table({
        "lang": pa.array([block.column("lang")[0].as_py()] * (n * n), pa.string()),
        "source": pa.array(np.repeat(np.array(names, object), n), pa.string()),
        "item": pa.array(names * n, pa.string()),
        "value": pa.array(np.concatenate(values), pa.int64()),
    })


def audit_sources(docs: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source apart.

    ``docs`` has text, lang and source; other columns are ignored.  Part
    ``pair`` has every other source of the language, the most different first;
    part ``term`` the ``TOP_TERMS`` terms that a source uses more than its
    language does, by divergence.
    """
    workspace = workspace or Workspace.create(docs.sparkSession, "source-audit")
    bound_batches(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    schema = "lang string, source string, term string, n long, documents long"
    counts = docs.mapInArrow(_count, schema).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    counts = workspace.write(counts, "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("documents").alias("documents"))
    kept = workspace.write(kept.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "terms")
    used = workspace.write(counts.drop("documents").join(kept, ["lang", "term"]), "used")

    langs = kept.groupBy("lang").agg(F.sum("of_lang").alias("lang_total"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct()
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sources, "lang")
    groups = workspace.write(groups.na.fill(0, ["total", "lang_total", "terms"]), "groups")

    blocks = F.ceil((F.col("terms") * F.col("sources") + 1) / F.lit(BLOCK_SHARES))
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    of_terms = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "share")
    absent = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), _share("0", "total", "terms").alias("share"),
    )
    pairs = of_terms.union(absent).groupBy("lang", "block").applyInArrow(
        _compare, "lang string, source string, item string, value long"
    )
    pairs = pairs.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))
    typical = shares.withColumn("typical", _share("of_lang", "lang_total", "terms")).where("share > typical")
    terms = typical.select("lang", "source", F.col("term").alias("item"), F.expr("(share - typical) * (share - typical) div (share + typical)").alias("value"))
    terms = terms.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(*columns).union(terms.select(*columns))
