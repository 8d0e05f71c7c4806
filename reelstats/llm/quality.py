"""Quality rules: an ordered list of threshold conditions learned from labelled documents.

Sequential covering: a rule (a conjunction of ``statistic >= x`` or ``<= x``)
is grown on two thirds of the labelled rows until it covers no good document
or stops gaining, pruned on the other third, and kept if it is precise; the
rows it covers are set aside and the next rule is learned.  The list becomes
one Spark ``CASE WHEN`` expression, read from top to bottom.

Statistics are computed over whole texts.  Null and empty texts have all
counts 0.  Rejection needs a rule that fits; anything else is kept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from reelstats.llm.batches import bound_batches
from reelstats.llm.words import SPACES, by_row, pieces, row_sums, run_rows, runs, slices

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_bars", "n_marks", "n_capitals", "n_digits",
)
SYMBOLS = b"#*$%&|<>"
#: Labelled rows used to learn the rules, at most about so many.
LABELLED_ROWS = 20_000


def _class(data: np.ndarray, members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table[data]


@arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(column: pa.Array) -> pa.Array:
    """Counts over each whole text, as a struct of the fields in ``COUNTS``."""
    found: dict[str, list[np.ndarray]] = {c: [np.empty(0, np.int64)] for c in COUNTS}
    for text in slices(column):
        data, offsets = text
        words, lines = pieces(text), pieces(text, b"\n")
        n = len(offsets) - 1
        found["n_words"].append(np.diff(words.offsets))
        characters = ((data & 0xC0) != 0x80) & ~_class(data, SPACES)
        for name, flags in (
            ("word_chars", characters),
            ("n_symbols", _class(data, SYMBOLS)),
            ("n_bars", _class(data, b"|")),
            ("n_marks", _class(data, b"!?")),
            ("n_capitals", _class(data, bytes(range(65, 91)))),
            ("n_digits", _class(data, b"0123456789")),
        ):
            found[name].append(row_sums(flags, offsets))
        full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        line_rows = np.repeat(np.arange(n), np.diff(lines.offsets))[full]
        _, first = np.unique(by_row(line_rows, lines.hashes[full]), return_index=True)
        n_lines = np.bincount(line_rows, minlength=n)
        found["n_lines"].append(n_lines)
        found["n_dup_lines"].append(n_lines - np.bincount(line_rows[first], minlength=n))
        starts, rows = run_rows(words.offsets, 3)
        repeated = np.zeros(len(words.hashes), bool)
        if len(starts):
            keys = by_row(rows, runs(words.hashes, 3)[starts])
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            again = starts[order[np.append(same, False) | np.insert(same, 0, False)]]
            for i in range(3):
                repeated[again + i] = True
        found["n_repeat_words"].append(row_sums(repeated, words.offsets))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(found[c]).astype(np.int64)) for c in COUNTS], names=list(COUNTS)
    )


def ratios(counts: Column) -> dict[str, Column]:
    """The statistics that rules test: ratios, so that a text's length alone never decides."""
    words = F.greatest(counts["n_words"], F.lit(1)).cast("double")
    lines = F.greatest(counts["n_lines"], F.lit(1)).cast("double")
    chars = F.greatest(counts["word_chars"], F.lit(1)).cast("double")
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "bars_per_word": counts["n_bars"] / words,
        "marks_per_word": counts["n_marks"] / words,
        "repeated_words": counts["n_repeat_words"] / words,
        "repeated_lines": counts["n_dup_lines"] / lines,
        "capitals": counts["n_capitals"] / chars,
        "digits": counts["n_digits"] / chars,
        "word_length": counts["word_chars"] / words,
    }


class Test(NamedTuple):
    statistic: str
    at_least: bool
    value: float

    def holds(self, x: np.ndarray, names: Sequence[str]) -> np.ndarray:
        column = x[:, names.index(self.statistic)]
        return column >= self.value if self.at_least else column <= self.value


Rule = tuple[Test, ...]


def _covers(rule: Rule, x: np.ndarray, names: Sequence[str]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for test in rule:
        out &= test.holds(x, names)
    return out


def _grow(x: np.ndarray, bad: np.ndarray, names: Sequence[str]) -> Rule:
    """Add the test with the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while bad[inside].any() and not bad[inside].all() and len(rule) < 4:
        y = bad[inside]
        before, best = math.log2(y.mean()), (0.0, None)
        for i, name in enumerate(names):
            column = x[inside, i]
            values = np.unique(column)
            if len(values) < 2:
                continue
            order = np.argsort(column, kind="stable")
            hits = np.concatenate(([0], np.cumsum(y[order])))
            # a threshold lies half-way between neighbouring values
            at = np.searchsorted(column[order], values[1:])
            middle = (values[1:] + values[:-1]) / 2
            for at_least, p, n in ((True, hits[-1] - hits[at], len(y) - at), (False, hits[at], at)):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
                k = int(np.argmax(gain))
                if gain[k] > best[0] + 1e-9:
                    best = (float(gain[k]), Test(name, at_least, float(middle[k])))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(x, names)
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray, names: Sequence[str]) -> float:
    hit = _covers(rule, x, names)
    p, n = int(bad[hit].sum()), int(hit.sum())
    return (2 * p - n) / n if n else -1.0


def learn_rules(x: np.ndarray, bad: np.ndarray, names: Sequence[str], precision: float = 0.95) -> list[Rule]:
    """Rules that find the bad rows, most useful first; none if nothing tells them apart."""
    rules: list[Rule] = []
    third = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    while (bad & left & ~third).any():
        grown = _grow(x[left & ~third], bad[left & ~third], names)
        if not grown:
            break
        held_x, held_bad = x[left & third], bad[left & third]
        # shorter prefixes win ties: a test must earn its place on rows it was not chosen on
        rule = max((grown[:k] for k in range(1, len(grown) + 1)), key=lambda r: (_worth(r, held_x, held_bad, names), -len(r)))
        hit = _covers(rule, x, names) & left
        if hit.sum() < 5 or bad[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = LABELLED_ROWS,
    precision: float = 0.95,
) -> list[Rule]:
    """Learn reject rules from ``labels`` (doc_id, quality 0 or 1) on ``docs`` (doc_id, text).

    About ``rows`` labelled documents are used, chosen by a hash of their id;
    repeated labels of a document count once, null labels not at all.
    """
    bound_batches(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    text = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # about `rows` short rows
    tests = ratios(F.col("counts"))
    found = (
        text.select("doc_id", "quality", text_counts("text").alias("counts"))
        .select("doc_id", "quality", *[v.alias(k) for k, v in tests.items()])
        .toPandas()
        .sort_values(["doc_id", "quality"], kind="stable")
    )
    return learn_rules(found[list(tests)].to_numpy(float), found["quality"].to_numpy() == 0, list(tests), precision)


def rejected(rules: Sequence[Rule], counts: Column) -> Column:
    """The decision list as one ordered conditional expression: true where a rule fits."""
    tests = ratios(counts)
    out: Column | None = None
    for rule in rules:
        fits = F.lit(True)
        for t in rule:
            fits = fits & ((tests[t.statistic] >= t.value) if t.at_least else (tests[t.statistic] <= t.value))
        out = F.when(fits, F.lit(True)) if out is None else out.when(fits, F.lit(True))
    return F.lit(False) if out is None else out.otherwise(F.lit(False))


def too_short_or_repetitive(counts: Column) -> Column:
    """The fixed base rule: under 50 words, or over half of them in repeated three-word runs."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def judge(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """doc_id, the text's counts, base_failed, and kept: neither the base nor a learned rule rejects."""
    bound_batches(docs.sparkSession)
    measured = docs.select("doc_id", text_counts("text").alias("counts"))
    counts = F.col("counts")
    return measured.select(
        "doc_id",
        *[counts[c].alias(c) for c in COUNTS],
        too_short_or_repetitive(counts).alias("base_failed"),
        (~too_short_or_repetitive(counts) & ~rejected(rules, counts)).alias("kept"),
    )


def keep(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows of ``docs`` that neither the base nor a learned rule rejects, with all their columns."""
    bound_batches(docs.sparkSession)
    own = "__counts"
    counts = F.col(own)
    good = ~too_short_or_repetitive(counts) & ~rejected(rules, counts)
    return docs.withColumn(own, text_counts("text")).where(good).drop(own)
