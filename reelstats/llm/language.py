"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled sample text knows every
substring of it.  A text is parsed into phrases, each the longest match with
the sample; the closer the text is to the language, the longer the phrases and
the fewer of them.  A long sample gives longer matches whatever the language, so
phrases count in proportion to the logarithm of its length (what it takes to
point at a place in it).  The language that needs the least for a text wins.

Texts are normalised: letters are lower-cased and everything between them is
one space.  Accents and vowel signs count as letters.  Letters are spelled in
UTF-8, so a table of some hundred bytes tells the letters of all scripts apart.
Texts are parsed in blocks of ``BLOCK`` bytes, thousands of blocks in step, so a
very long text is no slower than many short ones.

A null text, and one without a letter, is ``und`` (undetermined) with score 0.
Ties go to the language first in the alphabet.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelstats.llm.batches import bound_batches

UNDETERMINED = "und"
#: Labelled documents of each language that are learned from, at most; their whole texts are used.
SAMPLE_DOCUMENTS = 16
#: Documents with more characters are learned from only where a language has too few others.
LONG_DOCUMENT = 20_000
BLOCK = 512
_BATCH_BYTES = 1_000_000


def _letters() -> str:
    """Letters, numbers that are no digits, and marks such as vowel signs: ranges for a regular expression."""
    ranges: list[list[int]] = []
    for code, c in enumerate(map(chr, range(sys.maxunicode + 1))):
        if c.isalnum() and not c.isdecimal() or unicodedata.category(c)[0] == "M":
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges)


_NOT_LETTERS = re.compile(f"[^{_letters()}]+")


class Automaton(NamedTuple):
    """Transitions of a suffix automaton: from state, byte, to state; state 0 is the start.  ``length``: bytes of its text."""

    source: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    states: int
    length: int


class Model(NamedTuple):
    languages: dict[str, Automaton]


def normalise(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower())


def suffix_automaton(text: bytes) -> Automaton:
    """The smallest automaton that reads exactly the substrings of ``text``, built byte by byte."""
    step: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = step[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(step)
                step.append(dict(step[old]))
                link.append(link[old])
                length.append(length[at] + 1)
                while at >= 0 and step[at].get(symbol) == old:
                    step[at][symbol] = copy
                    at = link[at]
                link[old] = link[new] = copy
        last = new
    moves = np.array([(s, c, t) for s, out in enumerate(step) for c, t in out.items()], np.int32).reshape(-1, 3)
    return Automaton(moves[:, 0].copy(), moves[:, 1].astype(np.uint8), moves[:, 2].copy(), len(step), len(text))


def fit(docs: DataFrame, learn_from: Column | None = None, most: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from a sample of the labelled rows (doc_id, text, lang) where ``learn_from`` holds.

    Of each language up to ``most`` documents are used, chosen by a hash of
    their id, so what reaches the driver is bounded for each language.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = rows if learn_from is None else rows.where(learn_from)
    turn = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    sized = rows.select("lang", "doc_id", (F.length("text") > LONG_DOCUMENT).alias("long"))
    picked = sized.withColumn("place", F.row_number().over(turn)).where(F.col("place") <= most)
    picked = picked.groupBy("lang", "doc_id").agg(F.min("place").alias("place"))
    texts = rows.join(F.broadcast(picked), ["lang", "doc_id"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    samples: dict[str, str] = {}
    for r in sorted(texts.collect(), key=lambda r: (r["lang"], r["place"])):
        samples[r["lang"]] = samples.get(r["lang"], "") + " " + normalise(r["text"])
    return Model({k: suffix_automaton(v.encode()) for k, v in sorted(samples.items()) if v.strip()})


def _phrases(blocks: np.ndarray, lengths: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Phrases that each block needs; ``blocks`` has a row for each position, longest blocks first."""
    known = np.unique(automaton.symbol)
    column = np.zeros(256, np.uint8)  # 0: bytes that the sample lacks, which no move reads
    column[known] = np.arange(1, len(known) + 1)
    symbols = len(known) + 1
    # moves that end a phrase lead to where its last letter would begin the next one, as negative numbers
    table = np.zeros((automaton.states, symbols), np.int32)
    start = np.zeros(symbols, np.int32)
    first = automaton.source == 0
    start[column[automaton.symbol[first]]] = automaton.target[first]
    table[:] = -start - 1
    table[automaton.source, column[automaton.symbol]] = automaton.target
    table = table.ravel()
    found = np.zeros(blocks.shape[1], np.int32)
    state = np.zeros(blocks.shape[1], np.int64)
    active = np.searchsorted(-lengths, -np.arange(len(blocks)), "left")
    for letters, n in zip(blocks, active.tolist(), strict=True):
        to = table[state[:n] * symbols + column[letters[:n]]]
        ended = to < 0
        found[:n] += ended
        state[:n] = np.where(ended, -to - 1, to)
    return found + 1


def identify(model: Model, text: Column) -> Column:
    """The language of ``text`` and a score from 0 to 1, how far the runner-up is behind: a struct."""
    bound_batches()
    shared = SparkSession.active().sparkContext.broadcast(model)  # a few documents of each language

    def run(column: pa.Array) -> pa.Array:
        model = shared.value
        names = list(model.languages)

        def judge(texts: list[bytes]) -> tuple[list[str], list[float]]:
            sizes = np.array([len(t) for t in texts], np.int64)
            letters = np.frombuffer(b"".join(texts), np.uint8)
            begins = np.concatenate(([0], np.cumsum(sizes)))[:-1]
            count = -(-sizes // BLOCK)
            rows = np.repeat(np.arange(len(texts)), count)
            nth = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
            lengths = np.minimum(sizes[rows] - nth * BLOCK, BLOCK)
            order = np.argsort(-lengths, kind="stable")
            rows, lengths, at = rows[order], lengths[order], (begins[rows] + nth * BLOCK)[order]
            letters = np.append(letters, np.zeros(BLOCK, np.uint8))
            blocks = np.ascontiguousarray(letters[at[None, :] + np.arange(BLOCK)[:, None]]) if len(at) else np.zeros((0, 0), np.uint8)
            totals = np.stack([
                np.bincount(rows, _phrases(blocks, lengths, a), len(texts)) * np.log(a.length + 1) for a in model.languages.values()
            ])
            best = totals.argmin(axis=0)
            least = totals.min(axis=0)
            second = np.partition(totals, 1, axis=0)[1] if len(names) > 1 else np.full(len(texts), np.inf)
            score = 1 - least / np.maximum(second, least)
            return [names[i] for i in best], score.tolist()

        n, at = len(column), 0
        labels, scores = [UNDETERMINED] * n, [0.0] * n
        while at < n and names:
            held, places, size = [], [], 0
            while at < n and size < _BATCH_BYTES:
                text = normalise(column[at].as_py() or "").encode()
                if text.strip():
                    held.append(text)
                    places.append(at)
                    size += len(text)
                at += 1
            if held:
                for place, label, score in zip(places, *judge(held), strict=True):
                    labels[place], scores[place] = label, score
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return arrow_udf(run, kind)(text)
