"""URL filter: glob rules for hosts and paths, all matched at once by a bit-parallel automaton.

Every rule's glob takes a run of bits in a row of 64-bit words (multiword
Shift-And).  Reading one byte of a URL moves all rules on by one shift and two
masks, whatever their number; many URLs are read in step.

Globs: ``*`` is any text without a slash, ``**`` any text, ``?`` one character
other than a slash.  A null URL, or one without ``://``, has an empty host and
path, which no host rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

from reelstats.llm.words import slices

_SLASH = ord("/")
_WORD = 64


class Rule(NamedTuple):
    """``prefix`` is a host and the start of a path, such as ``example.com/en/``; subdomains are included."""

    prefix: str
    verdict: str

    @property
    def glob(self) -> str:
        """Matches a dot, the host and the path."""
        return f"*.{self.prefix}**"


class Automaton:
    """Shift-And masks of several globs."""

    def __init__(self, globs: Sequence[str]):
        advance: list[np.ndarray] = []
        stay: list[np.ndarray] = []
        starts, ends = [], []
        every = np.ones(256, bool)
        inside = every.copy()
        inside[_SLASH] = False
        follows = np.zeros(256, bool)  # second and later bytes of a character
        follows[0x80:0xC0] = True
        for glob in globs:
            starts.append(len(advance))
            advance.append(np.zeros(256, bool))
            stay.append(np.zeros(256, bool))
            rest = glob.encode()
            while rest:
                if rest.startswith(b"*"):
                    stay[-1] = stay[-1] | (every if rest.startswith(b"**") else inside)
                    rest = rest[2:] if rest.startswith(b"**") else rest[1:]
                    continue
                one = np.zeros(256, bool)
                one[rest[0]] = True
                single = rest[:1] == b"?"
                advance.append(inside & ~follows if single else one)
                stay.append(follows.copy() if single else np.zeros(256, bool))
                rest = rest[1:]
            ends.append(len(advance) - 1)
        self.words = -(-len(advance) // _WORD) or 1
        self.advance, self.stay = self._masks(advance), self._masks(stay)
        self.start = np.zeros(self.words, np.uint64)
        for bit in starts:
            self.start[bit // _WORD] |= np.uint64(1 << bit % _WORD)
        self.ends = [(bit // _WORD, np.uint64(1 << bit % _WORD)) for bit in ends]

    def _masks(self, flags: list[np.ndarray]) -> np.ndarray:
        """(256, words): for each byte, the bits of the states it leads to."""
        out = np.zeros((256, self.words), np.uint64)
        for bit, allowed in enumerate(flags):
            out[allowed, bit // _WORD] |= np.uint64(1 << bit % _WORD)
        return out

    def first_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text the number of the first glob that matches all of it, or -1."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = offsets[:-1][order], lengths[order]
        states = np.repeat(self.start[None, :], len(order), axis=0)
        for i in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -i, "left"))
            letters, now = data[begins[:n] + i], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(_WORD - 1)
            states[:n] = (moved & self.advance[letters]) | (now & self.stay[letters])
        found = np.full(len(order), -1)
        for number in reversed(range(len(self.ends))):
            word, bit = self.ends[number]
            found[(states[:, word] & bit) != 0] = number
        out = np.empty_like(found)
        out[order] = found
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the first ``/``, ``?`` or ``#``, A-Z lower-cased; then up to ``?`` or ``#``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def judge(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, the longest rule that fits (or null) and its verdict, else ``otherwise``.

    ``pages`` has page_id and url; other columns are ignored.  Of equally long
    rules the first one counts.
    """
    ranked = sorted(rules, key=lambda r: -len(r.prefix))
    automaton = Automaton([r.glob for r in ranked])

    def best(column: pa.Array) -> pa.Array:
        found = [automaton.first_match(*text) for text in slices(column)]
        return pa.array(np.concatenate(found) if found else [], pa.int32())

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    number = arrow_udf(best, IntegerType())(F.concat(F.lit("."), "host", "path"))
    labels = F.array(*[F.lit(r.prefix) for r in ranked]).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked]).cast("array<string>")
    fits = F.col("number") >= 0
    return parts.select("*", number.alias("number")).select(
        "page_id", "host", "path",
        F.when(fits, F.get(labels, F.col("number"))).alias("rule"),
        F.when(fits, F.get(verdicts, F.col("number"))).otherwise(F.lit(otherwise)).alias("verdict"),
    )
