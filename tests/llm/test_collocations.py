"""Collocations equal a plain count of every phrase; quotient filters give back what they hold."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm.collocations import collocations
from reelstats.llm.quotient import Packing, filters, read_filter, tally


def plain_collocations(rows, least, longest, top):
    """rows: (text, lang)."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {long[i:j] for long, a in often.items() for i in range(len(long)) for j in range(i + 2, len(long) + 1)
                  if j - i < len(long) and a >= counts[long[i:j]]}
        found = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def odd_rows(rows):
    made = [(text, ["en", None, "de"][i % 3]) for i, (_, text) in enumerate(rows * 2)]
    return [*made, ("New York,new york\tNEW york; York new\x0bnew york " * 5, "fr"), ("a a a a a a a a", "fr"), (None, "none"), ("rare", "one")]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counts(spark, rows, monkeypatch, small):
    if small:  # nothing may be shared, little held, many parts
        for name, most in (("MOST_SHARED", 0), ("TALLIED", 50), ("HELD", 90), ("PART_WORDS", 4000), ("HELD_WORDS", 100)):
            monkeypatch.setattr(f"reelstats.llm.collocations.{name}", most)
    made = odd_rows(rows)
    docs = spark.createDataFrame([(*r, "clash", 7) for r in made], "text string, lang string, word string, n long").repartition(3)
    found = collocations(docs, least=4, longest=5, top=300).collect()
    assert len(found) == len(set(found)) > 300 and {tuple(r) for r in found} == plain_collocations(made, 4, 5, 300)


def test_empty_table(spark, nothing):
    assert collocations(nothing).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=60), st.integers(1, 64), st.integers(2, 5), st.integers(0, 5))
def test_filters_lose_nothing(numbers, bits, length, part_bits):
    numbers = np.array([n % (1 << bits) for n in numbers], np.uint64)
    packing, starts = Packing(bits, length), np.arange(max(len(numbers) - length + 1, 0))
    shards = [tally(packing.pack(numbers, starts[i::2])) for i in range(2)]
    read = [read_filter(packing, f, part_bits) for lanes, counts in shards for f in filters(packing, lanes, counts, part_bits)]
    want = Counter(tuple(numbers[i : i + length].tolist()) for i in starts)
    if read:
        lanes, counts = tally([np.concatenate(x) for x in zip(*[r[0] for r in read], strict=True)], np.concatenate([r[1] for r in read]))
        assert dict(zip(map(tuple, packing.unpack(lanes).tolist()), counts.tolist(), strict=True)) == want
    else:
        assert not want
