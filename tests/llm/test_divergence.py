"""The source audit equals a plain count of every term of every source."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from reelstats.llm.divergence import audit_sources


def plain_audit(rows):
    docs = [tuple(x or "" for x in row) for row in rows]
    texts = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)])
             for text, lang, source in docs]
    out = set()
    for lang in {x[1] for x in docs}:
        own = [(s, t) for language, s, t in texts if language == lang]
        within = Counter(term for _, terms in own for term in set(terms))
        kept = [t for t, n in within.items() if n >= 10]
        counts = defaultdict(Counter)
        for source, terms in own:
            counts[source].update(t for t in terms if within[t] >= 10)
        counts[None] = sum(counts.values(), Counter())
        share = {
            s: {t: 1 + 1_000_000_000 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept} for s, c in counts.items()
        }

        def apart(a, b, t, share=share):
            p, q = share[a][t], share[b][t]
            return (p - q) * (p - q) // (p + q)

        for source in {s for s, _ in own}:
            pairs = [(-sum(apart(source, o, t) for t in kept), o.encode()) for o in {s for s, _ in own} if o != source]
            terms = [(-apart(source, None, t), t.encode()) for t in kept if counts[source][t] and share[source][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def check(spark, rows, *others):
    schema = "text string, lang string, source string" + (", term string, n long" if others else "")
    found = audit_sources(spark.createDataFrame([(*r, *others) for r in rows], schema).repartition(3)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_audit(rows)
    return found


def test_equals_plain_counts_with_odd_rows(spark, rows):
    texts = [text for _, text in rows]
    made = [(text, ["en", "de", None][i % 3], ["web", "Web", "news", None, ""][i % 5]) for i, text in enumerate(texts * 2)]
    made += [("Déjà VU, déjà-vu! 12 É", "fr", "a")] * 11 + [("vu", "fr", "b"), (None, "fr", "c"), ("x", "lonely", "only")]
    found = check(spark, made, "clash", 7)
    assert {r["lang"] for r in found} == {"en", "de", "", "fr"}


def test_languages_without_kept_terms_have_equal_sources(spark):
    assert {r["value"] for r in check(spark, [("a b", "en", "x"), ("c", "en", "y"), (None, "en", "z")])} == {0}


def test_empty_table(spark, nothing):
    assert audit_sources(nothing).collect() == []


def test_many_blocks_give_the_same_sums(spark, rows, monkeypatch):
    monkeypatch.setattr("reelstats.llm.divergence.BLOCK_SHARES", 3)
    monkeypatch.setattr("reelstats.llm.divergence.HELD_TERMS", 5)
    check(spark, [(text, "en", str(i % 3)) for i, (_, text) in enumerate(rows * 2)])
