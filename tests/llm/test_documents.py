"""Operators on documents against plain Python over the same made-up rows."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstats.llm import edits, factors, fingerprints, jaccard, language, packing, quality, segments
from reelstats.llm.tokens import Encoder
from reelstats.session import checkpoint_root

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_near_duplicates_match_all_pairs(documents, rows, nothing):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(rows)
    assert jaccard.near_duplicates(nothing).count() == 0


def test_repeated_passages_match_window_search(documents, rows, nothing):
    first: dict[tuple, int] = {}
    for i, text in rows:
        w = (text or "").encode().split()
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    found = {r.doc_id: r for r in factors.remove_repeats(documents, separator=" ").collect()}
    for i, text in rows:
        w = (text or "").encode().split()
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        assert found[i].n_removed == len(gone)
        assert (found[i].text or "").encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
    assert factors.remove_repeats(nothing).count() == 0


def test_block_hashes_take_no_disk_while_texts_are_cut(spark, documents):
    made = Path(checkpoint_root(spark).removeprefix("file:")) / "reelstats"
    before = set(made.glob("*/*"))
    cut = factors.remove_repeats(documents)
    assert [table.name for table in set(made.glob("*/*")) - before] == ["repeated"]
    assert cut.count() == documents.count()


def test_counts_and_rules(documents, rows, nothing, spark):
    found = {r.doc_id: r for r in quality.judge(documents, []).collect()}
    for i, text in rows:
        w = (text or "").encode().split()
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(w), len(covered))
        assert found[i].base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    labels = spark.createDataFrame([(i, int(i % 2), None) for i, _ in rows], "doc_id long, quality int, toxic int")
    marked = documents.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit(" ##### " * 90))).otherwise(F.col("text")))
    rules = quality.fit_rules(marked, labels)
    kept = {r.doc_id for r in quality.keep(marked, rules).collect()}
    assert rules and kept and all(i % 2 for i in kept)
    assert quality.fit_rules(nothing, labels) == [] and quality.keep(nothing, []).columns == nothing.columns


def test_every_token_is_packed_once(documents, rows, nothing):
    tokenizer = Tokenizer.from_file(BPE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents, BPE).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in rows:
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for held in by_sequence.values():
        ends = np.cumsum([r.length for r in sorted(held, key=lambda r: r.offset)])
        assert ends[-1] <= 1024 and sorted(r.offset for r in held)[1:] == ends[:-1].tolist()
    assert packing.pack(nothing, BPE).count() == 0


def test_only_the_last_window_has_room():
    """Made-up documents that fit together badly in windows of 1,024, and some that fit well."""
    rng = np.random.default_rng(3)
    pools = [[size] * 250 for size in (345, 520, 600, 700, 1023)] + [rng.integers(520, 750, 200).tolist(), rng.integers(1, 3000, 90).tolist()]
    for sizes in [*pools, [300], [600, 600], [100] * 15]:
        for last in (False, True):
            pieces = [(i, 0, np.arange(n, dtype=np.uint32), n) for i, n in enumerate(sizes)]
            windows, rest = packing.fill(pieces, 1024, last)
            lengths = sorted(sum(len(p[2]) for p in held) for held in windows)
            assert set(lengths[last:]) <= {1024} and sum(len(p[2]) for p in rest) < (1 if last else 1024)
            got = sorted((doc, start + k, v) for held in [*windows, rest] for doc, start, ids, _ in held for k, v in enumerate(ids.tolist()))
            assert got == [(i, k, k) for i, n in enumerate(sizes) for k in range(n)]


def test_language_of_held_out_text(spark, nothing):
    """Two made-up languages that differ in their syllables."""
    rng = np.random.default_rng(1)
    sounds = {"xa": ["ka", "to", "mi", "ru"], "xb": ["schel", "ing", "ver", "ost"]}

    def make(lang: str) -> str:
        return " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(60))

    data = [(i, make(lang), lang) for i, lang in enumerate(["xa", "xb"] * 40)]
    docs = spark.createDataFrame([*data, (90, None, "xa"), (91, "12 ?", "xb"), (92, "中", None)], "doc_id long, text string, lang string")
    model = language.fit(docs, F.col("doc_id") < 40)
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(model, F.col("text")).alias("found")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in data)
    assert found[90].lang_pred == found[91].lang_pred == "und" and found[92].lang_pred in sounds
    assert language.fit(nothing).languages == {}


def test_language_with_a_single_labelled_document(spark):
    """Made-up languages of the same letters: one labelled document of one, sixty of the other."""
    rng = np.random.default_rng(4)
    words = {lang: ["".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 8))) for _ in range(150)] for lang in ("few", "many")}
    rows = [(i, " ".join(rng.choice(words[lang], 120)), lang) for i, lang in enumerate(["few"] * 41 + ["many"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, (F.col("doc_id") == 0) | (F.col("doc_id") > 80))
    found = docs.where("doc_id BETWEEN 1 AND 80").select("lang", language.identify(model, F.col("text")).lang_pred.alias("found"))
    assert found.where("lang <> found").count() == 0


def test_language_by_letters_of_any_script(spark):
    """Made-up languages with equal word lengths: one of 300 letters, two of other letters, two that differ in vowel signs."""
    rng = np.random.default_rng(2)
    signs = {"xd": "\u093e\u0940", "xe": "\u0941\u0947"}
    sounds = {"xa": [chr(0x4E00 + i) for i in range(300)], "xb": [chr(0xAC00 + i) for i in range(20)], "xc": [chr(0xB000 + i) for i in range(20)]}
    sounds |= {lang: [chr(0x0915 + i) + sign for i in range(10) for sign in both] for lang, both in signs.items()}
    data = [(i, " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(60)), lang) for i, lang in enumerate(sorted(sounds) * 20)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = language.fit(docs, F.col("doc_id") < 50)
    found = docs.select("doc_id", language.identify(model, F.col("text")).lang_pred.alias("lang")).collect()
    assert {r.doc_id: r.lang for r in found} == {i: lang for i, _, lang in data}


def test_fingerprints_tell_what_changed(documents, rows, nothing):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents).collect()}
    texts = [t or "" for _, t in rows]
    for k, (i, _) in enumerate(rows):
        n, after = len(texts[k]), texts[(k + 1) % len(rows)]
        edited = texts[k][: n - n // 2] + after[: n // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_next <= 1 and (texts[k] != after or found[i].near_next == 1)
        if len(texts[k].split()) > 150 and texts[k] != after:
            assert found[i].near_edited > 0.3
    assert len({t for t in texts}) >= len({r.fingerprint for r in found.values()})
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_recovered_paragraphs_are_the_difference():
    a, b = (fingerprints.digest(pa.array(t)) for t in (["p q\nr s\nr s", "x " * 5000], ["p q\nt\nr s", ""]))
    rows, keys, ours = fingerprints.differences(a, b)

    def own(d: fingerprints.Digests, i: int) -> set[int]:
        return set(d.keys[d.rows == i].tolist())

    for i in (0, 1):
        assert set(keys[(rows == i) & ours].tolist()) == own(a, i) - own(b, i)
        assert set(keys[(rows == i) & ~ours].tolist()) == own(b, i) - own(a, i)


def test_segmentations_decode_and_rank(documents, rows):
    model = SentencePieceProcessor(model_file=PIECES)
    best = documents.select("doc_id", segments.n_best(PIECES)("text").alias("best"))
    found = {r.doc_id: r for r in best.select("doc_id", "best", segments.decoder(PIECES)("best.ids").alias("back")).collect()}
    for i, text in rows:
        assert found[i].back == (text or "")
        assert np.frombuffer(found[i].best.ids, "<u4").tolist() == model.encode(text or "") and found[i].best.n_pieces == len(found[i].best.ids) // 4
        scores = [found[i].best.score, *[o.score for o in found[i].best.others]]
        assert scores == sorted(scores, reverse=True)
    lattice = segments.Lattice(PIECES)

    def every(word: str) -> list[float]:
        if not word:
            return [0.0]
        heads = [(k, lattice.pieces[word[:k]][1]) for k in range(1, len(word) + 1) if word[:k] in lattice.pieces]
        return [score + rest for k, score in heads for rest in every(word[k:])]

    assert [s for s, _ in lattice.n_best("▁thing", 5)] == sorted(every("▁thing"), reverse=True)[:5]


def test_remembered_words_take_little_memory():
    """A worker keeps them beside all else it holds, as every other worker of its machine does."""
    for words, most in ((segments.Segmenter(PIECES, 3).words, 64 << 20), (Encoder(BPE)._spans, 16 << 20)):
        per_word = words.keys.itemsize + sum(column.itemsize for column in words.values)
        assert words.most * per_word < most


def test_words_beyond_those_remembered_are_encoded():
    # words made up for the test
    texts = pa.array([" ".join(f"w{k * 7919 % 5000}x" for k in range(a, a + 3000)) for a in range(0, 9000, 1000)])
    whole = [t.ids.tolist() for t in Encoder(BPE).encode(texts)], segments.Segmenter(PIECES, 3).run(texts)
    encoder, segmenter = Encoder(BPE), segments.Segmenter(PIECES, 3)
    encoder._spans.most = segmenter.words.most = 1000
    few = [[t.ids.tolist() for t in encoder.encode(texts.slice(i, 1))] for i in range(len(texts))]
    assert sum((ids for text in few for ids in text), []) == sum(whole[0], [])
    assert [segmenter.run(texts.slice(i, 1))[0] for i in range(len(texts))] == whole[1]
    assert len(segmenter.words.keys) < 5000


def test_token_counts_follow_edits(documents, rows):
    tokenizer = Tokenizer.from_file(BPE)
    change = F.expr("array(named_struct('at', 40, 'removed', 5, 'inserted', ' new  text'), named_struct('at', 900, 'removed', 0, 'inserted', 'q'))")
    counted = documents.withColumn("tree", edits.token_tree(BPE)("text")).withColumn("edits", change)
    for r in counted.select("doc_id", "tree", edits.edit_text(BPE)("text", "tree", "edits").alias("new")).collect():
        old = dict(rows)[r.doc_id] or ""
        new = old[:900] + "q" + old[900:]
        new = new[:40] + " new  text" + new[45:]
        assert r.new.text == new
        for text, tree in ((old, r.tree), (new, r.new.tree)):
            assert tree.sums[0] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_checksum_of_ids_is_of_little_endian_bytes(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    piece = packing.pack(docs, BPE).withColumn("crc", F.crc32("ids")).first()
    assert piece.crc == zlib.crc32(np.frombuffer(piece.ids, "<u4").astype("<u4").tobytes())
