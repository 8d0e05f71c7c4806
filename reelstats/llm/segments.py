"""Encoding with a SentencePiece model, the n best segmentations, and decoding.

A text's encoding (``ids``) is the one that the model was made for; a model of
merges gets there by merging pieces, whatever their scores add up to.  Beside it
stand the segmentations with the best sums of piece scores, ``likeliest`` and
``others``, for training on varied cuts of a text.  Over a word's lattice of pieces a forward Viterbi
pass gives the best score of reaching each place.  Searching backward from the
end, that score is the exact cost of what is left, so A* finishes the best
segmentation first, then the next, without detours.

No piece holds a space after another character, so a text's segmentation is
that of its words, each with the spaces before it.  The text's n best ones
differ from the best in the words whose alternatives lose least.

Characters without a piece are spelled in byte pieces.  Null and empty texts
have no pieces and score 0.
"""

from __future__ import annotations

from array import array
from bisect import insort
from collections.abc import Callable
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)
from sentencepiece import SentencePieceProcessor

from reelstats.llm.batches import bound_batches
from reelstats.llm.words import Text, WordTable, hash_runs, slices

SPACE = "▁"
#: Words whose segmentation a worker remembers, the first ones it meets; they take about 70 bytes each.
REMEMBERED_WORDS = 1_200_000
#: Text segmented at a time, in bytes; the arrays for it take many times as much memory.
SEGMENTED_BYTES = 1 << 18
N_BEST = 3

_CHANGE = StructType([StructField("word", IntegerType()), StructField("ids", ArrayType(IntegerType()))])
_OTHER = StructType([StructField("score", DoubleType()), StructField("changes", ArrayType(_CHANGE))])
RESULT = StructType([
    StructField("ids", BinaryType()), StructField("n_pieces", LongType()),
    StructField("likeliest", BinaryType()), StructField("score", DoubleType()),
    StructField("others", ArrayType(_OTHER)),
])


class Lattice:
    """The pieces of a model and the search over them."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.piece_size())
        self.pieces = {
            model.id_to_piece(i): (i, model.get_score(i))
            for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError(f"{path}: pieces reach over several words")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = Automaton()  # finds all pieces in a word in one pass
        for piece, (i, score) in self.pieces.items():
            self.matches.add_word(piece, (len(piece), score, (i,)))
        self.matches.make_automaton()
        #: Worse than any common piece, so that bytes are a last resort.
        self.byte_score = min(s for _, s in self.pieces.values() if s > -1e8) - 10

    def encode(self, word: str) -> list[int]:
        """The model's own encoding; it puts the first space there itself."""
        return self.model.encode(word[1:].replace(SPACE, " ")) if word != SPACE else [self.pieces[SPACE][0]]

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best (score, ids) of a word, best first; ties in a fixed order."""
        size = len(word)
        best = [0.0] * (size + 1)
        into: list[list] = [[] for _ in range(size + 1)]
        for last, (length, score, ids) in self.matches.iter(word):
            into[last + 1].append((last + 1 - length, score, ids))
        for end in range(1, size + 1):
            ways = [(best[start] + score, start, ids) for start, score, ids in into[end]]
            if word[end - 1] not in self.pieces:
                spelled = tuple([self.bytes[b] for b in word[end - 1].encode()])
                ways.append((best[end - 1] + self.byte_score * len(spelled), end - 1, spelled))
            if len(ways) > 1:
                ways.sort(reverse=True)
            best[end] = ways[0][0]
            into[end] = ways
        # What a path loses against the best one is known before it is finished, so the
        # queue needs no more entries than there are segmentations still wanted.
        done: list[tuple[float, list[int]]] = []
        queue: list[tuple[float, int, int, tuple]] = [(0.0, 0, size, ())]
        pushed = 0
        while queue and len(done) < n:
            lost, _, at, path = queue.pop(0)
            room = n - 1 - len(done)
            while at:
                ways = into[at]
                top, start, own = ways[0]
                for score, other, ids in ways[1 : room + 1]:
                    more = lost + top - score
                    if len(queue) >= room and more >= queue[room - 1][0]:
                        break
                    pushed += 1
                    insort(queue, (more, pushed, other, (ids, path)))
                at, path = start, (own, path)
            ids = []
            while path:
                ids += path[0]
                path = path[1]
            done.append((best[size] - lost, ids))
        return done


class Segmenter:
    """Segments whole text columns; each worker keeps one for each model file."""

    def __init__(self, path: str, n: int):
        self.lattice, self.n = Lattice(path), n
        # first id in the pool and number of ids, of the encoding and of the best score; that score; what each alternative loses
        self.words = WordTable(REMEMBERED_WORDS, [np.uint32] * 4 + [np.float64] * n)
        self.pool = np.empty(0, np.uint32)

    def run(self, column: pa.Array) -> list[dict]:
        column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), SPACE, " ")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string()))
        out: list[dict] = []
        for text in slices(spaced, SEGMENTED_BYTES):
            out += self._slice(text)
        return out

    def _slice(self, text: Text) -> list[dict]:
        data, offsets = text
        space = data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[offsets[:-1]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        keys = hash_runs(data, starts, ends)
        values, known = self.words.find(keys)
        new = np.flatnonzero(~known)
        new_keys, where, back = np.unique(keys[new], return_index=True, return_inverse=True)
        raw = data.tobytes()

        def word(i: int) -> str:
            return raw[starts[i] : ends[i]].decode().replace(" ", SPACE)

        spans, scores = np.empty((4, len(new_keys)), np.uint32), np.full((self.n, len(new_keys)), np.inf)
        ids, size = array("I"), len(self.pool)
        for k, i in enumerate(new[where].tolist()):
            found = self.lattice.n_best(word(i), self.n)
            encoded, likeliest = self.lattice.encode(word(i)), found[0][1]
            ids.extend(encoded)
            second = size
            if likeliest != encoded:  # mostly they are the same
                second += len(encoded)
                ids.extend(likeliest)
            spans[:, k] = size, len(encoded), second, len(likeliest)
            scores[: len(found), k] = [found[0][0], *[found[0][0] - score for score, _ in found[1:]]]
            size = len(self.pool) + len(ids)
        for column, found_now in zip(values, [*spans, *scores], strict=True):
            column[new] = found_now[back]
        pool = np.concatenate((self.pool, np.array(ids, np.uint32)))
        if not self.words.full:
            self.words.add(new_keys, [*spans, *scores])
            self.pool = pool

        def joined(at: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
            at, sizes = at.astype(np.int64), sizes.astype(np.int64)
            into = np.concatenate(([0], np.cumsum(sizes)))
            return pool[np.repeat(at - into[:-1], sizes) + np.arange(into[-1])].astype("<u4").tobytes(), into

        (encoded, into), (likeliest, into_likeliest) = (joined(*values[k : k + 2]) for k in (0, 2))
        lost = np.column_stack(values[5:])
        out = []
        bounds = np.searchsorted(starts, offsets)
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if offsets[row + 1] - offsets[row] == 1:  # only the space put before it
                out.append({"ids": b"", "n_pieces": 0, "likeliest": b"", "score": 0.0, "others": []})
                continue
            score = float(values[4][a:b].sum())
            out.append({
                "ids": encoded[4 * into[a] : 4 * into[b]], "n_pieces": int(into[b] - into[a]),
                "likeliest": likeliest[4 * into_likeliest[a] : 4 * into_likeliest[b]], "score": score,
                "others": self._others(lost[a:b], score, lambda i, a=a: word(a + i)),
            })
        return out

    def _others(self, lost: np.ndarray, score: float, word: Callable[[int], str]) -> list[dict]:
        """The next best segmentations, from the fewest alternatives that can be in them."""
        n = self.n - 1
        flat = lost.ravel()
        least = np.argpartition(flat, n - 1)[:n] if len(flat) > n else np.arange(len(flat))
        least = [(float(flat[i]), *divmod(int(i), n)) for i in least if np.isfinite(flat[i])]
        mixes = [m for k in range(1, len(least) + 1) for m in combinations(sorted(least), k) if len({w for _, w, _ in m}) == k]
        out = []
        for chosen in sorted(mixes, key=lambda m: (sum(g for g, _, _ in m), len(m), m))[:n]:
            changes = [{"word": w, "ids": self.lattice.n_best(word(w), alternative + 2)[-1][1]} for _, w, alternative in chosen]
            out.append({"score": score - sum(g for g, _, _ in chosen), "changes": changes})
        return out


@lru_cache(maxsize=2)
def _segmenter(path: str, n: int) -> Segmenter:
    return Segmenter(path, n)


def n_best(path: str, n: int = N_BEST) -> Callable[[Column | str], Column]:
    """A function of a text column: its encoding and up to ``n`` segmentations by score, as ``RESULT``.

    ``ids`` is the encoding, ``likeliest`` the segmentation with the best
    ``score``; both are little-endian unsigned 32-bit numbers.  The others name
    the words (from 0) that they cut differently from it, with those words' ids.
    """
    kind = pa.struct([
        ("ids", pa.binary()), ("n_pieces", pa.int64()), ("likeliest", pa.binary()), ("score", pa.float64()),
        ("others", pa.list_(pa.struct([
            ("score", pa.float64()), ("changes", pa.list_(pa.struct([("word", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
        ]))),
    ])

    bound_batches()

    def run(column: pa.Array) -> pa.Array:
        return pa.array(_segmenter(path, n).run(column), kind)

    return arrow_udf(run, RESULT)


@lru_cache(maxsize=2)
def _piece_texts(path: str) -> list[bytes]:
    """What each id of a model stands for; decoding needs no more of it."""
    model = SentencePieceProcessor(model_file=path)
    texts = []
    for i in range(model.piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(piece[3:5], 16)]))
        else:
            texts.append(b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else piece.replace(SPACE, " ").encode())
    return texts


def decoder(path: str) -> Callable[[Column | str], Column]:
    """A function of an ids column (as ``n_best`` gives them): the text they stand for."""

    def run(column: pa.Array) -> pa.Array:
        pieces = _piece_texts(path)
        texts = (b"".join([pieces[i] for i in np.frombuffer(x.as_py() or b"", "<u4").tolist()]) for x in column)
        return pa.array([t[1:].decode() for t in texts], pa.string())

    return arrow_udf(run, StringType())
