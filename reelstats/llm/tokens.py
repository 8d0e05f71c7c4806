"""Encoding of many texts with a byte-level BPE tokenizer file, common words only once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from reelstats.llm.words import Text, WordTable, pieces, slices

#: Words whose ids a worker remembers: the first ones it meets, which are mostly the common ones.
REMEMBERED_WORDS = 500_000
#: Text encoded at a time, in bytes; the arrays for it take many times as much memory.
ENCODED_BYTES = 1 << 18
#: How byte-level BPE splits a text into the words that it encodes on their own.
_WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_FIRST = np.uint64(0x5851F42D4C957F2D)


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes; files write each byte as a printable character.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class Tokens(NamedTuple):
    """Token ids (unsigned 32-bit) of several texts, and where each text's start (one more offset than texts)."""

    ids: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Token ids of whole text columns.

    Byte-level BPE splits a text before each single space between words, so the
    ids of ``" word"`` are the same everywhere and are looked up by the word's
    hash; words that are not remembered are encoded together.  Texts in which a
    space meets other white space are encoded whole.  Special tokens in a text
    are ordinary text.

    The file's vocabulary must list merged tokens in the order of their merges,
    as byte-level BPE trainers write it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        model = json.loads(self._tokenizer.to_str())["model"]
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: the vocabulary is not in the order of its merges")
        special = {t["content"] for t in json.loads(self._tokenizer.to_str())["added_tokens"]}
        ranks = _token_bytes({t: i for t, i in vocabulary.items() if t not in special})
        self._words = tiktoken.Encoding("words", pat_str=_WORD, mergeable_ranks=ranks, special_tokens={})
        self._after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_space[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self._spans = WordTable(REMEMBERED_WORDS, [np.uint32] * 2)  # first id in the pool, number of ids
        self._pool = np.empty(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each ``" word"`` and where they start: at every token that starts with a space."""
        if not words:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        ids = np.array(self._words.encode_ordinary(" " + " ".join(words)), np.uint32)
        return ids, np.flatnonzero(self._after_space[ids])

    def encode(self, column: pa.Array) -> Iterator[Tokens]:
        """The texts' ids in order, some texts at a time; a null text has none."""
        for text in slices(column, ENCODED_BYTES):
            yield self._encode_slice(text)

    def _encode_slice(self, text: Text) -> Tokens:
        data, offsets = text
        words = pieces(text, b" ")
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
        # what starts a text has no space before it, and its own ids
        first = words.starts == offsets[:-1][rows]
        keys = np.where(first, words.hashes ^ _FIRST, words.hashes)
        spans, known = self._spans.find(keys)
        new = np.flatnonzero(~known)
        new_keys, where, back = np.unique(keys[new], return_index=True, return_inverse=True)
        places = new[where]
        raw = data.tobytes()
        strings = [raw[a:b].decode() for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)]
        starts_text = first[places]
        inner = np.flatnonzero(~starts_text)
        pool, starts = self._encode_words([strings[i] for i in inner])
        new_spans = np.zeros((len(new_keys), 2), np.int64)
        odd = np.array([s[0].isspace() for s in strings], bool) & ~starts_text
        if len(starts) == len(inner):
            new_spans[inner] = np.column_stack((starts, np.diff(np.append(starts, len(pool)))))
        else:  # a word of white space has merged with its neighbour's space
            odd[inner] = True
        pools, size = [self._pool, pool], len(pool)
        for i in np.flatnonzero(starts_text):
            own = np.array(self._words.encode_ordinary(strings[i]), np.uint32)
            new_spans[i] = size, len(own)
            size += len(own)
            pools.append(own)
        new_spans[:, 0] += len(self._pool)
        for column, found_now in zip(spans, new_spans.T, strict=True):
            column[new] = found_now[back]
        pool = np.concatenate(pools)

        at, sizes = (column.astype(np.int64) for column in spans)
        into = np.concatenate(([0], np.cumsum(sizes)))
        ids = pool[np.repeat(at - into[:-1], sizes) + np.arange(into[-1])]
        found = Tokens(ids, into[words.offsets])
        if not self._spans.full and not odd.any():
            self._spans.add(new_keys, list(new_spans.T))
            self._pool = pool
        return self._whole(text, found, self._mixed_spaces(text, rows[new], odd[back]))

    @staticmethod
    def _mixed_spaces(text: Text, rows: np.ndarray, odd: np.ndarray) -> np.ndarray:
        """Texts where white space follows a space, or that end with one."""
        data, offsets = text
        space = data == 32
        double = space.copy()
        double[:-1] &= space[1:]
        edge = offsets[1:][np.diff(offsets) > 0] - 1
        double[edge] = space[edge]
        return np.union1d(rows[odd], np.searchsorted(offsets, np.flatnonzero(double), "right") - 1)

    def _whole(self, text: Text, found: Tokens, rows: np.ndarray) -> Tokens:
        """``found`` with the ids of ``rows`` replaced by those of the texts encoded whole."""
        if not len(rows):
            return found
        parts = np.split(found.ids, found.offsets[1:-1])
        for i in rows.tolist():
            whole = text.data[text.offsets[i] : text.offsets[i + 1]].tobytes().decode()
            parts[i] = np.array(self._tokenizer.encode(whole, add_special_tokens=False).ids, np.uint32)
        return Tokens(np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts]))))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, which must be there on every machine."""
    return Encoder(path)
