"""Token ids of whole texts for a public byte-level BPE vocabulary.

A byte-level BPE first cuts a text into pieces (a word with the space before it,
a number, a run of signs, white space) and then merges inside each piece. Texts
repeat their pieces, so the cut is done for a slice of texts at once and each
different piece goes through the tokenizer only once per worker.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from itertools import chain

import numpy as np
import tiktoken

from adpulse.llm.arrays import mixed, spread

_LETTER, _NUMBER, _SPACE, _SIGN = 1, 2, 3, 4
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that the vocabulary's cut keeps together with their apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_CACHE_PIECES = 1_500_000


def _kinds() -> np.ndarray:
    first = "".join(unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1))
    first = np.frombuffer(first.encode("ascii"), np.uint8)
    kinds = np.full(len(first), _SIGN, np.uint8)
    kinds[first == ord("L")], kinds[first == ord("N")] = _LETTER, _NUMBER
    kinds[_SPACES] = _SPACE
    return kinds


def _ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary of a byte-level BPE file as bytes, whose ids follow the order of the merges, and its added tokens."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    vocabulary, added = whole["model"]["vocab"], {token["content"]: token["id"] for token in whole.get("added_tokens", [])}
    # Such files write a byte as the character of its code, but shift those that don't print to 256 and on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [code for code in range(256) if code not in plain]
    byte = {chr(code): code for code in plain} | {chr(256 + k): code for k, code in enumerate(shifted)}
    return {bytes(byte[sign] for sign in token): number for token, number in vocabulary.items() if token not in added and all(x in byte for x in token)}, added


def piece_starts(codes: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where each piece begins; ``offsets`` are those of the texts in ``codes``."""
    size = len(codes)
    kind = kinds[codes]
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    change = np.ones(size, bool)
    change[1:] = kind[1:] != kind[:-1]
    change |= first[:-1]
    space = kind == _SPACE
    follows = np.zeros(size, bool)  # a code that is not white space comes next in the same text
    follows[:-1] = ~space[1:] & ~first[1:-1]
    joined = np.zeros(size, bool)  # the piece began at the blank before it
    joined[1:] = (codes[:-1] == 32) & ~first[1:-1]
    start = np.where(space, change | follows, change & ~joined)
    quotes = np.flatnonzero((codes == 39) & start)
    for at in quotes[(quotes + 1 < size)]:
        stop = at + 1
        while stop < min(size, at + 3) and not first[stop]:
            stop += 1
        rest = "".join(map(chr, codes[at + 1:stop]))
        ending = next((e for e in _ENDINGS if rest.startswith(e)), None)
        if ending:
            start[at + 1] = False
            after = at + 1 + len(ending)
            if after < size and not first[after] and kind[after] == _LETTER:
                start[after] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes slices of texts; keeps the ids of the pieces it has met, up to a fixed number."""

    def __init__(self, path: str):
        ranks, self._added = _ranks(path)
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._kinds = _kinds()
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._starts = self._counts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids = [[self._added[piece]] if piece in self._added else self._pieces.encode_ordinary(piece) for piece in pieces]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = len(self._ids) + np.cumsum(counts) - counts
        self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))))
        keys = np.concatenate((self._keys, keys))
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._starts = np.concatenate((self._starts, starts))[order]
        self._counts = np.concatenate((self._counts, counts))[order]

    def _cut(self, text: str, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where each piece begins; an added token that a text spells out is one piece, with texts of their own around it."""
        spans = []
        for token in self._added:
            at = text.find(token)
            while at >= 0:
                if np.searchsorted(begins, at, side="right") == np.searchsorted(begins, at + len(token) - 1, side="right"):
                    spans.append((at, at + len(token)))
                at = text.find(token, at + len(token))
        starts = piece_starts(codes, np.union1d(begins, np.array(spans, np.int64)), self._kinds)
        for low, high in spans:
            starts = starts[(starts <= low) | (starts >= high)]
        return starts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end; takes UTF-8 bytes and offsets."""
        text = data.tobytes().decode("utf-8", "replace")
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets] if len(data) else offsets
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self._cut(text, codes, begins)
        ends = np.append(starts[1:], len(codes))
        keys = _keyed(codes, starts, ends)
        distinct, where, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > _CACHE_PIECES:
            self._forget()
        slot = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = slot < len(self._keys)
        known[inside] = self._keys[slot[inside]] == distinct[inside]
        if not known.all():
            new = where[~known]
            self._learn(distinct[~known], [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            slot = np.searchsorted(self._keys, distinct)
        place = slot[back]
        counts = self._counts[place]
        ids = self._ids[spread(self._starts[place], counts)]
        total = np.concatenate(([0], np.cumsum(counts)))
        return ids, total[np.searchsorted(starts, begins)]


def _keyed(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    left = ends - starts
    out = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    padded = np.concatenate((codes, np.zeros(2, np.uint32)))
    live, at = np.arange(len(starts)), starts
    while len(live):
        pair = padded[at].astype(np.uint64)
        pair |= np.where(left[live] > 1, padded[at + 1], 0).astype(np.uint64) << np.uint64(32)
        out[live] = mixed((out[live] ^ pair) * np.uint64(0x9E3779B97F4A7C15))
        more = left[live] > 2
        live, at = live[more], at[more] + 2
        left[live] -= 2
    return out
