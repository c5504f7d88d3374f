"""Texts of an Arrow batch as flat numpy arrays: bytes, words and their hashes.

Every function works on one bounded slice of rows at a time, so a task's memory
follows the slice and its longest text, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text makes a slice of its own.
SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text.

    Yields the rows, the UTF-8 bytes of their texts and the offsets of each text
    in them. Null texts count as empty.
    """
    if not batch.num_rows:
        return
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = int(offsets[first]), int(offsets[last])
        yield batch.slice(first, last - first), data[low:high], offsets[first:last + 1] - low
        first = last


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each maximal run of bytes for which ``inside`` (256 flags) holds, within texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    here = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], here[:-1]))
    starts = np.flatnonzero(here & (~before | edge[:-1]))
    after = np.concatenate((here[1:], [False]))
    ends = np.flatnonzero(here & (~after | edge[1:])) + 1
    return starts, ends


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data) + 1, "<u8", buffer=padded, strides=(1,))
    left = ends - starts
    out = mixed(left.astype(np.uint64) + _ODD)
    live, at = np.arange(len(starts)), starts
    while len(live):
        rest = left[live]
        chunk = windows[at]
        short = rest < 8
        keep = np.where(short, (np.uint64(1) << (8 * np.minimum(rest, 7)).astype(np.uint64)) - np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF))
        out[live] = mixed((out[live] ^ (chunk & keep)) * _ODD)
        more = rest > 8
        live, at = live[more], at[more] + 8
        left[live] -= 8
    return out


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values; entry i covers values i to i + length - 1."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for step in range(1, length):
        out *= _ODD
        out ^= out >> np.uint64(29)
        out += hashes[step:step + count]
    return mixed(out)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts`` and hold ``lengths`` positions, one range after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    begin = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - begin, lengths)
