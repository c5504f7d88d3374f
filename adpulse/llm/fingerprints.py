"""Document fingerprints from prefix polynomial hashes.

With the hash of every prefix of a text, the hash of any span takes one subtraction,
so two spans can be compared without reading them, and the longest common extension
of two places is found by binary search. A fingerprint keeps a few of these hashes from
the start and from the end, and one of every span between places that the characters
around them pick. An edit changes only the spans it touches, so texts with many small
edits still share the others, wherever these stand.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import spread

PRIME = 2**31 - 1
BASE = 1_103_515_245
#: Checkpoints a fingerprint keeps from each end at most.
CHECKPOINTS = 32
#: A span starts where the hash of so many characters is the least within a reach, a power of two, to both sides.
ANCHOR, REACH = 8, 16
#: Longer spans, as in runs of one character, are cut; the length takes two hexadecimal digits.
LONGEST_SPAN = 255


class _Powers:
    """Powers of a number modulo the prime, extended when a longer text comes."""

    def __init__(self, base: int):
        self._base, self._table = base, np.ones(1, np.int64)

    def upto(self, count: int) -> np.ndarray:
        while len(self._table) < count:
            self._table = np.concatenate((self._table, self._table * pow(self._base, len(self._table), PRIME) % PRIME))
        return self._table[:count]


_POWERS, _INVERSES = _Powers(BASE), _Powers(pow(BASE, -1, PRIME))


class Prefixes:
    """Hashes of all prefixes of a text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.size = len(codes)
        self._sums = np.concatenate(([0], np.cumsum(codes * _POWERS.upto(self.size) % PRIME))) % PRIME

    def spans(self, starts: np.ndarray | int, ends: np.ndarray | int) -> np.ndarray:
        """Hashes of spans; equal spans have equal hashes wherever they stand."""
        return (self._sums[ends] - self._sums[starts]) % PRIME * _INVERSES.upto(self.size + 1)[starts] % PRIME

    def common_extension(self, start: int, other: Prefixes, begin: int) -> int:
        """How many characters from ``start`` on equal those of the other text from ``begin`` on."""
        low, high = 0, min(self.size - start, other.size - begin)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, start + middle) == other.spans(begin, begin + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def cuts(self) -> np.ndarray:
        """Start of every span, and the end of the text; whether a place is a start depends on the characters near it."""
        places = np.arange(max(0, self.size - ANCHOR + 1))
        hashes, beyond = self.spans(places, places + ANCHOR), np.full(REACH, PRIME)
        least, width = np.concatenate((beyond, hashes, beyond)), 1
        while width < REACH:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        starts = np.flatnonzero((hashes < least[:len(hashes)]) & (hashes <= least[REACH + 1:]))
        edges = np.unique(np.concatenate(([0], starts, [self.size])))
        count = -(-np.diff(edges) // LONGEST_SPAN)
        return np.append(np.repeat(edges[:-1], count) + LONGEST_SPAN * spread(np.zeros(len(count), np.int64), count), self.size)

    def fingerprint(self) -> str:
        """Length, hash of the whole text, hashes of its beginnings and ends at multiples of a power of two, and all spans.

        A span is given by its hash and its length.
        """
        places = np.arange(1, self.size // _step(self.size) + 1) * _step(self.size)
        begins, ends = self.spans(np.zeros_like(places), places), self.spans(self.size - places, np.full_like(places, self.size))
        cuts = self.cuts()
        spans = np.empty(len(cuts) - 1, [("hash", ">u4"), ("length", "u1")])
        spans["hash"], spans["length"] = self.spans(cuts[:-1], cuts[1:]), np.diff(cuts)
        return f"{self.size:x}.{int(self.spans(0, self.size)):08x}.{_hex(begins)}.{_hex(ends)}.{spans.tobytes().hex()}"


def _step(size: int) -> int:
    return 1 << max(0, (-(-size // CHECKPOINTS) - 1).bit_length())


def _hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def _spans(part: str) -> Counter[str]:
    return Counter(part[k:k + 10] for k in range(0, len(part), 10))


def likeness(one: str, two: str) -> float:
    """Share of the longer text that both have in common; 1 if equal.

    This is what lies in common spans, in any order, or in a common beginning and end
    as far as checkpoints show, whichever is more.
    """
    if one == two:
        return 1.0
    (first, _, *one, some), (second, _, *two, others) = one.split("."), two.split(".")
    first, second = int(first, 16), int(second, 16)
    step = max(_step(first), _step(second))
    shared = 0
    for a, b in zip(one, two):
        low, high = 0, min(first, second) // step
        while low < high:  # the beginnings are equal up to some length and differ beyond it
            middle = (low + high + 1) // 2
            x, y = (8 * (middle * step // _step(size) - 1) for size in (first, second))
            if a[x:x + 8] == b[y:y + 8]:
                low = middle
            else:
                high = middle - 1
        shared += low * step
    common = sum(int(span[8:], 16) * count for span, count in (_spans(some) & _spans(others)).items())
    return min(max(shared, common), first, second) / max(first, second)


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Deal documents to stretches of the descending order of doc_id, each followed by the first of the next stretch.

    Returns stretch, follows (1 for that extra row), doc_id and text, sorted within
    partitions; every text is shuffled once. After the last document comes the first.
    """
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [x / pieces for x in range(1, pieces)] or [0.5]).alias("cuts"), F.max("doc_id").alias("first")).first()
    ids, first = sorted(set(cuts["cuts"] or ())), cuts["first"]
    known = F.array(*map(F.lit, ids)) if ids else F.array().cast("array<bigint>")
    stretch = F.coalesce(F.size(F.filter(known, lambda x: x >= F.col("doc_id"))), F.lit(0))
    stretch = F.when(F.col("doc_id").isNull(), F.lit(len(ids))).otherwise(stretch)
    places = F.array(F.struct(stretch.alias("stretch"), F.lit(0).alias("follows")),
                     F.when(F.array_contains(known, F.col("doc_id")), F.struct((stretch - 1).alias("stretch"), F.lit(1).alias("follows"))),
                     F.when(F.col("doc_id").eqNullSafe(F.lit(first)), F.struct(F.lit(len(ids)).alias("stretch"), F.lit(2).alias("follows"))))
    rows = docs.select("doc_id", "text", F.explode(places).alias("_place")).where("_place is not null")
    rows = rows.select("_place.stretch", "_place.follows", "doc_id", "text")
    return rows.repartition("stretch").sortWithinPartitions("stretch", "follows", F.desc_nulls_last("doc_id"), "text")


def fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, a version with its last third replaced, and compare it with both that and the next.

    The replacement is as many first characters of the next document in descending
    order of doc_id, or all it has. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (0 to 1). Null texts
    count as empty; rows with equal ids follow each other in the order of their texts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for stretch, follows, number, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                own = (stretch, follows, number, text, Prefixes(text).fingerprint())
                if before and before[0] == stretch and not before[1]:
                    _, _, last, old, mark = before
                    third = len(old) // 3
                    edited = old[:len(old) - third] + text[:third]
                    new = Prefixes(edited).fingerprint()
                    out.append((last, len(old), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), mark, new, likeness(mark, new), likeness(mark, own[4])))
                before = own
            columns = list(zip(*out)) or [[] for _ in fields]
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], fields)

    return with_neighbours(docs).mapInArrow(
        run, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
