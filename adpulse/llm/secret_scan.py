"""Finding credentials in text: known forms by pattern, unknown ones by tests of randomness.

Keys are drawn at random, words are not. Long unbroken strings are tested for an even
use of their alphabet, for frequent changes between kinds of characters, and for the
lack of correlation between neighbours. Each test asks how likely ordinary writing is
to look so random; a false-discovery rate over the whole corpus decides what counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, lgamma, log, log1p, sqrt, exp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import slices
from adpulse.llm.components import written

#: Known forms, with the group that must be long enough and its least length; letters of the first are taken in either case.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: What a text must hold for a pattern to be worth running; each is implied by the pattern.
_HINTS = {"assign": r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": "AKIA", "hex": "[0-9a-f]{24}"}

RANDOM = "random"
SHORTEST = 20
_STRING = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}")
#: Alphabets, smallest first: a string is read in the first that holds all its characters.
ENCODINGS = {"hex": ("0123456789abcdef", 16), "hex upper": ("0123456789ABCDEF", 16), "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32),
             "letters": ("abcdefghijklmnopqrstuvwxyz", 26), "base36": ("abcdefghijklmnopqrstuvwxyz0123456789", 36),
             "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 64)}
_ENCODINGS = [(frozenset(letters), size) for letters, size in ENCODINGS.values()]

#: Ordinary writing: the chance that two of its characters are equal, that the kind of character changes from one to the next,
#: and the correlation between neighbours (vowels and consonants take turns).
SAME_CHARACTER, KIND_CHANGE, NEIGHBOURS = 0.075, 0.12, -0.3
FALSE_DISCOVERIES = 0.001
_STEPS, _MOST = 4, 400  # evidence is counted in quarters of a power of ten, up to 10^-100


def _above(z: float) -> float:
    return max(erfc(z / sqrt(2)) / 2, 1e-300)


def _tail(successes: int, trials: int, chance: float) -> float:
    """Probability of at least so many successes."""
    total = 0.0
    for k in range(successes, trials + 1):
        total += exp(lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1) + k * log(chance) + (trials - k) * log1p(-chance))
    return min(max(total, 1e-300), 1.0)


def doubt(string: str) -> float:
    """How likely ordinary writing of this length is to look as random as the string: 1 for words, near 0 for keys."""
    body = string.rstrip("=")
    letters = set(body)
    size = next((size for alphabet, size in _ENCODINGS if letters <= alphabet), 64)
    count = len(body)
    codes = np.frombuffer(body.encode("ascii"), np.uint8)
    # Uniformity: the chi-squared statistic grows with the number of equal pairs; writing has more of them than a random string.
    used = np.bincount(codes)
    chi = size / count * float((used * used).sum()) - count
    usual = (size * SAME_CHARACTER - 1) * (count - 1) + size - 1
    even = _above((usual - chi) / sqrt(2 * size + 4 * usual))
    # Runs: of digits, capitals and small letters.
    kind = np.where(codes < 58, 0, np.where(codes < 91, 1, 2))
    changes = _tail(int(np.count_nonzero(kind[1:] != kind[:-1])), count - 1, KIND_CHANGE)
    # Serial correlation of vowels.
    vowel = np.isin(codes | 32, [97, 101, 105, 111, 117]).astype(float)
    spread = vowel.var()
    serial = float(((vowel[1:] - vowel.mean()) * (vowel[:-1] - vowel.mean())).mean() / spread) if spread else 0.0
    loose = _above((serial - NEIGHBOURS) * sqrt(count))
    statistic = -(log(even) + log(changes) + log(loose))  # Fisher's sum of three tests: a gamma variable
    return exp(-statistic) * (1 + statistic + statistic * statistic / 2)


def known_spans(text: str, kinds: list[str]) -> list[tuple[int, int, str]]:
    """Matches (start, end, kind) of the known forms, leftmost and non-overlapping per kind, without those too short."""
    return [(*match.span(), kind) for kind in kinds for match in PATTERNS[kind][0].finditer(text) if len(match[PATTERNS[kind][1]]) >= PATTERNS[kind][2]]


def _length_class(length: int) -> int:
    return min(length.bit_length(), 12)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    one = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("length", pa.int32()), ("evidence", pa.int32())])
    for batch in batches:
        for rows, _, _ in slices(batch, "text"):
            texts = pc.fill_null(rows.column("text"), "")
            hints = {kind: pc.match_substring_regex(texts, hint).to_pylist() for kind, hint in _HINTS.items()}
            strings = pc.match_substring_regex(texts, f"[A-Za-z0-9+/_-]{{{SHORTEST}}}").to_pylist()
            found = [[] for _ in range(len(texts))]
            for row, own in enumerate(found):
                kinds = [kind for kind in PATTERNS if hints[kind][row]]
                if not kinds and not strings[row]:
                    continue
                text = texts[row].as_py()
                own += [{"start": start, "end": end, "kind": kind, "length": 0, "evidence": 0} for start, end, kind in known_spans(text, kinds)]
                for match in _STRING.finditer(text) if strings[row] else ():
                    evidence = min(int(-log(max(doubt(match[0]), 1e-300)) / log(10) * _STEPS), _MOST)
                    own.append({"start": match.start(), "end": match.end(), "kind": RANDOM, "length": _length_class(len(match[0])), "evidence": evidence})
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.list_(one))], ["doc_id", "found"])


def least_evidence(counts: dict[tuple[int, int], int], rate: float) -> dict[int, int]:
    """For each class of lengths the evidence from which at most ``rate`` of what is taken should be ordinary writing.

    ``counts`` has the number of strings by length class and evidence. The step-up rule of Benjamini and Hochberg
    runs in every class on its own, since long strings give stronger evidence than short ones of the same nature.
    """
    least = {}
    for length in {length for length, _ in counts}:
        own = {evidence: count for (other, evidence), count in counts.items() if other == length}
        total, taken = sum(own.values()), 0
        for evidence in sorted(own, reverse=True):
            taken += own[evidence]
            if total * 10 ** (-evidence / _STEPS) <= rate * taken:
                least[length] = evidence
    return least


def secret_spans(spark: SparkSession, docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Spans of credentials in every whole text.

    Returns doc_id and spans, an array of (start, end, kind) in code points, end
    exclusive, sorted by start and then in the order assign, access, hex, random.
    Null and empty texts have none; rows with repeated ids are kept.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = written(spark, docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id {id_type}, found array<struct<start:long,end:long,kind:string,length:int,evidence:int>>"), "secret-candidates")
    strings = found.select(F.explode("found").alias("x")).where(F.col("x.kind") == RANDOM).groupBy("x.length", "x.evidence").count()
    least = least_evidence({(row["length"], row["evidence"]): row["count"] for row in strings.collect()}, rate)  # a few hundred rows at most
    enough = F.lit(False)
    kinds = F.array(*map(F.lit, [*PATTERNS, RANDOM]))

    def kept(x):
        test = enough
        for length, evidence in least.items():
            test = test | ((x["length"] == length) & (x["evidence"] >= evidence))
        return (x["kind"] != RANDOM) | test

    ordered = F.array_sort(F.transform(F.filter("found", kept), lambda x: F.struct(x["start"].alias("start"), F.array_position(kinds, x["kind"]).alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return found.select("doc_id", F.transform(ordered, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))).alias("spans"))


def masked(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text column with each stretch of overlapping spans (a column of `secret_spans`) replaced by a mark."""
    return F.expr(f"""
        aggregate({spans}, named_struct('done', '', 'at', 0L), (sum, x) -> named_struct(
            'done', case when x.start < sum.at then sum.done
                         else concat(sum.done, substring({text}, cast(sum.at + 1 as int), cast(x.start - sum.at as int)), '{mark}') end,
            'at', greatest(sum.at, x.end)), sum -> concat(sum.done, substring({text}, cast(sum.at + 1 as int))))""")
