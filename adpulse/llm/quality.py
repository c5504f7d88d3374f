"""Text quality by a generalised additive model with pairwise interactions.

The score of a text is a sum of table look-ups: one table per feature and one per
pair of features that matter together. The tables grow by boosting: each round visits
every feature in turn and adds a small shallow tree over that feature alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrays import hashed, slices, words
from adpulse.llm.sampling import least_hashed

FEATURES = ["log_bytes", "word_bytes", "capitals", "digits", "signs", "stops", "beyond_ascii", "line_bytes", "new_words", "new_lines",
            "signs_at_word_ends", "commonest_word"]
#: Labelled texts that training uses at most.
LABELLED_TEXTS = 50_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SMOOTH = 150, 0.1, 5.0

_WORD, _LINE = np.ones(256, bool), np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = _LINE[[10, 13]] = False
_CODES = np.arange(256)
_CAPITAL, _DIGIT, _STOP, _HIGH = (_CODES >= 65) & (_CODES < 91), (_CODES >= 48) & (_CODES < 58), np.isin(_CODES, [33, 44, 46, 63]), _CODES >= 128
_SIGN = (_CODES > 32) & (_CODES < 127) & ~_CAPITAL & ~_DIGIT & ~_STOP & ~((_CODES >= 97) & (_CODES < 123))


def _repeats(keys: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each text the share of different keys, and the share of the most frequent one."""
    total = np.maximum(np.bincount(owner, minlength=count), 1)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])))) if len(keys) else np.zeros(0, int)
    most = np.zeros(count)
    np.maximum.at(most, owner[new], np.diff(np.append(new, len(keys))))
    return np.bincount(owner[new], minlength=count) / total, most / total


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; all zero for an empty one."""
    count, sizes = len(offsets) - 1, np.diff(offsets)
    share = [np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets]) / np.maximum(sizes, 1) for kind in (_CAPITAL, _DIGIT, _SIGN, _STOP, _HIGH)]
    found = []
    for inside in (_WORD, _LINE):
        starts, ends = words(data, offsets, inside)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        own = np.maximum(np.bincount(owner, minlength=count), 1)
        found.append((np.bincount(owner, ends - starts, minlength=count) / own, *_repeats(hashed(data, starts, ends), owner, count)))
        if inside is _WORD:
            last = _SIGN[data[ends - 1]] if len(ends) else np.zeros(0)
            endings = np.bincount(owner, last, minlength=count) / own
    (word, new_words, common), (line, new_lines, _) = found
    return np.stack([np.log1p(sizes), word, *share, np.log1p(line), new_words, new_lines, endings, common], axis=1)


@dataclass
class AdditiveModel:
    """Look-up tables over binned features; scores are log odds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, features[:, k], side="right") for k, edges in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        bins = self.binned(features)
        total = self.base + sum(table[bins[:, k]] for k, table in enumerate(self.tables))
        for (one, two), grid in zip(self.pairs, self.grids):
            total = total + grid[bins[:, one] * PAIR_BINS // BINS, bins[:, two] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope * slope / (weight + SMOOTH)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a shallow tree over one axis of bins: it splits where the loss falls most, then each side again."""
    below, mass = np.cumsum(slope), np.cumsum(weight)
    if depth and len(slope) > 1:
        cut = int(np.argmax(_gain(below[:-1], mass[:-1]) + _gain(below[-1] - below[:-1], mass[-1] - mass[:-1]))) + 1
        return np.concatenate((_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)))
    return np.full(len(slope), below[-1] / (mass[-1] + SMOOTH))


def _grid_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that splits one axis and then each side by the other, and what it gains."""
    best, gain = np.zeros_like(slope), 0.0
    for cut in range(1, len(slope)):
        halves = [(slope[:cut].sum(0), weight[:cut].sum(0)), (slope[cut:].sum(0), weight[cut:].sum(0))]
        steps = [_tree(*half, depth=1) for half in halves]
        now = sum(float((step * half[0]).sum()) for step, half in zip(steps, halves))
        if now > gain:
            best, gain = np.concatenate((np.tile(steps[0], (cut, 1)), np.tile(steps[1], (len(slope) - cut, 1)))), now
    return best, gain


def train(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of single features, then those of the pairs that explain most of what is left."""
    count = features.shape[1]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(labels) else np.zeros(0) for k in range(count)]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, [np.zeros(BINS) for _ in range(count)], [], [])
    if not 0 < labels.sum() < len(labels):
        return model
    bins = model.binned(features)
    total = np.full(len(labels), model.base)
    for _ in range(ROUNDS):
        for k in range(count):
            chance = 1 / (1 + np.exp(-total))
            step = RATE * _tree(np.bincount(bins[:, k], labels - chance, BINS), np.bincount(bins[:, k], chance * (1 - chance), BINS))
            model.tables[k] += step
            total += step[bins[:, k]]
    coarse = bins * PAIR_BINS // BINS

    def grids(one: int, two: int) -> tuple[np.ndarray, np.ndarray]:
        chance, cell = 1 / (1 + np.exp(-total)), coarse[:, one] * PAIR_BINS + coarse[:, two]
        return tuple(np.bincount(cell, x, PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for x in (labels - chance, chance * (1 - chance)))

    gains = {(one, two): _grid_tree(*grids(one, two))[1] for one in range(count) for two in range(one + 1, count)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.grids = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 3):
        for grid, (one, two) in zip(model.grids, model.pairs):
            step = RATE * _grid_tree(*grids(one, two))[0]
            grid += step
            total += step[coarse[:, one], coarse[:, two]]
    return model


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the features of every whole text; null texts count as empty, rows with repeated ids are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                features = measure(data, offsets)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(list(features), pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>")


def fit(features: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS) -> AdditiveModel:
    """Train on rows of ``labels`` (doc_id, quality 0 or 1): at most ``limit``, chosen by a hash of the id.

    Without rows of both kinds, every text gets the same score.
    """
    labelled = labels.where("quality is not null").select("doc_id", "quality", F.xxhash64("doc_id").alias("_order"))
    rows = least_hashed(features.join(labelled, "doc_id"), "_order", limit)
    return train(np.array([row["features"] for row in rows]).reshape(-1, len(FEATURES)), np.array([row["quality"] for row in rows], float))


def scored(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add score, 0 to 1: how likely the text is good."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(run, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")
