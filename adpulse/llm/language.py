"""Language identification with a small convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrays import slices, spread
from adpulse.llm.sampling import least_hashed

#: Bytes in a window; a text is cut into as many windows as it needs.
WINDOW = 256
#: Labelled texts of each language that training uses at most, and the characters taken from each.
TEXTS_PER_LANGUAGE, CHARACTERS_PER_TEXT = 600, 1200
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 16, 8
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Byte embeddings, filters of several widths, the maximum of each over a window, and a softmax."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray  # (widest * DEPTH, filters); rows beyond a filter's width are zero
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        widest = max(WIDTHS)
        embedded = self.embedding[windows].reshape(len(windows), -1)
        view = np.lib.stride_tricks.sliding_window_view(embedded, widest * DEPTH, axis=1)[:, ::DEPTH]
        return np.ascontiguousarray(view)

    def _pooled(self, columns: np.ndarray) -> np.ndarray:
        return (columns.reshape(-1, columns.shape[2]) @ self.kernel).reshape(*columns.shape[:2], -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [np.zeros((0, len(self.languages)), np.float32)]
        for first in range(0, len(windows), 128):
            pooled = self._pooled(self._columns(windows[first:first + 128])).max(axis=1)
            parts.append(_softmax(np.maximum(pooled + self.bias, 0) @ self.output + self.offset))
        return np.concatenate(parts)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover whole texts, the text of each, and its share of bytes; the last is filled up with zeros."""
    lengths = np.diff(offsets)
    count = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), count)
    starts = spread(np.zeros(len(count), np.int64), count) * WINDOW + offsets[:-1][owner]
    size = np.minimum(WINDOW, offsets[1:][owner] - starts)
    places = np.minimum(starts[:, None] + np.arange(WINDOW), max(len(data) - 1, 0))
    windows = np.where(np.arange(WINDOW) < size[:, None], data[places], 0) if len(data) else np.zeros((0, WINDOW), np.uint8)
    return windows.astype(np.uint8), owner, size


def train(texts: list[str], languages: list[str], epochs: int = 5, seed: int = 5) -> ByteNetwork | None:
    """Fit the network by Adam on the windows of labelled texts; none without any text."""
    raw = [text.encode("utf-8", "replace") for text in texts]
    offsets = np.concatenate(([0], np.cumsum([len(text) for text in raw]))).astype(np.int64)
    windows, owner, size = cut(np.frombuffer(b"".join(raw), np.uint8), offsets)
    if not len(windows):
        return None
    names, target = np.unique(np.array(languages, dtype=object).astype(str), return_inverse=True)
    target = target[owner]
    rng = np.random.default_rng(seed)
    filters, widest = FILTERS * len(WIDTHS), max(WIDTHS)
    mask = np.concatenate([np.repeat(np.arange(widest) < width, DEPTH)[:, None].repeat(FILTERS, 1) for width in WIDTHS], axis=1).astype(np.float32)

    def draw(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    model = ByteNetwork(names.tolist(), draw(256, DEPTH, scale=0.5), draw(widest * DEPTH, filters, scale=0.2) * mask,
                        np.zeros(filters, np.float32), draw(filters, len(names), scale=0.2), np.zeros(len(names), np.float32))
    fields = ["embedding", "kernel", "bias", "output", "offset"]
    first, second = ({name: np.zeros_like(getattr(model, name)) for name in fields} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for low in range(0, len(order), 64):
            chosen = order[low:low + 64]
            part, count = windows[chosen], len(chosen)
            columns = model._columns(part)
            values = model._pooled(columns)
            best = values.argmax(axis=1)
            active = np.take_along_axis(values, best[:, None], 1)[:, 0] + model.bias
            hidden = np.maximum(active, 0)
            error = _softmax(hidden @ model.output + model.offset)
            error[np.arange(count), target[chosen]] -= 1
            error /= count
            back = (error @ model.output.T) * (active > 0)
            source = columns[np.arange(count)[:, None], best]  # the bytes that gave each maximum
            touched = (back[:, :, None] * model.kernel.T[None]).reshape(count, filters, widest, DEPTH)
            slope = np.zeros_like(model.embedding)
            np.add.at(slope, part[np.arange(count)[:, None, None], best[:, :, None] + np.arange(widest)], touched)
            slopes = {"embedding": slope, "kernel": np.einsum("bf,bfk->kf", back, source) * mask, "bias": back.sum(0),
                      "output": hidden.T @ error, "offset": error.sum(0)}
            step += 1
            for name in fields:
                first[name] += 0.1 * (slopes[name] - first[name])
                second[name] += 0.001 * (slopes[name] ** 2 - second[name])
                move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
                setattr(model, name, (getattr(model, name) - 0.004 * move).astype(np.float32))
    return model


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, characters: int = CHARACTERS_PER_TEXT) -> ByteNetwork | None:
    """Train on a bounded sample: of each lang, the ``per_language`` texts that come first by their hash.

    Each gives a stretch of at most ``characters`` of its text, from a place that the same
    hash picks. Equal texts count once. Rows with a null lang or text are left out; without
    any row there is no model.
    """
    span = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    rows = labelled.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("_order"), F.col("text").substr(
        (F.pmod(F.xxhash64("text"), span) + 1).cast("int"), F.lit(characters)).alias("text"))
    sample = least_hashed(rows, "_order", per_language, "lang")
    return train([row["text"] for row in sample], [row["lang"] for row in sample])


def _lettered(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    latin = np.concatenate(([0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128))))[offsets]
    found = np.diff(latin) > 0
    for row in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[row] = any(map(str.isalpha, data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")))
    return found


def identify(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """Predict the language of every whole text: returns all columns of ``docs``, lang_pred and score (0 to 1).

    The score is the mean probability over the text's windows, weighted by their
    bytes. Null texts, texts without a letter, and all texts if there is no model,
    are ``und`` with score 0. Columns named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                names, scores = np.full(rows.num_rows, UNDETERMINED, object), np.zeros(rows.num_rows)
                if model:
                    windows, owner, size = cut(data, offsets)
                    total = np.zeros((rows.num_rows, len(model.languages)))
                    np.add.at(total, owner, model.probabilities(windows) * size[:, None])
                    known = _lettered(data, offsets)
                    best = total.argmax(axis=1)
                    names[known] = np.array(model.languages, object)[best[known]]
                    scores[known] = np.clip(total.max(axis=1)[known] / np.diff(offsets)[known], 0, 1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores)], [*rows.schema.names, "lang_pred", "score"])

    schema = "".join(f"`{name}` {kind}, " for name, kind in docs.dtypes) + "lang_pred string, score double"
    return docs.mapInArrow(run, schema)
