"""Finding benchmark passages in training text with a full-text index of each shard.

A shard is a bounded slice of documents. Its words become symbols of an FM-index,
all benchmark phrases are searched backwards in it at once, and their places are
read from sampled suffix positions and merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrays import hashed, lowered, slices, spread, words

#: Letters a-z, digits and everything beyond ASCII make words; A-Z are lower-cased first.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

#: Benchmark words sent to the tasks at once; a larger benchmark is searched block by block.
BLOCK_WORDS = 2_000_000

_BREAK = 1  # symbol of every word that no phrase has, and of the ends of texts; phrase words start at 2


class FmIndex:
    """Counts and locates phrases in a sequence of symbols that ends runs of phrase words with breaks."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        size = len(text)
        breaks = text == _BREAK
        # Breaks differ from one another, so no comparison of suffixes runs past the end of a run.
        rank = np.where(breaks, np.cumsum(breaks) - 1, text.astype(np.int64) + size)
        step, order = 1, np.argsort(rank, kind="stable")
        while True:
            ordered = rank[order]
            fresh = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            rank = np.empty(size, np.int64)
            rank[order] = fresh
            if fresh[-1] == size - 1:
                break
            ahead = np.zeros(size, np.int64)
            ahead[:-step] = rank[step:] + 1
            rank = rank * (size + 1) + ahead
            order = np.argsort(rank, kind="stable")
            step *= 2
        column = text[order - 1]  # the symbol before each suffix
        self._below = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 2))))
        begins = np.concatenate(([True], breaks[:-1]))
        kept = (begins | (np.arange(size) % sample == 0))[order]
        self._kept, self._positions = np.concatenate(([0], np.cumsum(kept))), order[kept]
        self._levels = []  # wavelet matrix: one bit of every symbol per level, most significant first
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = column >> bit & 1
            self._levels.append((bit, np.concatenate(([0], np.cumsum(ones))), size - int(ones.sum())))
            column = np.concatenate((column[ones == 0], column[ones == 1]))

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its row of the last column."""
        first = np.zeros(len(rows), np.int64)
        for bit, ones, zeros in self._levels:
            high = (symbols >> bit & 1).astype(bool)
            first = np.where(high, zeros + ones[first], first - ones[first])
            rows = np.where(high, zeros + ones[rows], rows - ones[rows])
        return rows - first

    def _symbols(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), np.int64)
        for bit, ones, zeros in self._levels:
            high = ones[rows + 1] - ones[rows]
            found |= high << bit
            rows = np.where(high.astype(bool), zeros + ones[rows], rows - ones[rows])
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find phrases of equal length (one per row); returns phrase numbers and the positions where they start."""
        live = np.flatnonzero((phrases < len(self._below) - 1).all(axis=1))
        low = self._below[phrases[live, -1]]
        high = self._below[phrases[live, -1] + 1]
        for place in range(phrases.shape[1] - 2, -1, -1):
            some = low < high
            live, low, high = live[some], low[some], high[some]
            symbol = phrases[live, place]
            low = self._below[symbol] + self._rank(symbol, low)
            high = self._below[symbol] + self._rank(symbol, high)
        count = np.maximum(high - low, 0)
        return np.repeat(live, count), self._locate(spread(low, count))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places = np.zeros(len(rows), np.int64)
        live, steps = np.arange(len(rows)), 0
        while len(live):
            known = self._kept[rows + 1] > self._kept[rows]
            places[live[known]] = self._positions[self._kept[rows[known]]] + steps
            live, rows = live[~known], rows[~known]
            symbol = self._symbols(rows)
            rows = self._below[symbol] + self._rank(symbol, rows)
            steps += 1
        return places


@dataclass
class Phrases:
    """Benchmark windows as symbols: ``groups`` holds one array of phrases per phrase length."""

    vocabulary: np.ndarray
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # phrases, and pairs (phrase number, item number)
    items: list[str]
    shortest: int


def windows(items: list[tuple[object, str | None]], length: int) -> Phrases:
    """All runs of ``length`` words of each item; an item with fewer words is one phrase, one without words none."""
    texts = [(text or "").encode("utf-8", "replace") for _, text in items]
    data = lowered(np.frombuffer(b"".join(texts), np.uint8))
    offsets = np.concatenate(([0], np.cumsum([len(text) for text in texts]))).astype(np.int64)
    starts, ends = words(data, offsets, WORD_BYTES)
    vocabulary, symbols = np.unique(hashed(data, starts, ends), return_inverse=True)
    symbols = symbols + _BREAK + 1
    bounds = np.searchsorted(starts, offsets)
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if high > low:
            size = min(length, int(high - low))
            found.setdefault(size, []).append((np.lib.stride_tricks.sliding_window_view(symbols[low:high], size), item))
    groups = []
    for size in sorted(found):
        every = np.concatenate([phrases for phrases, _ in found[size]])
        owner = np.repeat([item for _, item in found[size]], [len(phrases) for phrases, _ in found[size]])
        phrases, number = np.unique(every, axis=0, return_inverse=True)
        order = np.argsort(number.ravel(), kind="stable")
        groups.append((phrases, number.ravel()[order], owner[order]))
    return Phrases(vocabulary, groups, [str(item) for item, _ in items], min(found, default=0))


def _matches(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a shard (starts, ends), how many matches cover each, and pairs (text, item) that match."""
    starts, ends = words(data, offsets, WORD_BYTES)
    covered = np.zeros(len(starts) + 1, np.int64)
    none = np.zeros(0, np.int64)
    if not len(starts) or not phrases.groups:
        return starts, ends, covered[:-1], none, none
    keys = hashed(data, starts, ends)
    slot = np.minimum(np.searchsorted(phrases.vocabulary, keys), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[slot] == keys
    owner = np.searchsorted(offsets, starts, side="right") - 1
    # Only runs of phrase words as long as the shortest phrase can hold one; all else is a break.
    new = known & np.concatenate(([True], ~known[:-1] | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new)
    if not len(first):
        return starts, ends, covered[:-1], none, none
    size = np.add.reduceat(known.astype(np.int64), first)
    first, size = first[size >= phrases.shortest], size[size >= phrases.shortest]
    if not len(first):
        return starts, ends, covered[:-1], none, none
    origin = spread(first, size + 1)  # each run and one more place for its break
    text = np.where(np.arange(len(origin)) == np.repeat(np.cumsum(size + 1) - 1, size + 1), _BREAK, 0)
    text = np.where(text == _BREAK, _BREAK, slot[np.minimum(origin, len(slot) - 1)] + _BREAK + 1)
    index = FmIndex(text)
    pairs = []
    for group, number, item in phrases.groups:
        which, place = index.search(group)
        begin = origin[place]
        covered += np.bincount(begin, minlength=len(covered)) - np.bincount(begin + group.shape[1], minlength=len(covered))
        pair = np.unique(owner[begin] * len(group) + which)
        low, high = np.searchsorted(number, pair % len(group)), np.searchsorted(number, pair % len(group), side="right")
        pairs.append(np.repeat(pair // len(group), high - low) * len(phrases.items) + item[spread(low, high - low)])
    pairs = np.unique(np.concatenate(pairs))
    return starts, ends, np.cumsum(covered)[:-1], pairs // len(phrases.items), pairs % len(phrases.items)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[object, str | None]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "") // 2 + 1  # at most so many words
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, length: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Search every run of ``length`` benchmark words in every whole text.

    Returns per document doc_id, n_words, n_hit (words inside a match), item_ids
    (benchmark items with a match, sorted as text) and spans (merged matches as code
    points, end exclusive). Null and wordless texts have no words and no match; rows
    with repeated ids are searched each on its own; an empty benchmark matches nothing.

    The benchmark goes to the tasks in blocks of a bounded number of words. With more
    than one block the table is read once per block and the matches are united.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    session = docs.sparkSession
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    fields = ["doc_id", "row", "n_words", "item_ids", "hits"]
    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch in batches:
                for rows, data, offsets in slices(batch, "text"):
                    starts, ends, covered, owner, item = _matches(lowered(data), offsets, phrases)
                    bounds = np.searchsorted(starts, offsets)
                    names: list[list[str]] = [[] for _ in range(rows.num_rows)]
                    spans: list[list[dict]] = [[] for _ in range(rows.num_rows)]
                    for text, number in zip(owner.tolist(), item.tolist()):
                        names[text].append(phrases.items[number])
                    if len(owner):
                        codes = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                        for text in np.unique(owner).tolist():
                            low, high = bounds[text], bounds[text + 1]
                            hit = np.flatnonzero(np.diff(np.concatenate(([False], covered[low:high] > 0, [False]))))
                            for first, last in hit.reshape(-1, 2).tolist():
                                begin, end = codes[starts[low + first]], codes[ends[low + last - 1]]
                                base = codes[offsets[text]]
                                spans[text].append({"first": first, "last": last, "start": int(begin - base), "end": int(end - base)})
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), rows.column("row"), pa.array(np.diff(bounds)),
                         pa.array([sorted(set(x)) for x in names], pa.list_(pa.string())), pa.array(spans, pa.list_(span))], fields)
        return run

    schema = f"doc_id {id_type}, row long, n_words long, item_ids array<string>, hits array<struct<first:long,last:long,start:long,end:long>>"
    parts = [docs.mapInArrow(search(session.sparkContext.broadcast(windows(block, length))), schema)
             for block in _blocks(benchmark, block_words)] or [docs.mapInArrow(search(session.sparkContext.broadcast(windows([], length))), schema)]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.union(part)
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))
        # Matches of different blocks can overlap: join each span to the one before it where they touch.
        found = found.withColumn("hits", F.expr("""
            aggregate(hits, cast(array() as array<struct<first:long,last:long,start:long,end:long>>), (done, x) ->
              case when size(done) > 0 and element_at(done, -1).last >= x.first
                   then concat(slice(done, 1, size(done) - 1), array(named_struct(
                          'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, x.last),
                          'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end))))
                   else concat(done, array(x)) end)"""))
    return found.select("doc_id", "n_words", F.expr("aggregate(hits, 0L, (sum, x) -> sum + x.last - x.first)").alias("n_hit"), "item_ids",
                        F.transform("hits", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias("spans"))
