"""Packing tokenized documents into fixed-length training sequences with little waste.

Only lengths matter for packing, and a sequence has a fixed capacity, so the whole
problem is a histogram with at most ``capacity`` entries whatever the number of
documents. The plan is made on that histogram by linear grouping; Spark tokenizes,
counts, numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.arrays import slices
from adpulse.llm.numbering import numbered
from adpulse.llm.tokens import Encoder
from adpulse.session import scratch_path

#: A piece of at most this share of a sequence is small: it fills gaps instead of shaping the plan.
SMALL_SHARE = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = True) -> DataFrame:
    """Tokenize every text, append ``end_id``, and cut what is longer than ``capacity``.

    The first piece takes the remainder, all others are full. Returns doc_id, piece,
    start, length, ids_crc32 and, with ``keep_ids``, ids as little-endian uint32.
    Null and empty texts give one piece that holds only ``end_id``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                ids, bounds = encoder.encode(data, offsets)
                owner, pieces, starts, lengths, sums, blobs = [], [], [], [], [], []
                for row in range(rows.num_rows):
                    own = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(end_id)).astype("<u4")
                    edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for piece, (low, high) in enumerate(zip(edges, edges[1:])):
                        raw = own[low:high].tobytes()
                        owner.append(row), pieces.append(piece), starts.append(low), lengths.append(high - low)
                        sums.append(zlib.crc32(raw))
                        if keep_ids:
                            blobs.append(raw)
                columns = [rows.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(pieces, pa.int32()),
                           pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(blobs, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _fill(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Indexes of sizes, repeated at most as often as they are left, whose sum comes closest to ``room``."""
    reach, steps = 1, []
    for index, size in enumerate(sizes):
        for _ in range(min(left[index], room // size)):
            steps.append((index, reach))
            reach |= reach << size
    total = (reach & ((1 << (room + 1)) - 1)).bit_length() - 1
    chosen = []
    for index, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(index)
            total -= sizes[index]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 512) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length; returns rows (length, first, last, sequence, offset).

    The pieces of one length are numbered from 0: number k with first <= k < last
    goes to sequence ``sequence + k - first`` at ``offset``. Large pieces are sorted
    and split into groups of equal count, each rounded up to its longest piece; a
    configuration takes the largest group left and the sizes that fill it best, and
    serves as many sequences as its groups allow. Actual lengths then replace the
    rounded ones, and small pieces go, longest first, where they leave least room.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    if full := counts.get(capacity, 0):
        placed.append((capacity, 0, full, 0, 0))
    following = full
    spaces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by room left: (sequence, how many alike, used)

    small = capacity // SMALL_SHARE
    large = sorted((length for length in counts if small < length < capacity), reverse=True)
    per_group = max(1, -(-sum(counts[length] for length in large) // groups))
    queues: list[list[list[int]]] = []  # of each group: [length, first number, count]
    room = 0
    for length in large:
        first = 0
        while first < counts[length]:
            if not room:
                queues.append([])
                room = per_group
            take = min(room, counts[length] - first)
            queues[-1].append([length, first, take])
            first, room = first + take, room - take
    sizes = [queue[0][0] for queue in queues]
    left = [sum(run[2] for run in queue) for queue in queues]

    for lead in range(len(queues)):
        while left[lead]:
            left[lead] -= 1
            slots = [lead, *(lead + index for index in _fill(capacity - sizes[lead], sizes[lead:], left[lead:]))]
            left[lead] += 1
            times = min(left[slot] // slots.count(slot) for slot in set(slots))
            for slot in slots:
                left[slot] -= times
            drawn = []
            for slot in slots:
                runs, need = [], times
                while need:
                    run = queues[slot][0]
                    take = min(need, run[2])
                    runs.append([run[0], run[1], take])
                    run[1], run[2], need = run[1] + take, run[2] - take, need - take
                    if not run[2]:
                        queues[slot].pop(0)
                drawn.append(runs)
            done = 0
            while done < times:  # stretches of sequences whose pieces have the same lengths
                alike = min(runs[0][2] for runs in drawn)
                used = 0
                for runs in drawn:
                    length, first, count = runs[0]
                    placed.append((length, first, first + alike, following, used))
                    used += length
                    runs[0] = [length, first + alike, count - alike]
                    if count == alike:
                        runs.pop(0)
                spaces[capacity - used].append((following, alike, used))
                following, done = following + alike, done + alike

    for length in range(small, 0, -1):
        first, count = 0, counts.get(length, 0)
        while first < count:
            fit = min((space for space, found in spaces.items() if space >= length and found), default=None)
            if fit is None:
                new = -(-(count - first) // (capacity // length))
                spaces[capacity].append((following, new, 0))
                following, fit = following + new, capacity
            sequence, alike, used = spaces[fit].pop()
            take = min(alike, count - first)
            placed.append((length, first, first + take, sequence, used))
            spaces[fit - length].append((sequence, take, used + length))
            if take < alike:
                spaces[fit].append((sequence + take, alike - take, used))
            first += take
    return placed


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Adds sequence_id and offset to the rows of `token_pieces`. Sequence numbers run
    from 0 without gaps, and so do the offsets of the pieces in each sequence. Rows
    with null or repeated ids are packed like any other; an empty table gives no rows.
    """
    path = scratch_path(spark, "token-pieces")
    token_pieces(docs, tokenizer, capacity, end_id, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = np.array(sorted(plan_packing(counts, capacity)) or [(0, 0, 0, 0, 0)], np.int64)
    length, first, _, sequence, offset = plan.T
    keys = (length << 48) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy(zero_copy_only=False)
            row = np.searchsorted(keys, (batch.column("length").to_numpy(zero_copy_only=False) << 48) + number, side="right") - 1
            columns = [column for name, column in zip(batch.schema.names, batch.columns) if name != "number"]
            names = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[row] + number - first[row]), pa.array(offset[row])],
                                             [*names, "sequence_id", "offset"])

    rows = numbered(pieces, ["doc_id", "piece", "ids_crc32"], sum(counts.values()), within="length")
    rows = rows.select(*pieces.columns, "number")
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return rows.mapInArrow(place, schema)
