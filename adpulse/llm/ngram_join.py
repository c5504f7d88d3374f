"""Exact similarity join of documents on their sets of five-word shingles.

Two texts link when the Jaccard similarity of their sets reaches a threshold. Such
texts must share one of the first few shingles in any common order, so only these
are shuffled; the order puts frequent shingles last. Texts that share one meet in
tiles of similar set size, where bit counts of hashed signatures bound the overlap
from above; only what passes is decided by intersecting the sorted sets.

Groups of near copies would give a pair for every two of their members. A first
round therefore tests each text against a few others, a second one each text against
its closest ones outside its class by signature, and the last round tests all pairs
that are still in different classes: every link either is tested or joins texts that
are already connected, so classes are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import hashed, lowered, mixed, runs, slices, words
from adpulse.llm.components import components, written

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: Shingles are counted in so many cells; the counts only order shingles, so shared cells cost time, not links.
COUNT_CELLS, CELLS_PER_ROW = 1 << 20, 1 << 14
#: Rows of a tile; larger ones are cut into blocks that meet pairwise.
TILE_ROWS = 2048
#: Others that the first round tests each set against, and the second one in each tile.
FIRST_TESTS, CLOSEST = 6, 2

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[32, *range(9, 14)]] = False


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one text after another, and their bounds.

    A text of fewer than five words has one shingle, its whole sequence of words.
    """
    data = lowered(data)
    starts, ends = words(data, offsets, _WORD_BYTES)
    keys = hashed(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    whole = runs(keys, SHINGLE_WORDS)
    short = {size: runs(keys, size) ^ np.uint64(size) for size in set(count[count < SHINGLE_WORDS].tolist()) - {0}}
    sets = []
    for low, size in zip(bounds.tolist(), count.tolist()):
        if size >= SHINGLE_WORDS:
            own = np.sort(whole[low:low + size - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(short[size][low:low + 1] if size else whole[:0])
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(x) for x in sets])))


def set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, the same for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)))[bounds]
    return mixed(np.diff(total) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signature(values: np.ndarray) -> bytes:
    """One bit per hash cell that an odd number of shingles fall into; about two cells per shingle."""
    cells = 64 << max(0, int(2 * len(values) - 1).bit_length() - 6)
    odd = np.bincount((values & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def overlap_bound(first: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The largest overlap that signatures of equal width allow: each differing bit needs a shingle of one set only."""
    apart = np.bitwise_count(first ^ others).sum(axis=-1, dtype=np.int64)
    return (size + sizes - apart) // 2


def _folded(bits: bytes, width: int) -> np.ndarray:
    """The signature with half, a quarter, ... of its cells: cells that fall together add up modulo two."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, "<u8").reshape(-1, width), axis=0)


def _linked(overlap: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (total - overlap)


def _fresh(names: np.ndarray, seen: set[int]) -> list[int]:
    """Rows whose set this task has not met before."""
    found = []
    for row, name in enumerate(names.tolist()):
        if name not in seen:
            seen.add(name)
            found.append(row)
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name, size and signature of every text's set; after them the task's shingle counts."""
    fields = ["doc_id", "text_id", "set_id", "n_shingles", "bits", "part", "counts"]
    cells, seen, id_type = np.zeros(COUNT_CELLS, np.uint32), set(), None
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for rows, data, offsets in slices(batch, "text"):
            values, bounds = shingle_sets(data, offsets)
            names, bits = set_names(values, bounds), [None] * rows.num_rows
            new = np.zeros(rows.num_rows, bool)
            for row in _fresh(names, seen):
                bits[row], new[row] = signature(values[bounds[row]:bounds[row + 1]]), True
            counted = values[np.repeat(new, np.diff(bounds))]
            cells += np.bincount((counted >> np.uint64(44)).astype(np.int64), minlength=COUNT_CELLS).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_id"), pa.array(names), pa.array(np.diff(bounds)), pa.array(bits, pa.binary()),
                 pa.nulls(rows.num_rows, pa.int32()), pa.nulls(rows.num_rows, pa.binary())], fields)
    if id_type is not None:
        parts = COUNT_CELLS // CELLS_PER_ROW
        empty = [pa.nulls(parts, kind) for kind in (id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in cells.reshape(parts, -1)], pa.binary())], fields)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def _first_shingles(shared, percent: int):
    """Of each distinct set the shingles of which any similar set must share one, rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                values, bounds = shingle_sets(data, offsets)
                names, keys, owner, sizes = set_names(values, bounds), [], [], []
                # Values are sorted in each set, so the stable sort below settles equal ranks by value.
                count = np.minimum(shared.value[(values >> np.uint64(44)).astype(np.int64)], (1 << 24) - 1).astype(np.uint64)
                rank = (count << np.uint64(40)) | (values >> np.uint64(24))
                for row in _fresh(names, seen):
                    low, size = bounds[row], int(bounds[row + 1] - bounds[row])
                    take = size + (-percent * size // 100) + 1 if size else 0
                    keys.append(values[low + np.argsort(rank[low:low + size], kind="stable")[:take]])
                    owner.append(np.full(take, names[row]))
                    sizes.append(np.full(take, size))
                if keys:
                    keys = np.concatenate(keys)
                    # The tag hides the set's name behind the key: sorted by it, sets come in another order under each key.
                    tag = np.concatenate(owner).view(np.uint64) ^ mixed(keys)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(tag.view(np.int64)), pa.array(np.concatenate(sizes).astype(np.int32))], ["key", "tag", "size"])
    return run


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and tag, the members of every key that two sets share, each with the key's first set.

    Holds one row between batches, whatever the size of a group.
    """
    last, lead = None, None  # the row before, and the first row of its key
    for batch in batches:
        key, tag, size = (batch.column(name).to_numpy() for name in ("key", "tag", "size"))
        if last:
            key, tag, size = np.append(last[0], key), np.append(last[1], tag), np.append(last[2], size).astype(np.int32)
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (tag[1:] != tag[:-1])))
        key, tag, size = key[new], tag[new], size[new]
        start = np.concatenate(([True], key[1:] != key[:-1]))
        place = np.maximum.accumulate(np.where(start, np.arange(len(key)), 0))
        lead_tag, lead_size = tag[place], size[place]
        if last and lead[1] != last[1]:  # the first group began in an earlier batch
            same = key == last[0]
            lead_tag, lead_size = np.where(same, lead[1], lead_tag), np.where(same, lead[2], lead_size)
        member = ~start
        second = member & np.concatenate(([False], start[:-1])) & (lead_tag == np.concatenate(([0], tag[:-1])))
        rows = np.concatenate((np.flatnonzero(member), np.flatnonzero(second) - 1))
        last, lead = (key[-1], tag[-1], size[-1]), (key[-1], lead_tag[-1], lead_size[-1])
        veil = mixed(key[rows].view(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[rows]), pa.array((tag[rows].view(np.uint64) ^ veil).view(np.int64)), pa.array(size[rows]),
             pa.array((lead_tag[rows].view(np.uint64) ^ veil).view(np.int64)), pa.array(lead_size[rows].astype(np.int32))],
            ["key", "set_id", "size", "lead", "lead_size"])


def _may_link(percent: int):
    """Keep pairs whose signatures allow enough overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, one, two in zip(*(batch.column(name).to_pylist() for name in ("size_a", "size_b", "bits_a", "bits_b"))):
                width = min(len(one), len(two)) // 8
                bound = overlap_bound(_folded(one, width), _folded(two, width), a, b)
                keep.append(bool(_linked(bound, a + b, percent)))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _in_tiles(percent: int, closest: int | None):
    """Pairs of different classes in each tile whose signatures allow enough overlap; rows come sorted by tile.

    With ``closest``, each set gives only so many, those whose signatures allow the most.
    """
    fields = ["set_id", "label", "size", "guest"]

    def pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        name, label, size, guest = (rows.column(field).to_numpy() for field in fields)
        bits = rows.column("bits").to_pylist()
        width = min(map(len, bits)) // 8
        marks = np.stack([_folded(x, width) for x in bits])
        left, right = [], []
        for row in np.flatnonzero(~guest.astype(bool)):
            other = np.flatnonzero((label != label[row]) & (guest.astype(bool) | (name > name[row])) & (100 * np.minimum(size, size[row]) >= percent * np.maximum(size, size[row])))
            bound, total = overlap_bound(marks[row], marks[other], size[row], size[other]), size[row] + size[other]
            likely = np.flatnonzero(_linked(bound, total, percent))
            if closest is not None:
                likely = likely[np.argsort(-bound[likely] / total[likely], kind="stable")[:closest]]
            other = other[likely]
            left.append(np.minimum(name[row], name[other]))
            right.append(np.maximum(name[row], name[other]))
        return np.concatenate(left or [name[:0]]), np.concatenate(right or [name[:0]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            tile = rows.column("tile").to_numpy()
            cut = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1])))
            for low, high in zip(cut, cut[1:]):
                yield pa.RecordBatch.from_arrays([*map(pa.array, pairs(rows.slice(low, high - low)))], ["a", "b"])
            rest = rows.slice(cut[-1])
        if rest is not None:
            yield pa.RecordBatch.from_arrays([*map(pa.array, pairs(rest))], ["a", "b"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for _, data, offsets in slices(batch, "text"):
            values, bounds = shingle_sets(data, offsets)
            names = set_names(values, bounds)
            new = _fresh(names, seen)
            yield pa.RecordBatch.from_arrays([pa.array(names[new]), pa.array([values[bounds[x]:bounds[x + 1]].tobytes() for x in new], pa.binary())], ["set_id", "shingles"])


def _intersect(percent: int):
    """Decide pairs by intersecting their sorted sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("one"), batch.column("two")):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = np.sort(np.concatenate((one, two)), kind="stable")
                keep.append(bool(_linked(np.count_nonzero(both[1:] == both[:-1]), len(one) + len(two), percent)))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _verified(spark: SparkSession, docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that really link; reads the texts again for just the sets in question."""
    pairs = written(spark, pairs, "likely-pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = written(spark, sets.join(wanted, "set_id", "left_semi").select("text_id"), "wanted-texts")
    found = docs.join(wanted, "text_id", "left_semi").select("text").mapInArrow(_sets, "set_id long, shingles binary")
    found = written(spark, found.dropDuplicates(["set_id"]), "shingle-sets")
    both = (pairs.join(found.select(F.col("set_id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(found.select(F.col("set_id").alias("b"), F.col("shingles").alias("two")), "b"))
    return written(spark, both.select("a", "b", "one", "two").mapInArrow(_intersect(percent), "a long, b long"), "verified-links")


def _open_pairs(spark: SparkSession, shared: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, closest: int | None = None) -> DataFrame:
    """Pairs of sets that share a shingle, lie in different classes and may link."""
    open_keys = shared.select("key", "set_id", "size").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    open_keys = written(spark, open_keys, "labelled-shingles")
    # Sets that share one of these often share many. All keys with the same smallest class go into one tile, so a set
    # enters it once and a pair is tested once, not under every key.
    mixed_keys = open_keys.groupBy("key").agg(F.min("label").alias("family"), F.max("label").alias("_last")).where("family <> _last").drop("_last")
    band = F.floor(F.log("size") / float(np.log(100 / percent)) + 1e-9)  # sets that link lie in one band or in neighbours
    rows = open_keys.join(mixed_keys, "key").select("family", "set_id", "label", "size").distinct().withColumn("band", band)
    rows = rows.withColumn("guest", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("band", F.col("band") + F.col("guest"))
    homes = rows.groupBy("family", "band").agg(F.count(F.lit(1)).alias("n"), F.min("guest").alias("x"), F.min("label").alias("y"), F.max("label").alias("z"))
    homes = homes.where("x = 0 and y <> z").select("family", "band", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("blocks"))
    rows = rows.join(homes, ["family", "band"]).withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("tile", F.xxhash64("family", "band", F.least("own", "other"), F.greatest("own", "other")))
    rows = rows.select("tile", "set_id", "label", "size", "guest").join(sets.select("set_id", "bits"), "set_id")
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(_in_tiles(percent, closest), "a long, b long").distinct()


def overlap_classes(spark: SparkSession, docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Classes of documents connected by links of at least ``percent`` Jaccard similarity.

    Returns two tables. The first has a row per document: doc_id, n_shingles, set_id
    (equal for documents with equal sets) and component_id, the smallest doc_id that
    links reach. The second has verified links (a, b) between sets, enough of them
    to connect every class. Null and wordless texts have no shingles and link with
    nothing. Rows with repeated ids are kept; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text").withColumn("text_id", F.xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = written(spark, docs.mapInArrow(
        _describe, f"doc_id {id_type}, text_id long, set_id long, n_shingles long, bits binary, part int, counts binary"), "shingle-signatures")
    counts = described.where("part is not null").select("part", "counts").repartition("part").mapInArrow(_add_counts, "part int, counts binary")
    cells = np.zeros(COUNT_CELLS, np.uint32)  # a table of fixed size
    for row in counts.collect():
        cells[row["part"] * CELLS_PER_ROW:(row["part"] + 1) * CELLS_PER_ROW] = np.frombuffer(row["counts"], np.uint32)
    members = described.where("part is null").select("doc_id", "n_shingles", "set_id")
    sets = written(spark, described.where("bits is not null and n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("size"), F.first("bits").alias("bits"), F.min("text_id").alias("text_id")), "distinct-sets")

    keys = docs.select("text").mapInArrow(_first_shingles(spark.sparkContext.broadcast(cells), percent), "key long, tag long, size int")
    shared = written(spark, keys.repartition("key").sortWithinPartitions("key", "tag").mapInArrow(
        _shared_keys, "key long, set_id long, size int, lead long, lead_size int"), "shared-shingles")

    # First round: a few of the sets that come first under a shared shingle.
    near = shared.where(f"lead <> set_id and 100 * least(size, lead_size) >= {percent} * greatest(size, lead_size)")
    few = near.groupBy("set_id").agg(F.array(*[F.min_by("lead", F.xxhash64("set_id", "lead", F.lit(turn))) for turn in range(FIRST_TESTS)]).alias("leads"))
    pairs = few.select(F.explode(F.array_distinct("leads")).alias("lead"), "set_id").select(F.least("lead", "set_id").alias("a"), F.greatest("lead", "set_id").alias("b")).distinct()
    side = {x: sets.select(F.col("set_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab"}
    pairs = pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_may_link(percent), "a long, b long")
    links = _verified(spark, docs, sets, pairs, percent)
    labels = written(spark, components(spark, links), "labels")

    # Second round: the closest sets outside each class. Last round: all pairs that are not connected yet.
    links = links.union(_verified(spark, docs, sets, _open_pairs(spark, shared, labels, sets, percent, CLOSEST), percent))
    labels = written(spark, components(spark, links), "labels")
    more = _verified(spark, docs, sets, _open_pairs(spark, shared, labels, sets, percent), percent)

    # The last round links whole classes: one link between two of them is enough.
    side = {x: labels.select(F.col("node").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab"}
    between = more.join(side["a"], "a", "left").join(side["b"], "b", "left")
    between = between.select(F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b")).distinct()
    merged = components(spark, between).select(F.col("node").alias("label"), F.col("label").alias("_merged"))
    members = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    members = members.join(written(spark, merged, "labels"), "label", "left").withColumn("label", F.coalesce("_merged", "label")).drop("_merged")
    first = members.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    members = members.join(first, "label", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return members.select("doc_id", "n_shingles", "set_id", component.alias("component_id")), links.union(more)
