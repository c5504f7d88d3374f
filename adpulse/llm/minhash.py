"""Near-copies by MinHash: banded candidates, pruned batch by batch as evidence comes in.

Every distinct set of word pairs gets a signature of smallest hashes. Sets that agree
in a whole band of it are candidates. Their signatures are compared a few hashes at a
time, and a pair goes as soon as it is all but certain, given the agreements so far,
that its similarity lies below the threshold. What survives is decided on the full sets.

A cluster of near-copies would give a pair for every two members. So each set is first
tested against the few leading sets of its buckets; later rounds only test pairs that
are not connected yet, so every link is either tested or joins what is joined already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import hashed, lowered, mixed, runs, slices, spread, words
from adpulse.llm.components import components, written

SHINGLE_WORDS = 2
THRESHOLD_PERCENT = 80
#: Two sets at the threshold agree in no band with a probability of (1 - 0.8 ** 7) ** 50, 8 in a million.
BANDS, BAND_HASHES = 50, 7
HASHES = BANDS * BAND_HASHES
#: Hashes compared at a time, and the chance that a pair at the threshold is dropped by mistake.
BATCH, MISS = 35, 1e-6
#: Leading sets that the first round tests each set against.
LEADS = 2
#: Sets of a tile; larger buckets are dealt to several.
TILE_SETS = 2048
#: Parts into which members of a set are dealt when they look up its class.
SPREAD = 8

_EMPTY = np.uint32(0xFFFFFFFF)
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[32, *range(9, 14)]] = False
#: Rounds in which every shingle is thrown into one of the signature's places, before places still empty are filled one by one.
ROUNDS = 24
#: Sets that meet in one cell to be compared in full, at most about twice as many.
CELL_SETS = 512
_FACTORS = np.random.default_rng(13).integers(0, 1 << 63, ROUNDS + HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text with fewer words has its whole sequence as one."""
    data = lowered(data)
    starts, ends = words(data, offsets, _WORD_BYTES)
    keys, bounds = hashed(data, starts, ends), np.searchsorted(starts, offsets)
    whole, alone = runs(keys, SHINGLE_WORDS), mixed(keys + np.uint64(1))
    return [np.unique(whole[low:high - SHINGLE_WORDS + 1]) if high - low >= SHINGLE_WORDS else alone[low:high] for low, high in zip(bounds, bounds[1:])]


def set_name(values: np.ndarray) -> int:
    """A 64-bit name, the same for equal sets."""
    return int(mixed(np.array([mixed(values ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(values))])).view(np.int64)[0])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest hashes of each set, none of them empty; two sets agree in a place with the probability of their similarity.

    In every round each shingle falls into one place, which keeps the smallest of the
    first round that reaches it. Few rounds fill a long text's places; where one stays
    empty, the smallest of all shingles under a hash of its own is taken.
    """
    values, sizes = np.concatenate(sets), np.array([len(x) for x in sets])
    owner, out = np.repeat(np.arange(len(sets)), sizes), np.full(len(sets) * HASHES, _EMPTY)
    for factor in _FACTORS[:ROUNDS]:
        thrown = values * factor
        place = owner * HASHES + (((thrown >> np.uint64(32)) * np.uint64(HASHES)) >> np.uint64(32)).astype(np.int64)
        free = out[place] == _EMPTY
        round_least = np.full(len(out), _EMPTY)
        np.minimum.at(round_least, place[free], (thrown[free] ^ (thrown[free] >> np.uint64(29))).astype(np.uint32))
        out = np.minimum(out, round_least)
        open_sets = (out.reshape(-1, HASHES) == _EMPTY).any(axis=1)
        if not open_sets.any():
            break
        keep = open_sets[owner]
        values, owner = values[keep], owner[keep]
    left = np.flatnonzero(out == _EMPTY)
    starts = np.cumsum(sizes) - sizes
    flat = np.concatenate(sets)
    for some in np.array_split(left, len(left) // (1 << 14) + 1):
        if len(some):
            count = sizes[some // HASHES]
            own = flat[spread(starts[some // HASHES], count)] * np.repeat(_FACTORS[ROUNDS + some % HASHES], count)
            out[some] = np.minimum.reduceat((own >> np.uint64(32)).astype(np.uint32), np.cumsum(count) - count)
    return out.reshape(-1, HASHES)


def band_keys(marks: np.ndarray) -> np.ndarray:
    """A 64-bit key for every band of each signature."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(marks), BANDS))
    for column in np.moveaxis(marks.reshape(len(marks), BANDS, BAND_HASHES), 2, 0):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def least_agreements(percent: int, miss: float = MISS) -> dict[int, int]:
    """For each number of compared hashes, the agreements below which a pair is dropped.

    With every similarity as likely beforehand, the chance that it reaches the threshold
    after m of n agreements is that of at most m successes in n + 1 trials at the
    threshold. Only one byte of each hash is compared; one in 256 agrees by accident.
    """
    chance = percent / 100 + (1 - percent / 100) / 256
    found = {}
    for count in range(BATCH, HASHES + 1, BATCH):
        total, agree = 0.0, 0
        while agree <= count:
            total += comb(count + 1, agree) * chance ** agree * (1 - chance) ** (count + 1 - agree)
            if total >= miss * BATCH / HASHES:
                break
            agree += 1
        found[count] = agree
    return found


def plausible(one: np.ndarray, two: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``one`` that may link with ``two`` (one signature, or one for each row), and their agreements."""
    alive, agree = np.arange(len(one)), np.zeros(len(one), np.int64)
    for end, enough in least.items():
        batch = slice(end - BATCH, end)
        agree = agree + (one[alive, batch] == (two[batch] if two.ndim == 1 else two[alive, batch])).sum(axis=1)
        keep = agree >= enough
        alive, agree = alive[keep], agree[keep]
    return alive, agree


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and size of every text's set; with the first text of a set in this task also its signature and band keys."""
    seen: set[int] = set()
    for batch in batches:
        for rows, data, offsets in slices(batch, "text"):
            sets = word_pairs(data, offsets)
            names = [set_name(values) for values in sets]
            new = []
            for row, name in enumerate(names):
                if len(sets[row]) and name not in seen:
                    seen.add(name)
                    new.append(row)
            bits, keys = [None] * len(sets), [None] * len(sets)
            if new:
                marks = signatures([sets[row] for row in new])
                for row, mark, key in zip(new, marks.astype(np.uint8), band_keys(marks)):
                    bits[row], keys[row] = mark.tobytes(), key
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(bits, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "set_id", "n_shingles", "bits", "keys"])


def _matrix(bits: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bits.to_pylist()), np.uint8).reshape(-1, HASHES)


def _prune(least: dict[int, int]):
    """Keep pairs of sets that their signatures leave plausible."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = plausible(_matrix(batch.column("bits_a")), _matrix(batch.column("bits_b")), least)
            yield batch.select(["a", "b"]).take(pa.array(rows))
    return run


def linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether a sorted set and each of some others reach the threshold."""
    sizes, found = np.array([len(x) for x in others], np.int64), np.concatenate([*others, one[:0]])
    if not len(others):
        return np.zeros(0, bool)
    hit = one[np.minimum(np.searchsorted(one, found), len(one) - 1)] == found
    both = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * both >= percent * (len(one) + sizes - both)


def _in_tiles(percent: int, least: dict[int, int], closest: int | None):
    """Pairs of a guest and a host of another class that link by the short forms of their sets; rows come sorted by tile.

    Sets that stay just below the threshold may be many, so they are told apart here and
    not passed on. With ``closest``, each guest gives only so many, those with the most
    agreements.
    """
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        marks = _matrix(rows.column("bits"))
        guest, size = rows.column("guest").to_numpy().astype(bool), rows.column("size").to_numpy()
        label = rows.column("label").dictionary_encode().combine_chunks().indices.to_numpy()
        sets = [np.frombuffer(x, np.uint32) for x in rows.column("brief").to_pylist()]
        hosts, left, right = np.flatnonzero(~guest), [], []
        for row in np.flatnonzero(guest):
            others = hosts[(label[hosts] != label[row]) & (100 * np.minimum(size[hosts], size[row]) >= percent * np.maximum(size[hosts], size[row]))]
            found, agree = plausible(marks[others], marks[row], least)
            same = linked(sets[row], [sets[x] for x in others[found]], percent)
            found, agree = found[same], agree[same]
            if closest is not None:
                found = found[np.argsort(-agree, kind="stable")[:closest]]
            left.append(np.full(len(found), row))
            right.append(others[found])
        left, right = (pa.array(np.concatenate(x) if x else hosts[:0]) for x in (left, right))
        names = rows.column("node").combine_chunks()
        return pa.RecordBatch.from_arrays([names.take(left), names.take(right)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            tile = rows.column("tile").to_numpy()
            cut = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1])))
            for low, high in zip(cut, cut[1:]):
                yield pairs(rows.slice(low, high - low))
            rest = rows.slice(cut[-1])
        if rest is not None and rest.num_rows:
            yield pairs(rest)
    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in slices(batch, "text"):
            sets = word_pairs(data, offsets)
            # The upper half of each hash tells shingles apart nearly as well and keeps their order.
            brief = [(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array([set_name(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary()), pa.array(brief, pa.binary())],
                                             ["node", "set_id", "shingles", "brief"])


def _intersect(percent: int):
    """Decide pairs on their full sets; rows come sorted by cell, in each the sets before the pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets = None, {}
        for batch in batches:
            partners: dict[tuple, list] = {}
            keep = np.zeros(batch.num_rows, bool)

            def decide() -> None:
                for node, rows in partners.items():
                    keep[[row for row, _ in rows]] = linked(sets[node], [sets[other] for _, other in rows], percent)
                partners.clear()

            for row, (at, a, b, shingles) in enumerate(zip(*(batch.column(name) for name in ("cell", "a", "b", "shingles")))):
                if at.as_py() != cell:
                    decide()
                    cell, sets = at.as_py(), {}
                if shingles.is_valid:
                    sets[a.as_py()] = np.frombuffer(shingles.as_buffer(), np.uint64)
                else:
                    partners.setdefault(a.as_py(), []).append((row, b.as_py()))
            decide()
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _with_texts(spark: SparkSession, docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sets named in ``wanted`` with all their shingles, read again from the first document of each."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = written(spark, sets.select("node", "set_id", "size", "bits").join(wanted.select("node").distinct(), "node"), "wanted-sets")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(sets.select("node"), "node", "left_semi")
    full = texts.mapInArrow(_full_sets, f"node {id_type}, set_id long, shingles binary, brief binary")
    # A repeated id can bring the text of another set along.
    return written(spark, sets.join(full, ["node", "set_id"]).dropDuplicates(["node"]).drop("set_id"), "full-sets")


def _confirmed(spark: SparkSession, full: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets that link."""
    pairs = written(spark, pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "plausible-pairs")
    id_type = full.schema["node"].dataType.simpleString()
    # Pairs are dealt to the cells of a grid, so that each cell needs a set once, however many pairs hold it.
    width = F.lit(full.count() // CELL_SETS + 1)
    met = pairs.withColumn("cell", F.xxhash64(F.pmod(F.xxhash64("a"), width), F.pmod(F.xxhash64("b"), width)))
    guests = met.select("cell", F.col("a").alias("node")).union(met.select("cell", "b")).distinct().join(full.select("node", "shingles"), "node")
    rows = guests.select("cell", F.col("node").alias("a"), F.lit(None).cast(id_type).alias("b"), "shingles").union(met.select("cell", "a", "b", F.lit(None).cast("binary")))
    rows = rows.repartition("cell").sortWithinPartitions("cell", F.col("shingles").isNull())
    return written(spark, rows.mapInArrow(_intersect(percent), f"a {id_type}, b {id_type}"), "confirmed-links")


def _open_pairs(buckets: DataFrame, labels: DataFrame, full: DataFrame, percent: int, least: dict[int, int], closest: int | None) -> DataFrame:
    """Likely links of one bucket between different classes.

    In every bucket the largest class only hosts; all others are also guests, so two
    members of the largest never meet. Hosts and guests are dealt to tiles of bounded size.
    """
    rows = buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    counts = rows.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    homes = counts.groupBy("key").agg(F.max_by("label", "n").alias("home"), F.sum("n").alias("hosts"), (F.sum("n") - F.max("n")).alias("guests")).where("guests > 0")
    rows = rows.join(homes, "key").withColumns({name: F.ceil(F.col(name) / TILE_SETS) for name in ("hosts", "guests")})
    place, zero = F.xxhash64("node"), F.lit(0).cast("long")
    hosts = rows.select("key", "node", "label", F.lit(0).alias("guest"), F.pmod(place, "hosts").alias("x"), F.explode(F.sequence(zero, F.col("guests") - 1)).alias("y"))
    guests = rows.where("label <> home").select("key", "node", "label", F.lit(1).alias("guest"), F.explode(F.sequence(zero, F.col("hosts") - 1)).alias("x"), F.pmod(place, "guests").alias("y"))
    tiles = hosts.union(guests).withColumn("tile", F.xxhash64("key", "x", "y")).join(full.select("node", "size", "bits", "brief"), "node")
    kind = full.schema["node"].dataType.simpleString()
    tiles = tiles.select("tile", "node", "label", "guest", "size", "bits", "brief").repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(_in_tiles(percent, least, closest), f"a {kind}, b {kind}")


def near_copy_classes(spark: SparkSession, docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Classes of documents connected by a Jaccard similarity of at least ``percent`` of their word pairs.

    Returns a row per document: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id that links reach. Links are exact; one at the threshold is missed with a
    chance of about one in 100,000, closer ones far less often. Null and wordless texts
    have no shingles and link with nothing. Rows with repeated ids are kept. A null id names
    nothing: such a document takes the component of the same set under another id, or null.
    Other columns are ignored; an empty table gives no rows.
    """
    docs, least = docs.select("doc_id", "text"), least_agreements(percent)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = written(spark, docs.mapInArrow(_describe, f"doc_id {id_type}, set_id long, n_shingles long, bits binary, keys array<long>"), "set-signatures")
    # Each set is named by its first document, so the smallest name in a class is the class's own.
    firsts = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    marks = described.where("bits is not null").groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits"), F.first("keys").alias("keys"))
    sets = written(spark, firsts.join(marks, "set_id"), "distinct-sets")

    keys = sets.select("node", F.explode("keys").alias("key"))
    leads = keys.groupBy("key").agg(F.min(F.struct(F.xxhash64("node").alias("x"), "node")).getField("node").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    buckets = written(spark, keys.join(leads, "key"), "shared-bands")
    near = buckets.where("node <> lead").groupBy("node", "lead").agg(F.count(F.lit(1)).alias("n")).groupBy("node").agg(F.collect_list(F.struct("n", "lead")).alias("leads"))
    pairs = near.select(F.col("node").alias("a"), F.explode(F.slice(F.sort_array("leads", False), 1, LEADS)["lead"]).alias("b"))
    side = {x: sets.select(F.col("node").alias(x), F.col("bits").alias(f"bits_{x}")) for x in "ab"}
    pairs = pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_prune(least), f"a {id_type}, b {id_type}")
    full = _with_texts(spark, docs, sets, buckets)
    links = _confirmed(spark, full, pairs, percent)
    buckets = buckets.drop("lead")
    labels = written(spark, components(spark, links), "labels")
    for closest in (1, None):
        more = _confirmed(spark, full, _open_pairs(buckets, labels, full, percent, least, closest), percent)
        if more.isEmpty():
            continue
        links = links.union(more)
        labels = written(spark, components(spark, links), "labels")

    classes = sets.select("set_id", "node").join(labels, "node", "left").select("set_id", F.coalesce("label", "node").alias("component_id"))
    # Copies of one text may be a large part of all documents, so a set's class is looked up in several places.
    classes = classes.withColumn("_part", F.explode(F.array(*map(F.lit, range(SPREAD)))))
    members = described.select("doc_id", "n_shingles", "set_id", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("_part"))
    members = members.join(classes, ["set_id", "_part"], "left")
    return members.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
