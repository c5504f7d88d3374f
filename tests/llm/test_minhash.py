"""Near-copy classes against all pairs of small tables."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import minhash


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[x:x + 2]) for x in range(len(words) - 1)} or ({tuple(words)} if words else set())


def classes(rows, percent=80):
    """Smallest id that links reach, by comparing every two rows."""
    sets, label = [shingles(text) for _, text in rows], [doc_id for doc_id, _ in rows]
    links = [(x, y) for x in range(len(rows)) for y in range(x) if sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])]
    while True:
        before = label[:]
        for x, y in links:
            label[x] = label[y] = min(label[x], label[y])
        if label == before:
            return sorted(zip((doc_id for doc_id, _ in rows), map(len, sets), label))


def edited(words, changes, chance):
    words = words[:]
    for place in chance.sample(range(len(words)), changes):
        words[place] = f"w{chance.randrange(900)}"
    return " ".join(words)


@pytest.mark.parametrize("tile", [2048, 4])
def test_classes_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE_SETS", tile)
    chance = random.Random(5)
    texts = [None, "", " \n", "One", "one", "ONE\ttwo", "one  two", "x" * 300_000, "Ä b", "ä b"]
    for _ in range(12):
        words = [f"w{chance.randrange(900)}" for _ in range(chance.choice([12, 60, 200]))]
        texts += [edited(words, round(share * len(words)), chance) for share in (0, 0, 0.03, 0.04, 0.05, 0.06, 0.1, 0.2)]
    rows = list(enumerate(texts))
    chance.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x")).withColumn("key", F.lit(1))
    found = minhash.near_copy_classes(spark, docs.repartition(3))
    assert sorted(map(tuple, found.collect())) == classes(rows)


def test_odd_ids_and_no_rows(spark):
    rows = [(None, "only here"), (None, "a b c"), (4, "a b c"), (2, "a b c"), (2, "other words"), (2, "a b c"), (1, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(row) for row in minhash.near_copy_classes(spark, docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, None), (None, 2, 2), (4, 2, 2), (2, 2, 2), (2, 1, 1), (2, 2, 2), (1, 1, 1)], key=str)
    assert minhash.near_copy_classes(spark, docs.limit(0)).count() == 0


def test_signatures_tell_similarity_and_pruning_spares_links():
    chance = np.random.default_rng(1)
    least, kept, apart = minhash.least_agreements(80), 0, 0
    for _ in range(200):
        values = chance.integers(0, 1 << 63, 380, np.uint64)
        marks = minhash.signatures([np.sort(values[:200]), np.sort(np.concatenate((values[:178], values[200:222])))])  # 178 of 222 shared
        assert abs((marks[0] == marks[1]).mean() - 178 / 222) < 0.13
        kept += len(minhash.plausible(marks[:1].astype(np.uint8), marks[1].astype(np.uint8), least)[0])
        other = minhash.signatures([values[:200], values[80:280]]).astype(np.uint8)  # 120 of 280
        apart += len(minhash.plausible(other[:1], other[1], least)[0])
    assert (kept, apart) == (200, 0)
