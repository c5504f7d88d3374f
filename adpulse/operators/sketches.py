"""Bounded-memory summaries that merge across partitions.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
partition, built from Arrow batches (a ``value_counts`` per batch, then the
summary's decrement step), so a task's memory is bounded by ``k`` plus one
batch whatever the key cardinality. Partition summaries are summed on the
cluster. Each summed counter underestimates its key's exact count by at most
``N / (k + 1)`` for ``N`` input rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.aggregate import with_scalars

# Ship this module's functions with the task instead of importing the package on
# the Python workers, so the summary step runs however the library is deployed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("key_is_null", T.BooleanType()),
    T.StructField("count", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _decrement(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summarize(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    counts: dict = {}
    rows = 0
    for pdf in batches:
        col = pdf["key"]
        rows += len(col)
        nulls = int(col.isna().sum())
        if nulls:
            counts[None] = counts.get(None, 0) + nulls
        for key, c in col.dropna().value_counts().items():
            counts[key] = counts.get(key, 0) + int(c)
        counts = _decrement(counts, k)
    keys = list(counts)
    yield pd.DataFrame({
        "key": [None if key is None else key for key in keys] + [None],
        "key_is_null": [key is None for key in keys] + [None],
        "count": [counts[key] for key in keys] + [0],
        "rows": [0] * len(keys) + [rows],
    })


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with estimated counts.

    Guarantees, for ``N`` rows: every key with at least ``share * N`` rows is
    returned; no key with fewer than ``share * N / 2`` is; each estimate is at
    most the exact count and at most ``share * N / 4`` below it.
    """
    k = math.ceil(4 / share)
    summaries = df.select(F.col(key).cast("string").alias("key")).mapInPandas(
        lambda it: _summarize(it, k), SUMMARY)
    total = summaries.agg(F.sum("rows").alias("n"))
    merged = summaries.where(F.col("key_is_null").isNotNull()).groupBy("key", "key_is_null").agg(
        F.sum("count").alias("estimate"))
    out = with_scalars(merged, total)
    threshold = F.col("n") * F.lit(share) - F.col("n") / F.lit(k + 1)
    return out.where(F.col("estimate") >= threshold).select(
        F.when(~F.col("key_is_null"), F.col("key")).alias(key), F.col("estimate").cast("long").alias("estimate"))


def distinct_estimate(column: Column | str, size: int = 12) -> Column:
    """Aggregate: distinct non-null values, estimated with a sketch of ``2 ** size`` registers (12: about 1.6 %).

    The sketch lists its values while they are few, so small groups come out exact; no value gives 0.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, size))
