"""Reproducible shuffling of documents into shards of equal row counts.

A Feistel network permutes the row numbers 0 to n - 1, so the shard and the slot
of a row follow from its number, the row count and the seed alone: nothing is
drawn at random, and no table of positions is kept.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.numbering import numbered

ROUNDS = 6


def grid(total: int) -> tuple[int, int]:
    """Height and width of a near-square grid with at least ``total`` cells and as few more as can be."""
    if total < 4:
        return 1, max(total, 1)
    side = isqrt(total)
    heights = np.arange(side, min(4 * side, side + (1 << 20)), dtype=np.int64)
    widths = -(-total // heights)
    best = int(np.argmin(heights * widths - total))
    return int(heights[best]), int(widths[best])


def permuted(rows: DataFrame, number: str, total: int, seed: int) -> DataFrame:
    """Replace ``number`` (0 to total - 1) by its place in a pseudo-random permutation of the same range.

    The network permutes the cells of a grid that has a few more cells than rows.
    A number that lands on a spare cell walks on through the network until it hits
    a row's cell; it can meet each spare cell only once, which bounds the walk.
    """
    height, width = grid(total)

    def part(value: Column, other: Column, size: int, step: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(other, F.lit(seed), F.lit(step)), F.lit(size)), F.lit(size))

    spare = height * width - total
    for walk in range(spare + 1):
        rows = rows.withColumn("_high", F.expr(f"{number} div {width}")).withColumn("_low", F.col(number) % width)
        for step in range(ROUNDS):
            if step % 2:
                rows = rows.withColumn("_low", part(F.col("_low"), F.col("_high"), width, step))
            else:
                rows = rows.withColumn("_high", part(F.col("_high"), F.col("_low"), height, step))
        cell = F.col("_high") * width + F.col("_low")
        rows = rows.withColumn(number, cell if not walk else F.when(F.col(number) >= total, cell).otherwise(F.col(number)))
    return rows.drop("_high", "_low")


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Deal all documents to shards in shuffled order.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and
    slot (0, 1, 2, ... in each shard); row counts of shards differ by one at most.
    Null texts count as empty. Rows with null or repeated ids keep one place each;
    an empty table gives no rows. Only ids and sizes are shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    total = docs.select("doc_id").count()
    placed = permuted(numbered(rows, ["doc_id", "text_crc32", "size"], total), "number", total, seed)
    return placed.select("doc_id", "size", "text_crc32", F.pmod("number", F.lit(shards)).cast("int").alias("shard"),
                         F.expr(f"number div {shards}").alias("slot"))
