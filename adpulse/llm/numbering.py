"""Dense row numbers without sorting a whole table, or a whole group, in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[str], total: int, within: str | None = None, column: str = "number",
             bucket_rows: int = 100_000) -> DataFrame:
    """Add ``column``: 0, 1, 2, ... over the table, or over each value of ``within``.

    Rows fall into buckets of about ``bucket_rows`` by a hash of ``order``; each
    bucket is sorted on its own and starts where the buckets before it end. The
    numbers depend only on the rows and ``total`` (their count), never on how the
    table is split, so a retried task gives the same ones. Rows that are equal in
    all of ``order`` are interchangeable.
    """
    buckets = max(1, -(-total // bucket_rows))
    keys = [within] if within else []
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(starts, [*keys, "_bucket"])
            .withColumn(column, F.col("_start") + F.col("_place")).drop("_bucket", "_start", "_place"))
