"""Exact quantiles of very large groups, from counts of distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_count(counts: DataFrame, keys: Sequence[str], value: str, n: str) -> DataFrame:
    """Add ``upto``, the group's rows with no larger value, and ``total``, its rows with any.

    ``counts`` has one row per group and distinct value with its row count ``n``, so the
    window sorts distinct values only, however many rows a group has. Rows whose value
    is null count nothing.
    """
    known = F.when(F.col(value).isNotNull(), F.col(n)).otherwise(0)
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("upto", F.sum(known).over(running)).withColumn("total", F.sum(known).over(group))


def quantile(value: str, percent: int) -> Column:
    """Aggregate: the smallest value that at least ``percent`` percent of the group's rows do not exceed."""
    return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col(value)))


def median(value: str) -> Column:
    """Aggregate: the middle value, or the mean of the middle two, as double."""
    upper = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col(value)))
    return (quantile(value, 50) + upper) / F.lit(2.0)
