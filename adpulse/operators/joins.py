"""Cohort flags and aligned day series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_cohort(df: DataFrame, members: DataFrame, key: str, flag: str = "in_cohort") -> DataFrame:
    """Left join to a distinct member set, adding a boolean flag.

    Null keys never join, so they are always outside the cohort. The member set
    grows with the user base, so no broadcast hint is given; adaptive execution
    broadcasts it when its measured size is small.
    """
    m = members.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(m, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def align_series(left: DataFrame, right: DataFrame, key: str | Sequence[str], fill: dict) -> DataFrame:
    """Full outer equi-join of two keyed series with the gaps filled."""
    keys = [key] if isinstance(key, str) else list(key)
    out = left.join(right, on=keys, how="full")
    return out.fillna(fill)
