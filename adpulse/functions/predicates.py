"""Period and segment filters shared by every report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wall_clock(value) -> Column:
    """A date, time or text as a zone-free timestamp.

    It goes through text: a Python datetime literal would be read in the machine's
    time zone and shown in the session's, which shifts it where the two differ.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
    return F.lit(str(value)).cast("timestamp_ntz")


def in_period(df: DataFrame, clock: str, start=None, end=None) -> DataFrame:
    """Half-open ``[start, end)`` on a timestamp column; a missing bound is open.

    The comparison is on the bare column, so it reaches the Parquet scan as a
    pushed filter (and prunes partitions when the table is partitioned by it).
    """
    if start is not None:
        df = df.where(F.col(clock) >= wall_clock(start))
    if end is not None:
        df = df.where(F.col(clock) < wall_clock(end))
    return df


def in_segment(df: DataFrame, **equals) -> DataFrame:
    """Optional exact-equality filters; a value of None or ``'ALL'`` turns one off."""
    for column, value in equals.items():
        if value is None or value == "ALL":
            continue
        df = df.where(F.col(column) == F.lit(value))
    return df


def last_full_days(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` full calendar days before ``as_of``: ``[as_of - days, as_of)``."""
    return as_of - dt.timedelta(days=days), as_of
