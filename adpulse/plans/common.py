"""Loading helpers shared by the report runners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.decode import decode_ad_events, decode_app_events
from adpulse.sources.tables import read_table


def ad_events(spark: SparkSession, tables_dir: str, payload: bool = True) -> DataFrame:
    """The ad SDK log of ``tables_dir``, decoded (without payload fields when ``payload`` is false)."""
    return decode_ad_events(read_table(spark, tables_dir, "ad_events"), payload=payload)


def app_events(spark: SparkSession, tables_dir: str, payload: bool = True) -> DataFrame:
    """The app analytics log of ``tables_dir``, decoded (without payload fields when ``payload`` is false)."""
    return decode_app_events(read_table(spark, tables_dir, "app_events"), payload=payload)


def day_after_last_event(spark: SparkSession, tables_dir: str, table: str = "app_events") -> dt.date:
    """The calendar day after the newest ``event_time``: the natural 'today' of a log.

    One scalar aggregate, answered from Parquet column statistics where possible.
    """
    row = read_table(spark, tables_dir, table).agg(F.max("event_time").alias("m")).first()
    last = row["m"] if row is not None else None
    if last is None:
        return dt.date(1970, 1, 2)
    return (last.date() if isinstance(last, dt.datetime) else last) + dt.timedelta(days=1)
