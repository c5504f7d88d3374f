"""Typed, day-partitioned tables of the two raw logs, with a quarantine of bad envelopes.

The raw files are read with an explicit schema, both JSON levels are decoded
once, and every input row lands in the typed table (repeated rows stay
repeated). Rows whose envelope is not a JSON object are then copied from the
typed table to a quarantine table. The written row count is checked against the count of the raw rows
observed while writing; a mismatch fails the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.decode import AD_COLUMNS, APP_COLUMNS, decode_ad_events, decode_app_events
from adpulse.sources.tables import read_table


class RowCountMismatch(RuntimeError):
    pass


def _replace(rows: DataFrame, day_col: str, path: str) -> None:
    """Write rows by day in place of whatever an earlier run left at ``path``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day_col).parquet(path)


def decoded_by_day(raw: DataFrame, decode: Callable[..., DataFrame]) -> DataFrame:
    """Decoded rows of a log, those of a day together within each task, as a table written by day needs them.

    The raw rows are sorted, not the decoded ones, which hold every field once more: a task then holds less.
    """
    return decode(raw.sortWithinPartitions(F.to_date("event_time")), keep_order=True)


def _write_typed(raw: DataFrame, decode: Callable[..., DataFrame], columns: list[str], day_col: str,
                 out_dir: str, name: str, part: str = "") -> DataFrame:
    spark = raw.sparkSession
    table, quarantine = f"{out_dir}/{name}/{part}", f"{out_dir}/{name}_quarantine/{part}"
    obs = Observation(f"ingest_{name}")
    decoded = decoded_by_day(raw.observe(obs, F.count(F.lit(1)).alias("rows")), decode)
    _replace(decoded, day_col, table)
    # The quarantine is selected from the typed table just written, so the raw
    # JSON is parsed once and the validity filter is pushed into that scan.
    typed = spark.read.schema(decoded.schema).parquet(table)
    _replace(typed.where(~F.col("valid")), day_col, quarantine)
    out = typed.select(*columns)
    written = out.count()
    if written != obs.get["rows"]:
        raise RowCountMismatch(f"{name}: read {obs.get['rows']} rows, wrote {written}")
    return out


def ingest_ad_events(raw: DataFrame, out_dir: str, part: str = "") -> DataFrame:
    """Decode the ad SDK log into ``<out_dir>/ad_events`` (partitioned by day).

    With ``part``, a folder name such as ``batch_id=3``, the rows become that part of the
    table and of the quarantine, in place of an earlier attempt; other parts stay.
    """
    return _write_typed(raw, decode_ad_events, AD_COLUMNS, "day", out_dir, "ad_events", part)


def ingest_app_events(raw: DataFrame, out_dir: str) -> DataFrame:
    """Decode the app analytics log into ``<out_dir>/app_events`` (partitioned by event_day)."""
    return _write_typed(raw, decode_app_events, APP_COLUMNS, "event_day", out_dir, "app_events")


def run_ingest_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adpulse.session import scratch_path
    return ingest_ad_events(read_table(spark, tables_dir, "ad_events"), scratch_path(spark, "ingest"))


def run_ingest_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adpulse.session import scratch_path
    return ingest_app_events(read_table(spark, tables_dir, "app_events"), scratch_path(spark, "ingest"))
