"""What each ad impression earned, by the language it was seen in and by its place in the device's day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.clock import wall_micros
from adpulse.operators.asof import as_of
from adpulse.plans.common import app_events
from adpulse.plans.monetization import impressions


def _per_thousand(revenue: Column, count: Column) -> Column:
    return revenue * 1000 / count


def language_revenue(app: DataFrame, start=None, end=None, country=None, media_source=None) -> DataFrame:
    """Impressions and revenue by the app language that the device had last switched to.

    A switch counts whenever it happened, also before ``start``. Impressions before a
    device's first switch, or without a device, have no language.
    """
    at = wall_micros(F.col("event_time"))
    seen = impressions(app, start, end, country=country, media_source=media_source).select("device_id", "revenue", at.alias("at"))
    switches = app.where(F.col("event_name") == "o_language_switch").select("device_id", "to_language", at.alias("at"))
    rows = as_of(seen, switches, "device_id", "at", F.col("to_language"), "language")
    # Per device first: a language may have most of all devices.
    rows = rows.groupBy("language", "device_id").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    rows = rows.groupBy("language").agg(F.sum("n").alias("impressions"), F.count("device_id").alias("devices"), F.sum("r").cast("double").alias("revenue"))
    return rows.withColumn("ecpm", _per_thousand(F.col("revenue"), F.col("impressions"))).orderBy(F.col("revenue").desc(), F.col("language").asc_nulls_first())


def impression_fatigue(app: DataFrame, start=None, end=None, app_version=None, country=None, media_source=None) -> DataFrame:
    """Impressions and revenue by how many ads the device had seen that day before.

    Impressions at one time share a position. They are summed first, so only a device's
    distinct times of a day are put in order.
    """
    seen = impressions(app, start, end, app_version, country, media_source).where(F.col("device_id").isNotNull())
    times = seen.groupBy("device_id", "event_day", "event_time").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    before = Window.partitionBy("device_id", "event_day").orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    placed = times.withColumn("position", F.coalesce(F.sum("n").over(before), F.lit(0)) + 1)
    placed = placed.groupBy("position", "device_id").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    rows = placed.groupBy("position").agg(F.sum("n").alias("impressions"), F.count(F.lit(1)).alias("devices"), F.sum("r").cast("double").alias("revenue"))
    return rows.withColumn("ecpm", _per_thousand(F.col("revenue"), F.col("impressions"))).orderBy("position")


def run_language_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_revenue(app_events(spark, tables_dir))


def run_impression_fatigue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impression_fatigue(app_events(spark, tables_dir, payload=False))
