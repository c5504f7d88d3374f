"""Explicit schemas of the raw tables and a reader that applies them.

Reading with a declared schema keeps a file with a drifted type from silently
changing a report, and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AD_EVENTS = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("data", T.StringType()),
])

APP_EVENTS = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("install_time", T.TimestampNTZType()),
    T.StructField("create_time", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("data", T.StringType()),
])

AD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("placement", T.StringType()),
    T.StructField("result", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("product", "mode", "has_coins", "has_cashout", "has_membership",
                 "tiered_pricing", "paid_bypass")
])

ECONOMY = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("daily_coin_cap", T.LongType()),
    T.StructField("unlock_cost", T.LongType()),
    T.StructField("ecpm_usd", T.DecimalType(18, 6)),
    T.StructField("episode_ad_revenue_usd", T.DecimalType(18, 6)),
])

TASKS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("product", "task_name", "task_type", "repeatability")
])

SCHEMAS = {
    "ad_events": AD_EVENTS,
    "app_events": APP_EVENTS,
    "ad_requests": AD_REQUESTS,
    "products": PRODUCTS,
    "economy": ECONOMY,
    "tasks": TASKS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
