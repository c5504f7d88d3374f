"""Estimated reports for long periods and fast dashboards, with stated error bounds.

Distinct users are HyperLogLog sketches, merged map-side like any aggregate, so the
shuffle carries sketches of bounded size instead of user ids and each report is one
grouping of one scan. The top failing models come from a mergeable heavy-hitter
summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.predicates import in_period
from adpulse.operators.sketches import distinct_estimate, heavy_hitters
from adpulse.plans.common import ad_events, app_events
from adpulse.plans.delivery import envelope_reason, failed_loads, placement_label
from adpulse.session import scratch_path


def approx_daily_active_users(app: DataFrame, start=None, end=None) -> DataFrame:
    """Daily active users and registrations as sketches; impressions exact."""
    rows = in_period(app, "create_time", start, end).where(F.col("create_time").isNotNull())
    return rows.groupBy(F.to_date("create_time").alias("day")).agg(
        distinct_estimate("user_id").alias("dau"),
        distinct_estimate(F.when(F.col("event_name") == "lf_register", F.col("user_id"))).alias("registrations"),
        F.count_if(F.col("event_name") == "af_ad_view").alias("impressions")).orderBy("day")


def approx_placement_affected_users(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Users with failed loads per placement label and envelope reason, as sketches."""
    failed = failed_loads(events, start, end, country).select(
        placement_label().alias("placement_label"), envelope_reason().alias("reason"), "user_id")
    g = failed.groupBy("placement_label", "reason").agg(distinct_estimate("user_id").alias("users"))
    return g.orderBy(F.col("users").desc(), F.col("placement_label").asc_nulls_first(),
                     F.col("reason").asc_nulls_first())


def approx_top_failing_models(events: DataFrame, start=None, end=None, country=None,
                              share: float = 0.01) -> DataFrame:
    """Device models with at least ``share`` of all failed loads, counted in bounded memory."""
    failed = failed_loads(events, start, end, country)
    hh = heavy_hitters(failed, "device_model", share)
    return hh.select("device_model", F.col("estimate").alias("failures")) \
        .orderBy(F.col("failures").desc(), F.col("device_model").asc_nulls_first())


def add_daily_users(app: DataFrame, store: str) -> None:
    """Add the users of ``app``, a log or just its late rows, to the stored daily summaries.

    Each day gets a further sketch; nothing stored is read or changed. Sketches of one day
    are united when they are read, so a user or a whole batch that comes twice counts once.
    """
    days = app.where(F.col("create_time").isNotNull()).groupBy(F.to_date("create_time").alias("day"))
    days.agg(F.hll_sketch_agg("user_id", 12).alias("users")).write.mode("append").partitionBy("day").parquet(store)


def active_users_between(spark: SparkSession, store: str, periods: DataFrame) -> DataFrame:
    """Estimated users active in each of ``periods`` (first_day, last_day), from the stored summaries alone."""
    stored = spark.read.schema("users binary, day date").parquet(store)
    # Every day of a period is looked up by itself, so only the days asked for are read and joined by equality.
    wanted = periods.select("first_day", "last_day").distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    found = wanted.join(stored, "day", "left").groupBy("first_day", "last_day")
    return found.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("active_users"))


def period_active_users(app: DataFrame, store: str, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Store the log's daily summaries, and answer for every day the periods of some lengths that end with it."""
    spark = app.sparkSession
    add_daily_users(app, store)
    days = spark.read.schema("day date").parquet(store).distinct()
    days = days.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))).withColumn("first_day", F.date_sub("day", F.col("days") - 1))
    periods = days.select("first_day", F.col("day").alias("last_day"), "days")
    found = active_users_between(spark, store, periods).join(periods, ["first_day", "last_day"])
    return found.select(F.col("last_day").alias("day"), "days", "active_users").orderBy("day", "days")


def run_period_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_active_users(app_events(spark, tables_dir, payload=False), scratch_path(spark, "daily-users"))


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users(app_events(spark, tables_dir, payload=False))


def run_approx_placement_affected_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_placement_affected_users(ad_events(spark, tables_dir))


def run_approx_top_failing_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_failing_models(ad_events(spark, tables_dir))
