"""Runners that process a table folder's raw log as a stream and return the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import scratch_path
from adpulse.sources.tables import table_path
from adpulse.streaming import jobs


def run_stream_ingest_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_ingest")
    for q in jobs.start_ingest_ad_events(spark, table_path(tables_dir, "ad_events"), out):
        jobs.run_stream(q)
    return jobs.ingested_ad_events(spark, out)


def run_stream_channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_channel_funnel")
    jobs.run_stream(jobs.start_channel_funnel(spark, table_path(tables_dir, "ad_events"), out))
    return jobs.channel_funnel_table(spark, out)


def run_stream_delivery_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_delivery_trend")
    jobs.run_stream(jobs.start_delivery_trend(spark, table_path(tables_dir, "ad_events"), out))
    return jobs.delivery_trend_table(spark, out)


def run_stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_daily_revenue")
    jobs.run_stream(jobs.start_daily_revenue(spark, table_path(tables_dir, "app_events"), out))
    return jobs.daily_revenue_table(spark, out)


def run_stream_failure_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_failure_spikes")
    jobs.run_stream(jobs.start_failure_spike_alerts(spark, table_path(tables_dir, "ad_events"), out))
    return jobs.failure_spike_table(spark, out)


def run_stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_dau")
    jobs.run_stream(jobs.start_daily_active_users(spark, table_path(tables_dir, "app_events"), out))
    return jobs.daily_active_users_table(spark, out)


def run_stream_user_language_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_language_state")
    jobs.run_stream(jobs.start_user_language_state(spark, table_path(tables_dir, "app_events"), out))
    return jobs.user_language_state_table(spark, out)


def run_stream_ad_request_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_ad_requests")
    for query in jobs.start_ad_request_journeys(spark, table_path(tables_dir, "ad_requests"), out):
        jobs.run_stream(query)
    return jobs.ad_request_journeys_table(spark, out)
