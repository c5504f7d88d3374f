"""Ad requests followed one by one: linked events, conversion and reward completion.

The request log has one row per event, repeated, late or missing at times. Linking
takes the earliest time of each kind of event, so neither repeats nor row order matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clock import wall_micros
from adpulse.functions.numeric import pct
from adpulse.operators.quantiles import median, with_running_count
from adpulse.plans.ingest import RowCountMismatch
from adpulse.session import scratch_path
from adpulse.sources.tables import read_table

EVENT_KINDS = ("ad_request", "ad_load", "ad_show", "ad_click", "ad_reward", "ad_close")
JOURNEY_COLUMNS = ["request_id", "user_id", "placement", "requested_at", "loaded_at", "shown_at", "clicked_at",
                   "rewarded_at", "closed_at", "outcome"]


def linkable() -> Column:
    """Whether a row is an event of a known kind that names its request."""
    return F.coalesce(F.col("event_name").isin(*EVENT_KINDS) & F.col("request_id").isNotNull(), F.lit(False))


def link_requests(events: DataFrame) -> DataFrame:
    """One row per request id, with the time of each step.

    Besides the columns of a journey it has the number of linked ``events``, the last
    reward and close, which tell whether one of them followed the show, the first and last
    event (``began_at``, ``last_at``), and when a close or failed load first ended it (``ended_at``).
    """
    def when(kind: str, succeeded: bool = False) -> Column:
        hit = F.col("event_name") == kind
        return F.when(hit & (F.col("result") == "success") if succeeded else hit, F.col("event_time"))

    def earliest(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("event_time", name))).getField(name).alias(name)

    linked = events.where(linkable()).groupBy("request_id").agg(
        earliest("user_id"), earliest("placement"),
        F.min(when("ad_request")).alias("requested_at"),
        F.min(when("ad_load", succeeded=True)).alias("loaded_at"),
        F.min(when("ad_show", succeeded=True)).alias("shown_at"),
        F.min(when("ad_click")).alias("clicked_at"),
        F.min(when("ad_reward")).alias("rewarded_at"),
        F.min(when("ad_close")).alias("closed_at"),
        F.max(when("ad_reward")).alias("last_reward_at"),
        F.max(when("ad_close")).alias("last_close_at"),
        F.min("event_time").alias("began_at"), F.max("event_time").alias("last_at"),
        F.min(F.when((F.col("event_name") == "ad_close") | (F.col("event_name") == "ad_load") & (F.col("result") == "failed"), F.col("event_time"))).alias("ended_at"),
        F.count(F.lit(1)).alias("events"))
    outcome = F.when(F.col("shown_at").isNotNull(), "shown").when(F.col("loaded_at").isNotNull(), "loaded")
    return linked.withColumn("outcome", outcome.otherwise("not_loaded"))


def ad_request_journeys(events: DataFrame, out_dir: str) -> DataFrame:
    """Write the linked requests and, apart, every row that belongs to none.

    Linked and quarantined rows must add up to the rows read; otherwise the job fails.
    """
    spark = events.sparkSession
    seen = Observation("ad_requests")
    linked = link_requests(events.observe(seen, F.count(F.lit(1)).alias("rows")))
    linked.write.mode("overwrite").parquet(f"{out_dir}/journeys")
    events.where(~linkable()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    journeys = spark.read.schema(linked.schema).parquet(f"{out_dir}/journeys")
    kept = journeys.agg(F.coalesce(F.sum("events"), F.lit(0))).first()[0]
    apart = spark.read.schema(events.schema).parquet(f"{out_dir}/quarantine").count()
    if kept + apart != seen.get["rows"]:
        raise RowCountMismatch(f"ad_requests: read {seen.get['rows']} rows, linked {kept}, quarantined {apart}")
    return journeys.select(*JOURNEY_COLUMNS).orderBy("request_id")


def impression_funnel(journeys: DataFrame) -> DataFrame:
    """Per placement: requests, loads, shows and clicks, and the median wait from load to show."""
    shown = F.col("outcome") == "shown"
    waits = journeys.withColumn("_wait", wall_micros(F.col("shown_at")) - wall_micros(F.col("loaded_at")))
    counts = waits.groupBy("placement", "_wait").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("outcome") != "not_loaded").alias("loaded"),
        F.count_if(shown).alias("shown"), F.count_if(shown & F.col("clicked_at").isNotNull()).alias("clicked"))
    steps = ["requests", "loaded", "shown", "clicked"]
    rows = with_running_count(counts, ["placement"], "_wait", "requests").groupBy("placement").agg(
        *[F.sum(step).alias(step) for step in steps], (median("_wait") / 1000).alias("median_wait_ms"))
    return rows.select(
        "placement", *steps, pct(F.col("loaded"), F.col("requests")).alias("load_pct"),
        pct(F.col("shown"), F.col("loaded")).alias("show_pct"), pct(F.col("clicked"), F.col("shown")).alias("click_pct"),
        "median_wait_ms").orderBy(F.col("requests").desc(), F.col("placement").asc_nulls_first())


def reward_completion(journeys: DataFrame) -> DataFrame:
    """Per placement: shows that ended in a reward, were closed before one, or have neither yet."""
    rewarded = F.coalesce(F.col("last_reward_at") >= F.col("shown_at"), F.lit(False))
    closed = F.coalesce(F.col("last_close_at") >= F.col("shown_at"), F.lit(False))
    rows = journeys.where(F.col("shown_at").isNotNull()).groupBy("placement").agg(
        F.count(F.lit(1)).alias("shows"), F.count_if(rewarded).alias("rewarded"),
        F.count_if(closed & ~rewarded).alias("closed_early"), F.count_if(~closed & ~rewarded).alias("open"))
    return rows.withColumn("completion_pct", pct(F.col("rewarded"), F.col("shows"))) \
        .orderBy(F.col("completion_pct").desc(), F.col("placement").asc_nulls_first())


def run_ad_request_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_request_journeys(read_table(spark, tables_dir, "ad_requests"), scratch_path(spark, "requests"))


def run_impression_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impression_funnel(link_requests(read_table(spark, tables_dir, "ad_requests")))


def run_reward_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reward_completion(link_requests(read_table(spark, tables_dir, "ad_requests")))
