"""Load -> show -> click funnel over the decoded ad SDK log.

Stages are counted as rows named exactly ``ad_load``, ``ad_show`` and
``ad_click`` in ``[start, end)``, with no outcome test: every show counts.
Counts per ``(day, channel)`` are additive, so one aggregation feeds the stage,
channel, daily and attribution tables; the report job computes it once.
Rates have one decimal, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numeric import pct
from adpulse.functions.predicates import in_period
from adpulse.functions.text import blank_to
from adpulse.operators.aggregate import funnel_steps, share_of_total, with_scalars, with_total
from adpulse.plans.common import ad_events

STAGE_EVENTS = {"load": "ad_load", "show": "ad_show", "click": "ad_click"}


def funnel_counts(events: DataFrame, start=None, end=None) -> DataFrame:
    """Loads, shows and clicks per (day, channel); channel is ``af_channel`` or Organic."""
    rows = in_period(events, "event_time", start, end).where(F.col("event_name").isin(*STAGE_EVENTS.values()))
    return rows.groupBy("day", blank_to("af_channel", "Organic").alias("channel")).agg(
        F.count_if(F.col("event_name") == "ad_load").alias("loads"),
        F.count_if(F.col("event_name") == "ad_show").alias("shows"),
        F.count_if(F.col("event_name") == "ad_click").alias("clicks"))


def _sums(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in ("loads", "shows", "clicks")])


def click_funnel_from(counts: DataFrame) -> DataFrame:
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                          for c in ("loads", "shows", "clicks")])
    return funnel_steps(totals, [("load", "loads"), ("show", "shows"), ("click", "clicks")], places=1) \
        .orderBy("stage_order")


def channel_funnel_from(counts: DataFrame) -> DataFrame:
    g = _sums(counts, "channel").withColumn("lost", F.col("loads") - F.col("shows"))
    return g.select("channel", "loads", "shows", "clicks", "lost",
                    pct(F.col("shows"), F.col("loads"), 1, zero=0).alias("show_pct")) \
        .orderBy(F.col("loads").desc(), F.col("channel").asc())


def daily_funnel_from(counts: DataFrame) -> DataFrame:
    g = _sums(counts, "day")
    return g.select("day", "loads", "shows", "clicks",
                    pct(F.col("shows"), F.col("loads"), 1, zero=0).alias("show_pct"),
                    pct(F.col("clicks"), F.col("shows"), 1, zero=0).alias("click_pct")).orderBy("day")


def channel_daily_funnel_from(counts: DataFrame) -> DataFrame:
    g = _sums(counts, "day", "channel").withColumn("lost", F.col("loads") - F.col("shows"))
    return g.select("day", "channel", "loads", "shows", "clicks", "lost",
                    pct(F.col("shows"), F.col("loads"), 1).alias("show_pct"),
                    pct(F.col("clicks"), F.col("shows"), 1).alias("click_pct")) \
        .orderBy("day", F.col("loads").desc(), F.col("channel").asc())


def loss_attribution_from(counts: DataFrame) -> DataFrame:
    detail = _sums(counts, "channel").withColumn("lost", F.col("loads") - F.col("shows"))
    rows = with_total(detail, "channel", "total", ["loads", "shows", "clicks", "lost"], flag="is_total")
    rows = share_of_total(rows, {"_lost": F.coalesce(F.sum(F.when(~F.col("is_total"), F.col("lost"))), F.lit(0))})
    loss_share = F.when(F.col("_lost") > 0, pct(F.col("lost"), F.col("_lost"), 1))
    low = F.coalesce((F.col("loads") > 0) & (F.col("shows") * 2 < F.col("loads")), F.lit(False))
    return rows.select(
        "channel", "loads", "shows", "clicks", "lost",
        pct(F.col("shows"), F.col("loads"), 1).alias("show_pct"),
        loss_share.alias("loss_share_pct"),
        pct(F.col("clicks"), F.col("shows"), 1).alias("click_pct"),
        low.alias("low_conversion"), "is_total",
    ).orderBy("is_total", F.col("loads").desc(), F.col("channel").asc())


def worst_channel_from(counts: DataFrame) -> DataFrame:
    attr = loss_attribution_from(counts).where(~F.col("is_total"))
    rate = F.when(F.col("loads") > 0, F.col("shows") / F.col("loads"))
    ranked = attr.withColumn("_rate", rate)
    best = ranked.where(F.col("loads") > 0).agg(
        F.max(F.struct(F.col("_rate"), F.col("shows"), F.col("loads"))).alias("_best"))
    best = best.select(pct(F.col("_best.shows"), F.col("_best.loads"), 1).alias("best_show_pct"))
    worst = ranked.orderBy(F.col("_rate").asc_nulls_last(), F.col("loads").desc(), F.col("channel").asc()).limit(1)
    return with_scalars(worst, best).select("channel", "show_pct", "lost", "loss_share_pct", "best_show_pct")


def click_funnel(events: DataFrame, start=None, end=None) -> DataFrame:
    """Three stage rows with step conversion, loss and loss rate."""
    return click_funnel_from(funnel_counts(events, start, end))


def channel_funnel(events: DataFrame, start=None, end=None) -> DataFrame:
    """Loads, shows, clicks, lost loads and show rate per channel."""
    return channel_funnel_from(funnel_counts(events, start, end))


def daily_funnel(events: DataFrame, start=None, end=None) -> DataFrame:
    """Daily loads, shows, clicks and the two rates (0 on a zero denominator)."""
    return daily_funnel_from(funnel_counts(events, start, end))


def channel_daily_funnel(events: DataFrame, start=None, end=None) -> DataFrame:
    """Daily funnel per channel (rates null on a zero denominator)."""
    return channel_daily_funnel_from(funnel_counts(events, start, end))


def channel_loss_attribution(events: DataFrame, start=None, end=None) -> DataFrame:
    """Channel rows plus a total row: loss share, click rate and low-conversion flag."""
    return loss_attribution_from(funnel_counts(events, start, end))


def worst_channel(events: DataFrame, start=None, end=None) -> DataFrame:
    """The channel with the lowest show rate, its own loss, and the best show rate."""
    return worst_channel_from(funnel_counts(events, start, end))


def funnel_report_job(events: DataFrame, out_dir: str, start=None, end=None) -> DataFrame:
    """Write the funnel report tables for one period from a single scan of the log.

    The ``(day, channel)`` counts are written first (a small table that cuts the
    lineage), then every table is derived from them. Returns the channel
    attribution table read back from its written copy.
    """
    spark = events.sparkSession
    counts_path = f"{out_dir}/_counts"
    funnel_counts(events, start, end).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    tables = {
        "channel_loss_attribution": loss_attribution_from(counts),
        "click_funnel": click_funnel_from(counts),
        "daily_funnel": daily_funnel_from(counts),
        "worst_channel": worst_channel_from(counts),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    out = spark.read.parquet(f"{out_dir}/channel_loss_attribution")
    return out.orderBy("is_total", F.col("loads").desc(), F.col("channel").asc())


def run_click_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_funnel(ad_events(spark, tables_dir, payload=False))


def run_channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_funnel(ad_events(spark, tables_dir, payload=False))


def run_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_funnel(ad_events(spark, tables_dir, payload=False))


def run_channel_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_daily_funnel(ad_events(spark, tables_dir, payload=False))


def run_channel_loss_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_loss_attribution(ad_events(spark, tables_dir, payload=False))


def run_worst_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_channel(ad_events(spark, tables_dir, payload=False))


def run_funnel_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adpulse.session import scratch_path
    return funnel_report_job(ad_events(spark, tables_dir, payload=False), scratch_path(spark, "funnel_report"))
