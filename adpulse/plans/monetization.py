"""Monetization: impressions, revenue and eCPM by placement, plus A/B cohorts.

Impressions are app-log rows named exactly ``ad_view`` in ``[start, end)``,
with optional exact filters on app version, country and media source.
Revenue is the decoded ``revenue_usd`` with null as 0, summed as a decimal.
The twelve placements are matched exactly; totals include unlisted ones.

The onboarding cohort: a device is in ``guide`` when any ``o_config`` row in
``[cohort_start, end)`` carries ``guide_screen_1`` = 'true', whatever the
segment filters; every other device (and the null device) is ``no_guide``.
Per-device measures are aggregated before the cohort join, so the join
carries one row per device, never raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numeric import money_ratio, rounded_ratio, unscaled
from adpulse.functions.predicates import in_period, in_segment
from adpulse.functions.rules import PLACEMENTS
from adpulse.operators.aggregate import bucket_of, pivot_sums
from adpulse.operators.joins import with_cohort
from adpulse.operators.state import period_change
from adpulse.plans.common import ad_events, app_events

IMPRESSION = "ad_view"
#: When the onboarding guide was launched; earlier configurations do not put a device into its cohort.
GUIDE_LAUNCH = "2026-07-25 00:00:00"


def _zero():
    return F.lit(0).cast("decimal(20,10)")


def impressions(app: DataFrame, start=None, end=None, app_version=None, country=None,
                media_source=None) -> DataFrame:
    rows = in_period(app, "event_time", start, end).where(F.col("event_name") == IMPRESSION)
    rows = in_segment(rows, version=app_version, country_code=country, media_source=media_source)
    return rows.withColumn("revenue", F.coalesce(F.col("revenue_usd"), _zero()))


def _version() -> Column:
    v = F.col("version")
    return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(v)


def _fixed4(value: Column) -> Column:
    """Decimal text with exactly four places."""
    return value.cast("decimal(38,4)").cast("string")


def _ecpm_units(revenue: Column, n: Column) -> Column:
    """eCPM = revenue * 1000 / n in units of 1e-4, exact half away from zero."""
    return rounded_ratio(unscaled(revenue, 10), n.cast("decimal(38,0)") * F.lit(1000), places=0)


def _ecpm(revenue: Column, n: Column) -> Column:
    return F.when(n != 0, _ecpm_units(revenue, n) / F.lit(10000.0))


def _cell(n: Column, revenue: Column) -> Column:
    ecpm = F.when(n != 0, _fixed4(_ecpm_units(revenue, n).cast("decimal(38,0)") / F.lit(10000))) \
        .otherwise(F.lit("0.0000"))
    return F.concat_ws(" / ", n.cast("string"), _fixed4(F.round(revenue, 4)), ecpm)


def placement_performance(app: DataFrame, start=None, end=None, app_version=None, country=None,
                          media_source=None) -> DataFrame:
    """Per day and raw app version: 'impressions / revenue / eCPM' cells per placement and in total.

    Null and empty versions both display as 'Unknown' but stay separate rows.
    """
    rows = impressions(app, start, end, app_version, country, media_source)
    p = F.col("ad_placement")
    aggs = [F.count_if(p == F.lit(name)).alias(f"n_{name}") for name in PLACEMENTS]
    aggs += pivot_sums(p, PLACEMENTS, F.col("revenue"), prefix="r_", zero=_zero())
    aggs += [F.count(F.lit(1)).alias("n_total"), F.sum("revenue").alias("r_total")]
    g = rows.groupBy(F.col("event_day").alias("day"), F.col("version").alias("raw_version")).agg(*aggs)
    cells = [_cell(F.col(f"n_{name}"), F.col(f"r_{name}")).alias(name) for name in PLACEMENTS + ["total"]]
    shown = F.when(F.col("raw_version").isNull() | (F.col("raw_version") == ""), "Unknown") \
        .otherwise(F.col("raw_version"))
    return g.select("day", "raw_version", shown.alias("version"), *cells) \
        .orderBy("day", "version", F.col("raw_version").asc_nulls_first())


def placement_performance_long(app: DataFrame, start=None, end=None, app_version=None, country=None,
                               media_source=None) -> DataFrame:
    """Impressions, revenue and eCPM per day, version and placement, as numbers."""
    rows = impressions(app, start, end, app_version, country, media_source)
    g = rows.groupBy(F.col("event_day").alias("day"), _version().alias("version"),
                     F.coalesce(F.col("ad_placement"), F.lit("other")).alias("placement")).agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("revenue").alias("_r"))
    return g.select("day", "version", "placement", "impressions",
                    F.round("_r", 4).cast("double").alias("revenue"),
                    _ecpm(F.col("_r"), F.col("impressions")).alias("ecpm")) \
        .orderBy("day", "version", "placement")


def guide_members(app: DataFrame, cohort_start, end=None) -> DataFrame:
    """Devices that saw the onboarding guide: any ``o_config`` with ``guide_screen_1`` 'true'."""
    rows = in_period(app, "event_time", cohort_start, end).where(
        (F.col("event_name") == "o_config") & (F.col("guide_screen_1") == "true"))
    return rows.select("device_id")


def _cohort(df: DataFrame, app: DataFrame, cohort_start, end) -> DataFrame:
    out = with_cohort(df, guide_members(app, cohort_start, end), "device_id", "_guide")
    return out.withColumn("cohort", F.when(F.col("_guide"), "guide").otherwise("no_guide")).drop("_guide")


FREQUENCY_BUCKETS = [("0", 0, 0), ("1-3", 1, 3), ("4-6", 4, 6), ("7-10", 7, 10), ("11+", 11, None)]


def interstitial_frequency(app: DataFrame, start=None, end=None, cohort_start=GUIDE_LAUNCH, country=None,
                           media_source=None) -> DataFrame:
    """Devices by number of in-play interstitials, per onboarding cohort.

    A ``cohort_start`` of None counts guides from the start of the log.
    """
    rows = impressions(app, start, end, country=country, media_source=media_source)
    per = rows.groupBy("device_id").agg(F.count_if(F.col("ad_placement") == "play_interstitial").alias("n"))
    per = _cohort(per, app, cohort_start, end)
    lab, order = bucket_of(F.col("n"), FREQUENCY_BUCKETS)
    g = per.groupBy("cohort", lab.alias("bucket"), order.alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("_sum"))
    return g.select("cohort", "bucket", "bucket_order", "users",
                    rounded_ratio(F.col("_sum"), F.col("users"), 2).alias("avg_impressions")) \
        .orderBy("cohort", "bucket_order")


def cohort_revenue(app: DataFrame, start=None, end=None, cohort_start=GUIDE_LAUNCH, country=None, media_source=None) -> DataFrame:
    """Revenue per device for guide against no-guide devices, in total and per placement."""
    rows = impressions(app, start, end, country=country, media_source=media_source)
    per = rows.groupBy("device_id").agg(
        F.sum("revenue").alias("revenue"),
        *pivot_sums(F.col("ad_placement"), PLACEMENTS, F.col("revenue"), prefix="rev_", zero=_zero()))
    per = _cohort(per, app, cohort_start, end)
    g = per.groupBy("cohort").agg(F.count("device_id").alias("users"), F.sum("revenue").alias("revenue"),
                                  *[F.sum(f"rev_{p}").alias(f"rev_{p}") for p in PLACEMENTS])
    return g.select(
        "cohort", "users", F.round("revenue", 4).cast("double").alias("revenue"),
        money_ratio(F.col("revenue"), 10, F.col("users"), 4).alias("revenue_per_user"),
        *[F.round(f"rev_{p}", 4).cast("double").alias(f"rev_{p}") for p in PLACEMENTS]).orderBy("cohort")


def impressions_per_user(app: DataFrame, start=None, end=None, country=None, media_source=None) -> DataFrame:
    """One row: distinct devices, impressions, and impressions per device overall and per placement."""
    rows = impressions(app, start, end, country=country, media_source=media_source)
    g = rows.agg(F.countDistinct("device_id").alias("users"), F.count(F.lit(1)).alias("impressions"),
                 *[F.count_if(F.col("ad_placement") == p).alias(f"_n_{p}") for p in PLACEMENTS])
    return g.select("users", "impressions",
                    rounded_ratio(F.col("impressions"), F.col("users"), 2).alias("per_user"),
                    *[rounded_ratio(F.col(f"_n_{p}"), F.col("users"), 2).alias(f"per_{p}") for p in PLACEMENTS])


def cohort_impressions_per_user(app: DataFrame, start=None, end=None, cohort_start=GUIDE_LAUNCH, country=None,
                                media_source=None) -> DataFrame:
    """Impressions per device for the guide and no-guide cohorts."""
    rows = impressions(app, start, end, country=country, media_source=media_source)
    per = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    per = _cohort(per, app, cohort_start, end)
    g = per.groupBy("cohort").agg(F.count("device_id").alias("users"), F.sum("n").cast("long").alias("impressions"))
    return g.select("cohort", "users", "impressions",
                    rounded_ratio(F.col("impressions"), F.col("users"), 2).alias("per_user")).orderBy("cohort")


def placement_health(ads: DataFrame, app: DataFrame, start=None, end=None) -> DataFrame:
    """Load failure rate (ad log) next to impressions, revenue and eCPM (app log) per placement."""
    from adpulse.functions.numeric import pct
    from adpulse.plans.delivery import placement_load_counts

    loads = in_period(ads, "event_time", start, end).where(F.col("event_name") == "ad_load")
    left = placement_load_counts(loads).select(F.col("placement").alias("_pl"), "loads", "load_failed")
    imps = impressions(app, start, end)
    right = imps.groupBy(F.col("ad_placement").alias("_pa")).agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("revenue").alias("_r"))
    j = left.join(right, left["_pl"].eqNullSafe(right["_pa"]), "full")
    placement = F.when(F.col("_pl").isNotNull() | F.col("loads").isNotNull(), F.col("_pl")).otherwise(F.col("_pa"))
    out = j.select(
        placement.alias("placement"),
        F.coalesce(F.col("loads"), F.lit(0)).cast("long").alias("loads"),
        pct(F.col("load_failed"), F.col("loads")).alias("failure_pct"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.round("_r", 4), F.lit(0)).cast("double").alias("revenue"),
        _ecpm(F.col("_r"), F.col("impressions")).alias("ecpm"))
    return out.orderBy(F.col("revenue").desc(), F.col("placement").asc_nulls_first())


LEVELS = {0: "day_country_placement", 1: "day_country", 3: "day"}


def revenue_rollup(app: DataFrame, start=None, end=None) -> DataFrame:
    """Impressions and revenue by (day, country, placement) at every roll-up level.

    The grand-total row is present even when there are no impressions.
    """
    rows = impressions(app, start, end).select(
        F.col("event_day").alias("day"), F.coalesce(F.col("country_code"), F.lit("Unknown")).alias("country"),
        F.coalesce(F.col("ad_placement"), F.lit("other")).alias("placement"), "revenue")
    keys = [F.col(name) for name in ("day", "country", "placement")]
    r = rows.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("impressions"), F.sum("revenue").alias("_r"))
    lvl = None
    for gid, name in LEVELS.items():
        lvl = F.when(F.col("_gid") == gid, name) if lvl is None else lvl.when(F.col("_gid") == gid, name)
    parts = r.select(lvl.alias("level"), "day", "country", "placement",
                     "impressions", F.round("_r", 4).cast("double").alias("revenue"))
    by_day = F.col("_gid") == 3  # an aggregate without keys gives its row even when there are no days
    total = r.agg(F.sum(F.when(by_day, F.col("impressions"))).alias("impressions"), F.sum(F.when(by_day, F.col("_r"))).alias("_r")).select(
        F.lit("total").alias("level"), F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("placement"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.round("_r", 4), F.lit(0)).cast("double").alias("revenue"))
    return parts.unionByName(total).orderBy(F.col("day").asc_nulls_last(), F.col("country").asc_nulls_first(),
                                            F.col("placement").asc_nulls_first())


def version_revenue_trend(app: DataFrame, start=None, end=None) -> DataFrame:
    """Daily revenue per app version with the change from that version's previous day."""
    rows = impressions(app, start, end)
    g = rows.groupBy(F.col("event_day").alias("day"), _version().alias("version")).agg(
        F.count(F.lit(1)).alias("impressions"), F.round(F.sum("revenue"), 4).alias("_r"))
    j = period_change(g, "day", "_r", by=["version"], previous="_p")
    change = F.when(F.col("_p") > 0, rounded_ratio(unscaled(F.col("_r") - F.col("_p"), 4),
                                                   unscaled(F.col("_p"), 4), 1, scale=100))
    return j.select("day", "version", "impressions", F.col("_r").cast("double").alias("revenue"),
                    F.col("_p").cast("double").alias("previous_revenue"), change.alias("change_pct")) \
        .orderBy("version", "day")


def run_placement_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_performance(app_events(spark, tables_dir))


def run_placement_performance_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_performance_long(app_events(spark, tables_dir))


def run_interstitial_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interstitial_frequency(app_events(spark, tables_dir))


def run_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_revenue(app_events(spark, tables_dir))


def run_impressions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impressions_per_user(app_events(spark, tables_dir))


def run_cohort_impressions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_impressions_per_user(app_events(spark, tables_dir))


def run_placement_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_health(ad_events(spark, tables_dir), app_events(spark, tables_dir))


def run_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_rollup(app_events(spark, tables_dir))


def run_version_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_revenue_trend(app_events(spark, tables_dir, payload=False))
