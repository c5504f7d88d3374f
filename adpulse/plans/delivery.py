"""Ad delivery diagnostics over the decoded ad SDK log.

Every report takes the decoded log (``adpulse.sources.decode.decode_ad_events``)
and an optional half-open period ``[start, end)`` on ``event_time`` plus an
optional exact ``country``. Loads are rows named exactly ``ad_load`` and shows
``ad_show``; ``outcome`` is success, failed or null (no payload), so success plus
failed may be fewer than all loads. Percentages are 0-100, rounded half away
from zero.

Each report is one pass over the log: stage counts are conditional counts of a
single aggregation, and several breakdowns are stacked rows of one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import rules as R
from adpulse.functions.numeric import pct, rounded_ratio
from adpulse.functions.predicates import in_period, in_segment
from adpulse.functions.text import (
    blank_to, classify, contains_any, label, network_type, raw_or,
)
from adpulse.operators.aggregate import breakdown, entity_histogram, share_of_total, top_k
from adpulse.operators.quantiles import quantile, with_running_count
from adpulse.plans.common import ad_events

LOAD, SHOW = "ad_load", "ad_show"


def delivery_base(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Rows of the period (and country, when given)."""
    return in_segment(in_period(events, "event_time", start, end), country_code=country)


def _is(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def _failed() -> Column:
    return F.col("outcome") == F.lit("failed")


def _success() -> Column:
    return F.col("outcome") == F.lit("success")


def failed_loads(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    return delivery_base(events, start, end, country).where(_is(LOAD) & _failed())


def load_reason() -> Column:
    """Load-failure reason: first rule in ``error_reason``, else the raw text, else 'other'."""
    return classify("error_reason", R.LOAD_REASONS, raw_or("error_reason", "other"))


def placement_reason() -> Column:
    return classify("error_reason", R.PLACEMENT_REASONS, raw_or("error_reason", "other"))


def envelope_reason() -> Column:
    """Placement rules tested against the whole raw envelope text."""
    return classify("data", R.PLACEMENT_REASONS, raw_or("error_reason", "other"))


def blocklist_candidate() -> Column:
    needles = [n for _, ns in R.BLOCKLIST_LABELS for n in ns]
    return contains_any("data", needles) & ~contains_any("data", R.BLOCKLIST_EXCLUDE)


def _nulls_first(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def delivery_funnel(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Six stages, always: loads, load success/failed, show success/failed, wasted.

    Wasted fills are successful loads minus all shows and may be negative.
    """
    base = delivery_base(events, start, end, country)
    counts = base.agg(
        F.count_if(_is(LOAD)).alias("loads"),
        F.count_if(_is(LOAD) & _success()).alias("load_success"),
        F.count_if(_is(LOAD) & _failed()).alias("load_failed"),
        F.count_if(_is(SHOW) & _success()).alias("show_success"),
        F.count_if(_is(SHOW) & _failed()).alias("show_failed"),
        F.count_if(_is(SHOW)).alias("shows"),
    ).withColumn("wasted", F.col("load_success") - F.col("shows"))
    stages = ["loads", "load_success", "load_failed", "show_success", "show_failed", "wasted"]
    rows = [F.struct(F.lit(i).cast("int").alias("stage_order"), F.lit(s).alias("stage"),
                     F.col(s).cast("long").alias("events")) for i, s in enumerate(stages, start=1)]
    out = counts.select(F.col("loads"), F.explode(F.array(*rows)).alias("r")).select("r.*", "loads")
    return out.select("stage_order", "stage", "events",
                      pct(F.col("events"), F.col("loads")).alias("pct_of_loads")).orderBy("stage_order")


def _reason_shares(rows: DataFrame, reason: Column, failed_name: str, total_name: str) -> DataFrame:
    """Failed rows per reason with their shares of failed rows and of all rows.

    All rows are grouped once by (failed, reason); the totals are sums over that
    same grouped table, attached as one scalar-subquery row. Failed groups are selected by
    a share computed after the totals are attached, so the optimizer cannot push
    the selection into one side only: both sides stay the same plan and the scan
    and its shuffle run once.
    """
    grouped = rows.groupBy(_failed().alias("_failed"), F.when(_failed(), reason).alias("reason")).agg(
        F.count(F.lit(1)).alias("events"))
    withtot = share_of_total(grouped, {
        "_all": F.sum("events"),
        "_fail": F.coalesce(F.sum(F.when(F.col("_failed"), F.col("events"))), F.lit(0)),
    })
    out = withtot.select(
        "reason", F.col("events").cast("long").alias("events"),
        F.when(F.col("_failed"), pct(F.col("events"), F.col("_fail"))).alias(failed_name),
        pct(F.col("events"), F.col("_all")).alias(total_name))
    return out.where(F.col(failed_name).isNotNull()).orderBy(F.col("events").desc(), F.col("reason").asc())


def load_failure_reasons(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Failed loads per classified reason, as shares of failed loads and of all loads."""
    loads = delivery_base(events, start, end, country).where(_is(LOAD))
    return _reason_shares(loads, load_reason(), "pct_of_failed", "pct_of_loads")


def show_failure_reasons(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Failed shows per classified message, as shares of failed shows and of all shows."""
    shows = delivery_base(events, start, end, country).where(_is(SHOW))
    reason = classify("error_msg", R.SHOW_REASONS, raw_or("error_msg", "other"))
    return _reason_shares(shows, reason, "pct_of_failed", "pct_of_shows")


def channel_show_gap(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Loads that never became shows, per acquisition source (blank sources are Organic)."""
    base = delivery_base(events, start, end, country).where(F.col("event_name").isin(LOAD, SHOW))
    g = base.groupBy(blank_to("media_source", "Organic").alias("channel")).agg(
        F.count_if(_is(LOAD)).alias("loads"), F.count_if(_is(SHOW)).alias("shows"))
    g = g.withColumn("not_shown", F.col("loads") - F.col("shows"))
    return g.select("channel", "loads", "shows", "not_shown",
                    pct(F.col("not_shown"), F.col("loads")).alias("not_shown_pct")
                    ).orderBy(F.col("not_shown").desc(), F.col("channel").asc())


def daily_delivery_trend(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Per calendar day with a load or show: loads, outcomes, shows and the gap."""
    base = delivery_base(events, start, end, country).where(F.col("event_name").isin(LOAD, SHOW))
    return delivery_trend_from(base)


def delivery_trend_from(base: DataFrame) -> DataFrame:
    g = base.groupBy("day").agg(
        F.count_if(_is(LOAD)).alias("loads"),
        F.count_if(_is(LOAD) & _success()).alias("load_success"),
        F.count_if(_is(LOAD) & _failed()).alias("load_failed"),
        F.count_if(_is(SHOW)).alias("shows"))
    return delivery_trend_rates(g)


def delivery_trend_rates(g: DataFrame) -> DataFrame:
    g = g.withColumn("gap", F.col("loads") - F.col("shows"))
    return g.select("day", "loads", "load_success", "load_failed",
                    pct(F.col("load_failed"), F.col("loads")).alias("failure_pct"),
                    "shows", "gap", pct(F.col("gap"), F.col("loads")).alias("gap_pct")).orderBy("day")


DIMENSION_MIN_LOADS = {"device_model": 50, "carrier": 50}


def failure_dimensions() -> dict[str, Column]:
    """The device context that failure rates are broken down by, in report order."""
    return {
        "device_model": F.col("device_model"),
        "os_version": F.col("os_version"),
        "network": network_type("wifi"),
        "carrier": blank_to("carrier", "Unknown"),
        "app_version": F.col("app_version"),
        "sdk_version": F.col("sdk_version"),
    }


def failure_rate_by_dimension(events: DataFrame, start=None, end=None, country=None,
                              min_loads: dict[str, int] | None = None) -> DataFrame:
    """Load failure rate by model, OS, network, carrier, app and SDK version, stacked.

    Only device models and carriers must reach a minimum number of loads.
    """
    loads = delivery_base(events, start, end, country).where(_is(LOAD))
    mins = DIMENSION_MIN_LOADS if min_loads is None else min_loads
    out = breakdown(loads, failure_dimensions(), {
        "loads": F.count(F.lit(1)),
        "load_success": F.count_if(_success()),
        "load_failed": F.count_if(_failed()),
    }, min_rows={d: F.col("loads") >= n for d, n in mins.items()})
    out = out.withColumn("failure_pct", pct(F.col("load_failed"), F.col("loads")))
    return out.orderBy("_dim_order", F.col("failure_pct").desc(), F.col("value").asc_nulls_first()) \
        .select("dimension", "value", F.col("loads").cast("long"), F.col("load_success").cast("long"),
                F.col("load_failed").cast("long"), "failure_pct")


def failure_reasons_by_dimension(events: DataFrame, start=None, end=None, country=None,
                                 min_model_events: int = 10) -> DataFrame:
    """Classified failure reasons per device model (at least 10 failures) and per OS."""
    failed = failed_loads(events, start, end, country).withColumn("reason", load_reason())
    out = breakdown(failed, {"device_model": F.col("device_model"), "os_version": F.col("os_version")},
                    {"events": F.count(F.lit(1))}, extra_keys=["reason"],
                    min_rows={"device_model": F.col("events") >= min_model_events})
    return out.orderBy("_dim_order", F.col("events").desc(), F.col("value").asc_nulls_first(),
                       F.col("reason").asc_nulls_first()) \
        .select("dimension", "value", "reason", F.col("events").cast("long"))


def js_engine_hotspots(events: DataFrame, start=None, end=None, country=None, k: int = 30) -> DataFrame:
    """The device / OS / app version groups with most JavaScript-engine load failures."""
    rows = failed_loads(events, start, end, country).where(F.col("error_reason").contains("Javascript"))
    g = rows.groupBy("device_model", "os_version", "app_version").agg(F.count(F.lit(1)).alias("failures"))
    return top_k(g, k, [F.col("failures").desc(), *_nulls_first("device_model", "os_version", "app_version")])


def connectivity_hotspots(events: DataFrame, start=None, end=None, country=None, k: int = 30) -> DataFrame:
    """Carrier / network / country groups with most DNS, SSL or network load failures."""
    rows = failed_loads(events, start, end, country).withColumn(
        "error_type", classify("error_reason", R.CONNECTIVITY)).where(F.col("error_type").isNotNull())
    g = rows.groupBy(F.col("carrier"), network_type("wifi").alias("network"),
                     F.col("country_code").alias("country"), F.col("error_type")
                     ).agg(F.count(F.lit(1)).alias("events"))
    return top_k(g, k, [F.col("events").desc(), *_nulls_first("carrier", "network", "country", "error_type")])


REPEAT_BUCKETS = [("1", 1, 1), ("2-5", 2, 5), ("6-10", 6, 10), ("11-20", 11, 20), ("21-50", 21, 50),
                  ("51+", 51, None)]


def repeat_failure_distribution(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Users by number of failed loads, with each bucket's share of all failures.

    All rows with a null user id count as one user.
    """
    failed = failed_loads(events, start, end, country)
    hist = entity_histogram(failed, ["user_id"], F.count(F.lit(1)), REPEAT_BUCKETS,
                            bucket_aggs=lambda m: {"failures": F.sum(m)})
    hist = share_of_total(hist, {"_all": F.sum("failures")})
    return hist.select("bucket", "bucket_order", F.col("users").cast("long"),
                       F.col("failures").cast("long"), pct(F.col("failures"), F.col("_all")).alias("pct_of_failed")
                       ).orderBy("bucket_order")


def user_label() -> Column:
    return classify("error_reason", R.USER_LABELS, "other")


def top_failing_users(events: DataFrame, start=None, end=None, country=None, k: int = 50) -> DataFrame:
    """Users (with their device context) with most failed loads, failure days and types."""
    failed = failed_loads(events, start, end, country).withColumn("_label", user_label())
    keys = ["user_id", "device_model", "os_version", "app_version", "carrier", "country"]
    g = failed.withColumn("country", F.col("country_code")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("day").alias("failure_days"),
        F.array_join(F.array_sort(F.collect_set("_label")), ", ").alias("error_types"))
    return top_k(g.select(*keys, "failures", F.col("failure_days").cast("long"), "error_types"), k,
                 [F.col("failures").desc(), *_nulls_first(*keys)])


def placement_failure_rate(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Load failure rate per payload placement, as written."""
    loads = delivery_base(events, start, end, country).where(_is(LOAD))
    g = placement_load_counts(loads)
    return g.select("placement", "loads", "load_success", "load_failed",
                    pct(F.col("load_failed"), F.col("loads")).alias("failure_pct")
                    ).orderBy(F.col("failure_pct").desc(), F.col("placement").asc_nulls_first())


def placement_load_counts(loads: DataFrame) -> DataFrame:
    return loads.groupBy("placement").agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(_success()).alias("load_success"),
        F.count_if(_failed()).alias("load_failed"))


def placement_failure_reasons(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Classified failure reasons per placement (HTTP and native-response texts stay raw)."""
    failed = failed_loads(events, start, end, country)
    g = failed.groupBy("placement", placement_reason().alias("reason")).agg(F.count(F.lit(1)).alias("events"))
    return g.orderBy(F.col("events").desc(), *_nulls_first("placement", "reason"))


def placement_label() -> Column:
    return label("placement", R.PLACEMENT_LABELS, R.UNKNOWN_PLACEMENT_LABEL)


def placement_affected_users(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Distinct users with failed loads per placement label and envelope-wide reason."""
    failed = failed_loads(events, start, end, country)
    g = failed.groupBy(placement_label().alias("placement_label"), envelope_reason().alias("reason")).agg(
        F.countDistinct("user_id").alias("users"))
    return g.select("placement_label", "reason", F.col("users").cast("long")).orderBy(
        F.col("users").desc(), *_nulls_first("placement_label", "reason"))


def failing_devices(events: DataFrame, start=None, end=None, country=None, k: int = 100) -> DataFrame:
    """Model / OS / reason groups with most affected users, and failures per user."""
    failed = failed_loads(events, start, end, country)
    g = failed.groupBy("device_model", "os_version", envelope_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("user_id").alias("users"))
    g = g.where(F.col("users") > 0).select(
        "device_model", "os_version", "reason", "failures", F.col("users").cast("long"),
        rounded_ratio(F.col("failures"), F.col("users"), places=1).alias("failures_per_user"))
    return top_k(g, k, [F.col("users").desc(), F.col("failures").desc(),
                        *_nulls_first("device_model", "os_version", "reason")])


def blocklist_label() -> Column:
    return classify("data", R.BLOCKLIST_LABELS)


def device_blocklist(events: DataFrame, start=None, end=None, country=None, k: int = 50) -> DataFrame:
    """Model / OS groups to block: engine, DNS or SSL failures that are not no-fill."""
    rows = failed_loads(events, start, end, country).where(blocklist_candidate())
    g = rows.groupBy("device_model", "os_version").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("user_id").alias("users"),
        F.array_join(F.array_sort(F.collect_set(blocklist_label())), ", ").alias("error_types"))
    g = g.select("device_model", "os_version", "failures", F.col("users").cast("long"), "error_types")
    return top_k(g, k, [F.col("failures").desc(), *_nulls_first("device_model", "os_version")])


def active_days_distribution(events: DataFrame, start=None, end=None, country=None,
                             merge_tail: bool = False) -> DataFrame:
    """Users by number of distinct active days (any event name); 15+ is the tail label.

    Without ``merge_tail`` each count of 15 or more keeps its own row.
    """
    base = delivery_base(events, start, end, country)
    per_user = base.groupBy("user_id").agg(F.countDistinct("day").alias("active_days"))
    days = F.col("active_days")
    if merge_tail:
        days = F.least(days, F.lit(15))
    g = per_user.groupBy(days.cast("long").alias("active_days")).agg(F.count(F.lit(1)).alias("users"))
    g = share_of_total(g, {"_all": F.sum("users")})
    lab = F.when(F.col("active_days") >= 15, F.lit("15+")).otherwise(F.col("active_days").cast("string"))
    return g.select("active_days", lab.alias("days_label"), "users",
                    pct(F.col("users"), F.col("_all")).alias("pct_of_users")).orderBy("active_days")


def failure_classification(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Every failed load with each of the suite's failure labels, as one enriched table."""
    failed = failed_loads(events, start, end, country)
    reason = load_reason()
    return failed.select(
        "event_time", "user_id", "device_model", "os_version", "placement", "error_reason",
        reason.alias("load_reason"), reason.alias("dimension_reason"),
        classify("error_reason", R.CONNECTIVITY).alias("connectivity_type"),
        user_label().alias("user_type"),
        placement_reason().alias("placement_reason"),
        envelope_reason().alias("envelope_reason"),
        F.when(blocklist_candidate(), blocklist_label()).alias("blocklist_type"))


def daily_failure_reasons(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Failed loads per day and reason, as a share of that day's loads.

    Day totals are sums over the same (day, failed, reason) groups, so the log is
    scanned and shuffled once.
    """
    loads = delivery_base(events, start, end, country).where(_is(LOAD))
    g = loads.groupBy("day", _failed().alias("_failed"), F.when(_failed(), load_reason()).alias("reason")).agg(
        F.count(F.lit(1)).alias("events"))
    g = share_of_total(g, {"_day_loads": F.sum("events")}, by="day")
    share = F.when(F.col("_failed"), pct(F.col("events"), F.col("_day_loads")))
    out = g.select("day", "reason", "events", share.alias("pct_of_day_loads"))
    return out.where(F.col("pct_of_day_loads").isNotNull()).orderBy("day", F.col("events").desc(),
                                                                    F.col("reason").asc())


def event_log_quality(raw: DataFrame) -> DataFrame:
    """Daily data-quality counts per event name over the raw ad log.

    Exact repeated rows are found by grouping on the whole row (null-safe); each
    distinct row is then decoded once and its flags weighted by its multiplicity.
    """
    from adpulse.sources.decode import decode_ad_events

    distinct = raw.groupBy("event_name", "event_time", "data").agg(F.count(F.lit(1)).alias("_n"))
    dec = decode_ad_events(distinct, keep_parse_flags=True, carry=("_n",))
    n = F.col("_n")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    loads_or_shows = F.col("event_name").isin(LOAD, SHOW)
    g = dec.groupBy("day", "event_name").agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        weighted(~F.col("valid")).alias("invalid_envelope"),
        weighted(F.col("payload_text").isNull()).alias("no_payload"),
        weighted(F.col("payload_malformed")).alias("malformed_payload"),
        weighted(loads_or_shows & F.col("outcome").isNull()).alias("no_outcome"))
    return g.orderBy(F.col("day").asc_nulls_first(), F.col("event_name").asc_nulls_first())


def run_suite(events: DataFrame, out_dir: str, start=None, end=None, country=None,
              parallel_jobs: int = 4) -> list[tuple[str, str]]:
    """Write all seventeen diagnostics for one period and country under ``out_dir``.

    The filtered, decoded rows are written once (cutting the lineage to the raw
    log), and every report reads that table, so the raw log is scanned and its
    JSON parsed a single time. The report writes are independent Spark jobs;
    up to ``parallel_jobs`` of them are submitted at once so one report's
    stragglers and small final stages do not leave the other task slots idle.
    A failed report fails the suite. Returns ``(report, path)`` pairs in suite
    order.
    """
    from concurrent.futures import ThreadPoolExecutor

    from adpulse.sources.decode import AD_COLUMNS

    spark = events.sparkSession
    base_path = f"{out_dir}/_base"
    # Static overwrite: days of an earlier run in the same folder must not stay.
    rows = delivery_base(events, start, end, country)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(base_path)
    base = spark.read.schema(rows.schema).parquet(base_path).select(*AD_COLUMNS)

    def publish(name: str) -> tuple[str, str]:
        path = f"{out_dir}/{name}"
        SUITE[name](base).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        return list(pool.map(publish, SUITE))


SUITE = {
    "delivery_funnel": delivery_funnel,
    "load_failure_reasons": load_failure_reasons,
    "show_failure_reasons": show_failure_reasons,
    "channel_show_gap": channel_show_gap,
    "daily_delivery_trend": daily_delivery_trend,
    "failure_rate_by_dimension": failure_rate_by_dimension,
    "failure_reasons_by_dimension": failure_reasons_by_dimension,
    "js_engine_hotspots": js_engine_hotspots,
    "connectivity_hotspots": connectivity_hotspots,
    "repeat_failure_distribution": repeat_failure_distribution,
    "top_failing_users": top_failing_users,
    "placement_failure_rate": placement_failure_rate,
    "placement_failure_reasons": placement_failure_reasons,
    "placement_affected_users": placement_affected_users,
    "failing_devices": failing_devices,
    "device_blocklist": device_blocklist,
    "active_days_distribution": active_days_distribution,
}


# Runners: each reads the raw ad log of a table folder, decodes it, and runs one
# report over the whole log (no period bound, all countries).

def run_delivery_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_funnel(ad_events(spark, tables_dir, payload=False))


def run_load_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_failure_reasons(ad_events(spark, tables_dir))


def run_show_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_failure_reasons(ad_events(spark, tables_dir))


def run_channel_show_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_show_gap(ad_events(spark, tables_dir, payload=False))


def run_daily_delivery_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_delivery_trend(ad_events(spark, tables_dir, payload=False))


def run_failure_rate_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_rate_by_dimension(ad_events(spark, tables_dir, payload=False))


def run_failure_reasons_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_reasons_by_dimension(ad_events(spark, tables_dir))


def run_js_engine_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return js_engine_hotspots(ad_events(spark, tables_dir))


def run_connectivity_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connectivity_hotspots(ad_events(spark, tables_dir))


def run_repeat_failure_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_failure_distribution(ad_events(spark, tables_dir, payload=False))


def run_top_failing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_failing_users(ad_events(spark, tables_dir))


def run_placement_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_failure_rate(ad_events(spark, tables_dir))


def run_placement_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_failure_reasons(ad_events(spark, tables_dir))


def run_placement_affected_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_affected_users(ad_events(spark, tables_dir))


def run_failing_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failing_devices(ad_events(spark, tables_dir))


def run_device_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_blocklist(ad_events(spark, tables_dir, payload=False))


def run_active_days_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_days_distribution(ad_events(spark, tables_dir, payload=False))


def run_failure_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_classification(ad_events(spark, tables_dir))


def run_daily_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_failure_reasons(ad_events(spark, tables_dir))


def run_event_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adpulse.sources.tables import read_table
    return event_log_quality(read_table(spark, tables_dir, "ad_events"))


def run_ad_diagnostics_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the seventeen diagnostics over the whole log; returns report, path and rows."""
    from adpulse.session import scratch_path
    out_dir = scratch_path(spark, "ad_diagnostics_suite")
    written = run_suite(ad_events(spark, tables_dir), out_dir)
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
             for name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latency_ms() -> Column:
    """How long a load took; only a whole JSON number counts."""
    found = F.try_variant_get(F.try_parse_json("payload_text"), "$.latency_ms", "variant")
    return F.when(F.schema_of_variant(found) == "BIGINT", F.try_variant_get(found, "$", "bigint"))


def placement_latency(events: DataFrame, start=None, end=None) -> DataFrame:
    """Exact load latency percentiles per placement and SDK version, both as written.

    Loads without a latency still count as loads.
    """
    loads = in_period(events, "event_time", start, end).where(F.col("event_name") == "ad_load")
    keys = ["placement", "sdk_version"]
    counts = loads.select(*keys, latency_ms().alias("_ms")).groupBy(*keys, "_ms").agg(F.count(F.lit(1)).alias("loads"))
    return with_running_count(counts, keys, "_ms", "loads").groupBy(*keys).agg(
        F.sum("loads").alias("loads"), F.max("total").alias("measured"),
        *[quantile("_ms", percent).alias(f"p{percent}_ms") for percent in (50, 90, 99)], F.max("_ms").alias("max_ms")) \
        .orderBy(*[F.col(key).asc_nulls_first() for key in keys])


def run_placement_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_latency(ad_events(spark, tables_dir))
