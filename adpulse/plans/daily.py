"""Daily operations: installs, ad revenue, ARPU and active users.

Three clocks are used on purpose: ``install_time`` for installs,
``event_time`` for revenue and ``create_time`` (server receive time) for
activity. Paid impressions are rows named exactly ``af_ad_view``; revenue is
rounded to 6 places per row, summed, then rounded to 4. ARPU is revenue per
new install. Money is kept as decimals until the output, and every ratio is
computed with exact integer arithmetic, half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.functions.numeric import money_ratio, pct, rounded_ratio, unscaled
from adpulse.functions.predicates import in_period, last_full_days, wall_clock
from adpulse.operators.aggregate import share_of_total, with_scalars
from adpulse.operators.joins import align_series
from adpulse.plans.common import app_events, day_after_last_event

IMPRESSION = "af_ad_view"
REGISTER = "lf_register"


def _row_revenue() -> Column:
    return F.round(F.col("revenue_usd"), 6)


def _sum_revenue(expr: Column) -> Column:
    return F.round(F.coalesce(F.sum(expr), F.lit(0).cast("decimal(20,6)")), 4)


def daily_installs(app: DataFrame, start=None, end=None) -> DataFrame:
    regs = in_period(app, "install_time", start, end).where(
        (F.col("event_name") == REGISTER) & F.col("install_time").isNotNull())
    return regs.groupBy(F.to_date("install_time").alias("day")).agg(
        F.countDistinct("user_id").alias("installs"))


def daily_revenue(app: DataFrame, start=None, end=None) -> DataFrame:
    imps = in_period(app, "event_time", start, end).where(F.col("event_name") == IMPRESSION)
    return imps.groupBy(F.col("event_day").alias("day")).agg(_sum_revenue(_row_revenue()).alias("revenue"))


def daily_revenue_arpu_decimal(app: DataFrame, start=None, end=None) -> DataFrame:
    """Installs and decimal revenue per day from both clocks, full-joined with zero fill."""
    out = align_series(daily_installs(app, start, end), daily_revenue(app, start, end), "day",
                       {"installs": 0})
    return out.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,4)")))


def daily_revenue_arpu(app: DataFrame, start=None, end=None) -> DataFrame:
    """Per day: distinct new installs, ad revenue and revenue per install."""
    d = daily_revenue_arpu_decimal(app, start, end)
    return d.select("day", F.col("installs").cast("long"), F.col("revenue").cast("double"),
                    money_ratio(F.col("revenue"), 4, F.col("installs"), 4, zero=0).alias("arpu")).orderBy("day")


def _country() -> Column:
    return F.coalesce(F.col("country_code"), F.lit("Unknown"))


def country_revenue_decimal(app: DataFrame, start=None, end=None) -> DataFrame:
    imps = in_period(app, "event_time", start, end).where(F.col("event_name") == IMPRESSION)
    g = imps.groupBy(_country().alias("country")).agg(
        F.count(F.lit(1)).alias("impressions"), _sum_revenue(_row_revenue()).alias("revenue"))
    return g.where(F.col("revenue") > 0)


def country_revenue(app: DataFrame, start=None, end=None) -> DataFrame:
    """Paid impressions and revenue per country, keeping countries that earned."""
    g = country_revenue_decimal(app, start, end)
    return g.select("country", "impressions", F.col("revenue").cast("double")) \
        .orderBy(F.col("revenue").desc(), F.col("country").asc())


def daily_active_users(app: DataFrame, start=None, end=None) -> DataFrame:
    """By server receive date: distinct active users, registering users, impressions."""
    rows = in_period(app, "create_time", start, end).where(F.col("create_time").isNotNull())
    return active_users_by_day(rows).orderBy("day")


def active_users_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.to_date("create_time").alias("day")).agg(
        F.countDistinct("user_id").alias("dau"),
        F.countDistinct(F.when(F.col("event_name") == REGISTER, F.col("user_id"))).alias("registrations"),
        F.count_if(F.col("event_name") == IMPRESSION).alias("impressions"))


def _day_bounds(day: dt.date):
    return day, day + dt.timedelta(days=1)


def yesterday_snapshot(app: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for ``as_of - 1``: active users, installs, revenue and ARPU, each on its clock."""
    day = as_of - dt.timedelta(days=1)
    lo, hi = _day_bounds(day)

    def within(c: str) -> Column:
        return (F.col(c) >= wall_clock(lo)) & (F.col(c) < wall_clock(hi))

    rows = app.where(within("create_time") | within("install_time") | within("event_time"))
    g = rows.agg(
        F.countDistinct(F.when(within("create_time"), F.col("user_id"))).alias("dau"),
        F.countDistinct(F.when(within("install_time") & (F.col("event_name") == REGISTER),
                               F.col("user_id"))).alias("installs"),
        _sum_revenue(F.when(within("event_time") & (F.col("event_name") == IMPRESSION),
                            _row_revenue())).alias("_rev"))
    return g.select(F.col("dau").cast("long"), F.col("installs").cast("long"),
                    F.col("_rev").cast("double").alias("revenue"),
                    money_ratio(F.col("_rev"), 4, F.col("installs"), 4, zero=0).alias("arpu"))


def period_summary(app: DataFrame, start=None, end=None) -> DataFrame:
    """Sums of the daily rows: installs, revenue, and ARPU of the sums (2 places)."""
    d = daily_revenue_arpu_decimal(app, start, end)
    g = d.agg(F.coalesce(F.sum("installs"), F.lit(0)).cast("long").alias("installs"),
              F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(30,4)")).alias("_rev"))
    return g.select("installs", F.col("_rev").cast("double").alias("revenue"),
                    money_ratio(F.col("_rev"), 4, F.col("installs"), 2, zero=0).alias("arpu"))


def country_revenue_share(app: DataFrame, start=None, end=None) -> DataFrame:
    """Each earning country's share of the period's revenue, one decimal."""
    g = country_revenue_decimal(app, start, end)
    g = share_of_total(g, {"_total": F.sum("revenue")})
    return g.select("country", F.col("revenue").cast("double"),
                    rounded_ratio(unscaled(F.col("revenue"), 4), unscaled(F.col("_total"), 4), 1, scale=100)
                    .alias("share_pct")).orderBy(F.col("revenue").desc(), F.col("country").asc())


def daily_detail(app: DataFrame, start=None, end=None) -> DataFrame:
    """Daily revenue rows with that day's active users and impressions, newest first."""
    base = daily_revenue_arpu(app, start, end)
    act = daily_active_users(app, start, end).select("day", "dau", "impressions")
    out = base.join(act, "day", "left").fillna({"dau": 0, "impressions": 0})
    return out.select("day", "installs", "revenue", "arpu", F.col("dau").cast("long"),
                      F.col("impressions").cast("long")).orderBy(F.col("day").desc())


def revenue_day_over_day(app: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue of ``as_of - 1`` against ``as_of - 2`` (the calendar day), with direction."""
    y, p = as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=2)
    rows = in_period(app, "event_time", p, as_of).where(F.col("event_name") == IMPRESSION)
    g = rows.agg(
        _sum_revenue(F.when(F.col("event_day") == F.lit(y), _row_revenue())).alias("_r"),
        _sum_revenue(F.when(F.col("event_day") == F.lit(p), _row_revenue())).alias("_p"))
    change = F.col("_r") - F.col("_p")
    change_pct = F.when(F.col("_p") > 0, rounded_ratio(unscaled(change, 4), unscaled(F.col("_p"), 4), 1,
                                                       scale=100))
    direction = F.when(change_pct.isNotNull(),
                       F.when(change > 0, "up").when(change < 0, "down").otherwise("flat"))
    return g.select(F.col("_r").cast("double").alias("revenue"),
                    F.col("_p").cast("double").alias("previous_revenue"),
                    change_pct.alias("change_pct"), direction.alias("direction"))


def top_countries(app: DataFrame, start=None, end=None, k: int = 3) -> DataFrame:
    """The ``k`` highest-earning countries of the period, ranked."""
    top = country_revenue(app, start, end).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "revenue").orderBy("rank")


def daily_card_summary(app: DataFrame, as_of: dt.date) -> DataFrame:
    """The one-row figures of the daily chat card for ``as_of``."""
    start, end = last_full_days(as_of, 7)
    snap = yesterday_snapshot(app, as_of)
    dod = revenue_day_over_day(app, as_of).select("previous_revenue", "change_pct", "direction")
    top = top_countries(app, start, end).agg(
        *[F.max(F.when(F.col("rank") == i, F.col("country"))).alias(f"top_{i}") for i in (1, 2, 3)])
    return with_scalars(with_scalars(snap, dod), top)


class CardRefused(RuntimeError):
    pass


def _money(value: str) -> Column:
    return F.round(F.col(value).cast("decimal(38,4)"), 2).cast("string")


def _lines(rows: DataFrame, heading: str, line: Column, order: Column) -> DataFrame:
    """One row: the heading, then a line per row; for tables of a few rows."""
    listed = F.array_sort(F.collect_list(F.struct(order.alias("order"), line.alias("line"))))
    return rows.agg(F.concat(F.lit(heading + "\n"), F.array_join(F.transform(listed, lambda x: x["line"]), "\n")).alias("text"))


def card_blocks(app: DataFrame, as_of: dt.date) -> DataFrame:
    """The daily chat card's text in three blocks: yesterday, the seven days up to it, and the top countries."""
    start, end = last_full_days(as_of, 7)
    day = as_of - dt.timedelta(days=1)
    change = F.abs("change_pct").cast("decimal(20,1)").cast("string")
    trend = F.when(F.col("direction") == "up", F.concat(F.lit("🟢 环比 +"), change, F.lit("%"))) \
        .when(F.col("direction") == "down", F.concat(F.lit("🔴 环比 -"), change, F.lit("%"))) \
        .when(F.col("direction") == "flat", F.concat(F.lit("➖ 环比 +"), change, F.lit("%"))).otherwise("")
    yesterday = with_scalars(yesterday_snapshot(app, as_of), revenue_day_over_day(app, as_of).select("change_pct", "direction")).select(F.concat_ws(
        "\n", F.lit(f"**{day.year}年{day.month:02d}月{day.day:02d}日**"),
        F.concat(F.lit("🆕 新增安装：**"), "installs", F.lit("** 人")),
        F.concat(F.lit("💰 广告收入：**$"), _money("revenue"), F.lit("** "), trend),
        F.concat(F.lit("📊 ARPU：**$"), _money("arpu"), F.lit("**")),
        F.concat(F.lit("👥 DAU（参考）：**"), "dau", F.lit("**"))).alias("text"))
    days = _lines(daily_detail(app, start, end), "**📈 逐日趋势**", F.concat(
        F.lit(" "), F.date_format("day", "MM/dd"), F.lit(": 安装 **"), "installs", F.lit("**人 收入 **$"), _money("revenue"),
        F.lit("** ARPU **$"), _money("arpu"), F.lit("**")), -F.unix_date("day"))
    countries = _lines(top_countries(app, start, end), "**🌏 国家收入 Top 3**", F.concat(
        F.lit(" • **"), "country", F.lit("**: $"), _money("revenue")), F.col("rank"))
    blocks = [rows.select(F.lit(block).alias("block"), "text") for block, rows in enumerate((yesterday, days, countries), 1)]
    return blocks[0].union(blocks[1]).union(blocks[2]).orderBy("block")


def deliver_daily_card(app: DataFrame, as_of: dt.date, sender=None) -> DataFrame:
    """The card's blocks, handed to ``sender`` as one message when there is one.

    ``sender`` takes the list of the three texts; it returns False to refuse them,
    which raises ``CardRefused``.
    """
    blocks = card_blocks(app, as_of)
    if sender is not None and sender([row["text"] for row in blocks.collect()]) is False:
        raise CardRefused(f"the daily card of {as_of} was refused")
    return blocks


def daily_report_job(app: DataFrame, out_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                     run_date: dt.date | None = None, sender=None) -> DataFrame:
    """Write the daily report tables for ``[start, end)``; returns the per-day detail.

    The default period is the seven full days before ``run_date`` (today when
    not given). The rows touching the period on any clock are written once and
    every table is computed from that copy; it also holds the day before the
    period, which the day-over-day table compares with. With a ``sender`` (a
    callable taking a list of texts) the day's chat card is handed to it at the end.
    """
    if start is None or end is None:
        start, end = last_full_days(run_date or dt.date.today(), 7)
    spark = app.sparkSession

    def on(c: str, first: dt.date = start) -> Column:
        return (F.col(c) >= wall_clock(first)) & (F.col(c) < wall_clock(end))

    base_path = f"{out_dir}/_base"
    keep = ["event_name", "event_time", "install_time", "create_time", "user_id", "country_code",
            "revenue_usd", "event_day"]
    app.where(on("event_time", start - dt.timedelta(days=1)) | on("install_time") | on("create_time")).select(*keep) \
        .write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    tables = {
        "daily_revenue_arpu": daily_revenue_arpu(base, start, end),
        "daily_active_users": daily_active_users(base, start, end),
        "country_revenue": country_revenue(base, start, end),
        "country_revenue_share": country_revenue_share(base, start, end),
        "period_summary": period_summary(base, start, end),
        "yesterday_snapshot": yesterday_snapshot(base, end),
        "revenue_day_over_day": revenue_day_over_day(base, end),
        "top_countries": top_countries(base, start, end),
        "daily_detail": daily_detail(base, start, end),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    if sender is not None:
        deliver_daily_card(app, end, sender)
    return spark.read.parquet(f"{out_dir}/daily_detail").orderBy(F.col("day").desc())


STORE_COLUMNS = ["day", "installs", "revenue", "arpu"]


def refresh_daily_metrics(app: DataFrame, store_path: str, as_of: dt.date, days: int = 7) -> None:
    """Recompute the trailing ``[as_of - days, as_of)`` rows of a day-partitioned store.

    Only the partitions of those days are overwritten (dynamic partition
    overwrite); other stored days stay as they were, and a rerun writes the
    same files again. A recomputed day with no installs and no revenue is kept
    as a tombstone row (``present`` false) so that it replaces an older value.
    """
    start, end = last_full_days(as_of, days)
    spark = app.sparkSession
    fresh = daily_revenue_arpu(app, start, end).withColumn("present", F.lit(True))
    span = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    rows = span.join(fresh, "day", "left").withColumn("present", F.coalesce(F.col("present"), F.lit(False)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day") \
        .parquet(store_path)


def read_daily_metrics(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored day rows, without tombstones."""
    df = spark.read.parquet(store_path)
    return df.where(F.col("present")).select(*STORE_COLUMNS).orderBy("day")


def run_daily_revenue_arpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_arpu(app_events(spark, tables_dir, payload=False))


def run_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_revenue(app_events(spark, tables_dir, payload=False))


def run_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(app_events(spark, tables_dir, payload=False))


def run_yesterday_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of the log's last day (``as_of`` is the day after the newest event)."""
    return yesterday_snapshot(app_events(spark, tables_dir, payload=False), day_after_last_event(spark, tables_dir))


def run_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_summary(app_events(spark, tables_dir, payload=False))


def run_country_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_revenue_share(app_events(spark, tables_dir, payload=False))


def run_daily_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_detail(app_events(spark, tables_dir, payload=False))


def run_revenue_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_day_over_day(app_events(spark, tables_dir, payload=False), day_after_last_event(spark, tables_dir))


def run_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries(app_events(spark, tables_dir, payload=False))


def run_daily_card_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_card_summary(app_events(spark, tables_dir, payload=False), day_after_last_event(spark, tables_dir))


def run_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for the seven days before the day after the newest event."""
    from adpulse.session import scratch_path
    run_date = day_after_last_event(spark, tables_dir)
    return daily_report_job(app_events(spark, tables_dir, payload=False), scratch_path(spark, "daily_report"),
                            run_date=run_date)


def run_daily_metrics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two identical refreshes of an empty store covering the whole log, read back."""
    from adpulse.session import scratch_path
    app = app_events(spark, tables_dir, payload=False)
    first = app.agg(F.least(F.min(F.to_date("install_time")), F.min("event_day")).alias("d")).first()["d"]
    as_of = day_after_last_event(spark, tables_dir)
    days = (as_of - first).days if first is not None else 1
    store = scratch_path(spark, "daily_metrics")
    refresh_daily_metrics(app, store, as_of, days)
    refresh_daily_metrics(app, store, as_of, days)
    return read_daily_metrics(spark, store)


def run_daily_card_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliver_daily_card(app_events(spark, tables_dir, payload=False), day_after_last_event(spark, tables_dir))
