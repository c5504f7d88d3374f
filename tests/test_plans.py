"""Plan shape: one scan per report, pushed time filters, no Python in SQL-expressible reports."""

import datetime as dt
import os

from pyspark.sql import functions as F

from adpulse.operators.state import period_change
from adpulse.plans import common, daily, delivery, funnel, ingest, monetization
from adpulse.sources.decode import decode_ad_events, decode_app_events
from adpulse.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    return plan_text(df).split("== Initial Plan ==")[0]


def scans(df):
    return final_plan(df).count("FileScan parquet")


def test_single_scan_reports(spark, sf001):
    ev = common.ad_events(spark, sf001)
    for fn in (delivery.delivery_funnel, delivery.load_failure_reasons, delivery.show_failure_reasons,
               delivery.failure_rate_by_dimension, delivery.failure_reasons_by_dimension,
               delivery.repeat_failure_distribution, delivery.active_days_distribution,
               funnel.channel_loss_attribution, funnel.click_funnel):
        df = fn(ev)
        df.collect()
        assert scans(df) <= 1 or "ReusedExchange" in final_plan(df), fn.__name__


def test_time_filter_reaches_the_scan(spark, sf001):
    ev = common.ad_events(spark, sf001)
    df = delivery.load_failure_reasons(ev, dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 8))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in text \
        or "GreaterThanOrEqual(event_time" in text
    assert "ReadSchema: struct<event_name:string,event_time:timestamp_ntz,data:string>" in text


def test_column_pruning_on_app_log(spark, sf001):
    app = common.app_events(spark, sf001, payload=False)
    text = plan_text(daily.daily_active_users(app))
    assert "ReadSchema: struct<event_name:string,create_time:timestamp_ntz,user_id:string>" in text


def test_filters_on_payload_rules_parse_each_json_level_once(spark, sf001):
    ev = common.ad_events(spark, sf001)
    for fn in (delivery.connectivity_hotspots, delivery.js_engine_hotspots, delivery.failing_devices):
        df = fn(ev)
        df.collect()
        assert final_plan(df).count("from_json(") == 2, fn.__name__


def test_tables_by_day_are_sorted_before_they_are_decoded(spark, sf001):
    for table, decode, day in (("ad_events", decode_ad_events, "day"), ("app_events", decode_app_events, "event_day")):
        plan = ingest.decoded_by_day(read_table(spark, sf001, table), decode)._jdf.queryExecution().optimizedPlan()
        # A write partitioned by day sorts once more unless it finds this order.
        assert plan.outputOrdering().head().child().name() == day
        text = plan.toString()
        assert text.count("from_json(") == 2 and text.rindex("from_json(") < text.index("Sort [")


def test_payload_free_decode_matches_full_decode(spark, sf001):
    full = common.ad_events(spark, sf001)
    lean = common.ad_events(spark, sf001, payload=False)
    cols = lean.columns
    assert set(cols) < set(full.columns)
    assert full.select(cols).exceptAll(lean).count() == 0
    assert lean.exceptAll(full.select(cols)).count() == 0


def test_no_python_in_sql_reports(spark, sf001):
    ev, app = common.ad_events(spark, sf001), common.app_events(spark, sf001)
    for df in (delivery.top_failing_users(ev), delivery.device_blocklist(ev), monetization.cohort_revenue(app, None, None, None),
               monetization.placement_performance(app), daily.daily_card_summary(app, dt.date(2026, 8, 1))):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_one_row_totals_plan_no_cross_product(spark, sf001):
    ev = common.ad_events(spark, sf001)
    app = common.app_events(spark, sf001)
    as_of = dt.date(2026, 7, 8)
    for df in (delivery.load_failure_reasons(ev), funnel.channel_loss_attribution(ev),
               funnel.worst_channel(ev), daily.daily_card_summary(app, as_of)):
        df.collect()
        text = final_plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, text[:2000]


def test_with_scalars_attaches_one_row(spark):
    from adpulse.operators.aggregate import with_scalars

    rows = spark.createDataFrame([("a", 1), ("b", 3), (None, None)], "k string, v int")
    totals = rows.agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n"))
    got = sorted(with_scalars(rows, totals).collect(), key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in got] == [("a", 1, 4, 3), ("b", 3, 4, 3), (None, None, 4, 3)]
    empty = rows.where(F.lit(False))
    got = with_scalars(rows, empty.agg(F.sum("v").alias("total"))).collect()
    assert {r.total for r in got} == {None}


def test_comparisons_with_other_days_and_totals_read_the_log_once(spark, sf001):
    ev, app = common.ad_events(spark, sf001), common.app_events(spark, sf001)
    for df in (delivery.daily_failure_reasons(ev), monetization.version_revenue_trend(app)):
        df.collect()
        assert scans(df) == 1
    rollup = monetization.revenue_rollup(app)
    rollup.collect()
    assert "NestedLoopJoin" not in final_plan(rollup) and "CartesianProduct" not in final_plan(rollup)


def test_change_from_an_earlier_day_needs_that_very_day(spark):
    days = spark.createDataFrame([("a", "2026-07-01", 5), ("a", "2026-07-02", 7), ("a", "2026-07-04", 9), ("b", "2026-07-02", 1), ("a", None, 3), (None, "2026-07-01", 2), (None, "2026-07-02", 4)], "k string, d string, n int")
    days = days.withColumn("d", F.to_date("d"))
    got = {(r["k"], str(r["d"])): r["previous"] for r in period_change(days, "d", "n", by=["k"]).collect()}
    assert got == {("a", "2026-07-01"): None, ("a", "2026-07-02"): 5, ("a", "2026-07-04"): None, ("b", "2026-07-02"): None,
                   ("a", "None"): None, (None, "2026-07-01"): None, (None, "2026-07-02"): 2}
