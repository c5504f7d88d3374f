"""Written tables: ingest counts, CSV export bytes, state merge, refresh and the report jobs."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from adpulse.plans import common, daily, funnel, ingest, users
from adpulse.session import local_path
from adpulse.sources.tables import read_table


def test_ingest_keeps_every_row(spark, data_root, workdir):
    odd = os.path.join(data_root, "odd")
    raw = read_table(spark, odd, "ad_events")
    out = ingest.ingest_ad_events(raw, workdir)
    assert out.count() == raw.count()
    assert raw.exceptAll(out.select("event_name", "event_time", "data")).count() == 0
    quarantine = spark.read.parquet(f"{workdir}/ad_events_quarantine")
    assert quarantine.count() == out.where(~F.col("valid")).count() > 0
    assert sorted(os.listdir(f"{workdir}/ad_events"))[0].startswith("_") or \
        any(p.startswith("day=") for p in os.listdir(f"{workdir}/ad_events"))


def test_csv_export_bytes(spark, data_root, workdir):
    app = common.app_events(spark, os.path.join(data_root, "sf0.01"))
    path = f"{workdir}/export"
    back = users.user_language_export(app, path).collect()
    files = sorted(glob.glob(local_path(path) + "/part-*.csv"))
    raw = b"".join(open(f, "rb").read() for f in files)
    text = raw.decode("utf-8")
    assert text.startswith("﻿user_id,language,switched_at\r\n")
    lines = [l for l in text.split("\r\n") if l and not l.startswith("﻿") and not l.startswith("user_id,")]
    assert len(lines) == len(back) == back[0]["row_count"]
    stamps = [r["switched_at"] for r in back]
    assert stamps == sorted(stamps)
    expect = users.user_last_language(app).orderBy("switched_at", "user_id").collect()
    assert [(r["user_id"], r["language"], r["switched_at"]) for r in back] == \
        [(r["user_id"], r["language"], r["switched_at"]) for r in expect]


def test_state_merge_equals_full_history_for_any_cut(spark, data_root, workdir):
    app = common.app_events(spark, os.path.join(data_root, "odd"))
    switches = users.language_switches(app)
    expect = users.user_last_language(app).collect()
    for i, cut in enumerate([dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 20), dt.datetime(2026, 7, 31)]):
        store = f"{workdir}/state{i}"
        users.merge_language_state(spark, store, switches.where(F.col("switched_at") < F.lit(cut)))
        newer = switches.where(F.col("switched_at") >= F.lit(cut))
        users.merge_language_state(spark, store, newer)
        assert users.read_language_state(spark, store).orderBy("user_id").collect() == expect
        users.merge_language_state(spark, store, newer)
        users.merge_language_state(spark, store, switches.where(F.col("switched_at") < F.lit(cut)))
        assert users.read_language_state(spark, store).orderBy("user_id").collect() == expect


def test_refresh_replaces_only_its_days(spark, data_root, workdir):
    app = common.app_events(spark, os.path.join(data_root, "sf0.01"))
    store = f"{workdir}/metrics"
    daily.refresh_daily_metrics(app, store, dt.date(2026, 8, 1), 61)
    full = daily.read_daily_metrics(spark, store).collect()
    assert full == daily.daily_revenue_arpu(app, dt.date(2026, 6, 1), dt.date(2026, 8, 1)).collect()
    # A refresh over fewer days computed from an emptier log rewrites only those days.
    partial = app.where(F.col("event_time") < F.lit(dt.datetime(2026, 7, 29)))
    daily.refresh_daily_metrics(partial, store, dt.date(2026, 8, 1), 3)
    after = {r["day"]: r for r in daily.read_daily_metrics(spark, store).collect()}
    before = {r["day"]: r for r in full}
    assert all(after[d] == before[d] for d in before if d < dt.date(2026, 7, 29))
    assert after.get(dt.date(2026, 7, 30)) != before[dt.date(2026, 7, 30)]
    daily.refresh_daily_metrics(app, store, dt.date(2026, 8, 1), 3)
    assert daily.read_daily_metrics(spark, store).collect() == full


def test_report_jobs_write_their_tables(spark, data_root, workdir):
    tables = os.path.join(data_root, "sf0.01")
    app = common.app_events(spark, tables)
    out = daily.daily_report_job(app, f"{workdir}/daily", dt.date(2026, 7, 20), dt.date(2026, 7, 27))
    assert [r["day"] for r in out.collect()] == [dt.date(2026, 7, d) for d in range(26, 19, -1)]
    for name in ("daily_revenue_arpu", "daily_active_users", "country_revenue", "country_revenue_share",
                 "period_summary", "yesterday_snapshot", "revenue_day_over_day", "top_countries"):
        assert spark.read.parquet(f"{workdir}/daily/{name}").count() >= 1
    ads = common.ad_events(spark, tables)
    job = funnel.funnel_report_job(ads, f"{workdir}/funnel")
    assert job.collect() == funnel.channel_loss_attribution(ads).collect()
    assert spark.read.parquet(f"{workdir}/funnel/worst_channel").collect() == funnel.worst_channel(ads).collect()


def test_diagnostics_suite_matches_each_report(spark, data_root, workdir):
    from adpulse.plans import delivery

    events = common.ad_events(spark, os.path.join(data_root, "odd"))
    written = delivery.run_suite(events, workdir, parallel_jobs=3)
    assert [name for name, _ in written] == list(delivery.SUITE)
    for name, path in written:
        expect = delivery.SUITE[name](events)
        got = spark.read.parquet(path).select(*expect.columns)
        assert got.count() == expect.count(), name
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0, name
