"""Streaming jobs stopped and restarted over a log that arrives in pieces equal the batch reports."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adpulse.plans import common, daily, delivery, funnel, users
from adpulse.sources.tables import AD_EVENTS, table_path
from adpulse.streaming import jobs
from tests.helpers import t


def split_table(src: str, dest: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in its row order; returns their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(piece, p)
        paths.append(p)
    return paths


def staged(tmp, src, parts=5):
    """Files of the log, moved into the watched folder in two stages."""
    all_dir = os.path.join(tmp, "all")
    files = split_table(src, all_dir, parts)
    watched = os.path.join(tmp, "in")
    os.makedirs(watched, exist_ok=True)
    return files, watched


def feed(files, watched, upto):
    for f in files[:upto]:
        target = os.path.join(watched, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def run_in_stages(start, files, watched, out):
    feed(files, watched, 2)
    jobs.run_stream(start(out, 1))          # first run: two small batches, then stop
    feed(files, watched, len(files))
    jobs.run_stream(start(out, 2))          # restart from the checkpoint with the rest
    jobs.run_stream(start(out, 2))          # a rerun with nothing new changes nothing


@pytest.fixture()
def ad_stream(spark, sf0001, workdir):
    files, watched = staged(workdir, table_path(sf0001, "ad_events"))
    return files, watched, workdir


@pytest.fixture()
def app_stream(spark, sf0001, workdir):
    files, watched = staged(workdir, table_path(sf0001, "app_events"))
    return files, watched, workdir


def test_stream_ingest(spark, sf0001, ad_stream):
    files, watched, tmp = ad_stream
    out = f"{tmp}/ingest"

    def start(o, m):
        qs = jobs.start_ingest_ad_events(spark, watched, o, max_files_per_trigger=m)
        for q in qs[:-1]:
            jobs.run_stream(q)
        return qs[-1]

    run_in_stages(start, files, watched, out)
    got = jobs.ingested_ad_events(spark, out)
    expect = common.ad_events(spark, sf0001)
    assert got.count() == expect.count()
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_repeated_ingest_batch_replaces_its_first_attempt(spark, workdir):
    # Envelopes made up for the test; two of the rows repeat and one has no time.
    rows = [("ad_load", t(1), '{"wifi":true}'), ("ad_load", t(1), '{"wifi":true}'), ("ad_show", None, "{}"), ("ad_load", t(2), "[]")]
    log, out = f"{workdir}/log", f"{workdir}/ingest"
    for batch, some in enumerate((rows, rows[:1])):
        spark.createDataFrame(some, AD_EVENTS).coalesce(1).write.mode("append").parquet(log)
        for attempt in range(2):
            [query] = jobs.start_ingest_ad_events(spark, log, out)  # both tables come from one pass over the log
            jobs.run_stream(query)
            assert jobs.ingested_ad_events(spark, out).count() == 4 + batch
            assert [row.data for row in spark.read.parquet(f"{out}/ad_events_quarantine").collect()] == ["[]"]
            if not attempt:  # as if the job had died before it noted the batch as done
                for name in (f"{batch}", f".{batch}.crc"):
                    os.remove(f"{out}/_checkpoint/commits/{name}")


def test_ingest_refuses_tables_that_would_hide_its_rows(spark, workdir):
    spark.createDataFrame([("ad_load", t(1), "{}")], AD_EVENTS).write.parquet(f"{workdir}/log")
    stream = jobs.read_stream(spark, f"{workdir}/log", AD_EVENTS).writeStream.option("checkpointLocation", f"{workdir}/progress")
    jobs.run_stream(stream.trigger(availableNow=True).start(f"{workdir}/ingest/ad_events"))
    with pytest.raises(ValueError, match="new folder"):
        jobs.start_ingest_ad_events(spark, f"{workdir}/log", f"{workdir}/ingest")


def test_stream_channel_funnel(spark, sf0001, ad_stream):
    files, watched, tmp = ad_stream
    out = f"{tmp}/funnel"
    run_in_stages(lambda o, m: jobs.start_channel_funnel(spark, watched, o, max_files_per_trigger=m), files, watched, out)
    assert jobs.channel_funnel_table(spark, out).collect() == funnel.channel_funnel(common.ad_events(spark, sf0001)).collect()


def test_stream_delivery_trend(spark, sf0001, ad_stream):
    files, watched, tmp = ad_stream
    out = f"{tmp}/trend"
    run_in_stages(lambda o, m: jobs.start_delivery_trend(spark, watched, o, max_files_per_trigger=m), files, watched, out)
    expect = delivery.daily_delivery_trend(common.ad_events(spark, sf0001)).collect()
    assert jobs.delivery_trend_table(spark, out).collect() == expect


def test_stream_failure_spikes(spark, sf0001, ad_stream):
    files, watched, tmp = ad_stream
    out = f"{tmp}/spikes"
    run_in_stages(lambda o, m: jobs.start_failure_spike_alerts(spark, watched, o, min_loads=3, threshold_pct=50,
                                                               max_files_per_trigger=m), files, watched, out)
    got = jobs.failure_spike_table(spark, out, min_loads=3, threshold_pct=50).collect()
    ev = common.ad_events(spark, sf0001).where(F.col("event_name") == "ad_load")
    hours = ev.groupBy(F.date_trunc("hour", "event_time").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "failed").alias("f"))
    expect = sorted(r["h"] for r in hours.where((F.col("n") >= 3) & (F.col("f") * 2 >= F.col("n"))).collect())
    assert [r["window_start"] for r in got] == expect and len(expect) > 0
    alerts = [r["window_start"] for r in spark.read.parquet(f"{out}/alerts").collect()]
    assert len(alerts) == len(set(alerts)) and set(expect) <= set(alerts)  # one alert an hour, however many batches touch it


def test_stream_daily_revenue(spark, sf0001, app_stream):
    files, watched, tmp = app_stream
    out = f"{tmp}/rev"
    run_in_stages(lambda o, m: jobs.start_daily_revenue(spark, watched, o, max_files_per_trigger=m), files, watched, out)
    from adpulse.plans import monetization
    long = monetization.placement_performance_long(common.app_events(spark, sf0001))
    expect = long.groupBy("day", "placement").agg(F.sum("impressions").alias("n")).orderBy("day", "placement").collect()
    got = jobs.daily_revenue_table(spark, out).collect()
    assert [(r["day"], r["placement"], r["impressions"]) for r in got] == [(r["day"], r["placement"], r["n"]) for r in expect]


def test_stream_daily_active_users(spark, sf0001, app_stream):
    files, watched, tmp = app_stream
    out = f"{tmp}/dau"
    run_in_stages(lambda o, m: jobs.start_daily_active_users(spark, watched, o, max_files_per_trigger=m),
                  files, watched, out)
    expect = daily.daily_active_users(common.app_events(spark, sf0001)).collect()
    assert jobs.daily_active_users_table(spark, out).collect() == expect


def test_stream_language_state(spark, sf0001, app_stream):
    files, watched, tmp = app_stream
    out = f"{tmp}/lang"
    run_in_stages(lambda o, m: jobs.start_user_language_state(spark, watched, o, max_files_per_trigger=m),
                  files, watched, out)
    expect = users.user_last_language(common.app_events(spark, sf0001)).collect()
    assert jobs.user_language_state_table(spark, out).collect() == expect
