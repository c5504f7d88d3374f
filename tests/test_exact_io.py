"""Bounds, exports and reruns that must give the same rows on any machine and any number of times."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from adpulse.functions.predicates import in_period
from adpulse.plans import delivery, ingest
from adpulse.sources.csv_export import read_csv, write_csv
from adpulse.sources.decode import decode_ad_events
from adpulse.sources.tables import SCHEMAS


def ad_log(spark, rows):
    """Rows (name, time as text, envelope) in the raw layout; all made up for the tests."""
    log = spark.createDataFrame(rows, "event_name string, event_time string, data string")
    return log.withColumn("event_time", F.col("event_time").cast("timestamp_ntz")).select(*SCHEMAS["ad_events"].names)


@pytest.fixture()
def far_zone(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_period_bounds_do_not_follow_the_machines_time_zone(spark, far_zone):
    log = ad_log(spark, [("ad_load", f"2026-07-0{day} 00:30:00", None) for day in (1, 2)])
    for start, end in ((dt.date(2026, 7, 1), dt.date(2026, 7, 2)), (dt.datetime(2026, 7, 1), "2026-07-02")):
        assert [str(row.event_time) for row in in_period(log, "event_time", start, end).collect()] == ["2026-07-01 00:30:00"]


def test_csv_gives_every_text_back(spark, workdir):
    texts = [" u1 ", "", None, "a\nb", "a\r\nb", 'say "x"', "\\", "a,b", '"', "é", "\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert write_csv(rows, f"{workdir}/out", [F.col("i")]) == len(texts)
    assert [row.t for row in read_csv(spark, f"{workdir}/out", rows.schema).orderBy("i").collect()] == texts


@pytest.mark.parametrize(("data", "valid", "wifi", "malformed"), [
    (None, False, None, False), ("", False, None, False), (" ", False, None, False), ("[]", False, None, False),
    ('{"wifi":true} x', False, None, False), ('{"a":NaN}', False, None, False), (' {"wifi":true}\n', True, True, False),
    ('{"wifi":"true"}', True, None, False), ('{"event_value":{"wifi":false},"wifi":true}', True, True, False),
    ('{"wifi":true} {"wifi":true}', False, None, False), ('{"wifi":true}}', False, None, False), ('{"wifi":true},{}', False, None, False),
    ('{"device":{"wifi":false},"wifi":true}', True, True, False), ('{"device":{"wifi":true},"wifi":"true"}', True, None, False), ('{"wifi":false,"x":"}}, {"}', True, False, False),
    ('{"a":{"b":{}}}', True, None, False), ('{"event_value":"[]"}', True, None, False), ('{"event_value":"null"}', True, None, False), ('{"event_value":" "}', True, None, True),
    ('{"event_value":"{\\"result\\": "}', True, None, True), ('{"event_value":"{} x"}', True, None, True)])
def test_envelopes_and_payloads_that_are_not_what_they_seem(spark, data, valid, wifi, malformed):
    row = decode_ad_events(ad_log(spark, [("ad_load", "2026-07-01 00:00:00", data)]), keep_parse_flags=True).first()
    assert (row.valid, row.wifi, row.payload_malformed) == (valid, wifi, malformed)


def test_payload_is_that_of_the_outermost_key(spark):
    data = '{"device":{"event_value":7},"event_value":"{\\"result\\":\\"success\\"}"}'
    row = decode_ad_events(ad_log(spark, [("ad_load", "2026-07-01 00:00:00", data)])).first()
    assert (row.payload_text, row.result, row.outcome) == ('{"result":"success"}', "success", "success")


def test_second_run_into_a_folder_replaces_the_first(spark, workdir):
    days = {day: ad_log(spark, [("ad_load", f"2026-07-0{day} 10:00:00", '{"country_code":"JP"}')] * day) for day in (1, 2)}
    for day, log in days.items():
        assert ingest.ingest_ad_events(log, f"{workdir}/ingest").count() == day
        delivery.run_suite(decode_ad_events(log), f"{workdir}/suite")
        assert spark.read.parquet(f"{workdir}/suite/_base").count() == day


def test_ingest_keeps_odd_and_repeated_rows(spark, workdir):
    rows = [("ad_load", time, data) for time in ("2026-07-02 10:00:00", None, "2026-07-01 10:00:00")
            for data in (None, "", "[]", '{"event_value":"{\\"result\\": "}', '{"event_value":"{\\"result\\":\\"success\\"}","wifi":true}')]
    log = ad_log(spark, [*rows, *rows, (None, None, None)])
    found, expected = ingest.ingest_ad_events(log, f"{workdir}/ingest"), decode_ad_events(log)
    assert found.count() == 31 and found.exceptAll(expected).count() == 0
    assert spark.read.parquet(f"{workdir}/ingest/ad_events_quarantine").count() == 19


def test_jobs_run_on_nothing(spark, workdir):
    nothing = ad_log(spark, [("ad_load", "2026-07-01 10:00:00", None)]).where("event_name = 'x'")
    assert ingest.ingest_ad_events(nothing, f"{workdir}/ingest").count() == 0
    delivery.run_suite(decode_ad_events(nothing), f"{workdir}/suite", country="XX")
    assert os.path.isdir(f"{workdir}/suite/delivery_funnel")
