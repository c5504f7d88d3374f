"""Hand-computed delivery diagnostics on small made-up logs."""

import datetime as dt

from pyspark.sql import functions as F

from adpulse.plans import delivery as D
from tests.helpers import ad_row, ads, t

OK = {"result": "success"}
FAIL = {"result": "failed"}


def fail(reason=None, **extra):
    p = {"result": "failed"}
    if reason is not None:
        p["error_reason"] = reason
    p.update(extra)
    return p


def test_period_is_half_open(spark):
    rows = [ad_row("ad_load", dt.datetime(2026, 7, 1), OK, user_id="u1"),
            ad_row("ad_load", dt.datetime(2026, 7, 2), OK, user_id="u1")]
    out = D.delivery_funnel(ads(spark, rows), dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2)).collect()
    assert out[0]["events"] == 1


def test_outcome_is_three_valued(spark):
    rows = [
        ad_row("ad_load", t(1), OK),
        ad_row("ad_load", t(1)),                                   # no payload
        ad_row("ad_load", t(1), raw_payload='{"result": "success"}'),  # spaced: failed
        ad_row("ad_load", t(1), raw_payload='{"res'),              # truncated: failed, fields null
        ad_row("ad_show", t(1), OK), ad_row("ad_show", t(1), OK), ad_row("ad_show", t(1), OK),
    ]
    f = {r["stage"]: (r["events"], r["pct_of_loads"]) for r in D.delivery_funnel(ads(spark, rows)).collect()}
    assert f["loads"] == (4, 100.0)
    assert f["load_success"] == (1, 25.0)
    assert f["load_failed"] == (2, 50.0)
    assert f["show_success"] == (3, 75.0)
    assert f["wasted"] == (-2, -50.0)


def test_empty_input_gives_six_zero_stages(spark):
    out = D.delivery_funnel(ads(spark, [ad_row("ad_click", t(1), OK)])).collect()
    assert [r["stage_order"] for r in out] == [1, 2, 3, 4, 5, 6]
    assert all(r["events"] == 0 and r["pct_of_loads"] is None for r in out)


def test_object_and_null_payloads(spark):
    rows = [("ad_load", t(1), '{"user_id":"u1","event_value":{"result":"success", "placement":"home_grid"}}'),
            ("ad_load", t(1), '{"user_id":"u2","event_value":null}'),
            ("ad_load", t(1), None),
            ("ad_load", t(1), '[1,2]')]
    from adpulse.sources.decode import decode_ad_events
    from adpulse.sources.tables import AD_EVENTS
    dec = decode_ad_events(spark.createDataFrame(rows, AD_EVENTS)).collect()
    assert dec[0]["payload_text"] == '{"result":"success","placement":"home_grid"}'
    assert dec[0]["outcome"] == "success" and dec[0]["placement"] == "home_grid"
    assert dec[1]["payload_text"] is None and dec[1]["outcome"] is None and dec[1]["valid"]
    assert not dec[2]["valid"] and not dec[3]["valid"] and dec[3]["user_id"] is None


def test_wifi_only_for_json_booleans(spark):
    rows = [ad_row("ad_load", t(1), OK, wifi=True), ad_row("ad_load", t(1), OK, wifi=False),
            ad_row("ad_load", t(1), OK, wifi="true"), ad_row("ad_load", t(1), OK, wifi=1),
            ad_row("ad_load", t(1), OK)]
    assert [r["wifi"] for r in ads(spark, rows).collect()] == [True, False, None, None, None]


def test_reason_rule_sets_differ_on_purpose(spark):
    rows = [ad_row("ad_load", t(1), fail("SSL then No fill"), user_id="u1", device_model="M1", os_version="1"),
            ad_row("ad_load", t(1), fail("end of stream"), user_id="u2", device_model="M2", os_version="1"),
            ad_row("ad_load", t(1), fail("HTTP response code 500"), user_id="u3", device_model="M3", os_version="1")]
    ev = ads(spark, rows)
    a2 = {r["reason"] for r in D.load_failure_reasons(ev).collect()}
    assert a2 == {"ssl", "http"}
    a11 = {r["user_id"]: r["error_types"] for r in D.top_failing_users(ev).collect()}
    assert a11 == {"u1": "no_fill", "u2": "other", "u3": "other"}
    a16 = {r["device_model"] for r in D.device_blocklist(ev).collect()}
    assert a16 == set()
    a13 = {r["reason"] for r in D.placement_failure_reasons(ev).collect()}
    assert "HTTP response code 500" in a13


def test_envelope_rules_see_the_carrier(spark):
    rows = [ad_row("ad_load", t(1), fail("Internal error"), user_id="u1", carrier="SSL Mobile", placement=None)]
    ev = ads(spark, rows)
    assert D.placement_failure_reasons(ev).first()["reason"] == "sdk_internal"
    r = D.placement_affected_users(ev).first()
    assert (r["placement_label"], r["reason"], r["users"]) == ("未知", "ssl", 1)


def test_minimum_loads_only_for_model_and_carrier(spark):
    rows = [ad_row("ad_load", t(1), OK, device_model="M49", os_version="A", carrier="C1") for _ in range(49)]
    rows += [ad_row("ad_load", t(1), OK, device_model="M50", os_version="B", carrier="C1") for _ in range(50)]
    rows += [ad_row("ad_load", t(1), OK, device_model="M49", os_version="C", carrier="C1")]
    out = D.failure_rate_by_dimension(ads(spark, rows)).collect()
    models = {r["value"]: r["loads"] for r in out if r["dimension"] == "device_model"}
    oses = {r["value"] for r in out if r["dimension"] == "os_version"}
    assert models == {"M50": 50, "M49": 50}
    assert oses == {"A", "B", "C"}


def test_null_users(spark):
    rows = [ad_row("ad_load", t(1), fail("No fill"), device_model="M1") for _ in range(3)]
    ev = ads(spark, rows)
    a10 = D.repeat_failure_distribution(ev).collect()
    assert [(r["bucket"], r["users"], r["failures"]) for r in a10] == [("2-5", 1, 3)]
    assert D.placement_affected_users(ev).first()["users"] == 0
    assert D.failing_devices(ev).count() == 0


def test_active_days_tail(spark):
    rows = [ad_row("ad_close", t(d), user_id="u15") for d in range(1, 16)]
    rows += [ad_row("ad_close", t(d), user_id="u16") for d in range(1, 17)]
    ev = ads(spark, rows)
    out = [(r["active_days"], r["days_label"], r["users"]) for r in D.active_days_distribution(ev).collect()]
    assert out == [(15, "15+", 1), (16, "15+", 1)]
    merged = D.active_days_distribution(ev, merge_tail=True).collect()
    assert [(r["active_days"], r["users"], r["pct_of_users"]) for r in merged] == [(15, 2, 100.0)]


def test_outcome_counts_add_up(spark, sf001):
    ev = D.delivery_base(__import__("adpulse.plans.common", fromlist=["x"]).ad_events(spark, sf001))
    loads = ev.where(F.col("event_name") == "ad_load")
    c = loads.agg(F.count_if(F.col("outcome") == "success"), F.count_if(F.col("outcome") == "failed"),
                  F.count_if(F.col("outcome").isNull()), F.count(F.lit(1))).first()
    assert c[0] + c[1] + c[2] == c[3]
    failed_a2 = sum(r["events"] for r in D.load_failure_reasons(ev).collect())
    failed_a10 = sum(r["failures"] for r in D.repeat_failure_distribution(ev).collect())
    failed_a12 = sum(r["load_failed"] for r in D.placement_failure_rate(ev).collect())
    failed_a13 = sum(r["events"] for r in D.placement_failure_reasons(ev).collect())
    assert failed_a2 == failed_a10 == failed_a12 == failed_a13 == c[1]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from adpulse.sources.decode import decode_ad_events
    from adpulse.sources.tables import read_table
    raw = read_table(spark, sf001, "ad_events")
    a = D.failure_rate_by_dimension(decode_ad_events(raw)).collect()
    b = D.failure_rate_by_dimension(decode_ad_events(raw.repartition(13))).collect()
    assert a == b
