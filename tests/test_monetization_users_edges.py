"""Hand-computed monetization, cohort, user-state and sheet checks on made-up rows."""

import datetime as dt

from adpulse.plans import economy as E
from adpulse.plans import monetization as M
from adpulse.plans import users as U
from adpulse.sources.tables import ECONOMY, PRODUCTS, TASKS
from tests.helpers import app_row, apps, t


def imp(when, device, placement=None, revenue=None, version="1.0"):
    env = {"device_id": device}
    if revenue is not None:
        env["event_revenue_usd"] = revenue
    return app_row("ad_view", when, version=version, payload={"ad_placement": placement} if placement else None, **env)


def test_versions_null_and_empty_stay_apart(spark):
    rows = [imp(t(1), "d1", "home_grid", 0.5, version=None), imp(t(1), "d2", "odd_slot", 0.25, version=""),
            imp(t(1), "d3", "home_grid", 1.0, version="")]
    out = M.placement_performance(apps(spark, rows)).collect()
    assert [(r["raw_version"], r["version"]) for r in out] == [(None, "Unknown"), ("", "Unknown")]
    empty = out[1]
    assert empty["home_grid"] == "1 / 1.0000 / 1000.0000"
    assert empty["total"] == "2 / 1.2500 / 625.0000"
    assert empty["favorites"] == "0 / 0.0000 / 0.0000"
    long = {(r["version"], r["placement"]): r["impressions"] for r in M.placement_performance_long(apps(spark, rows)).collect()}
    assert long == {("Unknown", "home_grid"): 2, ("Unknown", "odd_slot"): 1}


def test_guide_cohort_and_interstitial_buckets(spark):
    rows = [imp(t(1), "g1", "play_interstitial", 0.1), imp(t(1), "g1", "home_grid", 0.2),
            imp(t(1), "n1", "home_grid", 0.3), imp(t(1), None, "play_interstitial", 0.4),
            app_row("o_config", t(2), payload={"guide_screen_1": True}, device_id="g1"),
            app_row("o_config", t(3), payload={"guide_screen_1": "true"}, device_id="g1"),
            app_row("o_config", t(4), payload={"guide_screen_1": False}, device_id="g1"),
            app_row("o_config", t(2), payload={"guide_screen_1": "True"}, device_id="n1")]
    app = apps(spark, rows)
    freq = {(r["cohort"], r["bucket"]): (r["users"], r["avg_impressions"])
            for r in M.interstitial_frequency(app, None, None, None).collect()}
    assert freq == {("guide", "1-3"): (1, 1.0), ("no_guide", "0"): (1, 0.0), ("no_guide", "1-3"): (1, 1.0)}
    rev = {r["cohort"]: r for r in M.cohort_revenue(app, None, None, None).collect()}
    assert (rev["guide"]["users"], rev["guide"]["revenue"], rev["guide"]["revenue_per_user"]) == (1, 0.3, 0.3)
    assert (rev["no_guide"]["users"], rev["no_guide"]["revenue"]) == (1, 0.7)
    assert rev["no_guide"]["rev_play_interstitial"] == 0.4
    per = M.impressions_per_user(app).first()
    assert (per["users"], per["impressions"], per["per_user"], per["per_home_grid"]) == (2, 4, 2.0, 1.0)
    later = M.interstitial_frequency(app, None, None, dt.datetime(2026, 7, 5)).collect()
    assert {r["cohort"] for r in later} == {"no_guide"}


def test_impressions_per_user_on_empty_input(spark):
    out = M.impressions_per_user(apps(spark, [app_row("page_view", t(1), device_id="d")])).collect()
    assert len(out) == 1 and out[0]["users"] == 0 and out[0]["per_user"] is None


def test_rollup_has_total_on_empty_input(spark):
    out = M.revenue_rollup(apps(spark, [app_row("page_view", t(1), device_id="d")])).collect()
    assert [(r["level"], r["impressions"], r["revenue"]) for r in out] == [("total", 0, 0.0)]


def test_latest_language(spark):
    def sw(when, user, lang, pid=None):
        return app_row("o_language_switch", when, payload={"user_id": user, "to_language": lang})

    rows = [sw(t(1), "u1", "en"), sw(t(2), "u1", None), sw(t(1), "u2", "th"), sw(t(1), "u2", "vi"),
            sw(t(1), "u2", None), sw(t(1), None, "en"), sw(t(3), "u3", "EN"), sw(t(3), "u3", "EN")]
    out = [(r["user_id"], r["language"]) for r in U.user_last_language(apps(spark, rows)).collect()]
    assert out == [("u1", None), ("u2", "vi"), ("u3", "EN")]


def test_coin_economy(spark):
    rows = [("p1", 800, 60, None, __import__("decimal").Decimal("0.045")), ("p2", 100, 0, None, None),
            ("p3", None, 10, None, __import__("decimal").Decimal("-1")), ("p4", 25, 10, None, __import__("decimal").Decimal("0.005"))]
    out = E.coin_economy(spark.createDataFrame(rows, ECONOMY)).collect()
    assert [(r["free_episodes_per_day"], r["episode_roas"]) for r in out] == [(13.3, 0.0), (None, None), (None, None),
                                                                              (2.5, 0.0)]


def test_sheet_validation_is_exact(spark):
    products = spark.createDataFrame([("A", "IAA", "有", "有 ", "无", "是", "否"), ("A", " ", None, "", "x", "是", "否")],
                                     PRODUCTS)
    tasks = spark.createDataFrame([("A", "t1", "激励广告", "每日1次"), (None, "t2", "激励广告任务", "限时1次")], TASKS)
    def key(row):
        return tuple("" if v is None else v for v in row)

    full = sorted(((r["product"], r["task_name"], r["column"], r["value"])
                   for r in E.domain_violations(products, tasks, E.FULL_DOMAINS).collect()), key=key)
    assert full == [("A", None, "has_cashout", "有 "), ("A", None, "has_membership", "x"), ("A", None, "mode", " "),
                    ("A", "t1", "task_type", "激励广告")]
    compact = sorted(((r["task_name"], r["column"], r["value"])
                      for r in E.domain_violations(products, tasks, E.COMPACT_DOMAINS).collect()), key=key)
    assert compact == [(None, "has_cashout", "有 "), (None, "mode", " "), ("t2", "repeatability", "限时1次"),
                       ("t2", "task_type", "激励广告任务")]
