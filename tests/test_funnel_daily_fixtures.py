"""The sample funnel and daily-report numbers, expanded into made-up events."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adpulse.plans import daily as DY
from adpulse.plans import funnel as FN
from adpulse.sources.decode import decode_ad_events, decode_app_events
from adpulse.sources.tables import AD_EVENTS, APP_EVENTS

CHANNELS = [("ch_a", 9856, 5266, 1531), ("Organic", 1072, 257, 14), ("ch_b", 915, 484, 92),
            ("ch_c", 13, 11, 1), ("ch_d", 7, 3, 1)]


def funnel_events(spark):
    parts = []
    for ch, loads, shows, clicks in CHANNELS:
        env = '{"af_channel":"%s","event_value":"{\\"result\\":\\"success\\"}"}' % ("" if ch == "Organic" else ch)
        for name, n in (("ad_load", loads), ("ad_show", shows), ("ad_click", clicks)):
            parts.append(spark.range(n).select(F.lit(name).alias("event_name"),
                                               F.lit(dt.datetime(2026, 7, 1, 10)).cast("timestamp_ntz").alias("event_time"),
                                               F.lit(env).alias("data")))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return decode_ad_events(df)


def test_channel_attribution_matches_sample(spark):
    out = {r["channel"]: r for r in FN.channel_loss_attribution(funnel_events(spark)).collect()}
    expect = {"ch_a": (53.4, 4590, 78.6, 29.1), "Organic": (24.0, 815, 14.0, 5.4), "ch_b": (52.9, 431, 7.4, 19.0),
              "ch_c": (84.6, 2, 0.0, 9.1), "ch_d": (42.9, 4, 0.1, 33.3), "total": (50.8, 5842, 100.0, 27.2)}
    for ch, (show_pct, lost, share, click) in expect.items():
        r = out[ch]
        assert (r["show_pct"], r["lost"], r["loss_share_pct"], r["click_pct"]) == (show_pct, lost, share, click), ch
    assert out["total"]["clicks"] == 1639 and out["total"]["is_total"]
    assert out["Organic"]["low_conversion"] and not out["ch_a"]["low_conversion"]


def test_worst_channel_is_organic_with_its_own_loss(spark):
    w = FN.worst_channel(funnel_events(spark)).collect()
    assert len(w) == 1
    assert (w[0]["channel"], w[0]["lost"], w[0]["show_pct"], w[0]["best_show_pct"]) == ("Organic", 815, 24.0, 84.6)


def test_click_funnel_stages(spark):
    out = FN.click_funnel(funnel_events(spark)).collect()
    assert [(r["stage"], r["events"]) for r in out] == [("load", 11863), ("show", 6021), ("click", 1639)]
    assert out[0]["step_pct"] is None and out[1]["step_pct"] == 50.8 and out[1]["lost"] == 5842


DAYS = [("2026-07-16", 122, "21.29", 165, 664), ("2026-07-17", 104, "22.66", 161, 479),
        ("2026-07-18", 90, "24.05", 138, 516), ("2026-07-19", 83, "16.97", 140, 604),
        ("2026-07-20", 77, "17.00", 138, 745), ("2026-07-21", 59, "9.87", 98, 403),
        ("2026-07-22", 154, "15.21", 206, 733)]
# Country split of the revenue: ID and the small countries take part of two days, JP the rest.
SPLITS = {"2026-07-18": [("ID", "13.80")], "2026-07-22": [("BR", "0.03"), ("SG", "0.02"), ("RO", "0.01")]}


def daily_events(spark):
    rows = []
    for day, installs, revenue, dau, imps in DAYS:
        d = dt.datetime.fromisoformat(day).replace(hour=9)
        for i in range(installs):
            rows.append(("lf_register", d, d, d, f"{day}-u{i}", "1.0", '{"device_id":"x"}'))
        for i in range(dau - installs):
            rows.append(("page_view", d, None, d, f"{day}-u{installs + i}", "1.0", '{"device_id":"x"}'))
        rest = Decimal(revenue)
        paid = []
        for country, amount in SPLITS.get(day, []):
            paid.append((country, Decimal(amount)))
            rest -= Decimal(amount)
        paid.append(("JP", rest))
        for i in range(imps - len(paid)):
            paid.append(("US", Decimal("0")))
        for country, amount in paid:
            env = '{"country_code":"%s","event_revenue_usd":%s}' % (country, amount)
            rows.append(("af_ad_view", d, None, d, None, "1.0", env))
    return decode_app_events(spark.createDataFrame(rows, APP_EVENTS))


def test_daily_report_sample(spark):
    app = daily_events(spark)
    start, end = dt.date(2026, 7, 16), dt.date(2026, 7, 23)
    d1 = {str(r["day"]): (r["installs"], r["revenue"], r["arpu"]) for r in DY.daily_revenue_arpu(app, start, end).collect()}
    assert d1["2026-07-16"] == (122, 21.29, 0.1745)
    assert d1["2026-07-22"] == (154, 15.21, 0.0988)
    s = DY.period_summary(app, start, end).first()
    assert (s["installs"], s["revenue"], s["arpu"]) == (689, 127.05, 0.18)
    dod = DY.revenue_day_over_day(app, dt.date(2026, 7, 23)).first()
    assert (dod["change_pct"], dod["direction"]) == (54.1, "up")
    share = [(r["country"], r["share_pct"]) for r in DY.country_revenue_share(app, start, end).collect()]
    assert share == [("JP", 89.1), ("ID", 10.9), ("BR", 0.0), ("SG", 0.0), ("RO", 0.0)]
    assert [r["country"] for r in DY.top_countries(app, start, end).collect()] == ["JP", "ID", "BR"]
    detail = DY.daily_detail(app, start, end).collect()
    assert [str(r["day"]) for r in detail][0] == "2026-07-22"
    assert (detail[0]["dau"], detail[0]["impressions"]) == (206, 733)
    snap = DY.yesterday_snapshot(app, dt.date(2026, 7, 23)).first()
    assert (snap["dau"], snap["installs"], snap["revenue"], snap["arpu"]) == (206, 154, 15.21, 0.0988)


def test_days_from_either_clock_and_tiny_revenue(spark):
    rows = [("lf_register", dt.datetime(2026, 7, 2, 8), dt.datetime(2026, 7, 1, 8), dt.datetime(2026, 7, 2, 8),
             "u1", "1.0", "{}"),
            ("af_ad_view", dt.datetime(2026, 7, 3, 8), None, dt.datetime(2026, 7, 3, 8), None, "1.0",
             '{"country_code":"KR","event_revenue_usd":"2.5E-3"}'),
            ("af_ad_view", dt.datetime(2026, 7, 3, 9), None, dt.datetime(2026, 7, 3, 9), None, "1.0",
             '{"country_code":"NZ","event_revenue_usd":0.00004}'),
            ("af_ad_view", dt.datetime(2026, 7, 3, 9), None, dt.datetime(2026, 7, 3, 9), None, "1.0",
             '{"country_code":"NZ","event_revenue_usd":"n/a"}')]
    app = decode_app_events(spark.createDataFrame(rows, APP_EVENTS))
    d1 = [(str(r["day"]), r["installs"], r["revenue"], r["arpu"]) for r in DY.daily_revenue_arpu(app).collect()]
    assert d1 == [("2026-07-01", 1, 0.0, 0.0), ("2026-07-03", 0, 0.0025, 0.0)]
    assert [r["country"] for r in DY.country_revenue(app).collect()] == ["KR"]
    empty = DY.yesterday_snapshot(app, dt.date(2030, 1, 1)).collect()
    assert len(empty) == 1 and empty[0]["dau"] == 0 and empty[0]["arpu"] == 0.0
