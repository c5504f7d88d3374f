"""Hand-computed results of request linking, sessions, install cohorts and the daily card."""

import datetime as dt

import pytest

from adpulse.plans.daily import CardRefused, deliver_daily_card
from adpulse.plans.delivery import placement_latency
from adpulse.plans.requests import ad_request_journeys, impression_funnel, link_requests, reward_completion
from adpulse.sources.tables import AD_REQUESTS
from tests.helpers import ad_row, ads, app_row, apps, t


def second(n):
    return t(1) + dt.timedelta(seconds=n)


@pytest.fixture(scope="module")
def requests(spark):
    # Request 1 ends in a reward that comes after the close, 2 is closed early, 3 never loads; made up for the test.
    rows = [(1, "ad_request", second(0), None, "grid", None), (1, "ad_load", second(1), "u1", None, "success"),
            (1, "ad_show", second(4), "u2", "late", "success"), (1, "ad_show", second(4), "u2", "late", "success"),
            (1, "ad_close", second(9), "u1", "grid", None), (1, "ad_reward", second(10), "u1", "grid", None),
            (2, "ad_load", second(2), "u3", "grid", "success"), (2, "ad_show", second(4), "u3", "grid", "success"),
            (2, "ad_reward", second(3), "u3", "grid", None), (2, "ad_click", second(5), "u3", "grid", None),
            (2, "ad_close", second(6), "u3", "grid", None),
            (3, "ad_load", second(2), None, None, "failed"), (None, "ad_load", second(2), "u4", "grid", "success"),
            (4, "AD_LOAD", second(2), "u4", "grid", "success")]
    return spark.createDataFrame(rows, AD_REQUESTS)


def test_requests_are_linked_and_the_rest_is_set_apart(spark, requests, workdir):
    first, _, third = ad_request_journeys(requests, workdir).collect()
    assert (first["user_id"], first["placement"], first["shown_at"], first["outcome"]) == ("u1", "grid", second(4), "shown")
    assert (third["request_id"], third["user_id"], third["outcome"]) == (3, None, "not_loaded")
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 2
    assert ad_request_journeys(requests.limit(0), f"{workdir}/none").count() == 0


def test_funnel_and_rewards_per_placement(requests):
    journeys = link_requests(requests)
    assert [tuple(x) for x in impression_funnel(journeys).collect()] == [
        ("grid", 2, 2, 2, 1, 100.0, 100.0, 50.0, 2500.0), (None, 1, 0, 0, 0, 0.0, None, None, None)]
    # The reward of request 2 came before its show and does not count.
    assert [tuple(x) for x in reward_completion(journeys).collect()] == [("grid", 2, 1, 1, 0, 50.0)]


def test_latency_takes_whole_numbers_only(spark):
    values = [10, 20, 30, 40, "50", 7.5, None]
    rows = [ad_row("ad_load", t(1), payload={"placement": "grid", "latency_ms": x}, sdk_version="1") for x in values]
    assert tuple(placement_latency(ads(spark, rows)).first()) == ("grid", "1", 7, 4, 20, 40, 40, 40)


def test_card_reaches_the_sender_as_one_message(spark):
    app = apps(spark, [app_row("af_ad_view", t(day), user="u", country_code="US", event_revenue_usd=money) for day, money in ((1, 2), (2, 3.005))])
    sent = []
    deliver_daily_card(app, dt.date(2026, 7, 3), sent.append)
    assert sent == [[
        "**2026年07月02日**\n🆕 新增安装：**0** 人\n💰 广告收入：**$3.01** 🟢 环比 +50.3%\n📊 ARPU：**$0.00**\n👥 DAU（参考）：**1**",
        "**📈 逐日趋势**\n 07/02: 安装 **0**人 收入 **$3.01** ARPU **$0.00**\n 07/01: 安装 **0**人 收入 **$2.00** ARPU **$0.00**",
        "**🌏 国家收入 Top 3**\n • **US**: $5.01"]]
    blocks = deliver_daily_card(app.limit(0), dt.date(2026, 7, 3)).collect()
    assert [x["text"] for x in blocks[1:]] == ["**📈 逐日趋势**\n", "**🌏 国家收入 Top 3**\n"]
    with pytest.raises(CardRefused):
        deliver_daily_card(app, dt.date(2026, 7, 3), lambda blocks: False)
