"""Tests of significance, causes, change points, forecasts and paths against plain definitions on small logs."""

import datetime as dt
import math
import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.operators.asof import as_of
from adpulse.plans.causes import best_cuts, failure_change_points, failure_rise_causes
from adpulse.plans.estimates import active_users_between, add_daily_users
from adpulse.plans.experiments import cohort_significance, rank_test, resampled_sums
from adpulse.plans.exposure import impression_fatigue
from adpulse.plans.paths import paths_before_close
from adpulse.sources.tables import AD_REQUESTS
from adpulse.streaming import jobs
from tests.helpers import ad_row, ads, app_row, apps, t


def test_as_of_equals_a_nested_loop(spark):
    chance = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(chance.choice(keys), chance.randrange(-40, 40), x) for x in range(300)]
    marks = [(chance.choice(keys), chance.randrange(-40, 40), chance.choice(["x", "y", "", None])) for _ in range(60)]
    found = as_of(spark.createDataFrame(rows, "k string, at long, x long"), spark.createDataFrame(marks, "k string, at long, v string"), "k", "at", F.col("v"), "got", width=7)
    assert found.columns == ["k", "at", "x", "got"]
    for row in found.collect():
        before = [(at, value is not None, value or "") for key, at, value in marks if key == row["k"] is not None and at <= row["at"]]
        _, known, value = max(before, default=(0, False, ""))
        assert row["got"] == (value if known else None)
    assert found.count() == len(rows)


def test_rank_test_equals_all_pairs(spark):
    chance = random.Random(4)
    loads = [(chance.choice("pq"), chance.randrange(6), chance.random() < 0.4) for _ in range(60)] + [("only new", 1, True)]
    counts = spark.createDataFrame(loads, "s string, v int, new boolean").groupBy(F.lit("c").alias("c"), "s", "v").agg(F.count_if("new").alias("new"), F.count_if(~F.col("new")).alias("old"))
    row = rank_test(counts, "c", ["s"], "v", "new", "old").first()
    score = weight = spread = 0.0
    for stratum in "pq":
        new, old = ([v for s, v, n in loads if s == stratum and n == side] for side in (True, False))
        m, n, wins = len(new), len(old), sum((x > y) + (x == y) / 2 for x, y in product(new, old))
        ties = sum(c ** 3 - c for c in (sum(v == x for x in new + old) for v in range(6)))
        score += wins / (m + n + 1)
        weight += m * n / (m + n + 1)
        spread += m * n / 12 * (m + n + 1 - ties / (m + n) / (m + n - 1)) / (m + n + 1) ** 2
    assert row["new_rows"] + row["old_rows"] == 60
    assert row["greater_pct"] == pytest.approx(100 * score / weight) and row["z"] == pytest.approx((score - weight / 2) / math.sqrt(spread))


def test_resampling_has_the_spread_of_a_plain_bootstrap(spark, monkeypatch):
    monkeypatch.setattr("adpulse.plans.experiments.BLOCK_DEVICES", 20)  # several blocks
    values = [float(x * x % 37) for x in range(90)]
    rows = spark.createDataFrame([("g", str(x), v) for x, v in enumerate(values)], "g string, id string, v double")
    sums = np.array([row["total"] for row in resampled_sums(rows, "g", "id", "v").orderBy("resample").collect()])
    again = np.array([row["total"] for row in resampled_sums(rows.repartition(7), "g", "id", "v").orderBy("resample").collect()])
    plain = np.random.default_rng(9).choice(values, (20000, 90)).sum(axis=1)
    assert len(sums) == 4000 and np.allclose(sums, again)
    for share in (0.025, 0.5, 0.975):
        assert abs((plain < np.quantile(sums, share)).mean() - share) < 0.01 + 0.02 * (share == 0.5)


def test_significance_needs_two_devices_in_each_cohort(spark):
    guide = [app_row("o_config", t(26), device_id=f"g{x}", payload={"guide_screen_1": True}) for x in range(3)]
    early = [app_row("o_config", t(24), device_id="o1", payload={"guide_screen_1": True})]
    seen = [app_row("ad_view", t(27), device_id=f"{side}{x}", event_revenue_usd=1 + x / 10 if side == "g" else x / 10) for side in "go" for x in range(3)]
    row = cohort_significance(apps(spark, guide + early + seen + [app_row("ad_view", t(27), event_revenue_usd=99)])).first()
    assert (row["guide_devices"], row["other_devices"], row["significant"]) == (3, 3, True)
    assert row["difference"] == pytest.approx(1.0) and 0.8 <= row["ci_low"] < 1 < row["ci_high"] <= 1.2
    row = cohort_significance(apps(spark, seen)).first()
    assert (row["guide_devices"], row["guide_mean"], row["ci_low"], row["significant"]) == (0, None, None, None)
    assert cohort_significance(apps(spark, seen).limit(0)).first()["other_devices"] == 0


def cost(loads, failed, cuts):
    total, edges = 3 * math.log(len(loads)) * len(cuts), [0, *cuts, len(loads)]
    for low, high in zip(edges, edges[1:]):
        n, k = sum(loads[low:high]), sum(failed[low:high])
        total -= 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)
    return total


def test_cuts_equal_full_enumeration():
    chance = random.Random(6)
    for days in [1, 2, *[8] * 40]:
        loads = [chance.choice([1, 10, 200]) for _ in range(days)]
        failed = [round(n * chance.choice([0, 0.1, 0.1, 0.5, 1])) for n in loads]
        every = [list(cuts) for size in range(days) for cuts in combinations(range(1, days), size)]
        least = min(cost(loads, failed, cuts) for cuts in every)
        best = min((len(cuts), cuts) for cuts in every if cost(loads, failed, cuts) <= least + 1e-9)
        assert best_cuts(np.array(loads), np.array(failed)) == best[1]


def test_planted_change_and_its_cause_are_found(spark):
    def load(day, failed, **context):
        return ad_row("ad_load", t(day), payload={"result": "failed" if failed else "success"}, os_version="9", **context)

    # From the eighth on, model A fails on carrier X only; made up for the test.
    rows = [load(day, day >= 8 and (model, carrier) == ("A", "X") and x < 8, device_model=model, carrier=carrier, wifi=True)
            for day in range(1, 15) for model in "ABCDE" for carrier in "XYZVW" for x in range(12)]
    found = failure_rise_causes(ads(spark, rows)).collect()
    assert {row["dimensions"] for row in found} == {"device_model", "carrier"}  # each rose by 13 points by itself
    assert failure_rise_causes(ads(spark, rows).limit(0)).count() == 0
    pair = failure_rise_causes(ads(spark, rows), min_loads=80).first()
    assert (pair["loads_before"], pair["failed_before"], pair["loads_after"], pair["failed_after"]) == (420, 0, 420, 56)
    runs = failure_change_points(ads(spark, rows)).where("dimension = 'device_model' and value = 'A'").collect()
    assert [(row["run"], row["first_day"].day, row["last_day"].day, row["load_failed"]) for row in runs] == [(1, 1, 7, 0), (2, 8, 14, 56)]


def test_impressions_at_one_time_share_a_position(spark):
    rows = [app_row("ad_view", time, device_id="d", event_revenue_usd=1) for time in (t(1, 9), t(1, 9), t(1, 10), t(2, 9))] + [app_row("ad_view", t(1), event_revenue_usd=1)]
    assert [tuple(row) for row in impression_fatigue(apps(spark, rows)).collect()] == [(1, 3, 1, 3.0, 1000.0), (3, 1, 1, 1.0, 1000.0)]


def test_late_users_join_their_day_without_a_rewrite(spark, workdir):
    users = [app_row("page_view", t(day), user=f"u{x}") for day in (1, 2) for x in range(day, day + 5)] + [app_row("page_view", t(4))]
    for rows in (users, [app_row("page_view", t(1), user="late")], [app_row("page_view", t(1), user="late")]):
        add_daily_users(apps(spark, rows), f"{workdir}/users")
    periods = spark.createDataFrame([(dt.date(2026, 7, a), dt.date(2026, 7, b)) for a, b in ((1, 1), (1, 2), (2, 4), (4, 4), (9, 9))], "first_day date, last_day date")
    found = active_users_between(spark, f"{workdir}/users", periods).orderBy("first_day", "last_day")
    assert [row["active_users"] for row in found.collect()] == [6, 7, 5, 0, 0]


def plain_paths(rows, support):
    """Frequent sequences by trying every subsequence of every path."""
    known = {(user, at, name + (":failed" if result == "failed" else "")) for request, name, at, user, _, result in rows if request and user}
    closes, counts = sorted({(user, at) for user, at, step in known if step.startswith("ad_close")}), {}
    for user, at in closes:
        earlier = max((x for name, x in closes if name == user and x < at), default=dt.datetime.min)
        path = sorted((x, step) for name, x, step in known if name == user and earlier < x < at and not step.startswith("ad_close"))
        own = {tuple(step for _, step in some) for size in range(1, len(path) + 1) for some in combinations(path, size) if all(a[0] < b[0] for a, b in zip(some, some[1:]))}
        for sequence in own:
            counts[sequence] = counts.get(sequence, 0) + 1
    return {" > ".join(sequence): n for sequence, n in counts.items() if n >= support * len(closes)}


def test_paths_equal_brute_force(spark, workdir):
    chance = random.Random(8)
    kinds = ["ad_request", "ad_load", "ad_load", "ad_show", "ad_close", "ad_reward"]
    rows = [(1, chance.choice(kinds), t(1 + x // 40, minute=x % 40 // 2), chance.choice(["u", "u", "v", None]), None, chance.choice(["failed", "success"])) for x in range(160)]
    events = spark.createDataFrame(rows + rows[:9], AD_REQUESTS)
    found = {row["sequence"]: row["closes"] for row in paths_before_close(events, workdir, 0.2).collect()}
    assert found == plain_paths(rows, 0.2)
    assert paths_before_close(events.limit(0), f"{workdir}/none").count() == 0


def test_request_journeys_follow_the_stream(spark, workdir):
    def arrive(number, *rows):
        events = [(request, name, t(1) + dt.timedelta(minutes=minute), "u", "grid", result) for request, name, minute, result in rows]
        spark.createDataFrame(events, AD_REQUESTS).coalesce(1).write.parquet(f"{workdir}/in/{number}")

    def stored():
        for query in jobs.start_ad_request_journeys(spark, f"{workdir}/in/*", f"{workdir}/out"):
            jobs.run_stream(query)
        table = {row["request_id"]: (row["outcome"], row["timed_out"]) for row in jobs.ad_request_journeys_table(spark, f"{workdir}/out").collect()}
        return table, {row["request_id"] for row in spark.read.parquet(f"{workdir}/out/journeys").collect()}

    arrive(1, (1, "ad_request", 0, None), (2, "ad_load", 1, "failed"), (3, "ad_request", 5, None), (4, "AD_LOAD", 5, None))
    assert stored() == ({1: ("not_loaded", True), 2: ("not_loaded", False), 3: ("not_loaded", True)}, {2})
    arrive(2, (5, "ad_load", 12, "success"))  # the clock passes the first request's time, which has no new event
    assert stored()[1] == {1, 2}
    arrive(3, (1, "ad_show", 2, "success"), (1, "ad_close", 9, None), (3, "ad_close", 16, None))  # late
    assert stored() == ({1: ("shown", False), 2: ("not_loaded", False), 3: ("not_loaded", True), 5: ("loaded", True)}, {1, 2, 3})
    assert stored()[0][1] == ("shown", False) and spark.read.parquet(f"{workdir}/out/quarantine").count() == 1
