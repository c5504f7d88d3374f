"""Bounded-error estimates against brute force, and the risk model on held-out days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators.sketches import heavy_hitters
from adpulse.plans import common, daily, delivery, estimates, risk


def check_heavy_hitters(df, key, share):
    exact = {r[key]: r["n"] for r in df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r[key]: r["estimate"] for r in heavy_hitters(df, key, share).collect()}
    for k, c in exact.items():
        if c >= share * n:
            assert k in got, (k, c)
        if c < share * n / 2:
            assert k not in got, (k, c)
    for k, est in got.items():
        assert exact[k] - share * n / 2 <= est <= exact[k]
    return got


def test_heavy_hitters_on_skewed_keys(spark):
    # A made-up key column: one key holds a third of the rows, a long tail holds the rest.
    df = spark.range(60000).repartition(7).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 11 == 0, F.lit(None))
         .otherwise((F.col("id") % 997).cast("string")).alias("k"))
    got = check_heavy_hitters(df, "k", 0.01)
    assert "hot" in got and None in got


def test_top_failing_models_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        ev = common.ad_events(spark, os.path.join(data_root, folder))
        failed = delivery.failed_loads(ev)
        check_heavy_hitters(failed, "device_model", 0.01)
        out = estimates.approx_top_failing_models(ev).collect()
        assert out == sorted(out, key=lambda r: (-r["failures"], r["device_model"] or ""))


def within(est, exact, rel):
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_counts(spark, data_root, folder):
    app = common.app_events(spark, os.path.join(data_root, folder))
    exact = {r["day"]: r for r in daily.daily_active_users(app).collect()}
    approx = {r["day"]: r for r in estimates.approx_daily_active_users(app).collect()}
    assert exact.keys() == approx.keys()
    for col in ("dau", "registrations"):
        close = sum(within(approx[d][col], exact[d][col], 0.05) for d in exact)
        assert close >= 0.95 * len(exact)
        assert all(within(approx[d][col], exact[d][col], 0.15) for d in exact)
        assert all((approx[d][col] == 0) == (exact[d][col] == 0) for d in exact)
    assert all(approx[d]["impressions"] == exact[d]["impressions"] for d in exact)
    ev = common.ad_events(spark, os.path.join(data_root, folder))
    ex = {(r["placement_label"], r["reason"]): r["users"] for r in delivery.placement_affected_users(ev).collect()}
    ap = {(r["placement_label"], r["reason"]): r["users"] for r in estimates.approx_placement_affected_users(ev).collect()}
    assert ex.keys() == ap.keys()
    assert sum(within(ap[k], ex[k], 0.05) for k in ex) >= 0.95 * len(ex)
    assert all(within(ap[k], ex[k], 0.15) and ((ap[k] == 0) == (ex[k] == 0)) for k in ex)


def test_risk_model_beats_global_rate_on_later_days(spark, data_root):
    ev = common.ad_events(spark, os.path.join(data_root, "sf0.01"))
    r = risk.holdout_evaluation(ev, dt.date(2026, 7, 15)).first()
    assert r["rows"] > 1000
    assert r["model_log_loss"] < r["baseline_log_loss"] - 0.01


def test_risk_model_smooths_rare_combinations(spark, data_root):
    ev = common.ad_events(spark, os.path.join(data_root, "sf0.01"))
    model = risk.load_failure_risk_model(ev)
    rows = model.collect()
    assert all(0.0 < r["failure_prob"] < 1.0 for r in rows)
    loads = risk.labelled_loads(ev)
    assert sum(r["loads"] for r in rows) == loads.count()
    assert rows[0]["risk"] == "high"
