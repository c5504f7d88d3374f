"""Failure-probability model for ad loads by device context.

Each (device model, OS version, network, app version) combination gets a
smoothed probability that an ad load fails: empirical Bayes with back-off,
where every level's rate is pulled toward its parent level's rate by a prior
of ``strength`` pseudo-loads (global -> model -> model+OS -> model+OS+network ->
full combination). Rare combinations therefore inherit their parent's rate
instead of a noisy 0% or 100%. Training is a handful of grouped aggregations
and equi-joins of aggregated tables; scoring is one join on the combination
keys, and combinations that training never saw get the global rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.predicates import in_period
from adpulse.functions.text import network_type
from adpulse.operators.aggregate import with_scalars
from adpulse.plans.common import ad_events

LEVELS = [
    ["device_model"],
    ["device_model", "os_version"],
    ["device_model", "os_version", "network"],
    ["device_model", "os_version", "network", "app_version"],
]
KEYS = LEVELS[-1]


def labelled_loads(events: DataFrame, start=None, end=None) -> DataFrame:
    """Loads with a known outcome, with the network type and a 0/1 failure label."""
    loads = in_period(events, "event_time", start, end).where(
        (F.col("event_name") == "ad_load") & F.col("outcome").isNotNull())
    return loads.select("day", "device_model", "os_version", network_type("wifi").alias("network"), "app_version",
                        (F.col("outcome") == "failed").cast("int").alias("failed"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where null matches null (an unknown model is its own group)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def train_failure_model(loads: DataFrame, strength: float = 20.0) -> DataFrame:
    """One row per combination: loads, failures and the smoothed failure probability.

    Also carries ``lift`` (probability over the global rate) and a risk band.
    """
    from adpulse.session import checkpoint_root

    checkpoint_root(loads.sparkSession)
    # The finest counts feed every level; checkpointing them (to the shared
    # checkpoint folder) scans the log once and keeps the level joins short.
    finest = loads.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("failed").alias("f")).checkpoint()
    glob = finest.agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    glob = glob.select(F.when(F.col("n") > 0, F.col("f") / F.col("n")).otherwise(F.lit(0.0)).alias("p_global"))
    prev = None
    for i, keys in enumerate(LEVELS):
        g = finest.groupBy(*keys).agg(F.sum("n").alias(f"n{i}"), F.sum("f").alias(f"f{i}"))
        if prev is None:
            g = with_scalars(g, glob).withColumn("_parent", F.col("p_global"))
        else:
            parent_keys = LEVELS[i - 1]
            g = _null_safe_join(g, prev.select(*parent_keys, F.col(f"p{i - 1}").alias("_parent"), "p_global"),
                                parent_keys)
        g = g.withColumn(f"p{i}", (F.col(f"f{i}") + F.lit(strength) * F.col("_parent")) /
                         (F.col(f"n{i}") + F.lit(strength))).drop("_parent")
        prev = g
    last = len(LEVELS) - 1
    model = prev.select(*KEYS, F.col(f"n{last}").alias("loads"), F.col(f"f{last}").cast("long").alias("load_failed"),
                        F.col(f"p{last}").alias("failure_prob"), "p_global")
    lift = F.when(F.col("p_global") > 0, F.col("failure_prob") / F.col("p_global"))
    band = F.when(lift >= 1.5, "high").when(lift >= 1.1, "elevated").otherwise("normal")
    return model.select(*KEYS, "loads", "load_failed", F.round("failure_prob", 6).alias("failure_prob"),
                        F.round(lift, 4).alias("lift"), band.alias("risk"))


def score_loads(loads: DataFrame, model: DataFrame, fallback: float) -> DataFrame:
    """Attach each load's predicted failure probability (``fallback`` for unseen combinations)."""
    scored = _null_safe_join(loads, model.select(*KEYS, "failure_prob"), KEYS)
    return scored.withColumn("failure_prob", F.coalesce(F.col("failure_prob"), F.lit(fallback)))


def log_loss(scored: DataFrame, prob: Column) -> DataFrame:
    p = F.least(F.greatest(prob, F.lit(1e-6)), F.lit(1 - 1e-6))
    ll = -(F.col("failed") * F.log(p) + (1 - F.col("failed")) * F.log(1 - p))
    return scored.agg(F.avg(ll).alias("log_loss"), F.count(F.lit(1)).alias("rows"))


def holdout_evaluation(events: DataFrame, cut: dt.date, strength: float = 20.0) -> DataFrame:
    """Train before ``cut``, score later loads; log loss of the model against the global rate."""
    loads = labelled_loads(events)
    train = loads.where(F.col("day") < F.lit(cut))
    test = loads.where(F.col("day") >= F.lit(cut))
    model = train_failure_model(train, strength)
    p_global = train.agg(F.avg("failed")).first()[0] or 0.0
    scored = score_loads(test, model, p_global)
    m = log_loss(scored, F.col("failure_prob")).withColumnRenamed("log_loss", "model_log_loss")
    b = log_loss(scored, F.lit(p_global)).select(F.col("log_loss").alias("baseline_log_loss"))
    return with_scalars(m, b)


def load_failure_risk_model(events: DataFrame, start=None, end=None, strength: float = 20.0) -> DataFrame:
    """The trained model over the period, riskiest combinations first."""
    model = train_failure_model(labelled_loads(events, start, end), strength)
    return model.orderBy(F.col("failure_prob").desc(), *[F.col(k).asc_nulls_first() for k in KEYS])


def run_load_failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_failure_risk_model(ad_events(spark, tables_dir, payload=False))
