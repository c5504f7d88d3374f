"""Where and when ad load failures rose: combinations of device context, and lasting changes over time."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.aggregate import breakdown, with_scalars
from adpulse.plans.common import ad_events
from adpulse.plans.delivery import DIMENSION_MIN_LOADS, failure_dimensions

MEASURES = ["loads_before", "failed_before", "loads_after", "failed_after"]


def _wide(name: str):
    return F.col(name).cast("decimal(18,0)")


def failure_rise_causes(events: DataFrame, min_loads: int = 50, days: int = 7) -> DataFrame:
    """The simplest combinations of device context whose failure rate rose by five points in the last ``days`` days.

    A combination needs ``min_loads`` loads before and after. If it has them, so has each
    of its parts: values that are too rare on their own are taken out first, which leaves
    few combinations to count. Those that still qualify without one or more of their
    conditions are explained by the rest and left out.
    """
    dimensions = failure_dimensions()
    names = list(dimensions)
    last = events.agg(F.max("day").alias("_last"))
    loads = with_scalars(events.where(F.col("event_name") == "ad_load").select("day", "outcome", *[value.alias(name) for name, value in dimensions.items()]), last)
    age = F.datediff("_last", "day")
    loads = loads.where(age < 2 * days).withColumn("_after", age < days)
    failed = F.col("outcome") == "failed"
    counts = loads.groupBy(*names).agg(F.count_if(~F.col("_after")).alias("loads_before"), F.count_if(~F.col("_after") & failed).alias("failed_before"),
                                       F.count_if("_after").alias("loads_after"), F.count_if(F.col("_after") & failed).alias("failed_after"))

    enough = (F.col("loads_before") >= min_loads) & (F.col("loads_after") >= min_loads)
    common = breakdown(counts, dimensions={name: F.col(name) for name in names}, aggs={name: F.sum(name) for name in MEASURES[::2]}).where(enough)
    common = common.groupBy("dimension").agg(F.collect_list(F.struct("value")).alias("values")).agg(F.map_from_entries(F.collect_list(F.struct("dimension", "values"))).alias("_common"))
    # Bit i of a mask tells whether the combination fixes dimension i.
    usable = reduce(lambda x, y: x.bitwiseOR(y), [F.when(F.array_contains(F.coalesce(F.col("_common")[name], F.array().cast("array<struct<value:string>>")), F.struct(F.col(name).alias("value"))), 1 << place).otherwise(0)
                                                  for place, name in enumerate(names)])
    masks = F.array(*map(F.lit, range(1, 1 << len(names))))
    counts = with_scalars(counts, common).withColumn("_usable", usable).drop("_common")
    parts = counts.withColumn("_mask", F.explode(F.filter(masks, lambda mask: mask.bitwiseAND(F.col("_usable")) == mask)))
    fixed = [F.when(F.col("_mask").bitwiseAND(1 << place) != 0, F.col(name)).alias(name) for place, name in enumerate(names)]
    parts = parts.select("_mask", *fixed, *MEASURES).groupBy("_mask", *names).agg(*[F.sum(name).alias(name) for name in MEASURES]).where(enough)
    rise = _wide("failed_after") * _wide("loads_before") - _wide("failed_before") * _wide("loads_after")
    found = parts.where(20 * rise >= _wide("loads_before") * _wide("loads_after"))

    values = F.array(*names)
    simpler = found.select(F.col("_mask").alias("_part"), values.alias("_values"))
    inner = F.filter(masks, lambda mask: (mask.bitwiseAND(F.col("_mask")) == mask) & (mask != F.col("_mask")))
    without = found.select("_mask", values.alias("_whole"), F.explode(inner).alias("_part"))
    without = without.withColumn("_values", F.transform("_whole", lambda value, place: F.when(F.getbit(F.col("_part"), place) != 0, value)))
    explained = without.join(simpler, ["_part", "_values"], "left_semi").select("_mask", F.col("_whole").alias("_all")).distinct()
    found = found.withColumn("_all", values).join(explained, ["_mask", "_all"], "left_anti")

    named = F.concat_ws("+", *[F.when(F.col("_mask").bitwiseAND(1 << place) != 0, name) for place, name in enumerate(names)])
    added = F.col("failed_after") - F.col("loads_after") * F.col("failed_before") / F.col("loads_before")
    return found.select(named.alias("dimensions"), *names, *MEASURES, added.alias("added_failures")).orderBy(
        F.col("added_failures").desc(), "dimensions", *[F.col(name).asc_nulls_first() for name in names])


def best_cuts(loads: np.ndarray, failed: np.ndarray) -> list[int]:
    """Where to cut a series of days so that runs of constant failure rates explain it at least cost.

    Each further run costs three times the logarithm of the series' length. Of equal
    costs the one with fewer cuts counts, then the one with the earlier first difference.
    """
    days = len(loads)
    total, bad = np.concatenate(([0], np.cumsum(loads))), np.concatenate(([0], np.cumsum(failed)))
    price = 3 * np.log(days)
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    costs = np.zeros(days + 1)
    for end in range(1, days + 1):
        n, k = (total[end] - total[:end]).astype(float), (bad[end] - bad[:end]).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            run = -2 * (np.where(k > 0, k * np.log(k / n), 0) + np.where(k < n, (n - k) * np.log((n - k) / n), 0))
        whole = costs[:end] + run + np.where(np.arange(end) > 0, price, 0)
        costs[end] = whole.min()
        ties = np.flatnonzero(whole <= costs[end] + 1e-9 * max(1.0, abs(costs[end])))
        best.append(min((len(best[start][2]) + (start > 0), best[start][2] + [int(start)] * (start > 0)) for start in ties.tolist()))
        best[-1] = (costs[end], *best[-1])
    return best[-1][2]


def failure_change_points(events: DataFrame, start=None, end=None, country=None) -> DataFrame:
    """Runs of days with a steady load failure rate, per device model, OS, network, carrier and version.

    Loads are counted per day first, so a series has at most a row per day.
    """
    from adpulse.plans.delivery import delivery_base

    loads = delivery_base(events, start, end, country).where(F.col("event_name") == "ad_load")
    days = breakdown(loads, failure_dimensions(), {"loads": F.count(F.lit(1)), "load_failed": F.count_if(F.col("outcome") == "failed")}, extra_keys=["day"])
    sizes = days.groupBy("dimension", "value").agg(F.sum("loads").alias("n"), F.array_sort(F.collect_list(F.struct("day", "loads", "load_failed"))).alias("days"))
    rare = reduce(lambda x, y: x | y, [(F.col("dimension") == name) & (F.col("n") < least) for name, least in DIMENSION_MIN_LOADS.items()])

    @F.pandas_udf("array<int>")
    def cuts(loads: pd.Series, failed: pd.Series) -> pd.Series:
        return pd.Series([best_cuts(np.asarray(x), np.asarray(y)) for x, y in zip(loads, failed)])

    series = sizes.where(~rare).withColumn("cuts", F.concat(F.array(F.lit(0)), cuts(F.col("days.loads"), F.col("days.load_failed"))))
    runs = series.select("dimension", "value", "days", "cuts", F.posexplode("cuts").alias("place", "first"))
    until = F.coalesce(F.get("cuts", F.col("place") + 1), F.size("days"))
    runs = runs.withColumn("own", F.slice("days", F.col("first") + 1, until - F.col("first")))

    def total(name: str):
        return F.aggregate(F.col(f"own.{name}"), F.lit(0).cast("long"), lambda x, y: x + y)

    rows = runs.select("dimension", "value", (F.col("place") + 1).alias("run"), F.element_at("own", 1)["day"].alias("first_day"), F.element_at("own", -1)["day"].alias("last_day"),
                       total("loads").alias("loads"), total("load_failed").alias("load_failed"))
    return rows.withColumn("failure_pct", 100 * F.col("load_failed") / F.col("loads")).orderBy("dimension", F.col("value").asc_nulls_first(), "run")


def run_failure_rise_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_rise_causes(ad_events(spark, tables_dir, payload=False))


def run_failure_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_change_points(ad_events(spark, tables_dir, payload=False))
