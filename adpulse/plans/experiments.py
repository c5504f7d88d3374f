"""Tests of whether a difference is more than chance: onboarding cohorts and SDK releases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.aggregate import with_scalars
from adpulse.operators.joins import with_cohort
from adpulse.plans.common import ad_events, app_events
from adpulse.plans.delivery import latency_ms
from adpulse.functions.predicates import in_period
from adpulse.functions.text import network_type
from adpulse.plans.monetization import GUIDE_LAUNCH, guide_members, impressions

#: Devices of a block at most, roughly; each is drawn from within one task.
BLOCK_DEVICES = 100_000


def resampled_sums(values: DataFrame, group: str, key: str, value: str, resamples: int = 4000, seed: int = 1) -> DataFrame:
    """Sums of ``value`` over as many rows as each group has, drawn with replacement: a row per group and ``resample``.

    Rows are dealt to blocks by a hash of ``key``. How many draws fall into each block is
    drawn first, as one multinomial sample per resample; each block then draws that many
    of its own rows, which together is the same as drawing from the whole group. The same
    rows and seed give the same sums, however the table is split.
    """
    spark = values.sparkSession
    rows = values.select(F.col(group).alias("group"), F.col(value).cast("double").alias("value"), F.xxhash64(key).alias("place"))
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per group to compare
    blocks = max([row["n"] // BLOCK_DEVICES + 1 for row in sizes], default=1)
    rows = rows.withColumn("block", F.pmod("place", F.lit(blocks)))
    counts: dict[object, dict[int, int]] = {}
    for row in rows.groupBy("group", "block").agg(F.count(F.lit(1)).alias("n")).orderBy("group", "block").collect():
        counts.setdefault(row["group"], {})[row["block"]] = row["n"]
    plan = []
    for number, (name, own) in enumerate(counts.items()):
        share = np.array(list(own.values())) / sum(own.values())
        draws = np.random.default_rng([seed, number]).multinomial(sum(own.values()), share, resamples)
        plan += [(name, block, draws[:, place].tolist(), number) for place, block in enumerate(own)]
    kind = dict(rows.dtypes)
    plan = spark.createDataFrame(plan, f"group {kind['group']}, block long, draws array<long>, number long")

    def draw(own: pd.DataFrame, planned: pd.DataFrame) -> pd.DataFrame:
        pool = np.sort(own["value"].to_numpy())
        chance = np.random.default_rng([seed, int(planned["number"][0]), int(planned["block"][0]) + 1])
        sums = [pool[chance.integers(0, len(pool), count)].sum() for count in planned["draws"][0]]
        return pd.DataFrame({"group": planned["group"][0], "resample": np.arange(len(sums)), "total": sums})

    drawn = rows.groupBy("group", "block").cogroup(plan.groupBy("group", "block")).applyInPandas(draw, f"group {kind['group']}, resample long, total double")
    return drawn.groupBy(F.col("group").alias(group), "resample").agg(F.sum("total").alias("total"))


def cohort_significance(app: DataFrame, start=None, end=None, cohort_start=GUIDE_LAUNCH, country=None, media_source=None, seed: int = 1) -> DataFrame:
    """Revenue per device with and without the onboarding guide, and the 95 % bootstrap interval of the difference."""
    seen = impressions(app, start, end, country=country, media_source=media_source).where(F.col("device_id").isNotNull())
    devices = seen.groupBy("device_id").agg(F.sum("revenue").alias("revenue"))
    devices = with_cohort(devices, guide_members(app, cohort_start, end), "device_id", "guide")

    def over(flag: bool, value: Column) -> Column:
        return F.when(F.col("guide") == flag, value)

    told = devices.agg(*[F.count(over(flag, F.lit(1))).alias(f"{name}_devices") for flag, name in ((True, "guide"), (False, "other"))],
                       *[(F.sum(over(flag, F.col("revenue"))).cast("double") / F.count(over(flag, F.lit(1)))).alias(f"{name}_mean") for flag, name in ((True, "guide"), (False, "other"))])
    told = told.withColumn("difference", F.col("guide_mean") - F.col("other_mean"))
    sizes = devices.groupBy("guide").agg(F.count(F.lit(1)).alias("n"))
    sums = resampled_sums(devices, "guide", "device_id", "revenue", seed=seed).join(sizes, "guide")
    means = sums.groupBy("resample").agg(F.sum(F.when(F.col("guide"), 1).otherwise(-1) * F.col("total") / F.col("n")).alias("apart"))
    bounds = means.agg(F.percentile("apart", F.array(F.lit(0.025), F.lit(0.975))).alias("_ci"))
    rows = with_scalars(told, bounds)
    enough = F.least("guide_devices", "other_devices") >= 2
    rows = rows.withColumns({"ci_low": F.when(enough, F.col("_ci")[0]), "ci_high": F.when(enough, F.col("_ci")[1])}).drop("_ci")
    return rows.withColumn("significant", ~F.lit(0.0).between(F.col("ci_low"), F.col("ci_high")))


def rank_test(counts: DataFrame, comparison: str, strata: list[str], value: str, new: str, old: str) -> DataFrame:
    """Stratified rank test of whether the new rows' values are greater, from counts of distinct values.

    ``counts`` has a row per comparison, stratum and value with its ``new`` and ``old``
    rows. Only distinct values are sorted, however many rows there are. Per comparison:
    the rows in strata that have both, the share of pairs in which the new one is greater
    (ties half) weighted by stratum, and the standardised score ``z``.
    """
    m, n, both = F.col("m"), F.col("n"), F.col("m") + F.col("n")
    stratum = [comparison, *strata]
    below = Window.partitionBy(*stratum).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    tied = (F.col(new) + F.col(old)).cast("double")
    ranked = counts.withColumn("_wins", F.col(new).cast("double") * (F.coalesce(F.sum(old).over(below), F.lit(0)) + F.col(old) / 2))
    sums = ranked.groupBy(*stratum).agg(F.sum(new).cast("double").alias("m"), F.sum(old).cast("double").alias("n"), F.sum("_wins").alias("u"), F.sum(tied * tied * tied - tied).alias("ties"))
    spread = m * n / 12 * (both + 1 - F.col("ties") / (both * (both - 1)))
    met = (m > 0) & (n > 0)
    return sums.groupBy(comparison).agg(
        F.coalesce(F.sum(F.when(met, m)), F.lit(0)).cast("long").alias("new_rows"), F.coalesce(F.sum(F.when(met, n)), F.lit(0)).cast("long").alias("old_rows"),
        (100 * F.sum(F.when(met, F.col("u") / (both + 1))) / F.sum(F.when(met, m * n / (both + 1)))).alias("greater_pct"),
        F.try_divide(F.sum(F.when(met, (F.col("u") - m * n / 2) / (both + 1))), F.sqrt(F.sum(F.when(met, spread / (both + 1) / (both + 1))))).alias("z"))


VERSION = r"^(0|[1-9]\d{0,3})\.(0|[1-9]\d{0,3})\.(0|[1-9]\d{0,3})\z"


def sdk_latency_change(events: DataFrame, start=None, end=None) -> DataFrame:
    """Whether each SDK version loads ads more slowly than the one before it, at equal placement and network."""
    loads = in_period(events, "event_time", start, end).where((F.col("event_name") == "ad_load") & F.col("sdk_version").rlike(VERSION))
    loads = loads.select("sdk_version", "placement", network_type("wifi").alias("network"), latency_ms().alias("ms")).where("ms is not null")
    counts = loads.groupBy("sdk_version", "placement", "network", "ms").agg(F.count(F.lit(1)).alias("rows"))
    # Versions are few, so they are put in order in one task.
    order = Window.partitionBy().orderBy(F.split("sdk_version", r"\.").cast("array<int>"))
    versions = counts.select("sdk_version").distinct().select("sdk_version", F.lag("sdk_version").over(order).alias("before"), F.lead("sdk_version").over(order).alias("after"))
    # Each version is the new one against the version before it, and the old one against that after it.
    pairs = versions.select("sdk_version", F.explode(F.array(
        F.when(F.col("before").isNotNull(), F.struct(F.col("sdk_version").alias("new_version"), F.col("before").alias("old_version"), F.lit(1).alias("is_new"))),
        F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("new_version"), F.col("sdk_version").alias("old_version"), F.lit(0).alias("is_new"))))).alias("pair"))
    rows = counts.join(pairs.where("pair is not null").select("sdk_version", "pair.*"), "sdk_version").withColumn("pair", F.struct("new_version", "old_version"))
    rows = rows.groupBy("pair", "placement", "network", "ms").agg(F.sum(F.col("rows") * F.col("is_new")).alias("new"), F.sum(F.col("rows") * (1 - F.col("is_new"))).alias("old"))
    found = rank_test(rows, "pair", ["placement", "network"], "ms", "new", "old")
    return found.select("pair.new_version", "pair.old_version", F.col("new_rows").alias("new_loads"), F.col("old_rows").alias("old_loads"),
                        F.col("greater_pct").alias("slower_pct"), "z", (F.col("z") >= 1.645).alias("slower")).orderBy(F.split("new_version", r"\.").cast("array<int>"))


def run_cohort_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_significance(app_events(spark, tables_dir))


def run_sdk_latency_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk_latency_change(ad_events(spark, tables_dir))
