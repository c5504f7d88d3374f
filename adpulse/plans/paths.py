"""The usual sequences of ad events before an ad is closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clock import wall_micros
from adpulse.operators.asof import as_of
from adpulse.plans.requests import EVENT_KINDS
from adpulse.session import scratch_path
from adpulse.sources.tables import read_table


def close_paths(events: DataFrame) -> DataFrame:
    """Distinct paths and the number of closes they lead to (``closes``).

    A path lists, in order of time, the sets of steps that a user took at one time,
    between a close and the one before it. Repeated rows change nothing.
    """
    known = events.where(F.col("event_name").isin(*EVENT_KINDS) & F.col("request_id").isNotNull() & F.col("user_id").isNotNull())
    step = F.concat("event_name", F.when(F.col("result") == "failed", ":failed").otherwise(""))
    steps = known.select("user_id", wall_micros(F.col("event_time")).alias("at"), step.alias("step"), (F.col("event_name") == "ad_close").alias("closes"))
    closes = steps.where("closes").select("user_id", "at").distinct()
    # Looking ahead is looking back on a clock that runs backwards. A step at the time of a close belongs to no path.
    times = steps.where("not closes").groupBy("user_id", "at").agg(F.array_sort(F.collect_set("step")).alias("steps"))
    times = times.join(closes, ["user_id", "at"], "left_anti").withColumn("at", -F.col("at"))
    found = as_of(times, closes.withColumn("at", -F.col("at")), "user_id", "at", -F.col("at"), "close")
    paths = found.where("close is not null").groupBy("user_id", "close").agg(F.array_sort(F.collect_list(F.struct((-F.col("at")).alias("at"), "steps")))["steps"].alias("path"))
    empty = closes.join(paths.select("user_id", F.col("close").alias("at")), ["user_id", "at"], "left_anti").select(F.array().cast("array<array<string>>").alias("path"))
    return paths.select("path").unionByName(empty).groupBy("path").agg(F.count(F.lit(1)).alias("closes"))


def _contains(path: Column, sequence: Column) -> Column:
    """Whether the steps of a sequence occur in order at ever later times; taking each as early as possible loses none."""
    done = F.aggregate(path, F.lit(0), lambda place, steps: place + F.coalesce(F.array_contains(steps, F.get(sequence, place)), F.lit(False)).cast("int"))
    return done == F.size(sequence)


def paths_before_close(events: DataFrame, out_dir: str, min_support: float = 0.05) -> DataFrame:
    """Sequences of steps that at least ``min_support`` of all closes' paths contain.

    Longer sequences are built from frequent ones only, a step at a time: each part of a
    frequent sequence is as frequent. Equal paths are counted once.
    """
    spark = events.sparkSession
    close_paths(events).write.mode("overwrite").parquet(f"{out_dir}/paths")
    paths = spark.read.schema("path array<array<string>>, closes long").parquet(f"{out_dir}/paths")
    total = paths.agg(F.coalesce(F.sum("closes"), F.lit(0))).first()[0]
    single = paths.select("closes", F.explode(F.array_distinct(F.flatten("path"))).alias("step")).groupBy("step").agg(F.sum("closes").alias("n"))
    # At most 1 / min_support steps of one path can be frequent on their own; event kinds are few anyway.
    found = {(row["step"],): row["n"] for row in single.collect() if row["n"] >= min_support * total}
    steps, longest = sorted(step for step, in found), list(found)
    while longest:
        tried = [(*sequence, step) for sequence in longest for step in steps if (*sequence[1:], step) in found]
        if not tried:
            break
        asked = F.array(*[F.array(*map(F.lit, sequence)) for sequence in tried])
        counts = paths.select("path", "closes", F.explode(asked).alias("sequence")).where(_contains(F.col("path"), F.col("sequence"))).groupBy("sequence").agg(F.sum("closes").alias("n"))
        longer = {tuple(row["sequence"]): row["n"] for row in counts.collect() if row["n"] >= min_support * total}
        found |= longer
        longest = list(longer)
    rows = [(" > ".join(sequence), len(sequence), count, 100 * count / total) for sequence, count in found.items()]
    return spark.createDataFrame(rows, "sequence string, steps int, closes long, support_pct double").orderBy(F.col("closes").desc(), "sequence")


def run_paths_before_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths_before_close(read_table(spark, tables_dir, "ad_requests"), scratch_path(spark, "close-paths"))
