"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import scratch_path


def written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared scratch folder and read them back, which cuts the lineage."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches; takes columns a and b, returns node and label.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to the smallest node it sees, then its smaller ones and itself.
    Chains shorten by a constant factor each time, so few rounds suffice, and no
    step gathers the neighbours of a node.
    """
    links = written(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(least, "a").select(F.greatest("b", "_least").alias("a"), F.col("_least").alias("b")).union(
            least.select("a", F.col("_least").alias("b"))).where("a <> b").distinct()
        links = written(spark, small, "links")
        last, state = state, tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == last:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
