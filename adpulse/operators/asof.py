"""As-of lookup: what was in force for a key at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def as_of(rows: DataFrame, marks: DataFrame, key: str, at: str, value: Column, name: str, width: int = DAY) -> DataFrame:
    """Add ``name``: the ``value`` of the key's latest mark at or before the row's time, null if there is none.

    Both tables have the columns ``key`` and ``at``, whole numbers that grow with time
    (negate them to look ahead). Of marks at one time the greatest value counts, null the
    least. Rows and marks are sorted together, each key in slices of ``width``, and what a slice ends with is
    handed on; so a key with a large part of all rows is spread over many tasks. Rows with
    a null key get null.
    """
    slot = F.floor(F.col(at) / width)
    mark = F.struct(F.col(at).alias("at"), value.isNotNull().alias("known"), value.alias("value"))
    own = F.struct(*[F.col(column) for column in rows.columns])
    marked = marks.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at"), slot.alias("_slot"), mark.alias("_mark"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), slot.alias("_slot"), own.alias("_row"))
    both = asked.unionByName(marked, allowMissingColumns=True)

    slots = asked.where("_key is not null").select("_key", "_slot").distinct().unionByName(
        marked.groupBy("_key", "_slot").agg(F.max("_mark").alias("_mark")), allowMissingColumns=True)
    slots = slots.groupBy("_key", "_slot").agg(F.max("_mark").alias("_mark"))
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("_key", "_slot", F.max("_mark").over(before).alias("_earlier"))

    # Rows without a key look nothing up; their time spreads them.
    spread = F.when(F.col("_key").isNull(), F.col("_at"))
    so_far = Window.partitionBy("_key", "_slot", spread).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("_here", F.max("_mark").over(so_far)).where("_row is not null")
    both = both.join(slots, ["_key", "_slot"], "left")
    return both.select("_row.*", F.coalesce("_here", "_earlier").getField("value").alias(name))
