"""Latest row per key and change from the previous calendar day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_struct(order: Sequence[Column], payload: dict[str, Column]) -> Column:
    """A struct whose maximum is the wanted latest row.

    ``order`` lists the comparison keys, most significant first; each key is
    paired with a not-null flag so that nulls rank lowest on every key.
    """
    fields = []
    for i, key in enumerate(order):
        fields.append(key.isNotNull().alias(f"_k{i}n"))
        fields.append(key.alias(f"_k{i}"))
    fields += [expr.alias(name) for name, expr in payload.items()]
    return F.struct(*fields)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   payload: dict[str, Column]) -> DataFrame:
    """Newest row per key as ``max(struct(order..., payload...))``.

    This is an ordinary aggregation with map-side combine: a key that owns a
    large share of the rows is reduced inside each task before the shuffle, so
    no task ever holds all rows of one key (which a ``row_number`` window would).
    """
    best = df.groupBy(*keys).agg(F.max(latest_struct(order, payload)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{n}").alias(n) for n in payload])


def period_change(df: DataFrame, day: str, measure: str, by: Sequence[str] = (),
                  previous: str = "previous", days: int = 1) -> DataFrame:
    """Attach the measure of the same keys ``days`` calendar days earlier.

    ``df`` holds aggregated rows, one per key and day. The window's frame is
    exactly that earlier day, so a missing day yields null rather than the value
    of an older one. A row without a day has no earlier day.
    """
    earlier = Window.partitionBy(*by).orderBy(F.unix_date(F.col(day))).rangeBetween(-days, -days)
    return df.withColumn(previous, F.when(F.col(day).isNotNull(), F.max(measure).over(earlier)))
