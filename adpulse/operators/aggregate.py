"""Grouping operators: shares of a total, grand totals, long breakdowns,
entity histograms, fixed-list pivots, funnels and top-k."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach every column of ``one_row`` (exactly one row, such as a global
    aggregate) to each row of ``df``.

    The row is packed into one struct and evaluated once as a scalar subquery,
    so the plan has no join or cross product; Spark fails the query if
    ``one_row`` ever yields more than one row.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*[F.col(n) for n in names]).alias("_row")).scalar()
    return df.select("*", *[packed.getField(n).alias(n) for n in names])


def share_of_total(df: DataFrame, measures: dict[str, Column], by=None) -> DataFrame:
    """Attach totals of already-aggregated rows, as new columns.

    ``measures`` maps a new column name to an aggregate over ``df`` (for example
    ``{"total": F.sum("events")}``). Without ``by`` the totals are one global
    row, attached as a scalar subquery; with ``by`` they are windows over those
    keys, so ``df`` is computed once and rows with null keys share a total.
    """
    keys = _cols(by)
    if not keys:
        return with_scalars(df, df.agg(*[expr.alias(name) for name, expr in measures.items()]))
    return df.withColumns({name: expr.over(Window.partitionBy(*keys)) for name, expr in measures.items()})


def with_total(detail: DataFrame, key: str, total_label: str, sums: Sequence[str],
               flag: str | None = None) -> DataFrame:
    """Append one grand-total row summing ``sums``; other columns are null.

    The total is computed from the detail rows; with no detail rows there is no
    total row either. ``flag`` names a boolean column marking the total row.
    """
    total = detail.agg(*[F.sum(c).cast("long").alias(c) for c in sums],
                       F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).drop("_n")
    total = total.withColumn(key, F.lit(total_label))
    out_cols = [key] + list(sums)
    d = detail.select(out_cols)
    t = total.select(out_cols)
    if flag:
        d = d.withColumn(flag, F.lit(False))
        t = t.withColumn(flag, F.lit(True))
    return d.unionByName(t)


def breakdown(df: DataFrame, dimensions: dict[str, Column], aggs: dict[str, Column],
              extra_keys: Sequence[str] = (), min_rows: dict[str, Column] | None = None) -> DataFrame:
    """Several one-dimension groupings stacked into one long table.

    Each row of ``df`` is expanded into one ``(dimension, value)`` row per
    dimension (within the scan's own stage, before the partial aggregation), so
    the input is read once for all breakdowns. ``min_rows`` gives a per-dimension
    group predicate, such as a minimum size.
    """
    names = list(dimensions)
    structs = [F.struct(F.lit(n).alias("dimension"), dimensions[n].cast("string").alias("value"))
               for n in names]
    stacked = df.withColumn("_dv", F.explode(F.array(*structs)))
    stacked = stacked.select("*", F.col("_dv.dimension").alias("dimension"),
                             F.col("_dv.value").alias("value")).drop("_dv")
    grouped = stacked.groupBy("dimension", "value", *extra_keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    if min_rows:
        keep = None
        for dim, cond in min_rows.items():
            test = (F.col("dimension") != F.lit(dim)) | cond
            keep = test if keep is None else (keep & test)
        grouped = grouped.where(keep)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("dimension"))
    return grouped.withColumn("_dim_order", order.cast("int"))


def bucket_of(value: Column, edges: Sequence[tuple[str, int | None, int | None]]) -> tuple[Column, Column]:
    """Label and 1-based order of the first ``(label, low, high)`` range holding ``value``.

    Bounds are inclusive; ``None`` is open.
    """
    lab = None
    order = None
    for i, (name, low, high) in enumerate(edges, start=1):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value <= high)
        lab = F.when(cond, F.lit(name)) if lab is None else lab.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return lab, order.cast("int")


def entity_histogram(df: DataFrame, entity: Sequence[str], measure: Column,
                     edges: Sequence[tuple[str, int | None, int | None]], by: Sequence[str] = (),
                     bucket_aggs: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """Aggregate per entity, bucket each entity's value, then aggregate per bucket.

    Null entity keys form one entity (grouping is null-safe). The first grouping
    is a plain hash aggregation with map-side combine, so a hot entity costs no
    more than a cold one.
    """
    per = df.groupBy(*by, *entity).agg(measure.alias("_m"))
    lab, order = bucket_of(F.col("_m"), edges)
    per = per.withColumn("bucket", lab).withColumn("bucket_order", order)
    extra = bucket_aggs(F.col("_m")) if bucket_aggs else {}
    return per.groupBy(*by, "bucket", "bucket_order").agg(
        F.count(F.lit(1)).alias("users"), *[e.alias(n) for n, e in extra.items()])


def pivot_sums(column: Column, values: Sequence[str], measure: Column, prefix: str = "",
               zero=0) -> list[Column]:
    """One ``sum(measure where column == value)`` per listed value, zero when absent."""
    out = []
    for v in values:
        out.append(F.coalesce(F.sum(F.when(column == F.lit(v), measure)), F.lit(zero)).alias(prefix + v))
    return out


def funnel_steps(counts: DataFrame, stages: Sequence[tuple[str, str]], places: int = 1) -> DataFrame:
    """Turn a one-row table of stage counts into ordered stage rows.

    ``stages`` lists ``(stage_name, count_column)`` in funnel order. Each later
    stage gets its conversion from the previous one, the loss, and the loss rate.
    """
    from adpulse.functions.numeric import pct

    rows = []
    prev = None
    for i, (name, col) in enumerate(stages, start=1):
        cur = F.col(col).cast("long")
        if prev is None:
            step, lost, lost_pct = (F.lit(None).cast("double"), F.lit(None).cast("long"),
                                    F.lit(None).cast("double"))
        else:
            step = pct(cur, prev, places)
            lost = (prev - cur).cast("long")
            lost_pct = pct(prev - cur, prev, places)
        rows.append(F.struct(F.lit(i).cast("int").alias("stage_order"), F.lit(name).alias("stage"),
                             cur.alias("events"), step.alias("step_pct"), lost.alias("lost"),
                             lost_pct.alias("lost_pct")))
        prev = cur
    return counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (a bounded per-task top-k, then a merge)."""
    return df.orderBy(*order).limit(k)
