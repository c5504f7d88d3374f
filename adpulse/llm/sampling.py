"""Bounded samples of large tables, the same for any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def least_hashed(rows: DataFrame, order: str, limit: int, group: str | None = None) -> list[Row]:
    """Of each group, or of the whole table, the ``limit`` rows with the least values of the hash ``order``.

    Rows with the same hash count once, so copies do not crowd out others. Hashes spread
    evenly, so a bound on them keeps little more than the wanted rows: what tasks send on
    follows ``limit`` and the groups, not the table.
    """
    keys = [group] if group else []
    sizes = {row[0]: row[1] for row in rows.groupBy(F.col(group) if group else F.lit("all")).agg(F.approx_count_distinct(order, 0.02)).collect()}
    share = {name: 2 * limit / max(size, 1) for name, size in sizes.items()}
    found: dict[object, list[Row]] = {}
    while share:
        under = F.lit(False)
        for name, part in share.items():
            own = F.col(group).eqNullSafe(F.lit(name)) if group else F.lit(True)
            under = under | (own & (F.col(order) < F.lit(int(min(part, 1) * 2 ** 64) - 2 ** 63)) if part < 1 else own)
        drawn = rows.where(under).dropDuplicates([*keys, order]).collect()
        for name in share:
            found[name] = sorted((row for row in drawn if not group or row[group] == name), key=lambda row: row[order])[:limit]
        share = {name: 8 * part for name, part in share.items() if part < 1 and len(found[name]) < limit}
    return [row for name in sorted(found, key=str) for row in found[name]]
