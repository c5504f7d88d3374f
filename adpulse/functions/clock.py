"""Arithmetic on wall-clock times, which carry no zone and must never pass through one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_micros(time: Column) -> Column:
    """Microseconds from the start of 1970 to a zone-free time, on the same clock."""
    seconds = F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1000000 + (F.extract(F.lit("SECOND"), time) * 1000000).cast("long")
