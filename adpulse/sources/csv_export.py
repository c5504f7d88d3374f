"""Ordered CSV export for people who open files in spreadsheet tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

BOM = "﻿"

# Quotes are doubled and edge spaces kept, so that text comes back as it was. Empty text is written as "" and null as nothing.
FORMAT = {"header": True, "lineSep": "\r\n", "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
          "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for a missing field while reading only; with Spark's default, "" would become null too.
UNQUOTED_EMPTY = "\x00"


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column], bom: bool = True,
              single_file: bool = False) -> int:
    """Write ``df`` sorted by ``order_by`` as CSV with a header row; return the row count.

    The first header name is prefixed with a UTF-8 byte-order mark and lines end
    with CRLF, as spreadsheet tools expect. Part files follow the sort order
    (part 0 holds the first rows), so concatenating them in name order gives
    the ordered export; ``single_file`` trades parallelism for one file. The
    count is taken with an observation on the sorted rows while they are
    written, so no second pass is needed.
    """
    out = df.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    if bom and out.columns:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    obs = Observation("csv_export")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**FORMAT).csv(path)
    return int(obs.get["rows"])


def read_csv(spark, path: str, schema, bom: bool = True) -> DataFrame:
    """Read an export written by :func:`write_csv` back with its schema."""
    rows = spark.read.schema(schema).options(**FORMAT, multiLine=True, nullValue=UNQUOTED_EMPTY).csv(path)
    # A line feed inside a text is written as the file's line end; undoing that gives the text as it was.
    return rows.select(*[F.replace(F.col(name), F.lit("\r\n"), F.lit("\n")).alias(name) if kind == "string" else F.col(name)
                         for name, kind in rows.dtypes])
