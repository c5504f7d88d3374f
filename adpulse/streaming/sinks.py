"""Idempotent micro-batch log and its current-state view."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.state import latest_per_key

BATCH = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing a previous attempt."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def batch_log_writer(path: str, then: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function appending each batch to the log at ``path``."""
    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)
        if then is not None:
            then(df, batch_id)
    return handle


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of a batch log (empty with ``schema`` when nothing was written yet)."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The newest row per key across all batches of a log."""
    log = read_log(spark, path, schema)
    cols = [f.name for f in schema.fields if f.name not in keys]
    return latest_per_key(log, keys, [F.col(BATCH)], {c: F.col(c) for c in cols})
