"""Latest user state: each payload user's most recently chosen app language.

The latest row per user is a plain aggregation, ``max`` of a struct ordered by
(switch time, language with nulls lowest), so one very active user is reduced
inside each task before the shuffle. The same ordering drives the CSV export,
the incremental state merge and the streaming state job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.state import latest_per_key
from adpulse.plans.common import app_events
from adpulse.sources.csv_export import read_csv, write_csv

SWITCH = "o_language_switch"
STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("switched_at", T.TimestampNTZType()),
])


def language_switches(app: DataFrame) -> DataFrame:
    """Language-switch rows with a payload user, as (user_id, language, switched_at)."""
    rows = app.where((F.col("event_name") == SWITCH) & F.col("payload_user_id").isNotNull())
    return rows.select(F.col("payload_user_id").alias("user_id"), F.col("to_language").alias("language"),
                       F.col("event_time").alias("switched_at"))


def latest_language(switches: DataFrame) -> DataFrame:
    """Newest switch per user; equal times go to the greater language, nulls lowest."""
    return latest_per_key(switches, ["user_id"], [F.col("switched_at"), F.col("language")],
                          {"language": F.col("language"), "switched_at": F.col("switched_at")})


def user_last_language(app: DataFrame) -> DataFrame:
    """Each payload user's latest language over all history (a null latest language stays null)."""
    return latest_language(language_switches(app)).orderBy("user_id")


EXPORT_SCHEMA = STATE_SCHEMA


def user_language_export(app: DataFrame, path: str) -> DataFrame:
    """Write the latest languages as an ordered CSV and return the rows read back.

    Rows are ordered by switch time, then user id; ``row_count`` is the number
    of rows written.
    """
    spark = app.sparkSession
    rows = user_last_language(app)
    n = write_csv(rows, path, [F.col("switched_at").asc(), F.col("user_id").asc()])
    back = read_csv(spark, path, EXPORT_SCHEMA)
    return back.withColumn("row_count", F.lit(n).cast("long")).orderBy("switched_at", "user_id")


def _versions(spark: SparkSession, store_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(store_path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_language_state(spark: SparkSession, store_path: str) -> DataFrame:
    """The newest committed version of a stored language state (empty when none)."""
    versions = _versions(spark, store_path)
    if not versions:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{store_path}/version={versions[-1]:08d}")


def merge_language_state(spark: SparkSession, store_path: str, switches: DataFrame) -> int:
    """Upsert a batch of switches into the stored state; returns the new version number.

    A user's row changes only when the batch holds a later switch (or the same
    time with a greater language). The merge writes a complete new version next
    to the old one, so a failed run leaves the previous version readable, and
    merging the same batch again yields the same state.
    """
    versions = _versions(spark, store_path)
    current = read_language_state(spark, store_path)
    merged = latest_language(current.unionByName(latest_language(switches)))
    version = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{store_path}/version={version:08d}")
    return version


def run_user_last_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_last_language(app_events(spark, tables_dir))


def run_user_language_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adpulse.session import scratch_path
    return user_language_export(app_events(spark, tables_dir), scratch_path(spark, "user_language_export"))


def run_user_language_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the state from switches before the middle of the log, merge the rest twice."""
    from adpulse.session import scratch_path
    switches = language_switches(app_events(spark, tables_dir))
    bounds = switches.agg(F.min("switched_at").alias("lo"), F.max("switched_at").alias("hi")).first()
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] is not None else dt.datetime(2000, 1, 1)
    store = scratch_path(spark, "language_state")
    merge_language_state(spark, store, switches.where(F.col("switched_at") < F.lit(cut)))
    newer = switches.where(F.col("switched_at") >= F.lit(cut))
    merge_language_state(spark, store, newer)
    merge_language_state(spark, store, newer)
    return read_language_state(spark, store).orderBy("user_id")
