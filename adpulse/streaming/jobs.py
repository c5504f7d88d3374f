"""Streaming jobs over the raw logs.

Each ``start_*`` function starts a query and returns it; each ``*_table``
function reads the job's current result. ``run_stream`` drives a job over all
files present now and stops, the way a scheduled incremental run works.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.numeric import pct, rounded_ratio, unscaled
from adpulse.functions.text import blank_to
from adpulse.operators.state import latest_struct
from adpulse.sources.decode import AD_COLUMNS, decode_ad_events, decode_app_events
from adpulse.plans.ingest import ingest_ad_events
from adpulse.plans.requests import JOURNEY_COLUMNS, link_requests, linkable
from adpulse.sources.tables import AD_EVENTS, AD_REQUESTS, APP_EVENTS
from adpulse.streaming.sinks import batch_log_writer, exists, read_latest, read_log, write_batch, BATCH


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw log folder (or a single Parquet file) as a file stream with a declared schema.

    New files dropped into the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        # A single file is read through a one-file glob; the file source takes folders or patterns.
        path = path[:-1] + "[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, out_dir: str, handler, mode: str = "update", trigger: dict | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_stream(query: StreamingQuery) -> None:
    """Wait for a started query to finish its available input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- ingest -------------------------------------------------------------------------------

def start_ingest_ad_events(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append decoded rows to ``out_dir/ad_events`` (by day) and bad envelopes to the quarantine.

    Each micro-batch is ingested as its own part of both tables. A job that dies while
    writing repeats the batch and replaces that part, so each row lands exactly once.
    """
    if exists(spark, f"{out_dir}/ad_events/_spark_metadata"):
        # Readers of such a table see only the files its own log lists, so new rows would be lost to them.
        raise ValueError(f"{out_dir} was written by Spark's file sink; ingest the log into a new folder")

    def ingest(rows: DataFrame, batch_id: int) -> None:
        ingest_ad_events(rows, out_dir, f"{BATCH}={batch_id}")

    return [_start(read_stream(spark, source, AD_EVENTS, max_files_per_trigger), out_dir, ingest, "append", trigger)]


def ingested_ad_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/ad_events").select(*AD_COLUMNS)


# --- channel funnel -----------------------------------------------------------------------

CHANNEL_COUNTS = T.StructType([T.StructField("channel", T.StringType()), T.StructField("loads", T.LongType()),
                               T.StructField("shows", T.LongType()), T.StructField("clicks", T.LongType())])


def start_channel_funnel(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    ads = decode_ad_events(read_stream(spark, source, AD_EVENTS, max_files_per_trigger))
    rows = ads.where(F.col("event_name").isin("ad_load", "ad_show", "ad_click"))
    agg = rows.groupBy(blank_to("af_channel", "Organic").alias("channel")).agg(
        F.count_if(F.col("event_name") == "ad_load").alias("loads"),
        F.count_if(F.col("event_name") == "ad_show").alias("shows"),
        F.count_if(F.col("event_name") == "ad_click").alias("clicks"))
    return _start(agg, out_dir, batch_log_writer(f"{out_dir}/log"), trigger=trigger)


def channel_funnel_table(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = read_latest(spark, f"{out_dir}/log", ["channel"], CHANNEL_COUNTS)
    cur = cur.withColumn("lost", F.col("loads") - F.col("shows"))
    return cur.select("channel", "loads", "shows", "clicks", "lost",
                      pct(F.col("shows"), F.col("loads"), 1, zero=0).alias("show_pct")) \
        .orderBy(F.col("loads").desc(), F.col("channel").asc())


# --- delivery trend -----------------------------------------------------------------------

DAY_COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("loads", T.LongType()),
                           T.StructField("load_success", T.LongType()), T.StructField("load_failed", T.LongType()),
                           T.StructField("shows", T.LongType())])


def start_delivery_trend(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    ads = decode_ad_events(read_stream(spark, source, AD_EVENTS, max_files_per_trigger))
    rows = ads.where(F.col("event_name").isin("ad_load", "ad_show"))
    load = F.col("event_name") == "ad_load"
    agg = rows.groupBy("day").agg(
        F.count_if(load).alias("loads"),
        F.count_if(load & (F.col("outcome") == "success")).alias("load_success"),
        F.count_if(load & (F.col("outcome") == "failed")).alias("load_failed"),
        F.count_if(F.col("event_name") == "ad_show").alias("shows"))
    return _start(agg, out_dir, batch_log_writer(f"{out_dir}/log"), trigger=trigger)


def delivery_trend_table(spark: SparkSession, out_dir: str) -> DataFrame:
    from adpulse.plans.delivery import delivery_trend_rates
    return delivery_trend_rates(read_latest(spark, f"{out_dir}/log", ["day"], DAY_COUNTS))


# --- daily revenue per placement ----------------------------------------------------------

REVENUE_COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("placement", T.StringType()),
                               T.StructField("impressions", T.LongType()),
                               T.StructField("revenue", T.DecimalType(30, 10))])


def start_daily_revenue(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    app = decode_app_events(read_stream(spark, source, APP_EVENTS, max_files_per_trigger))
    rows = app.where(F.col("event_name") == "ad_view")
    agg = rows.groupBy(F.col("event_day").alias("day"),
                       F.coalesce(F.col("ad_placement"), F.lit("other")).alias("placement")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0).cast("decimal(20,10)"))).cast("decimal(30,10)")
        .alias("revenue"))
    return _start(agg, out_dir, batch_log_writer(f"{out_dir}/log"), trigger=trigger)


def daily_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = read_latest(spark, f"{out_dir}/log", ["day", "placement"], REVENUE_COUNTS)
    units = rounded_ratio(unscaled(F.col("revenue"), 10), F.col("impressions").cast("decimal(38,0)") * F.lit(1000),
                          places=0)
    return cur.select("day", "placement", "impressions", F.round("revenue", 4).cast("double").alias("revenue"),
                      F.when(F.col("impressions") != 0, units / F.lit(10000.0)).alias("ecpm")) \
        .orderBy("day", "placement")


# --- hourly failure spikes ----------------------------------------------------------------

HOUR_COUNTS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                            T.StructField("loads", T.LongType()), T.StructField("load_failed", T.LongType())])


def _spikes(df: DataFrame, min_loads: int, threshold_pct: float) -> DataFrame:
    hot = df.where((F.col("loads") >= min_loads) & (F.col("load_failed") * 100 >= F.col("loads") * threshold_pct))
    return hot.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "loads", "load_failed", pct(F.col("load_failed"), F.col("loads")).alias("failure_pct"))


def start_failure_spike_alerts(spark: SparkSession, source: str, out_dir: str, min_loads: int = 100,
                               threshold_pct: float = 50, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly load and failure counts, and one alert for each hour, in the batch that takes it over the thresholds.

    Loads without a time belong to no hour.
    """
    ads = decode_ad_events(read_stream(spark, source, AD_EVENTS, max_files_per_trigger))
    loads = ads.where(F.col("event_name") == "ad_load")
    agg = loads.groupBy(F.window("event_time", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(F.col("outcome") == "failed").alias("load_failed"))
    agg = agg.select(F.col("hour.start").alias("window_start"), "loads", "load_failed")

    def alerts(df: DataFrame, batch_id: int) -> None:
        # Only earlier batches count, so a repeated attempt writes the same alerts again.
        told = read_log(df.sparkSession, f"{out_dir}/alerts", HOUR_COUNTS).where(F.col(BATCH) < batch_id)
        new = _spikes(df, min_loads, threshold_pct).join(told.select("window_start"), "window_start", "left_anti")
        write_batch(new, batch_id, f"{out_dir}/alerts")

    return _start(agg, out_dir, batch_log_writer(f"{out_dir}/log", then=alerts), trigger=trigger)


def failure_spike_table(spark: SparkSession, out_dir: str, min_loads: int = 100,
                        threshold_pct: float = 50) -> DataFrame:
    cur = read_latest(spark, f"{out_dir}/log", ["window_start"], HOUR_COUNTS)
    return _spikes(cur, min_loads, threshold_pct).orderBy("window_start")


# --- daily active users -------------------------------------------------------------------

USER_DAY = T.StructType([T.StructField("day", T.DateType()), T.StructField("user_id", T.StringType()),
                         T.StructField("registered", T.BooleanType()), T.StructField("impressions", T.LongType())])
DAU = T.StructType([T.StructField("day", T.DateType()), T.StructField("dau", T.LongType()),
                    T.StructField("registrations", T.LongType()), T.StructField("impressions", T.LongType())])


def _dau_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("day").agg(
        F.count("user_id").alias("dau"),
        F.count_if(F.col("registered") & F.col("user_id").isNotNull()).alias("registrations"),
        F.sum("impressions").cast("long").alias("impressions"))


def start_daily_active_users(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per (day, user) state: registered flag and impression count; the day table follows each batch.

    Exact distinct counts need the set of (day, user) pairs, which is what the
    state holds. After each batch the day rows of the days it touched are
    recomputed from the pair log and appended to the day log.
    """
    app = read_stream(spark, source, APP_EVENTS, max_files_per_trigger).where(F.col("create_time").isNotNull())
    agg = app.groupBy(F.to_date("create_time").alias("day"), F.col("user_id")).agg(
        F.max(F.col("event_name") == "lf_register").alias("registered"),
        F.count_if(F.col("event_name") == "af_ad_view").alias("impressions"))
    pairs_path = f"{out_dir}/pairs"

    def update_days(df: DataFrame, batch_id: int) -> None:
        touched = df.select("day").distinct()
        pairs = read_latest(spark, pairs_path, ["day", "user_id"], USER_DAY).join(touched, "day", "left_semi")
        write_batch(_dau_from_pairs(pairs), batch_id, f"{out_dir}/days")

    return _start(agg, out_dir, batch_log_writer(pairs_path, then=update_days), trigger=trigger)


def daily_active_users_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/days", ["day"], DAU).select("day", "dau", "registrations", "impressions") \
        .orderBy("day")


# --- ad request journeys ------------------------------------------------------------------

CLOCK = T.StructType([T.StructField("now", T.TimestampNTZType())])


def _journey_schema(spark: SparkSession) -> T.StructType:
    return link_requests(spark.createDataFrame([], AD_REQUESTS)).schema


def start_ad_request_journeys(spark: SparkSession, source: str, out_dir: str, timeout: dt.timedelta = dt.timedelta(minutes=10),
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Follow ad requests as their events arrive, and set all other rows apart in ``out_dir/quarantine``.

    A journey is stored in the batch in which it ends, or in which the log's clock, its
    newest event time, passes ``timeout`` after the first event. Until then it waits in a table of open
    journeys, which each batch takes over from the one before. Late events store a journey anew.
    """
    def events() -> DataFrame:
        return read_stream(spark, source, AD_REQUESTS, max_files_per_trigger)

    schema = _journey_schema(spark)

    def settle(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        write_batch(changed, batch_id, f"{out_dir}/changes")  # read several times below
        changed = read_log(session, f"{out_dir}/changes", schema).where(F.col(BATCH) == batch_id).drop(BATCH)
        told = read_log(session, f"{out_dir}/clock", CLOCK).where(F.col(BATCH) < batch_id).agg(F.max("now")).first()[0]
        now = max((x for x in (told, changed.agg(F.max("last_at")).first()[0]) if x is not None), default=None)
        write_batch(session.createDataFrame([(now,)], CLOCK), batch_id, f"{out_dir}/clock")
        waiting = read_log(session, f"{out_dir}/open", schema).where(F.col(BATCH) == batch_id - 1).drop(BATCH)
        known = changed.select(schema.names).unionByName(waiting.join(changed.select("request_id"), "request_id", "left_anti"))
        over = F.col("ended_at").isNotNull() | F.coalesce(F.col("began_at") + F.lit(timeout) < F.lit(now and str(now)).cast("timestamp_ntz"), F.lit(False))
        write_batch(known.where(over), batch_id, f"{out_dir}/journeys")
        write_batch(known.where(~over), batch_id, f"{out_dir}/open")

    apart = events().where(~linkable()).writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out_dir}/_checkpoint_quarantine")
    return [_start(link_requests(events()), out_dir, settle, trigger=trigger), apart.trigger(**(trigger or {"availableNow": True})).start(f"{out_dir}/quarantine")]


def ad_request_journeys_table(spark: SparkSession, out_dir: str, timeout: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Every journey as known now; ``timed_out`` tells whether it took longer than ``timeout`` or has not ended."""
    schema = _journey_schema(spark)
    stored = read_latest(spark, f"{out_dir}/journeys", ["request_id"], schema)
    waiting = read_log(spark, f"{out_dir}/open", schema)
    last = read_log(spark, f"{out_dir}/clock", CLOCK).agg(F.max(BATCH)).first()[0]
    rows = stored.select(schema.names).unionByName(waiting.where(F.col(BATCH) == F.lit(last)).select(schema.names))
    in_time = F.coalesce(F.col("ended_at") <= F.col("began_at") + F.lit(timeout), F.lit(False))
    return rows.select(*JOURNEY_COLUMNS, (~in_time).alias("timed_out")).orderBy("request_id")


# --- user language state ------------------------------------------------------------------

LANG_STATE = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("language", T.StringType()),
                           T.StructField("switched_at", T.TimestampNTZType())])


def start_user_language_state(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Latest switch per user kept as ``max(struct(time, language))`` in the state store."""
    app = decode_app_events(read_stream(spark, source, APP_EVENTS, max_files_per_trigger))
    rows = app.where((F.col("event_name") == "o_language_switch") & F.col("payload_user_id").isNotNull())
    best = latest_struct([F.col("event_time"), F.col("to_language")],
                         {"language": F.col("to_language"), "switched_at": F.col("event_time")})
    agg = rows.groupBy(F.col("payload_user_id").alias("user_id")).agg(F.max(best).alias("_b")) \
        .select("user_id", F.col("_b.language").alias("language"), F.col("_b.switched_at").alias("switched_at"))
    return _start(agg, out_dir, batch_log_writer(f"{out_dir}/state"), trigger=trigger)


def user_language_state_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/state", ["user_id"], LANG_STATE).orderBy("user_id")
