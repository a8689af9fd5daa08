"""Streaming jobs: the event-keyed current table, running per-stop moments,
hourly route windows, watermarked stop windows and hourly request counts.

Sinks are idempotent: the current table is upserted with latest-wins, and
aggregate results are rewritten whole from the query's state after each
micro-batch, so a micro-batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headwise.functions.headway import departure_instant, effective_headway
from headwise.operators.feed import clean_headways
from headwise.operators.upsert import read_event_table, upsert_events
from headwise.schema import DEPARTURE_COLUMNS, DEPARTURES_SCHEMA
from headwise.session import new_run_dir, path_status, remove_own_folder
from headwise.sources.tables import FILES_PER_TRIGGER, stream_departures, stream_requests, table_path

# Lateness a windowed per-stop mean waits for before its window is final.
DEFAULT_WATERMARK = "2 hours"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ensure_event_table(spark: SparkSession, path: str) -> None:
    try:
        read_event_table(spark, path).limit(1).collect()
    except AnalysisException:
        spark.createDataFrame([], DEPARTURES_SCHEMA).write.partitionBy("service_date") \
            .parquet(path)


def ingest_departures(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                      available_now: bool = True) -> StreamingQuery:
    """Stream the feed in delivery order into the event-keyed current table.

    Each micro-batch is upserted with latest-wins, so late rows are never
    dropped and an older version arriving later never replaces a newer one.
    After a reset of the checkpoint the whole feed is merged again, which
    changes nothing.
    """
    _ensure_event_table(spark, table)
    stream = stream_departures(spark, source, max_files_per_trigger=max_files_per_trigger)

    published = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Batches are numbered anew when a checkpoint is reset; the id it keeps changes too.
        stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        staging = f"{table.rstrip('/')}__staging/{stream_id}/{batch_id}"
        made_here = path_status(spark, staging) is None
        upsert_events(batch.sparkSession, table, clean_headways(batch), staging)
        if made_here:
            published.append(staging)
        if len(published) > 1:  # only the last batch can be asked for again
            remove_own_folder(spark, published.pop(0))

    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stop_wait_moments_stream(stream: DataFrame) -> DataFrame:
    """Running per-stop count, headways, mean and sample deviation."""
    h = effective_headway()
    return stream.groupBy("stop_name").agg(
        F.count(F.lit(1)).alias("record_count"), F.count(h).alias("headways"),
        F.avg(h).alias("avg_wait"), F.stddev_samp(h).alias("std_dev"))


def hourly_route_stream(stream: DataFrame) -> DataFrame:
    """Departures and mean headway per route in one-hour event-time windows.

    Event time is the departure instant; without a watermark no row is ever
    too late, and the state holds one entry per route and hour.
    """
    timed = stream.where(F.col("stop_departure_sec").isNotNull()).withColumn(
        "event_time", departure_instant())
    return (timed.groupBy(F.window("event_time", "1 hour"), "route_id")
            .agg(F.count(F.lit(1)).alias("departures"), F.avg(effective_headway()).alias("avg_wait"))
            .select(F.col("window.start").alias("window_start"), "route_id",
                    "departures", "avg_wait"))


def watermarked_stop_stream(stream: DataFrame, watermark: str = DEFAULT_WATERMARK,
                            window: str = "1 hour") -> DataFrame:
    """Per-stop mean headway in event-time windows, final once the watermark
    passes; rows arriving after it are discarded."""
    timed = (stream.where(F.col("stop_departure_sec").isNotNull())
             .withColumn("event_time", departure_instant())
             .withWatermark("event_time", watermark))
    return (timed.groupBy(F.window("event_time", window), "stop_name")
            .agg(F.count(F.lit(1)).alias("departures"), F.avg(effective_headway()).alias("avg_wait"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "stop_name",
                    "departures", "avg_wait"))


def request_counts_stream(stream: DataFrame) -> DataFrame:
    """Distinct requests per hour of requested_at and raw line argument.

    Re-delivered requests are dropped by request_id across micro-batches
    and restarts; no watermark, so out-of-order requests still count.
    """
    once = stream.dropDuplicates(["request_id"])
    return (once.groupBy(F.window("requested_at", "1 hour"), "line")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("window.start").alias("window_start"), "line", "requests"))


def drain_to_table(agg: DataFrame, output: str, checkpoint: str, mode: str = "complete") -> None:
    """Run a streaming aggregate until the source is drained, keeping
    ``output`` current after each micro-batch."""
    if mode == "append":
        query = (agg.writeStream.outputMode("append").format("parquet")
                 .option("path", output).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    else:
        query = (agg.writeStream.outputMode(mode).foreachBatch(_overwrite_sink(output))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


# Jobs over a folder of tables.

def run_departures_stream_ingest(spark: SparkSession, tables_dir: str,
                                 run_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into the event-keyed table and return it."""
    run = run_dir or new_run_dir(spark, "departures_stream_ingest")
    table = f"{run}/current"
    _run(ingest_departures(spark, table_path(tables_dir, "departures"), table,
                           f"{run}/checkpoint"))
    return read_event_table(spark, table).select(*DEPARTURE_COLUMNS)


def run_streaming_stop_wait_moments(spark: SparkSession, tables_dir: str,
                                    run_dir: str | None = None) -> DataFrame:
    """Running per-stop moments over the departure stream."""
    run = run_dir or new_run_dir(spark, "streaming_stop_wait_moments")
    stream = stream_departures(spark, table_path(tables_dir, "departures"))
    drain_to_table(stop_wait_moments_stream(stream), f"{run}/result", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/result")


def run_streaming_hourly_route_departures(spark: SparkSession, tables_dir: str,
                                          run_dir: str | None = None) -> DataFrame:
    """Hourly per-route departures and mean headway from the stream."""
    run = run_dir or new_run_dir(spark, "streaming_hourly_route_departures")
    stream = stream_departures(spark, table_path(tables_dir, "departures"))
    drain_to_table(hourly_route_stream(stream), f"{run}/result", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/result")


def run_streaming_watermarked_stop_windows(spark: SparkSession, tables_dir: str,
                                           watermark: str = DEFAULT_WATERMARK,
                                           run_dir: str | None = None) -> DataFrame:
    """Final per-stop hourly windows behind a lateness watermark."""
    run = run_dir or new_run_dir(spark, "streaming_watermarked_stop_windows")
    stream = stream_departures(spark, table_path(tables_dir, "departures"))
    drain_to_table(watermarked_stop_stream(stream, watermark), f"{run}/result",
                 f"{run}/checkpoint", mode="append")
    return spark.read.parquet(f"{run}/result")


def run_streaming_request_counts(spark: SparkSession, tables_dir: str,
                                 run_dir: str | None = None) -> DataFrame:
    """Hourly distinct request counts per line argument from the log stream."""
    run = run_dir or new_run_dir(spark, "streaming_request_counts")
    stream = stream_requests(spark, table_path(tables_dir, "dashboard_requests"))
    drain_to_table(request_counts_stream(stream), f"{run}/result", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/result")


# Reference SQL of the final results.

STREAMING_STOP_WAIT_MOMENTS_SQL = """
WITH d AS (SELECT stop_name, COALESCE(CASE WHEN isnan(headway_branch_seconds) THEN NULL
                                           ELSE headway_branch_seconds END,
                                      CASE WHEN isnan(headway_trunk_seconds) THEN NULL
                                           ELSE headway_trunk_seconds END) AS h
           FROM departures)
SELECT stop_name, count(*) AS record_count, count(h) AS headways, avg(h) AS avg_wait,
       stddev_samp(h) AS std_dev
FROM d GROUP BY 1"""
STREAMING_HOURLY_ROUTE_DEPARTURES_SQL = """
WITH d AS (SELECT route_id,
                  make_timestamptz((CAST(date_diff('day', DATE '1970-01-01', service_date) AS BIGINT)
                                    * 86400 + stop_departure_sec) * 1000000) AS t,
                  COALESCE(CASE WHEN isnan(headway_branch_seconds) THEN NULL
                                ELSE headway_branch_seconds END,
                           CASE WHEN isnan(headway_trunk_seconds) THEN NULL
                                ELSE headway_trunk_seconds END) AS h
           FROM departures WHERE stop_departure_sec IS NOT NULL)
SELECT date_trunc('hour', t) AS window_start, route_id, count(*) AS departures, avg(h) AS avg_wait
FROM d GROUP BY 1, 2"""
STREAMING_REQUEST_COUNTS_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start, line, count(DISTINCT request_id) AS requests
FROM dashboard_requests GROUP BY 1, 2"""
# The current table equals the latest version of every event in the feed.
DEPARTURES_STREAM_INGEST_SQL = """
SELECT stop_name, route_id, service_date, stop_departure_sec, stop_lat, stop_lon,
       CASE WHEN isnan(headway_branch_seconds) THEN NULL ELSE headway_branch_seconds END
         AS headway_branch_seconds,
       CASE WHEN isnan(headway_trunk_seconds) THEN NULL ELSE headway_trunk_seconds END
         AS headway_trunk_seconds,
       trip_id, direction_id, stop_sequence, vehicle_label, recorded_at
FROM (SELECT DISTINCT * FROM departures
      QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY service_date, trip_id, stop_sequence))"""
