"""The current-version table: latest wins, order-free, idempotent, by batch
and by stream with restarts."""

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from headwise.operators.feed import latest_versions
from headwise.operators.upsert import create_event_table, read_event_table, upsert_events
from headwise.plans import feed
from headwise.schema import DEPARTURE_COLUMNS
from headwise.sources.tables import read_departures, table_path
from headwise.streaming.jobs import ingest_departures
from tests.frames import data_dir, rows_of, same_rows


def _rows(df):
    return rows_of(df.select(*DEPARTURE_COLUMNS).toPandas())


@pytest.fixture(scope="module")
def odd_departures(spark):
    return read_departures(spark, table_path(data_dir("odd"), "departures"))


def test_latest_versions_is_idempotent(spark, odd_departures):
    once = latest_versions(odd_departures)
    twice = latest_versions(once)
    ok, msg = same_rows(_rows(once), _rows(twice))
    assert ok, msg
    assert once.count() == once.select("service_date", "trip_id", "stop_sequence").distinct().count()


@pytest.mark.parametrize("cutoff", ["2023-06-01T00:00:00", "2024-12-20T00:00:00"])
def test_upsert_equals_latest_for_any_cutoff(spark, cutoff):
    folder = data_dir("sf0.001")
    merged = feed.run_departures_upsert_merge(spark, folder, cutoff=cutoff)
    want = feed.run_departures_latest_versions(spark, folder)
    ok, msg = same_rows(_rows(merged), _rows(want))
    assert ok, msg


def test_stream_ingest_survives_restarts(spark):
    folder = data_dir("sf0.001")
    deps = read_departures(spark, table_path(folder, "departures"))
    work = tempfile.mkdtemp(prefix="headwise-stream-")
    source, table, ckpt = f"{work}/feed", f"{work}/current", f"{work}/checkpoint"
    ordered = deps.withColumn("_part", F.ntile(4).over(Window.orderBy("recorded_at")))
    # The feed arrives in four deliveries; the job is restarted after each.
    for p in range(1, 5):
        (ordered.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("append").parquet(source))
        ingest_departures(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    ingest_departures(spark, source, table, ckpt).awaitTermination()
    got = read_event_table(spark, table)
    ok, msg = same_rows(_rows(got), _rows(latest_versions(deps)))
    assert ok, msg


def test_reset_checkpoint_loses_no_rows(spark):
    deps = read_departures(spark, table_path(data_dir("odd"), "departures"))
    days = deps.where(F.col("service_date") < "2023-02-01")
    work = tempfile.mkdtemp(prefix="headwise-reset-")
    for part in (0, 1):  # the second feed starts again with batch 0, under the same paths
        rows = days.where(F.pmod(F.xxhash64("trip_id"), F.lit(2)) == part)
        rows.coalesce(1).write.parquet(f"{work}/feed-{part}")
        if part:
            shutil.rmtree(f"{work}/checkpoint")
        ingest_departures(spark, f"{work}/feed-{part}", f"{work}/current", f"{work}/checkpoint").awaitTermination()
    ok, msg = same_rows(_rows(read_event_table(spark, f"{work}/current")), _rows(latest_versions(days)))
    assert ok, msg


def test_replayed_batch_restores_a_day_lost_while_publishing(spark):
    deps = latest_versions(read_departures(spark, table_path(data_dir("sf0.001"), "departures")))
    day = deps.agg(F.max("service_date")).first()[0]
    old, new = deps.where(F.col("service_date") <= day), deps.where(F.col("service_date") == day).limit(3)
    work = tempfile.mkdtemp(prefix="headwise-replay-")
    table, staging = f"{work}/current", f"{work}/staging"
    create_event_table(old, table)
    want = _rows(read_event_table(spark, table))
    upsert_events(spark, table, new, staging)
    upsert_events(spark, table, new, f"{staging}-again")  # merging a batch twice changes nothing
    # The attempt dies after the day's old folder is gone and before the new one is in place.
    shutil.rmtree(f"{table}/service_date={day}")
    upsert_events(spark, table, new, staging)
    ok, msg = same_rows(_rows(read_event_table(spark, table)), want)
    assert ok, msg
