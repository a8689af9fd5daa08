"""Jobs over the raw departures feed: validation, delays, versions, name
variants, the current-version table and its upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators.feed import (
    departure_quality_report,
    event_version_report,
    late_arrival_report,
    latest_versions,
    stop_name_variants,
)
from headwise.operators.upsert import create_event_table, read_event_table, upsert_events
from headwise.plans.common import Tables
from headwise.session import new_run_dir

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def _epoch_seconds(ts: dt.datetime | str) -> float:
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.timestamp()


def delivered_before(cutoff: dt.datetime | str) -> Column:
    """Whether a row was delivered before ``cutoff``, UTC unless it names a zone."""
    return F.col("recorded_at") < F.timestamp_seconds(F.lit(_epoch_seconds(cutoff)))


def run_departure_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, malformed and suspicious values per route and month."""
    return departure_quality_report(Tables(spark, tables_dir).departures)


def run_late_arrival_report(spark: SparkSession, tables_dir: str,
                            threshold: int = 3600) -> DataFrame:
    """How late rows reach the table, per operating day."""
    return late_arrival_report(Tables(spark, tables_dir).departures, threshold)


def run_event_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries and corrected re-sends per operating day."""
    return event_version_report(Tables(spark, tables_dir).departures)


def run_stop_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop names differing only by white space or Unicode form."""
    return stop_name_variants(Tables(spark, tables_dir).departures)


def run_departures_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per departure event."""
    return latest_versions(Tables(spark, tables_dir).departures)


def run_departures_upsert_merge(spark: SparkSession, tables_dir: str,
                                cutoff: dt.datetime | str = DEFAULT_CUTOFF,
                                target: str | None = None) -> DataFrame:
    """Build the event table from rows delivered before ``cutoff``, merge the
    rows delivered from ``cutoff`` on and return the table."""
    deps = Tables(spark, tables_dir).departures
    run = new_run_dir(spark, "departures_upsert_merge")
    path = target or f"{run}/target"
    create_event_table(deps.where(delivered_before(cutoff)), path)
    batch = deps.where(~delivered_before(cutoff))
    upsert_events(spark, path, batch, f"{run}/staging")
    return read_event_table(spark, path)


# Reference SQL.

DEPARTURE_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT *, COALESCE(CASE WHEN isnan(headway_branch_seconds) THEN NULL ELSE headway_branch_seconds END,
                     CASE WHEN isnan(headway_trunk_seconds) THEN NULL ELSE headway_trunk_seconds END) AS h
  FROM departures
),
g AS (
  SELECT route_id, CAST(year(service_date) AS INTEGER) AS year,
         CAST(month(service_date) AS INTEGER) AS month, count(*) AS rows,
         count(*) FILTER (WHERE stop_name IS NULL) AS null_stop,
         count(*) FILTER (WHERE regexp_matches(stop_name, '^\\s|\\s$')) AS padded_stop,
         count(*) FILTER (WHERE stop_departure_sec IS NULL) AS null_time,
         count(*) FILTER (WHERE h IS NULL) AS no_headway,
         count(*) FILTER (WHERE isnan(headway_branch_seconds) OR isnan(headway_trunk_seconds))
           AS nan_headway,
         count(*) FILTER (WHERE h = 0) AS zero_headway,
         count(*) FILTER (WHERE h < 0) AS negative_headway,
         count(*) FILTER (WHERE h > 3600) AS long_gap,
         count(*) FILTER (WHERE stop_lat IS NULL OR stop_lon IS NULL) AS no_position,
         count(*) FILTER (WHERE stop_lat = 0 AND stop_lon = 0) AS zero_position
  FROM d GROUP BY 1, 2, 3
),
u AS (
  SELECT route_id, CAST(year(service_date) AS INTEGER) AS year,
         CAST(month(service_date) AS INTEGER) AS month, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM departures) GROUP BY 1, 2, 3
)
SELECT g.*, g.rows - u.distinct_rows AS repeated_rows
FROM g JOIN u USING (route_id, year, month)"""
LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT service_date, stop_departure_sec,
         CAST(floor((epoch_us(recorded_at)
                     - (CAST(date_diff('day', DATE '1970-01-01', service_date) AS BIGINT) * 86400
                        + stop_departure_sec) * 1000000) / 1000000.0) AS BIGINT) AS delay
  FROM departures
)
SELECT service_date, count(*) AS rows, count(stop_departure_sec) AS timed_rows,
       count(*) FILTER (WHERE delay > 3600) AS late_rows, max(delay) AS max_delay_seconds
FROM d GROUP BY 1"""
EVENT_VERSION_REPORT_SQL = """
WITH v AS (
  SELECT service_date, trip_id, stop_sequence, recorded_at, count(*) AS copies,
         any_value(stop_departure_sec) AS s, any_value(headway_branch_seconds) AS b,
         any_value(headway_trunk_seconds) AS t
  FROM departures GROUP BY 1, 2, 3, 4
),
e AS (
  SELECT service_date, trip_id, stop_sequence, sum(copies) AS rows, count(*) AS versions,
         count(DISTINCT (s, b, t)) AS shapes
  FROM (SELECT service_date, trip_id, stop_sequence, copies,
               COALESCE(CAST(s AS VARCHAR), 'null') AS s, COALESCE(CAST(b AS VARCHAR), 'null') AS b,
               COALESCE(CAST(t AS VARCHAR), 'null') AS t FROM v)
  GROUP BY 1, 2, 3
)
SELECT service_date, sum(rows) AS rows, count(*) AS events, sum(versions) AS versions,
       sum(rows) - sum(versions) AS repeated_rows,
       count(*) FILTER (WHERE versions >= 2) AS resent_events,
       count(*) FILTER (WHERE versions >= 2 AND shapes > 1) AS changed_events
FROM e GROUP BY 1"""
STOP_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT stop_name, count(*) AS rows,
         trim(regexp_replace(nfc_normalize(stop_name), '\\s+', ' ', 'g')) AS canonical
  FROM departures WHERE stop_name IS NOT NULL GROUP BY 1
)
SELECT stop_name, canonical, rows, count(*) OVER (PARTITION BY canonical) AS variants,
       stop_name = canonical AS is_canonical
FROM n"""
DEPARTURES_LATEST_VERSIONS_SQL = """
SELECT stop_name, route_id, service_date, stop_departure_sec, stop_lat, stop_lon,
       CASE WHEN isnan(headway_branch_seconds) THEN NULL ELSE headway_branch_seconds END
         AS headway_branch_seconds,
       CASE WHEN isnan(headway_trunk_seconds) THEN NULL ELSE headway_trunk_seconds END
         AS headway_trunk_seconds,
       trip_id, direction_id, stop_sequence, vehicle_label, recorded_at
FROM (SELECT DISTINCT * FROM departures
      QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY service_date, trip_id, stop_sequence))"""
DEPARTURES_UPSERT_MERGE_SQL = DEPARTURES_LATEST_VERSIONS_SQL
