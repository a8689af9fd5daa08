"""Jobs over the cleaned departures table and the timetable: the table itself,
its upkeep, measured gaps, travel times, passenger waits and regularity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators import service
from headwise.operators.cleaning import at_station, clean_departures
from headwise.operators.refresh import add_delivery, create_store, stored_stop_stats
from headwise.plans.common import Tables
from headwise.plans.feed import DEFAULT_CUTOFF, DEPARTURES_LATEST_VERSIONS_SQL, delivered_before
from headwise.plans.sql_parts import STAT_AGGREGATES
from headwise.schema import DEPARTURE_COLUMNS
from headwise.session import new_run_dir
from headwise.sources.tables import clean_doubles


def cleaned_at_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned departures, with all rows of a trip in one task."""
    return at_station(clean_departures(Tables(spark, tables_dir).departures))


def run_departures_master_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned departures table and return it.

    One write gives both outputs: rows that name no station lie in the
    partition ``quarantined=true`` of ``output``.
    """
    path = output or new_run_dir(spark, "departures_master_table")
    cleaned = clean_departures(Tables(spark, tables_dir).departures)
    cleaned.withColumn("quarantined", F.col("stop_name").isNull()).write.partitionBy("quarantined").parquet(path)
    schema = cleaned.schema.add("quarantined", "boolean")
    return spark.read.schema(schema).parquet(path).where("NOT quarantined").select(*DEPARTURE_COLUMNS)


def run_refresh_stop_stats(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF,
                           output: str | None = None) -> DataFrame:
    """Store what was delivered before ``cutoff``, add the rest as one delivery,
    and write the refreshed per-stop statistics."""
    path = output or new_run_dir(spark, "refresh_stop_stats")
    dep = Tables(spark, tables_dir).departures
    create_store(dep.where(delivered_before(cutoff)), f"{path}/store")
    add_delivery(spark, f"{path}/store", dep.where(~delivered_before(cutoff)), f"{path}/staging")
    stored_stop_stats(spark, f"{path}/store").write.parquet(f"{path}/stats")
    return spark.read.parquet(f"{path}/stats")


def run_measured_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's gap to the one before it, next to the delivered gap."""
    return service.measured_headways(cleaned_at_stations(spark, tables_dir))


def run_segment_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel times between neighbouring stops per route, direction and month."""
    return service.segment_travel_times(cleaned_at_stations(spark, tables_dir))


def run_excess_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers' mean wait per route and stop, and the timetable's promise."""
    t = Tables(spark, tables_dir)
    return service.excess_wait_time(clean_doubles(t.departures), t.scheduled_headways)


def run_stop_headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of regular, bunched and gapped headways per stop."""
    t = Tables(spark, tables_dir)
    return service.stop_headway_regularity(clean_doubles(t.departures), t.scheduled_headways)


# Reference SQL.

MASTER_CTE = f"""
latest AS ({DEPARTURES_LATEST_VERSIONS_SQL}),
master AS (
  SELECT trim(regexp_replace(nfc_normalize(stop_name), '\\s+', ' ', 'g')) AS stop_name,
         route_id, service_date, stop_departure_sec,
         CASE WHEN stop_lat = 0 AND stop_lon = 0 THEN NULL ELSE stop_lat END AS stop_lat,
         CASE WHEN stop_lat = 0 AND stop_lon = 0 THEN NULL ELSE stop_lon END AS stop_lon,
         CASE WHEN headway_branch_seconds >= 0 THEN headway_branch_seconds END AS headway_branch_seconds,
         CASE WHEN headway_trunk_seconds >= 0 THEN headway_trunk_seconds END AS headway_trunk_seconds,
         trip_id, direction_id, stop_sequence, vehicle_label, recorded_at
  FROM latest
  WHERE trim(regexp_replace(stop_name, '\\s+', ' ', 'g')) <> ''
)"""
_TIMETABLED_CTE = """
dep AS (
  SELECT stop_name, route_id, dayname(service_date) AS weekday,
         CASE WHEN stop_departure_sec >= 21600 AND stop_departure_sec < 36000 THEN 'morning'
              WHEN stop_departure_sec >= 36000 AND stop_departure_sec < 54000 THEN 'midday'
              WHEN stop_departure_sec >= 54000 AND stop_departure_sec < 68400 THEN 'evening'
              WHEN stop_departure_sec IS NOT NULL THEN 'night' END AS time_of_day,
         COALESCE(CASE WHEN isnan(headway_branch_seconds) THEN NULL ELSE headway_branch_seconds END,
                  CASE WHEN isnan(headway_trunk_seconds) THEN NULL ELSE headway_trunk_seconds END) AS h
  FROM departures
),
timed AS (
  SELECT dep.*, scheduled_headway_seconds AS p
  FROM dep LEFT JOIN scheduled_headways USING (route_id, weekday, time_of_day)
)"""

DEPARTURES_MASTER_TABLE_SQL = f"WITH {MASTER_CTE} SELECT * FROM master"
REFRESH_STOP_STATS_SQL = f"""
WITH {MASTER_CTE},
dep AS (
  SELECT *, COALESCE(headway_branch_seconds, headway_trunk_seconds) AS h,
         COALESCE(stop_departure_sec BETWEEN 25200 AND 32400
                  OR stop_departure_sec BETWEEN 57600 AND 68400, false) AS is_peak,
         COALESCE(stop_departure_sec NOT BETWEEN 25200 AND 68400, false) AS is_offpeak
  FROM master
)
SELECT stop_name, {STAT_AGGREGATES} FROM dep GROUP BY stop_name"""
MEASURED_HEADWAYS_SQL = f"""
WITH {MASTER_CTE},
gaps AS (
  SELECT service_date, trip_id, stop_sequence, stop_departure_sec - lag(stop_departure_sec) OVER (
           PARTITION BY service_date, stop_name, route_id, direction_id
           ORDER BY stop_departure_sec, trip_id, stop_sequence) AS measured_headway_seconds
  FROM master WHERE stop_departure_sec IS NOT NULL
)
SELECT service_date, trip_id, stop_sequence, stop_name, route_id, direction_id, stop_departure_sec,
       headway_branch_seconds, measured_headway_seconds
FROM master LEFT JOIN gaps USING (service_date, trip_id, stop_sequence)"""
SEGMENT_TRAVEL_TIMES_SQL = f"""
WITH {MASTER_CTE}
SELECT CAST(year(a.service_date) AS INTEGER) AS year, CAST(month(a.service_date) AS INTEGER) AS month,
       a.route_id, a.direction_id, a.stop_name AS from_stop, b.stop_name AS to_stop, count(*) AS runs,
       avg(b.stop_departure_sec - a.stop_departure_sec) AS avg_seconds,
       quantile_cont(b.stop_departure_sec - a.stop_departure_sec, 0.5) AS median_seconds,
       quantile_cont(b.stop_departure_sec - a.stop_departure_sec, 0.9) AS p90_seconds
FROM master a JOIN master b ON a.service_date = b.service_date AND a.trip_id = b.trip_id
     AND b.stop_sequence = a.stop_sequence + 1
WHERE a.stop_departure_sec IS NOT NULL AND b.stop_departure_sec IS NOT NULL
GROUP BY ALL"""
EXCESS_WAIT_TIME_SQL = f"""
WITH {_TIMETABLED_CTE}
SELECT route_id, stop_name, count(*) AS gaps, sum(h * h) / (2 * sum(h)) AS actual_wait,
       sum(p * p) / (2 * sum(p)) AS scheduled_wait,
       sum(h * h) / (2 * sum(h)) - sum(p * p) / (2 * sum(p)) AS excess_wait
FROM timed WHERE h > 0 AND p > 0
GROUP BY route_id, stop_name"""
STOP_HEADWAY_REGULARITY_SQL = f"""
WITH {_TIMETABLED_CTE},
judged AS (
  SELECT stop_name, h, COALESCE(p > 0, false) AS planned,
         CASE WHEN p > 0 THEN p ELSE quantile_cont(h, 0.5) OVER (PARTITION BY route_id, weekday, time_of_day) END AS e
  FROM timed WHERE h IS NOT NULL
)
SELECT stop_name, count(*) AS headways, count(*) FILTER (WHERE planned) AS planned,
       avg(CAST(abs(h - e) <= 0.5 * abs(e) AS INTEGER)) AS regular_share,
       avg(CAST(h < e AND abs(h - e) > 0.5 * abs(e) AS INTEGER)) AS bunched_share,
       avg(CAST(h > e AND abs(h - e) > 0.5 * abs(e) AS INTEGER)) AS gapped_share
FROM judged GROUP BY stop_name"""
