"""Jobs over whole trips and journeys: trips made whole, disruptions, changes
between routes, journey times and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from headwise.operators import disruptions, forecast, transfers, trips
from headwise.operators.cleaning import at_station, clean_departures
from headwise.plans.common import Tables
from headwise.plans.service import MASTER_CTE, cleaned_at_stations

DEFAULT_SPLIT = dt.date(2024, 10, 1)
# What trips and changes between them need of each departure.
TRIP_COLUMNS = ["service_date", "trip_id", "stop_sequence", "route_id", "direction_id", "stop_name", "stop_departure_sec"]


def run_completed_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stops of every trip, with lost stops, names and times filled in."""
    return trips.completed_departures(clean_departures(Tables(spark, tables_dir).departures, TRIP_COLUMNS))


def run_service_disruptions(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """When and where gaps were above ``factor`` times the planned headway."""
    timetable = Tables(spark, tables_dir).scheduled_headways
    return disruptions.service_disruptions(cleaned_at_stations(spark, tables_dir), timetable, factor)


def run_transfer_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits and missed connections between routes at every shared station."""
    return transfers.transfer_waits(at_station(clean_departures(Tables(spark, tables_dir).departures, TRIP_COLUMNS)))


def run_journey_time_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected time of the quickest journey between every two stations."""
    return transfers.journey_time_matrix(cleaned_at_stations(spark, tables_dir))


def run_headway_forecast(spark: SparkSession, tables_dir: str, split: dt.date | str = DEFAULT_SPLIT) -> DataFrame:
    """Predicted and actual gaps from ``split`` on, learned from the days before."""
    return forecast.headway_forecast(cleaned_at_stations(spark, tables_dir), split)


# Reference SQL.

COMPLETED_DEPARTURES_SQL = f"""
WITH {MASTER_CTE},
start AS (
  SELECT l.service_date, l.trip_id, l.stop_sequence, l.route_id, l.direction_id, l.stop_departure_sec AS sec, m.stop_name
  FROM latest l LEFT JOIN master m USING (service_date, trip_id, stop_sequence)
),
spans AS (
  SELECT service_date, trip_id, unnest(range(min(stop_sequence), max(stop_sequence) + 1)) AS stop_sequence
  FROM start GROUP BY service_date, trip_id
),
whole AS (
  SELECT p.service_date, p.trip_id, p.stop_sequence, s.route_id, s.direction_id,
         CASE WHEN s.stop_sequence = p.stop_sequence THEN s.stop_name END AS stop_name,
         CASE WHEN s.stop_sequence = p.stop_sequence THEN s.sec END AS sec
  FROM spans p ASOF JOIN start s ON p.service_date = s.service_date AND p.trip_id = s.trip_id AND p.stop_sequence >= s.stop_sequence
),
timed AS (SELECT * FROM start WHERE sec IS NOT NULL),
names AS (
  SELECT route_id, direction_id, stop_sequence, stop_name AS usual FROM start WHERE stop_name IS NOT NULL
  GROUP BY route_id, direction_id, stop_sequence, stop_name
  QUALIFY row_number() OVER (PARTITION BY route_id, direction_id, stop_sequence ORDER BY count(*) DESC, stop_name) = 1
),
bounded AS (
  SELECT w.*, b.stop_sequence AS q0, b.sec AS s0, a.stop_sequence AS q1, a.sec AS s1
  FROM whole w
  ASOF LEFT JOIN timed b ON w.service_date = b.service_date AND w.trip_id = b.trip_id AND w.stop_sequence > b.stop_sequence
  ASOF LEFT JOIN timed a ON w.service_date = a.service_date AND w.trip_id = a.trip_id AND w.stop_sequence < a.stop_sequence
)
SELECT service_date, trip_id, CAST(stop_sequence AS INTEGER) AS stop_sequence, COALESCE(stop_name, usual) AS stop_name, route_id, direction_id,
       COALESCE(sec, s0 + (s1 - s0) * (stop_sequence - q0) / (q1 - q0)) AS departure_sec,
       stop_name IS NULL AND usual IS NOT NULL AS name_filled,
       sec IS NULL AND s0 IS NOT NULL AND s1 IS NOT NULL AS time_filled
FROM bounded LEFT JOIN names USING (route_id, direction_id, stop_sequence)"""
SERVICE_DISRUPTIONS_SQL = f"""
WITH {MASTER_CTE},
judged AS (
  SELECT service_date, route_id, direction_id, stop_name, stop_departure_sec AS s,
         COALESCE(headway_branch_seconds, headway_trunk_seconds) AS h, dayname(service_date) AS weekday,
         CASE WHEN s >= 21600 AND s < 36000 THEN 'morning' WHEN s >= 36000 AND s < 54000 THEN 'midday'
              WHEN s >= 54000 AND s < 68400 THEN 'evening' ELSE 'night' END AS time_of_day
  FROM master WHERE stop_departure_sec IS NOT NULL
),
gaps AS (
  SELECT judged.*, row_number() OVER (PARTITION BY service_date, route_id, direction_id ORDER BY s - h, s, stop_name) AS i
  FROM judged JOIN scheduled_headways p USING (route_id, weekday, time_of_day)
  WHERE p.scheduled_headway_seconds > 0 AND h > 2 * p.scheduled_headway_seconds
),
opened AS (
  SELECT *, COALESCE(s - h > max(s) OVER (PARTITION BY service_date, route_id, direction_id ORDER BY i
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM gaps
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY service_date, route_id, direction_id ORDER BY i) AS disruption
  FROM opened
)
SELECT service_date, route_id, direction_id, min(s - h) AS start_sec, max(s) AS end_sec, count(*) AS long_gaps,
       count(DISTINCT stop_name) AS stops, max(h) AS longest_gap, first(stop_name ORDER BY h DESC, stop_name) AS worst_stop
FROM numbered GROUP BY service_date, route_id, direction_id, disruption"""
TRANSFER_WAITS_SQL = f"""
WITH {MASTER_CTE},
v AS (SELECT stop_name, service_date, route_id, direction_id, stop_departure_sec AS s FROM master WHERE stop_departure_sec IS NOT NULL),
changes AS (
  SELECT v.*, l.route_id AS to_route, l.direction_id AS to_direction
  FROM v JOIN (SELECT DISTINCT stop_name, service_date, route_id, direction_id FROM v) l USING (stop_name, service_date)
  WHERE l.route_id <> v.route_id
),
waits AS (
  SELECT c.*, n.s - c.s AS wait
  FROM changes c ASOF LEFT JOIN v n ON c.stop_name = n.stop_name AND c.service_date = n.service_date
       AND c.to_route = n.route_id AND c.to_direction = n.direction_id AND c.s <= n.s
)
SELECT stop_name, route_id AS from_route, direction_id AS from_direction, to_route, to_direction, count(*) AS changes,
       count(*) FILTER (WHERE wait IS NULL) AS missed, avg(wait) AS avg_wait,
       quantile_cont(wait, 0.5) AS median_wait, quantile_cont(wait, 0.9) AS p90_wait
FROM waits GROUP BY ALL"""
