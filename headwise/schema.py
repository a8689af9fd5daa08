"""Declared schemas and the constants of the dashboard's rules."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw departures feed: one row per vehicle departure from a stop.
DEPARTURES_SCHEMA = T.StructType([
    T.StructField("stop_name", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("stop_departure_sec", T.LongType()),
    T.StructField("stop_lat", T.DoubleType()),
    T.StructField("stop_lon", T.DoubleType()),
    T.StructField("headway_branch_seconds", T.DoubleType()),
    T.StructField("headway_trunk_seconds", T.DoubleType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("direction_id", T.IntegerType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("vehicle_label", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])
DEPARTURE_COLUMNS = [f.name for f in DEPARTURES_SCHEMA.fields]

# The eight columns the headway analysis reads.
ANALYSIS_COLUMNS = DEPARTURE_COLUMNS[:8]

# A departure event, and a delivered version of it.
EVENT_KEY = ["service_date", "trip_id", "stop_sequence"]
VERSION_KEY = EVENT_KEY + ["recorded_at"]

# Log of calls to the dashboard's data endpoint; arguments are raw strings.
REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("stop", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("month", T.StringType()),
])
REQUEST_ARGUMENTS = ["line", "stop", "day", "time_of_day", "month"]

# The dashboard's line choices and the stop lists of corridor choices.
LINE_OPTIONS_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("match_kind", T.StringType()),
    T.StructField("match_value", T.StringType()),
])
CORRIDOR_STOPS_SCHEMA = T.StructType([
    T.StructField("corridor", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("stop_name", T.StringType()),
])

# The planned gap between vehicles of a route, by weekday and time-of-day band.
SCHEDULED_HEADWAYS_SCHEMA = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("scheduled_headway_seconds", T.LongType()),
])

# Per-stop statistics, in output order.
STAT_COLUMNS = [
    "lat", "lon", "record_count", "avg_wait", "std_dev", "median_wait",
    "p90_wait", "peak_wait", "offpeak_wait",
]
STOP_STATS_COLUMNS = ["stop_name"] + STAT_COLUMNS
FILTERED_STATS_COLUMNS = STOP_STATS_COLUMNS + ["peak_offpeak_ratio", "cv"]
REPORT_COLUMNS = FILTERED_STATS_COLUMNS + ["cluster", "cluster_avg_wait"]

# Time-of-day bands as [start, end) in seconds from midnight of the operating
# day; night is the complement and wraps past midnight.
MORNING = (21600, 36000)
MIDDAY = (36000, 54000)
EVENING = (54000, 68400)
BANDS = ("morning", "midday", "evening", "night")

# Peak periods, both ends included; off-peak lies outside [PEAK_AM[0], PEAK_PM[1]].
PEAK_AM = (25200, 32400)
PEAK_PM = (57600, 68400)

# Full English weekday names as the dashboard sends them.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
            "Saturday", "Sunday")

# Clustering features in their fixed order, and the clustering parameters.
FEATURES = ("avg_wait", "std_dev", "peak_offpeak_ratio", "cv")
MIN_STOPS_TO_CLUSTER = 3
CAP_QUANTILE = 0.92
MAX_CLUSTERS = 4
KMEANS_SEED = 42
KMEANS_MAX_ITER = 300

# Display rules of the dashboard page.
UNRELIABLE_LIMIT_SECONDS = 600.0
SPARSE_MINIMUM_RECORDS = 15
DEFAULT_FOCUS_STOP = "Northgate Terminal"
