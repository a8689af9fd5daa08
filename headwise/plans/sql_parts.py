"""Reference SQL fragments (DuckDB dialect) that state what the jobs return.

They read views named after the tables (departures, dashboard_requests,
line_options, corridor_stops) and serve as independent checks of the Spark
plans in the tests.  Full statements live next to each job.
"""

# departures in the analysis columns with NaN as NULL, plus h and the periods.
SCAN_CTE = """
scan AS (
  SELECT stop_name, route_id, service_date, stop_departure_sec,
         CASE WHEN isnan(stop_lat) THEN NULL ELSE stop_lat END AS stop_lat,
         CASE WHEN isnan(stop_lon) THEN NULL ELSE stop_lon END AS stop_lon,
         CASE WHEN isnan(headway_branch_seconds) THEN NULL ELSE headway_branch_seconds END
           AS headway_branch_seconds,
         CASE WHEN isnan(headway_trunk_seconds) THEN NULL ELSE headway_trunk_seconds END
           AS headway_trunk_seconds
  FROM departures
),
dep AS (
  SELECT *, COALESCE(headway_branch_seconds, headway_trunk_seconds) AS h,
         COALESCE(stop_departure_sec BETWEEN 25200 AND 32400
                  OR stop_departure_sec BETWEEN 57600 AND 68400, false) AS is_peak,
         COALESCE(stop_departure_sec NOT BETWEEN 25200 AND 68400, false) AS is_offpeak
  FROM scan
)"""

# The statistics columns of stop_wait_stats as aggregates over dep.
STAT_AGGREGATES = """
  avg(stop_lat) AS lat, avg(stop_lon) AS lon, count(*) AS record_count,
  avg(h) AS avg_wait, stddev_samp(h) AS std_dev,
  quantile_cont(h, 0.5) AS median_wait, quantile_cont(h, 0.9) AS p90_wait,
  avg(CASE WHEN is_peak THEN h END) AS peak_wait,
  avg(CASE WHEN is_offpeak THEN h END) AS offpeak_wait"""

# Per-stop statistics over all departures, with ratio and cv, under two
# headways dropped: filtered_stop_stats with nothing supplied.
FILTERED_CTE = f"""{SCAN_CTE},
stats AS (
  SELECT stop_name, {STAT_AGGREGATES}
  FROM dep GROUP BY stop_name
),
filtered AS (
  SELECT *,
         CASE WHEN offpeak_wait <> 0 THEN peak_wait / offpeak_wait END AS peak_offpeak_ratio,
         CASE WHEN avg_wait <> 0 THEN std_dev / avg_wait END AS cv
  FROM stats
  WHERE avg_wait IS NOT NULL AND std_dev IS NOT NULL AND median_wait IS NOT NULL
)"""

# Stand-in cluster labels over filtered: min(3, floor(median / 200)), NULL for
# NULL names and names with outer white space.
STAND_IN_CTE = f"""{FILTERED_CTE},
labeled AS (
  SELECT *, CASE WHEN stop_name IS NULL OR regexp_matches(stop_name, '^\\s|\\s$') THEN NULL
                 ELSE CAST(least(3, floor(median_wait / 200)) AS INTEGER) END AS cluster
  FROM filtered
),
summary AS (
  SELECT cluster, avg(avg_wait) AS cluster_avg_wait
  FROM labeled WHERE cluster IS NOT NULL GROUP BY cluster
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY cluster_avg_wait, cluster) - 1 AS INTEGER)
           AS cluster_rank
  FROM summary
)"""
