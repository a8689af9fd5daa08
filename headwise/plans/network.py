"""Network profiles: headway statistics split by band, month, route, weekday
and hour, day and route, line choice and corridor, plus histograms and
unreliable days.  Each is one or two aggregations over the departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwise.functions.headway import time_band, weekday_name
from headwise.operators.joins import join_null_safe
from headwise.operators.lookups import broadcast_if_small
from headwise.operators.selections import line_places, place_memberships
from headwise.operators.stats import (
    drop_undefined_stats,
    finish_stats,
    headway_cells,
    headway_stats,
    with_headway,
    with_peak_period,
)
from headwise.plans.common import Tables
from headwise.plans.sql_parts import SCAN_CTE, STAT_AGGREGATES
from headwise.schema import ANALYSIS_COLUMNS, STAT_COLUMNS, UNRELIABLE_LIMIT_SECONDS
from headwise.session import materialize
from headwise.sources.tables import clean_doubles, scan_departures


def band_stop_stats(dep: DataFrame) -> DataFrame:
    """Per-stop statistics for each time band; NULL seconds are in no band."""
    df = scan_departures(dep).withColumn("time_of_day", time_band()).where(
        F.col("time_of_day").isNotNull())
    return headway_stats(df, ["time_of_day", "stop_name"]).select(
        "time_of_day", "stop_name", *STAT_COLUMNS)


def monthly_stop_stats(dep: DataFrame) -> DataFrame:
    """Per-stop statistics for each calendar month, years kept apart."""
    df = scan_departures(dep).withColumns({"year": F.year("service_date"),
                                           "month": F.month("service_date")})
    return headway_stats(df, ["year", "month", "stop_name"]).select(
        "year", "month", "stop_name", *STAT_COLUMNS)


def route_stop_stats(dep: DataFrame) -> DataFrame:
    """Per-stop statistics kept apart by route."""
    return headway_stats(scan_departures(dep), ["route_id", "stop_name"]).select(
        "route_id", "stop_name", *STAT_COLUMNS)


def route_direction_stop_stats(dep: DataFrame) -> DataFrame:
    """Per-stop statistics kept apart by route and direction, whose platforms differ."""
    keys = ["route_id", "direction_id", "stop_name"]
    rows = clean_doubles(dep.select(*ANALYSIS_COLUMNS, "direction_id"))
    return headway_stats(rows, keys).select(*keys, *STAT_COLUMNS)


def weekday_hour_profile(dep: DataFrame) -> DataFrame:
    """Per route, weekday and hour of the operating day (hours past 23 kept)."""
    df = (scan_departures(dep).where(F.col("stop_departure_sec").isNotNull())
          .withColumns({"weekday": weekday_name(),
                        "hour": F.floor(F.col("stop_departure_sec") / 3600).cast("long")}))
    return headway_stats(df, ["route_id", "weekday", "hour"]).select(
        "route_id", "weekday", "hour", F.col("record_count").alias("departures"),
        "headways", "avg_wait", "median_wait")


def daily_route_service(dep: DataFrame) -> DataFrame:
    """Per operating day and route: departures, trips and headway levels."""
    scanned = dep.select(*scan_departures(dep).columns, "trip_id")
    stats = headway_stats(scan_departures(dep), ["service_date", "route_id"])
    trips = (scanned.select("service_date", "route_id", "trip_id").distinct()
             .groupBy("service_date", "route_id").agg(F.count("trip_id").alias("trips")))
    return stats.join(trips, ["service_date", "route_id"]).select(
        "service_date", "route_id", F.col("record_count").alias("departures"), "trips",
        "headways", "avg_wait", "median_wait", "p90_wait")


def headway_histogram(dep: DataFrame) -> DataFrame:
    """Rows per stop and one-minute headway bin; no bin is capped."""
    df = with_headway(scan_departures(dep)).where(F.col("h").isNotNull())
    return (df.groupBy("stop_name", (F.floor(F.col("h") / 60) * 60).cast("long")
                       .alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("departures")))


def unreliable_stop_days(dep: DataFrame, limit: float = UNRELIABLE_LIMIT_SECONDS) -> DataFrame:
    """Share of each stop's service days whose mean headway is over the limit."""
    df = with_headway(scan_departures(dep)).where(F.col("h").isNotNull())
    days = df.groupBy("stop_name", "service_date").agg(F.avg("h").alias("day_wait"))
    return (days.groupBy("stop_name").agg(
        F.count(F.lit(1)).alias("service_days"),
        F.count(F.when(F.col("day_wait") > F.lit(float(limit)), 1)).alias("unreliable_days"))
        .withColumn("unreliable_share",
                    F.col("unreliable_days") / F.col("service_days")))


def peak_offpeak_by_route(dep: DataFrame) -> DataFrame:
    """Peak and off-peak headways of each route and their ratio."""
    df = with_peak_period(with_headway(scan_departures(dep)))
    h = F.col("h")
    return (df.groupBy("route_id").agg(
        F.count(F.when(F.col("is_peak"), h)).alias("peak_rows"),
        F.count(F.when(F.col("is_offpeak"), h)).alias("offpeak_rows"),
        F.avg(F.when(F.col("is_peak"), h)).alias("peak_wait"),
        F.avg(F.when(F.col("is_offpeak"), h)).alias("offpeak_wait"))
        .withColumn("peak_offpeak_ratio",
                    F.try_divide(F.col("peak_wait"), F.col("offpeak_wait"))))


def corridor_profile(dep: DataFrame, corridor_stops: DataFrame) -> DataFrame:
    """Statistics along each corridor in stop order; unserved stops get
    record_count 0 and NULL statistics."""
    listed = corridor_stops.select("stop_name").distinct()
    kept = scan_departures(dep).join(listed, "stop_name", "left_semi")
    stats = headway_stats(kept, ["stop_name"])
    out = corridor_stops.join(stats, "stop_name", "left")
    return out.select("corridor", "seq", "stop_name", *[
        F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "record_count" else F.col(c)
        for c in STAT_COLUMNS])


def _line_cells(dep: DataFrame, line_options: DataFrame, corridor_stops: DataFrame):
    """Headway cells joined to every line choice keeping them (line '' is all)."""
    cells = materialize(headway_cells(scan_departures(dep), ["stop_name", "route_id"]), "line-cells")
    pairs = cells.select("stop_name", "route_id").distinct()
    places = place_memberships(pairs, line_options, corridor_stops,
                               kinds=("all", "route", "corridor", "prefix"))
    members = join_null_safe(places, line_places(line_options),
                             ["place_kind", "place_value"]).select("stop_name", "route_id", "line")
    return join_null_safe(cells, broadcast_if_small(members), ["stop_name", "route_id"])


def line_option_summary(dep: DataFrame, line_options: DataFrame,
                        corridor_stops: DataFrame) -> DataFrame:
    """Network-level headway summary of each line choice, all its stops pooled."""
    rows = _line_cells(dep, line_options, corridor_stops)
    stats = finish_stats(rows, ["line"])
    stops = (rows.where(F.col("stop_name").isNotNull()).select("line", "stop_name").distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("stops")))
    out = (line_options.select("line", "label").join(stats, "line", "left")
           .join(stops, "line", "left"))
    return out.select("line", "label",
                      F.coalesce("record_count", F.lit(0)).alias("departures"),
                      F.coalesce("stops", F.lit(0)).alias("stops"),
                      "avg_wait", "median_wait", "p90_wait")


def worst_stops_top_k(dep: DataFrame, line_options: DataFrame, corridor_stops: DataFrame,
                      k: int = 5) -> DataFrame:
    """Per line choice, the k stops with the longest mean headway (uncapped)."""
    rows = _line_cells(dep, line_options, corridor_stops)
    stats = drop_undefined_stats(finish_stats(rows, ["line", "stop_name"]))
    w = Window.partitionBy("line").orderBy(F.col("avg_wait").desc(),
                                           F.col("stop_name").asc_nulls_last())
    return (stats.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("line", "position", "stop_name", "avg_wait", "std_dev", "record_count"))


def approx_stop_percentiles(dep: DataFrame, kll_k: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per stop from KLL sketches.

    Sketches merge map-side, so a hot stop costs one sketch per task.  With
    k = 1000 the rank error is about 0.35%, inside 1% of the headway count.
    """
    df = with_headway(scan_departures(dep)).where(F.col("h").isNotNull())
    sk = df.groupBy("stop_name").agg(F.count(F.lit(1)).alias("headways"),
                                     F.kll_sketch_agg_double("h", F.lit(kll_k)).alias("_s"))
    return sk.select("stop_name", "headways",
                     F.kll_sketch_get_quantile_double("_s", F.lit(0.5)).alias("median_wait_approx"),
                     F.kll_sketch_get_quantile_double("_s", F.lit(0.9)).alias("p90_wait_approx"))


# Jobs.

def run_approx_stop_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_stop_percentiles(Tables(spark, tables_dir).departures)


def run_band_stop_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_stop_stats(Tables(spark, tables_dir).departures)


def run_monthly_stop_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_stop_stats(Tables(spark, tables_dir).departures)


def run_route_stop_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_stop_stats(Tables(spark, tables_dir).departures)


def run_route_direction_stop_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_direction_stop_stats(Tables(spark, tables_dir).departures)


def run_weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_hour_profile(Tables(spark, tables_dir).departures)


def run_daily_route_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_route_service(Tables(spark, tables_dir).departures)


def run_headway_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headway_histogram(Tables(spark, tables_dir).departures)


def run_unreliable_stop_days(spark: SparkSession, tables_dir: str,
                             limit: float = UNRELIABLE_LIMIT_SECONDS) -> DataFrame:
    return unreliable_stop_days(Tables(spark, tables_dir).departures, limit)


def run_peak_offpeak_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_offpeak_by_route(Tables(spark, tables_dir).departures)


def run_corridor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return corridor_profile(t.departures, t.corridor_stops)


def run_line_option_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return line_option_summary(t.departures, t.line_options, t.corridor_stops)


def run_worst_stops_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return worst_stops_top_k(t.departures, t.line_options, t.corridor_stops, k)


# Reference SQL.

_BAND = """CASE WHEN stop_departure_sec >= 21600 AND stop_departure_sec < 36000 THEN 'morning'
              WHEN stop_departure_sec >= 36000 AND stop_departure_sec < 54000 THEN 'midday'
              WHEN stop_departure_sec >= 54000 AND stop_departure_sec < 68400 THEN 'evening'
              WHEN stop_departure_sec IS NOT NULL THEN 'night' END"""
BAND_STOP_STATS_SQL = f"""WITH {SCAN_CTE}
SELECT {_BAND} AS time_of_day, stop_name, {STAT_AGGREGATES}
FROM dep WHERE stop_departure_sec IS NOT NULL GROUP BY 1, 2"""
MONTHLY_STOP_STATS_SQL = f"""WITH {SCAN_CTE}
SELECT CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
       stop_name, {STAT_AGGREGATES}
FROM dep GROUP BY 1, 2, 3"""
ROUTE_STOP_STATS_SQL = f"""WITH {SCAN_CTE}
SELECT route_id, stop_name, {STAT_AGGREGATES} FROM dep GROUP BY 1, 2"""
ROUTE_DIRECTION_STOP_STATS_SQL = f"""WITH {SCAN_CTE},
sided AS (SELECT dep.*, direction_id FROM dep POSITIONAL JOIN (SELECT direction_id FROM departures))
SELECT route_id, direction_id, stop_name, {STAT_AGGREGATES} FROM sided GROUP BY 1, 2, 3"""
WEEKDAY_HOUR_PROFILE_SQL = f"""WITH {SCAN_CTE}
SELECT route_id, dayname(service_date) AS weekday,
       CAST(floor(stop_departure_sec / 3600) AS BIGINT) AS hour,
       count(*) AS departures, count(h) AS headways, avg(h) AS avg_wait,
       quantile_cont(h, 0.5) AS median_wait
FROM dep WHERE stop_departure_sec IS NOT NULL GROUP BY 1, 2, 3"""
DAILY_ROUTE_SERVICE_SQL = f"""WITH {SCAN_CTE.replace('headway_trunk_seconds\n  FROM departures', 'headway_trunk_seconds, trip_id\n  FROM departures')}
SELECT service_date, route_id, count(*) AS departures, count(DISTINCT trip_id) AS trips,
       count(h) AS headways, avg(h) AS avg_wait, quantile_cont(h, 0.5) AS median_wait,
       quantile_cont(h, 0.9) AS p90_wait
FROM dep GROUP BY 1, 2"""
HEADWAY_HISTOGRAM_SQL = f"""WITH {SCAN_CTE}
SELECT stop_name, CAST(60 * floor(h / 60) AS BIGINT) AS bin_start, count(*) AS departures
FROM dep WHERE h IS NOT NULL GROUP BY 1, 2"""
UNRELIABLE_STOP_DAYS_SQL = f"""WITH {SCAN_CTE},
days AS (SELECT stop_name, service_date, avg(h) AS w FROM dep WHERE h IS NOT NULL GROUP BY 1, 2)
SELECT stop_name, count(*) AS service_days, count(*) FILTER (WHERE w > 600) AS unreliable_days,
       count(*) FILTER (WHERE w > 600) / count(*) AS unreliable_share
FROM days GROUP BY 1"""
PEAK_OFFPEAK_BY_ROUTE_SQL = f"""WITH {SCAN_CTE},
r AS (
  SELECT route_id, count(CASE WHEN is_peak THEN h END) AS peak_rows,
         count(CASE WHEN is_offpeak THEN h END) AS offpeak_rows,
         avg(CASE WHEN is_peak THEN h END) AS peak_wait,
         avg(CASE WHEN is_offpeak THEN h END) AS offpeak_wait
  FROM dep GROUP BY 1
)
SELECT *, CASE WHEN offpeak_wait <> 0 THEN peak_wait / offpeak_wait END AS peak_offpeak_ratio
FROM r"""
CORRIDOR_PROFILE_SQL = f"""WITH {SCAN_CTE},
s AS (SELECT stop_name, {STAT_AGGREGATES} FROM dep GROUP BY 1)
SELECT c.corridor, c.seq, c.stop_name, s.lat, s.lon, COALESCE(s.record_count, 0) AS record_count,
       s.avg_wait, s.std_dev, s.median_wait, s.p90_wait, s.peak_wait, s.offpeak_wait
FROM corridor_stops c LEFT JOIN s ON c.stop_name = s.stop_name"""
_LINE_ROWS_CTE = f"""{SCAN_CTE},
kept AS (
  SELECT l.line, d.* FROM line_options l JOIN dep d ON
    (l.match_kind = 'all')
    OR (l.match_kind = 'exact' AND d.route_id = l.match_value)
    OR (l.match_kind = 'prefix' AND starts_with(d.route_id, l.match_value))
    OR (l.match_kind = 'corridor' AND d.stop_name IN
        (SELECT stop_name FROM corridor_stops c WHERE c.corridor = l.match_value))
)"""
LINE_OPTION_SUMMARY_SQL = f"""WITH {_LINE_ROWS_CTE},
s AS (SELECT line, count(*) AS departures, count(DISTINCT stop_name) AS stops, avg(h) AS avg_wait,
             quantile_cont(h, 0.5) AS median_wait, quantile_cont(h, 0.9) AS p90_wait
      FROM kept GROUP BY 1)
SELECT l.line, l.label, COALESCE(s.departures, 0) AS departures, COALESCE(s.stops, 0) AS stops,
       s.avg_wait, s.median_wait, s.p90_wait
FROM line_options l LEFT JOIN s ON l.line = s.line"""
WORST_STOPS_TOP_K_SQL = f"""WITH {_LINE_ROWS_CTE},
s AS (SELECT line, stop_name, avg(h) AS avg_wait, stddev_samp(h) AS std_dev,
             quantile_cont(h, 0.5) AS median_wait, count(*) AS record_count
      FROM kept GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY avg_wait DESC, stop_name ASC NULLS LAST)
             AS position
      FROM s WHERE avg_wait IS NOT NULL AND std_dev IS NOT NULL AND median_wait IS NOT NULL)
SELECT line, CAST(position AS INTEGER) AS position, stop_name, avg_wait, std_dev, record_count
FROM r WHERE position <= 5"""
