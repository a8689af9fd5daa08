"""Jobs of the dashboard's query path, one selection at a time.

Selection parameters are the endpoint's raw strings; None or '' means not
supplied, which is the page's first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headwise.functions.headway import effective_headway, is_offpeak, is_peak
from headwise.functions.params import Selection
from headwise.operators import features as feat
from headwise.operators.clustering import (
    attach_cluster_tier,
    cluster_summary,
    kmeans_labels,
    rank_clusters,
    stand_in_cluster,
    with_cluster_avg_wait,
)
from headwise.operators.display import (
    classify_reliability,
    flag_focus_stop,
    flag_sparse,
    largest_metrics,
    metric_extents,
    variability_score,
    wait_summary_minutes,
)
from headwise.operators.filters import (
    filter_combined,
    filter_corridor,
    filter_month,
    filter_route,
    filter_route_family,
    filter_stop,
    filter_time_of_day,
    filter_weekday,
)
from headwise.operators.stats import (
    drop_undefined_stats,
    stop_wait_stats,
    with_ratio_and_cv,
)
from headwise.plans.common import Tables
from headwise.plans.report import (
    dashboard_stop_view,
    filtered_stop_stats,
    stop_reliability_report,
    with_z,
)
from headwise.plans.sql_parts import FILTERED_CTE, SCAN_CTE, STAND_IN_CTE, STAT_AGGREGATES
from headwise.schema import (
    DEFAULT_FOCUS_STOP,
    FEATURES,
    FILTERED_STATS_COLUMNS,
    MAX_CLUSTERS,
    SPARSE_MINIMUM_RECORDS,
    STOP_STATS_COLUMNS,
    UNRELIABLE_LIMIT_SECONDS,
)
from headwise.session import materialize, new_run_dir
from headwise.sources.sinks import write_json_lines
from headwise.sources.tables import scan_departures


def _selection(line, stop, day, time_of_day, month) -> Selection:
    return Selection(line=line, stop=stop, day=day, time_of_day=time_of_day, month=month)


# Scans and filters.

def run_scan_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All departures in the eight analysis columns, NaN as NULL."""
    return scan_departures(Tables(spark, tables_dir).departures)


def run_filter_combined(spark: SparkSession, tables_dir: str, line=None, stop=None,
                        day=None, time_of_day=None, month=None) -> DataFrame:
    """Departures kept by the five optional dashboard filters together."""
    t = Tables(spark, tables_dir)
    return filter_combined(t.departures, _selection(line, stop, day, time_of_day, month),
                           t.line_options, t.corridor_stops)


def run_filter_stop(spark: SparkSession, tables_dir: str,
                    stop: str = "Kestrel Exchange") -> DataFrame:
    """Departures at one stop, on every route."""
    return filter_stop(Tables(spark, tables_dir).departures, stop)


def run_filter_corridor(spark: SparkSession, tables_dir: str,
                        corridor: str = "Northgate/Harbor") -> DataFrame:
    """Departures at a corridor's listed stops, on any route."""
    t = Tables(spark, tables_dir)
    return filter_corridor(t.departures, t.corridor_stops, corridor)


def run_filter_route_family(spark: SparkSession, tables_dir: str,
                            prefix: str = "Green") -> DataFrame:
    """Departures on every branch whose route id starts with the prefix."""
    return filter_route_family(Tables(spark, tables_dir).departures, prefix)


def run_filter_route(spark: SparkSession, tables_dir: str, route: str = "Red") -> DataFrame:
    """Departures on one exact route."""
    return filter_route(Tables(spark, tables_dir).departures, route)


def run_filter_weekday(spark: SparkSession, tables_dir: str, day: str = "Monday") -> DataFrame:
    """Departures whose operating day is the named weekday."""
    return filter_weekday(Tables(spark, tables_dir).departures, day)


def run_filter_month(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Departures in one month of the year, all years pooled."""
    return filter_month(Tables(spark, tables_dir).departures, month)


def run_filter_time_of_day(spark: SparkSession, tables_dir: str,
                           band: str = "night") -> DataFrame:
    """Departures in one time-of-day band."""
    return filter_time_of_day(Tables(spark, tables_dir).departures, band)


def run_effective_headway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every departure plus h, the headway the statistics use."""
    return Tables(spark, tables_dir).departures.withColumn("h", effective_headway())


def run_peak_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every departure plus is_peak and is_offpeak."""
    return (Tables(spark, tables_dir).departures
            .withColumn("is_peak", is_peak()).withColumn("is_offpeak", is_offpeak()))


# Per-stop statistics.

def run_stop_wait_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stop headway statistics over all departures."""
    return stop_wait_stats(scan_departures(Tables(spark, tables_dir).departures))


def run_drop_undefined_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stop statistics of stops with at least two headways."""
    return drop_undefined_stats(run_stop_wait_stats(spark, tables_dir))


def run_peak_offpeak_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop's peak over off-peak mean headway."""
    return (with_ratio_and_cv(run_stop_wait_stats(spark, tables_dir))
            .select("stop_name", "peak_wait", "offpeak_wait", "peak_offpeak_ratio"))


def run_wait_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop's coefficient of variation of headways."""
    return (with_ratio_and_cv(run_stop_wait_stats(spark, tables_dir))
            .select("stop_name", "avg_wait", "std_dev", "cv"))


def run_filtered_stop_stats(spark: SparkSession, tables_dir: str, line=None, stop=None,
                            day=None, time_of_day=None, month=None) -> DataFrame:
    """Per-stop statistics of one selection with ratio and cv."""
    t = Tables(spark, tables_dir)
    return filtered_stop_stats(t.departures, _selection(line, stop, day, time_of_day, month),
                               t.line_options, t.corridor_stops)


# Feature preparation and clustering of one selection.

def _stats_and_plan(spark, tables_dir, line, stop, day, time_of_day, month):
    stats = materialize(run_filtered_stop_stats(spark, tables_dir, line, stop, day,
                                                time_of_day, month), "stop-stats")
    return stats, feat.plan_features(stats)


def run_available_features(spark: SparkSession, tables_dir: str, line=None, stop=None,
                           day=None, time_of_day=None, month=None) -> DataFrame:
    """Which clustering features at least one surviving stop has."""
    return feat.available_features(run_filtered_stop_stats(
        spark, tables_dir, line, stop, day, time_of_day, month))


def run_cluster_gate(spark: SparkSession, tables_dir: str, line=None, stop=None,
                     day=None, time_of_day=None, month=None) -> DataFrame:
    """Whether the selection has enough stops to cluster."""
    return feat.cluster_gate(run_filtered_stop_stats(
        spark, tables_dir, line, stop, day, time_of_day, month))


def run_complete_cases(spark: SparkSession, tables_dir: str, line=None, stop=None,
                       day=None, time_of_day=None, month=None) -> DataFrame:
    """Stops having every usable clustering feature."""
    stats, plan = _stats_and_plan(spark, tables_dir, line, stop, day, time_of_day, month)
    return feat.complete_cases(stats, plan)


def run_winsorize_features(spark: SparkSession, tables_dir: str, line=None, stop=None,
                           day=None, time_of_day=None, month=None) -> DataFrame:
    """Complete stops with features capped at their 0.92 quantile."""
    stats, plan = _stats_and_plan(spark, tables_dir, line, stop, day, time_of_day, month)
    return feat.winsorize_features(stats, plan)


def run_standardize_features(spark: SparkSession, tables_dir: str, line=None, stop=None,
                             day=None, time_of_day=None, month=None) -> DataFrame:
    """z-scores of the capped features over the stops being clustered."""
    stats, plan = _stats_and_plan(spark, tables_dir, line, stop, day, time_of_day, month)
    return feat.standardize_features(stats, plan)


def run_kmeans_stops(spark: SparkSession, tables_dir: str, line=None, stop=None,
                     day=None, time_of_day=None, month=None,
                     max_clusters: int = MAX_CLUSTERS) -> DataFrame:
    """stop_name and k-means cluster of each standardised stop."""
    stats, plan = _stats_and_plan(spark, tables_dir, line, stop, day, time_of_day, month)
    if not plan.clustered or plan.complete == 0:
        return stats.where(F.lit(False)).select(
            "stop_name", F.lit(None).cast("int").alias("cluster"))
    points, zcols = with_z(feat.winsorize_features(stats, plan), plan)
    labeled = kmeans_labels(points, zcols, min(max_clusters, plan.complete))
    return labeled.select("stop_name", "cluster")


def run_stop_reliability_report(spark: SparkSession, tables_dir: str, line=None, stop=None,
                                day=None, time_of_day=None, month=None,
                                output: str | None = None) -> DataFrame:
    """The dashboard's data endpoint: capped, clustered per-stop statistics.

    The rows are also written as JSON Lines, NULL kept as null, to ``output``
    or a fresh folder under the session's shared checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    report = materialize(stop_reliability_report(
        t.departures, _selection(line, stop, day, time_of_day, month), t.line_options, t.corridor_stops), "report")
    write_json_lines(report, output or new_run_dir(spark, "report-json"))
    return report


def run_dashboard_stop_view(spark: SparkSession, tables_dir: str, line=None, stop=None,
                            day=None, time_of_day=None, month=None,
                            focus: str = DEFAULT_FOCUS_STOP) -> DataFrame:
    """The dashboard page's per-stop data for one selection."""
    t = Tables(spark, tables_dir)
    return dashboard_stop_view(t.departures, _selection(line, stop, day, time_of_day, month),
                               t.line_options, t.corridor_stops, focus)


def run_export_json_records(spark: SparkSession, tables_dir: str, line=None, stop=None,
                            day=None, time_of_day=None, month=None,
                            output: str | None = None) -> DataFrame:
    """Write the report as JSON Lines and return the written objects.

    ``output`` defaults to a fresh folder under the session's shared
    checkpoint folder.
    """
    path = output or new_run_dir(spark, "export_json_records")
    run_stop_reliability_report(spark, tables_dir, line, stop, day, time_of_day, month, path)
    return spark.read.text(path).select(F.col("value").alias("json"))


# Cluster steps on stand-in labels, so they can be checked without a fit.

def _stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The steps join the stops with their own clusters; written once, the departures are read once.
    return stand_in_cluster(materialize(run_filtered_stop_stats(spark, tables_dir), "stop-stats"))


def run_cluster_avg_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop's cluster mean wait under stand-in labels."""
    return with_cluster_avg_wait(_stand_in(spark, tables_dir)).select(
        *FILTERED_STATS_COLUMNS, "cluster", "cluster_avg_wait")


def run_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stand-in clusters with their mean wait."""
    return cluster_summary(_stand_in(spark, tables_dir))


def run_rank_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in clusters ranked by mean wait."""
    return rank_clusters(cluster_summary(_stand_in(spark, tables_dir)))


def run_attach_cluster_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop's stand-in cluster, its rank and tier name."""
    return attach_cluster_tier(_stand_in(spark, tables_dir)).select(
        "stop_name", "cluster", "cluster_rank", "tier")


# Display rules.

def run_classify_reliability(spark: SparkSession, tables_dir: str, line=None, stop=None,
                             day=None, time_of_day=None, month=None,
                             limit: float = UNRELIABLE_LIMIT_SECONDS) -> DataFrame:
    """Each stop reliable or unreliable by its mean headway."""
    stats = run_filtered_stop_stats(spark, tables_dir, line, stop, day, time_of_day, month)
    return classify_reliability(stats, limit).select("stop_name", "avg_wait", "reliability")


def run_flag_sparse(spark: SparkSession, tables_dir: str, line=None, stop=None,
                    day=None, time_of_day=None, month=None,
                    minimum: int = SPARSE_MINIMUM_RECORDS) -> DataFrame:
    """Stops with too few records to trust."""
    stats = run_filtered_stop_stats(spark, tables_dir, line, stop, day, time_of_day, month)
    return flag_sparse(stats, minimum).select("stop_name", "record_count", "is_sparse")


def run_variability_score(spark: SparkSession, tables_dir: str, line=None, stop=None,
                          day=None, time_of_day=None, month=None) -> DataFrame:
    """Each stop's marker size from its deviation."""
    stats = run_filtered_stop_stats(spark, tables_dir, line, stop, day, time_of_day, month)
    return variability_score(stats).select("stop_name", "std_dev", "variability_score")


def run_flag_focus_stop(spark: SparkSession, tables_dir: str, line=None, stop=None,
                        day=None, time_of_day=None, month=None,
                        focus: str = DEFAULT_FOCUS_STOP) -> DataFrame:
    """The focus stop flag and every stop's display emphasis."""
    stats = run_filtered_stop_stats(spark, tables_dir, line, stop, day, time_of_day, month)
    return flag_focus_stop(stats, focus).select("stop_name", "record_count", "is_focus", "emphasis")


def run_wait_summary_minutes(spark: SparkSession, tables_dir: str, line=None, stop=None,
                             day=None, time_of_day=None, month=None) -> DataFrame:
    """Popup figures: record count and minute values of mean, median, deviation."""
    stats = run_filtered_stop_stats(spark, tables_dir, line, stop, day, time_of_day, month)
    return wait_summary_minutes(stats).select(
        "stop_name", "record_count", "avg_min", "median_min", "std_min")


def run_metric_extents(spark: SparkSession, tables_dir: str, line=None, stop=None,
                       day=None, time_of_day=None, month=None) -> DataFrame:
    """Scatter position of each stop as fractions of the largest values."""
    stats = run_filtered_stop_stats(spark, tables_dir, line, stop, day, time_of_day, month)
    tops = Observation()
    written = materialize(stats.observe(tops, *largest_metrics()), "stop-stats")
    return metric_extents(written, tops=tops.get).select("stop_name", "avg_wait", "std_dev", "x_frac", "y_frac")


# Reference SQL of the jobs above, with their default parameters.

DEPARTURE_COLUMNS_SQL = ("stop_name, route_id, service_date, stop_departure_sec, stop_lat, "
                         "stop_lon, headway_branch_seconds, headway_trunk_seconds, trip_id, "
                         "direction_id, stop_sequence, vehicle_label, recorded_at")

SCAN_DEPARTURES_SQL = f"WITH {SCAN_CTE} SELECT * FROM scan"
FILTER_COMBINED_SQL = "SELECT * FROM departures"
FILTER_STOP_SQL = "SELECT * FROM departures WHERE stop_name = 'Kestrel Exchange'"
FILTER_CORRIDOR_SQL = """SELECT * FROM departures WHERE stop_name IN
  (SELECT stop_name FROM corridor_stops WHERE corridor = 'Northgate/Harbor')"""
FILTER_ROUTE_FAMILY_SQL = "SELECT * FROM departures WHERE starts_with(route_id, 'Green')"
FILTER_ROUTE_SQL = "SELECT * FROM departures WHERE route_id = 'Red'"
FILTER_WEEKDAY_SQL = "SELECT * FROM departures WHERE dayname(service_date) = 'Monday'"
FILTER_MONTH_SQL = "SELECT * FROM departures WHERE month(service_date) = 1"
FILTER_TIME_OF_DAY_SQL = """SELECT * FROM departures
  WHERE stop_departure_sec >= 68400 OR stop_departure_sec < 21600"""
EFFECTIVE_HEADWAY_SQL = f"""SELECT {DEPARTURE_COLUMNS_SQL},
  COALESCE(CASE WHEN isnan(headway_branch_seconds) THEN NULL ELSE headway_branch_seconds END,
           CASE WHEN isnan(headway_trunk_seconds) THEN NULL ELSE headway_trunk_seconds END) AS h
FROM departures"""
PEAK_PERIOD_SQL = f"""SELECT {DEPARTURE_COLUMNS_SQL},
  COALESCE(stop_departure_sec BETWEEN 25200 AND 32400
           OR stop_departure_sec BETWEEN 57600 AND 68400, false) AS is_peak,
  COALESCE(stop_departure_sec NOT BETWEEN 25200 AND 68400, false) AS is_offpeak
FROM departures"""

STOP_WAIT_STATS_SQL = f"""WITH {SCAN_CTE}
SELECT stop_name, {STAT_AGGREGATES} FROM dep GROUP BY stop_name"""
DROP_UNDEFINED_STATS_SQL = f"""WITH {FILTERED_CTE}
SELECT {', '.join(STOP_STATS_COLUMNS)} FROM filtered"""
PEAK_OFFPEAK_RATIO_SQL = f"""WITH {SCAN_CTE},
stats AS (SELECT stop_name, {STAT_AGGREGATES} FROM dep GROUP BY stop_name)
SELECT stop_name, peak_wait, offpeak_wait,
       CASE WHEN offpeak_wait <> 0 THEN peak_wait / offpeak_wait END AS peak_offpeak_ratio
FROM stats"""
WAIT_CV_SQL = f"""WITH {SCAN_CTE},
stats AS (SELECT stop_name, {STAT_AGGREGATES} FROM dep GROUP BY stop_name)
SELECT stop_name, avg_wait, std_dev, CASE WHEN avg_wait <> 0 THEN std_dev / avg_wait END AS cv
FROM stats"""
FILTERED_STOP_STATS_SQL = f"WITH {FILTERED_CTE} SELECT * FROM filtered"

AVAILABLE_FEATURES_SQL = f"WITH {FILTERED_CTE} " + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count({f}) AS present_count, count({f}) > 0 AS kept FROM filtered"
    for f in FEATURES)
CLUSTER_GATE_SQL = f"""WITH {FILTERED_CTE}
SELECT count(*) AS stops, count(*) >= 3 AS clustered FROM filtered"""

_PRESENCE_CTE = f"""{FILTERED_CTE},
presence AS (
  SELECT count(*) AS n, {', '.join(f'count({f}) > 0 AS k_{f}' for f in FEATURES)}
  FROM filtered
),
complete AS (
  SELECT f.* FROM filtered f, presence p
  WHERE p.n < 3 OR ({' AND '.join(f'(NOT p.k_{f} OR f.{f} IS NOT NULL)' for f in FEATURES)})
),
caps AS (
  SELECT {', '.join(f'quantile_cont({f}, 0.92) AS c_{f}' for f in FEATURES)} FROM complete
),
capped AS (
  SELECT stop_name, lat, lon, record_count,
         CASE WHEN p.n >= 3 AND avg_wait > c.c_avg_wait THEN c.c_avg_wait ELSE avg_wait END AS avg_wait,
         CASE WHEN p.n >= 3 AND std_dev > c.c_std_dev THEN c.c_std_dev ELSE std_dev END AS std_dev,
         median_wait, p90_wait, peak_wait, offpeak_wait,
         CASE WHEN p.n >= 3 AND peak_offpeak_ratio > c.c_peak_offpeak_ratio
              THEN c.c_peak_offpeak_ratio ELSE peak_offpeak_ratio END AS peak_offpeak_ratio,
         CASE WHEN p.n >= 3 AND cv > c.c_cv THEN c.c_cv ELSE cv END AS cv
  FROM complete, presence p, caps c
)"""
COMPLETE_CASES_SQL = f"WITH {_PRESENCE_CTE} SELECT * FROM complete"
WINSORIZE_FEATURES_SQL = f"WITH {_PRESENCE_CTE} SELECT * FROM capped"
STANDARDIZE_FEATURES_SQL = f"""WITH {_PRESENCE_CTE},
moments AS (
  SELECT {', '.join(f'avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}' for f in FEATURES)}
  FROM capped
)
SELECT stop_name, {', '.join(
    f'''CASE WHEN NOT p.k_{f} THEN NULL
             WHEN s_{f} <= 1e-12 * greatest(1.0, abs(m_{f})) THEN 0.0
             ELSE ({f} - m_{f}) / s_{f} END AS z_{f}''' for f in FEATURES)}
FROM capped, moments, presence p
WHERE p.n >= 3"""

CLUSTER_AVG_WAIT_SQL = f"""WITH {STAND_IN_CTE}
SELECT {', '.join('l.' + c for c in FILTERED_STATS_COLUMNS)}, l.cluster, s.cluster_avg_wait
FROM labeled l LEFT JOIN summary s ON l.cluster = s.cluster"""
CLUSTER_SUMMARY_SQL = f"WITH {STAND_IN_CTE} SELECT cluster, cluster_avg_wait FROM summary"
RANK_CLUSTERS_SQL = f"WITH {STAND_IN_CTE} SELECT cluster, cluster_avg_wait, cluster_rank FROM ranked"
ATTACH_CLUSTER_TIER_SQL = f"""WITH {STAND_IN_CTE}
SELECT l.stop_name, l.cluster, r.cluster_rank,
       CASE WHEN r.cluster_rank IS NULL THEN 'unclustered'
            ELSE 'tier_' || CAST(r.cluster_rank AS VARCHAR) END AS tier
FROM labeled l LEFT JOIN ranked r ON l.cluster = r.cluster"""

CLASSIFY_RELIABILITY_SQL = f"""WITH {FILTERED_CTE}
SELECT stop_name, avg_wait, CASE WHEN avg_wait > 600 THEN 'unreliable' ELSE 'reliable' END
       AS reliability FROM filtered"""
FLAG_SPARSE_SQL = f"""WITH {FILTERED_CTE}
SELECT stop_name, record_count, record_count < 15 AS is_sparse FROM filtered"""
VARIABILITY_SCORE_SQL = f"""WITH {FILTERED_CTE}
SELECT stop_name, std_dev, 4 + 0.3 * std_dev / 60 AS variability_score FROM filtered"""
FLAG_FOCUS_STOP_SQL = f"""WITH {FILTERED_CTE}
SELECT stop_name, record_count, COALESCE(stop_name = 'Northgate Terminal', false) AS is_focus,
       CASE WHEN COALESCE(stop_name = 'Northgate Terminal', false) THEN 1.0
            WHEN record_count < 15 THEN 0.3 ELSE 0.8 END AS emphasis
FROM filtered"""
WAIT_SUMMARY_MINUTES_SQL = f"""WITH {FILTERED_CTE}
SELECT stop_name, record_count, floor(avg_wait / 6 + 0.5) / 10 AS avg_min,
       floor(median_wait / 6 + 0.5) / 10 AS median_min, floor(std_dev / 6 + 0.5) / 10 AS std_min
FROM filtered"""
METRIC_EXTENTS_SQL = f"""WITH {FILTERED_CTE},
tops AS (SELECT max(avg_wait) AS ta, max(std_dev) AS ts FROM filtered)
SELECT stop_name, avg_wait, std_dev,
       CASE WHEN ta <> 0 THEN avg_wait / (1.05 * ta) END AS x_frac,
       CASE WHEN ts <> 0 THEN std_dev / (1.05 * ts) END AS y_frac
FROM filtered, tops"""
