"""Jobs over every dashboard form selection at once.

The form offers a line choice, weekday, time band and month, each possibly
'all': 7 x 8 x 5 x 13 = 3,640 selections with the shipped line choices.  The
cube computes all of them in one Spark job from shared headway cells and
writes the result as a table, so the dashboard can read any selection
without touching the departures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators.joins import join_null_safe
from headwise.operators.lookups import broadcast_if_small
from headwise.operators.selections import (
    explode_choices,
    line_places,
    place_memberships,
    selection_cells,
    selection_departures,
    selection_stats,
)
from headwise.functions.headway import time_band, weekday_name
from headwise.operators.stats import with_headway, with_peak_period
from headwise.plans.common import Tables
from headwise.plans.sql_parts import SCAN_CTE, STAT_AGGREGATES
from headwise.schema import STAT_COLUMNS
from headwise.session import materialize, new_run_dir
from headwise.sources.tables import scan_departures

CUBE_KEYS = ["line", "day", "time_of_day", "month"]
# Rank error of the KLL sketches behind the approximate quantiles: with
# k = 1000 the normalised rank error is about 0.35%.
KLL_K = 1000


def line_memberships(pairs: DataFrame, line_options: DataFrame,
                     corridor_stops: DataFrame) -> DataFrame:
    """(stop_name, route_id, line) for every form line choice keeping the pair.

    line NULL is 'all' and keeps every pair; other lines are the non-empty
    line choices, resolved by their match kind.
    """
    places = place_memberships(pairs, line_options, corridor_stops,
                               kinds=("all", "route", "corridor", "prefix"))
    lines = line_places(line_options).where(F.col("line") != "")
    named = join_null_safe(places, lines, ["place_kind", "place_value"]).select(
        "stop_name", "route_id", "line")
    everything = pairs.select("stop_name", "route_id", F.lit(None).cast("string").alias("line"))
    return everything.unionByName(named)


def filter_cube(departures: DataFrame, line_options: DataFrame,
                corridor_stops: DataFrame, quantiles: bool = True) -> DataFrame:
    """Per-stop statistics of every form selection, keyed by the selection.

    One row per selection and stop keeping at least one departure; nothing
    is dropped, capped or clustered.  Equals stop_wait_stats run alone on
    each selection's rows.
    """
    dep = selection_departures(scan_departures(departures))
    cells = materialize(selection_cells(dep), "cube-cells")
    pairs = cells.select("stop_name", "route_id").distinct()
    members = line_memberships(pairs, line_options, corridor_stops)
    stats = selection_stats(dep, cells, members, CUBE_KEYS, quantiles=quantiles)
    return stats.select(*CUBE_KEYS, "stop_name", *STAT_COLUMNS)


def approx_filter_cube(departures: DataFrame, line_options: DataFrame,
                       corridor_stops: DataFrame, kll_k: int = KLL_K) -> DataFrame:
    """The selection cube with quantiles from mergeable KLL sketches.

    Cells hold one sketch each instead of one row per headway value, so the
    expanded data is far smaller; each selection merges its cells' sketches.
    """
    base = with_peak_period(with_headway(scan_departures(departures))).select(
        "stop_name", "route_id", weekday_name().alias("weekday"),
        time_band().alias("band"), F.month("service_date").alias("month"),
        "stop_lat", "stop_lon", "h", "is_peak", "is_offpeak")
    h = F.col("h")
    cells = materialize(base.groupBy("stop_name", "route_id", "weekday", "band", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("stop_lat").alias("lat_s"), F.count("stop_lat").alias("lat_n"),
        F.sum("stop_lon").alias("lon_s"), F.count("stop_lon").alias("lon_n"),
        F.count(h).alias("hn"), F.sum(h).alias("hs"), F.sum(h * h).alias("hss"),
        F.count(F.when(F.col("is_peak"), h)).alias("pk_n"),
        F.sum(F.when(F.col("is_peak"), h)).alias("pk_s"),
        F.count(F.when(F.col("is_offpeak"), h)).alias("op_n"),
        F.sum(F.when(F.col("is_offpeak"), h)).alias("op_s"),
        F.min(h).alias("h_min"), F.max(h).alias("h_max"),
        F.kll_sketch_agg_double(h, F.lit(kll_k)).alias("sketch")), "approx-cube-cells")
    pairs = cells.select("stop_name", "route_id").distinct()
    members = line_memberships(pairs, line_options, corridor_stops)
    rows = explode_choices(join_null_safe(cells, broadcast_if_small(members),
                                          ["stop_name", "route_id"]))
    hn, hs, hss = F.sum("hn"), F.sum("hs"), F.sum("hss")
    merged = rows.groupBy(*CUBE_KEYS, "stop_name").agg(
        F.try_divide(F.sum("lat_s"), F.sum("lat_n")).alias("lat"),
        F.try_divide(F.sum("lon_s"), F.sum("lon_n")).alias("lon"),
        F.sum("n").alias("record_count"),
        F.try_divide(hs, hn).alias("avg_wait"),
        F.when(hn >= 2, F.when(F.min("h_min") == F.max("h_max"), 0.0).otherwise(
            F.sqrt(F.greatest(F.lit(0.0), (hss - hs * hs / hn) / (hn - 1)))))
        .alias("std_dev"),
        F.try_divide(F.sum("pk_s"), F.sum("pk_n")).alias("peak_wait"),
        F.try_divide(F.sum("op_s"), F.sum("op_n")).alias("offpeak_wait"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
        hn.alias("_hn"))
    with_q = merged.withColumns({
        "median_wait_approx": F.when(F.col("_hn") > 0, F.kll_sketch_get_quantile_double(
            "sketch", F.lit(0.5))),
        "p90_wait_approx": F.when(F.col("_hn") > 0, F.kll_sketch_get_quantile_double(
            "sketch", F.lit(0.9))),
    })
    return with_q.select(*CUBE_KEYS, "stop_name", "lat", "lon", "record_count", "avg_wait",
                         "std_dev", "peak_wait", "offpeak_wait",
                         "median_wait_approx", "p90_wait_approx")


def sparse_selection_inventory(departures: DataFrame, line_options: DataFrame,
                               corridor_stops: DataFrame) -> DataFrame:
    """Per form selection: stops, data deserts, defined and unreliable stops,
    and whether the selection can be clustered.  Values are uncapped."""
    stats = filter_cube(departures, line_options, corridor_stops, quantiles=False)
    return stats.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(F.when(F.col("record_count") < 15, 1)).alias("sparse_stops"),
        F.count("std_dev").alias("defined_stops"),
        F.count(F.when(F.col("avg_wait") > 600, 1)).alias("unreliable_stops"),
    ).withColumn("clusterable", F.col("defined_stops") >= 3)


# Groups an exact-quantile aggregate keeps in its per-task hash map before
# it falls back to sorting.  The cube has many small groups (one per
# selection and stop), whose value maps fit comfortably; past this bound
# Spark still falls back to sort-based aggregation, which spills.
QUANTILE_HASH_GROUPS = "4096"
_FALLBACK_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def _write(spark: SparkSession, df: DataFrame, job: str, output: str | None) -> DataFrame:
    path = output or new_run_dir(spark, job)
    before = spark.conf.get(_FALLBACK_CONF, None)
    spark.conf.set(_FALLBACK_CONF, QUANTILE_HASH_GROUPS)
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FALLBACK_CONF)
        else:
            spark.conf.set(_FALLBACK_CONF, before)
    return spark.read.parquet(path)


def run_filter_cube(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the exact selection cube as a table and return it."""
    t = Tables(spark, tables_dir)
    return _write(spark, filter_cube(t.departures, t.line_options, t.corridor_stops),
                  "filter_cube", output)


def run_approx_filter_cube(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Write the approximate selection cube as a table and return it."""
    t = Tables(spark, tables_dir)
    return _write(spark, approx_filter_cube(t.departures, t.line_options, t.corridor_stops),
                  "approx_filter_cube", output)


def run_sparse_selection_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of stops, deserts and unreliable stops per form selection."""
    t = Tables(spark, tables_dir)
    return sparse_selection_inventory(t.departures, t.line_options, t.corridor_stops)


# Reference SQL: the cube as a union over explicit memberships.
_CUBE_ROWS_CTE = f"""{SCAN_CTE},
lines AS (
  SELECT line, match_kind, match_value FROM line_options WHERE line <> ''
),
member AS (
  SELECT NULL::VARCHAR AS line, d.* FROM dep d
  UNION ALL
  SELECT l.line, d.* FROM dep d JOIN lines l ON
    (l.match_kind = 'all')
    OR (l.match_kind = 'exact' AND d.route_id = l.match_value)
    OR (l.match_kind = 'prefix' AND starts_with(d.route_id, l.match_value))
    OR (l.match_kind = 'corridor' AND d.stop_name IN
        (SELECT stop_name FROM corridor_stops c WHERE c.corridor = l.match_value))
),
tagged AS (
  SELECT *, dayname(service_date) AS wd, month(service_date) AS mo,
         CASE WHEN stop_departure_sec >= 21600 AND stop_departure_sec < 36000 THEN 'morning'
              WHEN stop_departure_sec >= 36000 AND stop_departure_sec < 54000 THEN 'midday'
              WHEN stop_departure_sec >= 54000 AND stop_departure_sec < 68400 THEN 'evening'
              WHEN stop_departure_sec IS NOT NULL THEN 'night' END AS bd
  FROM member
),
expanded AS (
  SELECT t.*, c.day, c.time_of_day, c.month AS month_sel
  FROM tagged t, (SELECT * FROM (VALUES (0), (1)) a(dd), (VALUES (0), (1)) b(bb),
                  (VALUES (0), (1)) m(mm)) x,
       LATERAL (SELECT CASE WHEN x.dd = 1 THEN t.wd END AS day,
                       CASE WHEN x.bb = 1 THEN t.bd END AS time_of_day,
                       CASE WHEN x.mm = 1 THEN t.mo END AS month) c
  WHERE x.bb = 0 OR t.bd IS NOT NULL
)"""
FILTER_CUBE_SQL = f"""WITH {_CUBE_ROWS_CTE}
SELECT line, day, time_of_day, CAST(month_sel AS INTEGER) AS month, stop_name, {STAT_AGGREGATES}
FROM expanded GROUP BY line, day, time_of_day, month_sel, stop_name"""
SPARSE_SELECTION_INVENTORY_SQL = f"""WITH {_CUBE_ROWS_CTE},
cube AS (
  SELECT line, day, time_of_day, month_sel, stop_name, count(*) AS record_count,
         stddev_samp(h) AS std_dev, avg(h) AS avg_wait
  FROM expanded GROUP BY line, day, time_of_day, month_sel, stop_name
)
SELECT line, day, time_of_day, CAST(month_sel AS INTEGER) AS month, count(*) AS stops,
       count(*) FILTER (WHERE record_count < 15) AS sparse_stops,
       count(std_dev) AS defined_stops,
       count(*) FILTER (WHERE avg_wait > 600) AS unreliable_stops,
       count(std_dev) >= 3 AS clusterable
FROM cube GROUP BY line, day, time_of_day, month_sel"""
