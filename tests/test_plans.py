"""Physical plans: filters reach the scan, only used columns are read, and
the statistics stay in the JVM."""

import pytest
from pyspark.sql import functions as F

from headwise.functions.params import Selection
from headwise.operators import refresh
from headwise.operators.cleaning import clean_versions
from headwise.operators.feed import latest_versions
from headwise.operators.filters import filter_combined
from headwise.operators.selections import choice_shapes, explode_choices, route_pools
from headwise.operators.stats import counted_quantiles, quantile_ranges, ranged_quantiles, stop_wait_stats, value_range
from headwise.plans import batch, cube, dashboard, feed, journeys, usage
from headwise.plans.common import Tables
from headwise.sources.tables import scan_departures
from tests.frames import data_dir


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_are_pushed_to_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = filter_combined(scan_departures(t.departures),
                         Selection(line="Green", time_of_day="morning"),
                         t.line_options, t.corridor_stops)
    plan = _plan(df)
    assert "PushedFilters: [" in plan and "StringStartsWith(route_id,Green)" in plan
    assert "GreaterThanOrEqual(stop_departure_sec,21600)" in plan


def test_corridor_becomes_an_in_list(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = filter_combined(t.departures, Selection(line="Northgate/Harbor"),
                         t.line_options, t.corridor_stops)
    assert "In(stop_name" in _plan(df)


def test_stats_read_only_analysis_columns_without_python(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(stop_wait_stats(scan_departures(t.departures)))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "trip_id" not in read and "recorded_at" not in read and "vehicle_label" not in read
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("job", ["attach_cluster_tier", "cluster_avg_wait", "metric_extents"])
def test_departures_are_scanned_once(spark, monkeypatch, job):
    plans, write = [], dashboard.materialize

    def noting(df, name):
        plans.append(_plan(df))
        return write(df, name)

    monkeypatch.setattr(dashboard, "materialize", noting)
    plans.append(_plan(getattr(dashboard, f"run_{job}")(spark, data_dir("sf0.001"))))
    assert sum(plan.count("/departures.parquet]") for plan in plans) == 1


def test_only_wanted_choices_are_expanded(spark):
    cell = spark.createDataFrame([("Monday", "night", 3), ("Monday", None, 3)], "weekday string, band string, month int")
    wanted = spark.createDataFrame([(None, None, 3), (None, None, 4), (None, "night", None)], "day string, time_of_day string, month int")
    found = explode_choices(cell, choice_shapes(wanted)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, None, 3), (None, "night", None), (None, None, 3)], key=str)
    assert explode_choices(cell).count() == 8 + 4


def test_places_with_the_same_routes_share_a_pool(spark):
    members = spark.createDataFrame([("A", "r1", None), ("A", "r2", None), ("A", "r2", "corridor"), ("A", "r1", "corridor"), ("A", "r1", "r1")],
                                    "stop_name string, route_id string, line string")
    pools = {tuple(sorted(r.route_id for r in row.routes)): {p.line for p in row.places} for row in route_pools(members, ["line"]).collect()}
    assert pools == {("r1", "r2"): {None, "corridor"}, ("r1",): {"r1"}}


def test_counted_quantiles_equal_percentile(spark):
    rows = spark.createDataFrame([("a", -5.0, 1), ("a", 0.0, 3), ("a", 7.5, 2), ("b", 4.0, 9), ("c", 1.0, 1), ("c", 2.0, 1)], "k string, h double, n long")
    want = rows.groupBy("k").agg(*[F.percentile("h", q, F.col("n")).alias(c) for c, q in (("m", 0.5), ("p", 0.9))])
    got = counted_quantiles(rows, ["k"], {"m": 0.5, "p": 0.9})
    assert [tuple(r) for r in got.orderBy("k").collect()] == [pytest.approx(tuple(r)) for r in want.orderBy("k").collect()]


def test_cube_keeps_no_map_of_all_values(spark):
    t = Tables(spark, data_dir("sf0.001"))
    assert "percentile" not in _plan(cube.filter_cube(t.departures, t.line_options, t.corridor_stops))


def test_ranges_near_quantiles_suffice(spark):
    rows = spark.range(3000).select((F.col("id") % 7).alias("k"), F.when(F.col("id") % 7 == 3, 5.0).otherwise(
        F.pmod(F.hash("id"), F.lit(4000)) / 2 - 100).alias("h")).withColumn("range", value_range(F.col("h")))
    want = rows.groupBy("k").agg(*[F.percentile("h", q).alias(c) for c, q in (("m", 0.5), ("p", 0.9))])
    quantiles = {"m": 0.5, "p": 0.9}
    near = quantile_ranges(rows.groupBy("k", "range").agg(F.count("*").alias("n")), ["k"], quantiles)
    single = rows.join(near, ["k", "range"]).groupBy("k", "below", "total", "h").agg(F.count("*").alias("n"))
    assert single.agg(F.sum("n")).first()[0] < rows.count() / 2
    got = ranged_quantiles(single, ["k"], quantiles)
    assert [tuple(r) for r in got.orderBy("k").collect()] == [pytest.approx(tuple(r)) for r in want.orderBy("k").collect()]


def test_cube_counts_single_headways_only_near_quantiles(spark):
    t = Tables(spark, data_dir("sf0.001"))
    assert "/quantile-ranges/" in _plan(cube.filter_cube(t.departures, t.line_options, t.corridor_stops))


def test_selections_are_clustered_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    wanted = spark.createDataFrame([("x", "all", None, None, None, None)], "sel_id string, place_kind string, place_value string, "
                                   "day string, time_of_day string, month int")
    assert "InPandas" not in _plan(batch.selection_reports(t.departures, t.line_options, t.corridor_stops, wanted))


def test_sessions_are_not_sketched_per_request(spark):
    plan = _plan(usage.run_approx_daily_sessions(spark, data_dir("sf0.001")))
    assert not [line for line in plan.splitlines() if "request_id" in line and "approx_count_distinct" in line]


@pytest.mark.parametrize("job", ["run_departures_latest_versions", "run_departure_quality_report"])
def test_feed_rows_are_dealt_before_they_are_grouped(spark, job):
    steps = _plan(getattr(feed, job)(spark, data_dir("sf0.001"))).splitlines()
    assert "Aggregate" not in steps[-1] and not any("Aggregate" in s for s in steps[max(i for i, s in enumerate(steps) if "Exchange" in s):])


@pytest.mark.parametrize("job", ["run_completed_departures", "run_transfer_waits"])
def test_trip_jobs_shuffle_only_what_they_use(spark, job):
    plan = _plan(getattr(journeys, job)(spark, data_dir("sf0.001")))
    assert "vehicle_label" not in plan and "headway_branch_seconds" not in plan


def test_event_tables_are_shuffled_once_by_day(spark):
    dep = Tables(spark, data_dir("sf0.001")).departures
    assert "Exchange" not in _plan(clean_versions(dep)).replace("BroadcastExchange", "")
    by_day = _plan(latest_versions(clean_versions(dep), together=["service_date"])).replace("BroadcastExchange", "")
    assert by_day.count("Exchange") == 1 and "hashpartitioning(service_date#" in by_day


def test_each_refreshed_day_is_one_file(spark, tmp_path):
    dep = Tables(spark, data_dir("sf0.001")).departures
    refresh.create_store(dep, f"{tmp_path}/store")
    refresh.add_delivery(spark, f"{tmp_path}/store", dep, f"{tmp_path}/staging")
    for table in ("departures", "cells"):
        days = [len(list(day.glob("*.parquet"))) for day in (tmp_path / "store" / table).glob("service_date=*")]
        assert days and set(days) == {1}
