"""Laws of the cleaned departures table and of what is measured on it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headwise.operators import service
from headwise.operators.cleaning import at_station, clean_departures
from headwise.operators.feed import latest_versions
from headwise.operators.refresh import (
    add_delivery,
    create_store,
    quarantined_departures,
    stored_departures,
    stored_stop_stats,
)
from headwise.operators.stats import stop_wait_stats
from headwise.plans import batch
from headwise.plans.common import Tables
from headwise.plans.service import run_departures_master_table
from headwise.schema import DEPARTURES_SCHEMA, SCHEDULED_HEADWAYS_SCHEMA
from headwise.sources.tables import read_departures, table_path
from tests.frames import data_dir, rows_of, same_rows

DAY = dt.date(2024, 3, 4)  # a Monday
AT = dt.datetime(2024, 3, 5)


def departure(stop="A", sec=30000, trip="1", seq=1, day=DAY, branch=None, trunk=None, route="Red", at=AT, lat=1.0, lon=2.0):
    return (stop, route, day, sec, lat, lon, branch, trunk, trip, 0, seq, "car", at)


def frame(spark, rows):
    return spark.createDataFrame(rows, DEPARTURES_SCHEMA)


def assert_same(left, right):
    ok, message = same_rows(rows_of(left.toPandas()), rows_of(right.select(*left.columns).toPandas()))
    assert ok, message


@pytest.fixture(scope="module")
def january(spark):
    """A month of the odd table, so that few days are written."""
    dep = read_departures(spark, table_path(data_dir("odd"), "departures"))
    return dep.where(F.col("service_date").between("2024-06-20", "2024-07-05")).cache()


def test_cleaning_by_hand(spark):
    rows = [departure(" A\t b ", branch=-5.0, trunk=60.0, lat=0.0, lon=0.0), departure("  ", trip="2"), departure(None, trip="3"),
            departure("Bé", trip="4", branch=0.0, lat=0.0), departure("new", trip="5", at=AT + dt.timedelta(1)), departure("old", trip="5")]
    found = {r.trip_id: r for r in clean_departures(frame(spark, rows + rows[:2])).collect()}
    assert [found[t].stop_name for t in "12345"] == ["A b", None, None, "Bé", "new"]
    assert (found["1"].headway_branch_seconds, found["1"].headway_trunk_seconds, found["1"].stop_lat) == (None, 60.0, None)
    assert (found["4"].headway_branch_seconds, found["4"].stop_lat) == (0.0, 0.0)


def test_cleaning_again_changes_nothing(spark, january):
    once = at_station(clean_departures(january))
    assert_same(once, at_station(clean_departures(once)))
    assert_same(once, at_station(clean_departures(january.union(january).orderBy(F.rand(1)))))


def test_cleaned_and_quarantined_rows_are_all_events(spark, tmp_path):
    kept = run_departures_master_table(spark, data_dir("odd"), f"{tmp_path}/master")
    aside = spark.read.parquet(f"{tmp_path}/master").where("quarantined = 'true'")
    dep = read_departures(spark, table_path(data_dir("odd"), "departures"))
    assert aside.count() > 0
    assert kept.count() + aside.count() == latest_versions(dep).count()


def test_measured_gaps(spark):
    rows = [departure(sec=s, trip=t, seq=q) for s, t, q in [(100, "b", 1), (100, "a", 1), (100, "a", 2), (400, "c", 1), (None, "0", 1), (150, "d", 1)]]
    found = {(r.trip_id, r.stop_sequence): r.measured_headway_seconds for r in service.measured_headways(frame(spark, rows)).collect()}
    assert found == {("a", 1): None, ("a", 2): 0, ("b", 1): 0, ("d", 1): 50, ("c", 1): 250, ("0", 1): None}


def test_measured_gaps_add_up_to_the_day(spark, january):
    gaps = service.measured_headways(at_station(clean_departures(january)))
    sums = gaps.groupBy("service_date", "stop_name", "route_id", "direction_id").agg(
        F.coalesce(F.sum("measured_headway_seconds"), F.lit(0)).alias("total"), F.min("measured_headway_seconds").alias("least"),
        (F.max("stop_departure_sec") - F.min("stop_departure_sec")).alias("span")).where("span IS NOT NULL")
    assert sums.where("total != span OR least < 0").isEmpty() and not sums.isEmpty()


def test_missing_stops_are_not_bridged(spark):
    rows = [departure(stop, sec, trip, seq) for trip, stop, sec, seq in [
        ("1", "A", 100, 1), ("1", "B", 160, 2), ("1", "D", 300, 4), ("1", "E", None, 5), ("1", "F", 500, 6),
        ("2", "A", 200, 1), ("2", "B", 190, 2)]]
    found = service.segment_travel_times(frame(spark, rows)).collect()
    assert [(r.from_stop, r.to_stop, r.runs, r.avg_seconds, r.median_seconds) for r in found] == [("A", "B", 2, 25.0, 25.0)]


@pytest.fixture(scope="module")
def timetable(spark):
    rows = [("Red", "Monday", "morning", 600), ("Red", "Monday", "night", None)]
    return spark.createDataFrame(rows, SCHEDULED_HEADWAYS_SCHEMA)


def test_equal_gaps_wait_half_a_gap(spark, timetable):
    equal = [departure(branch=480.0, trip=str(i)) for i in range(4)]
    uneven = [departure("B", branch=h, trip=f"b{h}") for h in (60.0, 900.0, 0.0, -30.0)]
    unplanned = [departure("C", branch=480.0, sec=80000), departure("C", branch=480.0, sec=None), departure("C", branch=480.0, route="Blue")]
    found = {r.stop_name: r for r in service.excess_wait_time(frame(spark, equal + uneven + unplanned), timetable).collect()}
    assert found.keys() == {"A", "B"}
    assert (found["A"].gaps, found["A"].actual_wait, found["A"].scheduled_wait, found["A"].excess_wait) == (4, 240.0, 300.0, -60.0)
    assert found["B"].gaps == 2 and found["B"].actual_wait == (60 ** 2 + 900 ** 2) / (2 * 960) > 240


def test_regularity_by_plan_and_by_median(spark, timetable):
    planned = [departure(branch=h, trip=f"a{h}") for h in (300.0, 900.0, 299.0, 901.0)]
    unplanned = [departure("B", branch=h, sec=80000, trip=f"b{h}") for h in (100.0, 100.0, 49.0, 151.0, 120.0)]
    untimed = [departure("C", trunk=70.0, sec=None), departure("C", sec=None, trip="x")]
    found = {r.stop_name: tuple(r)[1:] for r in service.stop_headway_regularity(frame(spark, planned + unplanned + untimed), timetable).collect()}
    assert found == {"A": (4, 4, 0.5, 0.25, 0.25), "B": (5, 0, 0.6, 0.2, 0.2), "C": (1, 0, 1.0, 0.0, 0.0)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_any_deliveries_give_the_full_statistics(spark, january, tmp_path, order):
    part = F.pmod(F.xxhash64("trip_id", "recorded_at"), F.lit(4))
    create_store(january.where(part == 3), f"{tmp_path}/store")
    for n, delivery in enumerate(order):
        add_delivery(spark, f"{tmp_path}/store", january.where(part == delivery), f"{tmp_path}/staging-{n}")
    full = at_station(clean_departures(january))
    assert_same(full, stored_departures(spark, f"{tmp_path}/store"))
    assert_same(stop_wait_stats(full), stored_stop_stats(spark, f"{tmp_path}/store"))


def test_a_correction_moves_an_event(spark, tmp_path):
    store = f"{tmp_path}/store"
    other_day = departure("Z", day=DAY + dt.timedelta(1), branch=60.0)
    create_store(frame(spark, [departure("A", branch=60.0), departure("B", trip="2", branch=60.0), other_day]), store)
    day_after = lambda: {f for f in spark.read.parquet(f"{store}/cells").inputFiles() if "2024-03-05" in f}
    untouched = day_after()
    later = AT + dt.timedelta(1)
    add_delivery(spark, store, frame(spark, [departure("C", branch=90.0, at=later), departure(" ", trip="2", at=later)]), f"{tmp_path}/staging")
    assert {(r.stop_name, r.record_count, r.avg_wait) for r in stored_stop_stats(spark, store).collect()} == {("C", 1, 90.0), ("Z", 1, 60.0)}
    assert [r.trip_id for r in quarantined_departures(spark, store).collect()] == ["2"]
    assert untouched == day_after()
    # A day whose rows all lose their station leaves no old statistics behind.
    add_delivery(spark, store, frame(spark, [departure(None, at=later + dt.timedelta(1))]), f"{tmp_path}/staging-2")
    assert [r.stop_name for r in stored_stop_stats(spark, store).collect()] == ["Z"]


def test_report_changes(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    asked = t.requests.limit(40)
    same = batch.selection_report_changes(t.departures, t.departures, asked, t.line_options, t.corridor_stops)
    assert same.where("changed OR avg_wait_before IS DISTINCT FROM avg_wait_after").isEmpty() and not same.isEmpty()
    found = batch.run_selection_report_changes(spark, data_dir("sf0.001"), output=str(tmp_path / "run"))
    listed = spark.read.parquet(str(tmp_path / "run/changed"))
    assert found.where("changed").count() == listed.count() > 0
    assert found.where("changed IS NULL OR changed != NOT (tier_before <=> tier_after)").isEmpty()
    reports, _ = batch.request_selection_reports(t.departures, t.requests, t.line_options, t.corridor_stops)
    after = found.where("tier_after IS NOT NULL")
    key = [F.to_json(F.struct("line", "stop", "day", "time_of_day", "month", "stop_name")).alias("key"), F.round("wait", 6)]
    assert_same(after.withColumnRenamed("avg_wait_after", "wait").select(*key), reports.withColumnRenamed("avg_wait", "wait").select(*key))
