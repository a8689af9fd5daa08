"""Trips made whole, disruptions, changes between routes, journey times and forecasts."""

import datetime as dt
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from headwise.operators.cleaning import at_station, clean_departures
from headwise.operators.disruptions import long_gaps, service_disruptions
from headwise.operators.forecast import headway_forecast
from headwise.operators.transfers import journey_time_matrix, transfer_waits
from headwise.operators.trips import completed_departures
from headwise.plans.common import Tables
from headwise.schema import DEPARTURES_SCHEMA, SCHEDULED_HEADWAYS_SCHEMA
from tests.frames import data_dir
from tests.test_service import DAY, assert_same, departure, frame


@pytest.fixture(scope="module")
def master(spark):
    """All cleaned departures of the odd tables."""
    return at_station(clean_departures(Tables(spark, data_dir("odd")).departures)).cache()


def test_lost_stops_get_name_and_time(spark):
    usual = [departure(stop, 100 * q, f"u{i}", q) for i in range(2) for q, stop in enumerate("ABCDE", 1)]
    broken = [departure("A", None, "t", 1), departure("B", 200, "t", 2), departure(None, None, "t", 4), departure("X", 260, "t", 5),
              departure("Y", None, "t", 7)]
    found = completed_departures(clean_departures(frame(spark, usual + broken))).where("trip_id = 't'").orderBy("stop_sequence")
    assert [(r.stop_sequence, r.stop_name, r.departure_sec, r.name_filled, r.time_filled) for r in found.collect()] == [
        (1, "A", None, False, False), (2, "B", 200.0, False, False), (3, "C", 220.0, True, True), (4, "D", 240.0, True, True),
        (5, "X", 260.0, False, False), (6, None, None, False, False), (7, "Y", None, False, False)]


def test_gaps_linked_through_others_are_one_disruption(spark):
    timetable = spark.createDataFrame([("Red", "Monday", "morning", 100)], SCHEDULED_HEADWAYS_SCHEMA)
    gaps = [("A", 22000, 300.0), ("B", 22500, 800.0), ("C", 22800, 300.0), ("D", 24000, 201.0), ("E", 25000, 200.0), ("F", 24000, 201.0)]
    rows = [departure(stop, end, stop, branch=gap) for stop, end, gap in gaps] + [departure("G", None, "G", branch=900.0)]
    found = service_disruptions(frame(spark, rows), timetable).orderBy("end_sec").collect()
    assert [tuple(r)[3:] for r in found] == [(21700.0, 22800, 3, 3, 800.0, "B"), (23799.0, 24000, 2, 2, 201.0, "D")]


def test_disruptions_hold_each_long_gap_once_and_never_touch(spark, master):
    timetable = Tables(spark, data_dir("odd")).scheduled_headways
    found = service_disruptions(master, timetable).collect()
    assert sum(r.long_gaps for r in found) == long_gaps(master, timetable).count() > 0
    spans = defaultdict(list)
    for r in found:
        spans[r.service_date, r.route_id, r.direction_id].append((r.start_sec, r.end_sec))
    assert all(a[1] < b[0] for of_day in spans.values() for a, b in zip(sorted(of_day), sorted(of_day)[1:]))


def test_changes_take_the_next_vehicle(spark):
    rows = [departure(sec=s, trip=f"r{s}", route="Red") for s in (100, 200, 300)] + [
        departure(sec=s, trip=f"b{s}", route="Blue") for s in (100, 250)] + [
        departure(sec=50, route="Blue", trip="other day", day=DAY + dt.timedelta(1)), departure("Z", sec=400, route="Teal")]
    found = {r.from_route: tuple(r)[5:] for r in transfer_waits(frame(spark, rows)).collect()}
    assert found == {"Red": (3, 1, 25.0, 25.0, 45.0), "Blue": (2, 0, 25.0, 25.0, 45.0)}
    assert_same(transfer_waits(frame(spark, rows)), transfer_waits(at_station(clean_departures(frame(spark, rows + rows)))))


def slowly(rows):
    """Quickest journeys by relaxing single rides until nothing changes."""
    trips, gaps, rides = defaultdict(dict), defaultdict(list), defaultdict(list)
    for r in rows:
        trips[r.service_date, r.trip_id][r.stop_sequence] = r
        if (r.h or 0) > 0:
            gaps[r.route_id, r.direction_id, r.stop_name].append(r.h)
    for stops in trips.values():
        for q, a in stops.items():
            b = stops.get(q + 1)
            if b and None not in (a.stop_departure_sec, b.stop_departure_sec) and b.stop_departure_sec > a.stop_departure_sec:
                rides[a.route_id, a.direction_id, a.stop_name, b.stop_name].append(b.stop_departure_sec - a.stop_departure_sec)
    onward = defaultdict(list)
    for (route, direction, a, b), seconds in rides.items():
        onward[a].append(((route, direction), b, mean(seconds)))
    found = {}
    for origin in onward:
        best, todo = {(origin, None): 0.0}, [(origin, None)]
        while todo:
            at, aboard = todo.pop()
            for line, to, seconds in onward[at]:
                wait = gaps.get((*line, at))
                if line != aboard and not wait:
                    continue
                total = best[at, aboard] + seconds + (0 if line == aboard else mean(wait))
                if total < best.get((to, line), float("inf")) - 1e-7:
                    best[to, line] = total
                    todo.append((to, line))
        for (to, _), total in best.items():
            if to != origin:
                found[origin, to] = min(total, found.get((origin, to), float("inf")))
    return found


def test_journeys_match_single_steps(master):
    rows = master.withColumn("h", F.coalesce("headway_branch_seconds", "headway_trunk_seconds")).collect()
    found = {(r.origin, r.destination): r for r in journey_time_matrix(master).collect()}
    expected = slowly(rows)
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(abs(r.total_seconds - expected[pair]) < 1e-3 for pair, r in found.items())
    assert all(r.boardings >= 1 and 0 < r.wait_seconds < r.total_seconds for r in found.values())


def test_nobody_boards_where_no_gap_is_known(spark):
    rows = [departure("A", 100, seq=1, branch=60.0), departure("B", 200, seq=2), departure("C", 300, seq=3, branch=10.0),
            departure("C", 400, "2", 1, route="Blue", branch=30.0), departure("D", 450, "2", 2, route="Blue")]
    found = {(r.origin, r.destination): tuple(r)[2:] for r in journey_time_matrix(frame(spark, rows)).collect()}
    assert found == {("A", "B"): (160.0, 60.0, 1), ("A", "C"): (260.0, 60.0, 1), ("C", "D"): (80.0, 30.0, 1), ("A", "D"): (340.0, 90.0, 2)}


def test_forecast_beats_the_mean_and_learns_only_from_earlier_days(spark):
    dep = at_station(clean_departures(Tables(spark, data_dir("sf0.01")).departures)).cache()
    split = dt.date(2024, 10, 1)
    found = headway_forecast(dep, split).cache()
    error = found.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"),
                      F.avg(F.abs(F.col("actual") - F.col("baseline"))).alias("mean"), F.count("predicted").alias("known")).first()
    assert error.n == error.known > 1000 and error.model < 0.95 * error.mean
    later = F.col("service_date") >= F.lit(split)
    changed = dep.withColumn("headway_branch_seconds", F.when(later, 5.0).otherwise(F.col("headway_branch_seconds")))
    key = ["service_date", "trip_id", "stop_sequence"]
    again = headway_forecast(changed, split).select(*key, F.col("predicted").alias("again"))
    assert found.join(again, key, "left").where("NOT predicted <=> again").isEmpty()


def test_forecast_of_unknown_stops_and_without_earlier_days(spark):
    rows = frame(spark, [departure(branch=60.0), departure(branch=90.0, trip="2"),
                         departure("new", None, "3", day=DAY + dt.timedelta(1), branch=10.0, route="new")])
    assert [tuple(r)[6:] for r in headway_forecast(rows, DAY + dt.timedelta(1)).collect()] == [(10.0, 75.0, 75.0)]
    assert headway_forecast(rows, DAY).isEmpty()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DEPARTURES_SCHEMA)
    timetable = spark.createDataFrame([], SCHEDULED_HEADWAYS_SCHEMA)
    for result in (completed_departures(none), service_disruptions(none, timetable), transfer_waits(none), journey_time_matrix(none),
                   headway_forecast(none, DAY)):
        assert result.isEmpty()
