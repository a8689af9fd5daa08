"""What passengers get, from single departures: measured gaps, travel times,
waits against the timetable, and how regular the gaps are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwise.functions.headway import effective_headway, time_band, weekday_name
from headwise.operators.joins import join_null_safe
from headwise.operators.lookups import broadcast_if_small
from headwise.session import materialize

TIMETABLE_KEY = ["route_id", "weekday", "time_of_day"]
SEGMENT = ["year", "month", "route_id", "direction_id", "from_stop", "to_stop"]


def measured_headways(master: DataFrame) -> DataFrame:
    """Each vehicle's gap to the one before it at the same stop, route, direction and day.

    Vehicles are ordered by departure second, then trip and stop sequence.  Rows
    without a second come first, so they get no gap and give none to the first
    vehicle.  A window holds one day's vehicles at one stop at most.
    """
    before = Window.partitionBy("service_date", "stop_name", "route_id", "direction_id").orderBy(
        F.asc_nulls_first("stop_departure_sec"), "trip_id", "stop_sequence")
    gap = F.col("stop_departure_sec") - F.lag("stop_departure_sec").over(before)
    return master.select("service_date", "trip_id", "stop_sequence", "stop_name", "route_id", "direction_id",
                         "stop_departure_sec", "headway_branch_seconds", gap.alias("measured_headway_seconds"))


def segment_runs(master: DataFrame) -> DataFrame:
    """Runs of one trip from a stop to the next in sequence, both with a time.

    A missing stop or time leaves out the runs on both sides; it is never bridged.
    """
    trip = Window.partitionBy("service_date", "trip_id").orderBy("stop_sequence")
    after = F.lead(F.struct("stop_sequence", "stop_name", "stop_departure_sec")).over(trip)
    return (master.withColumn("after", after)
            .where((F.col("after.stop_sequence") == F.col("stop_sequence") + 1)
                   & F.col("stop_departure_sec").isNotNull() & F.col("after.stop_departure_sec").isNotNull())
            .select(F.year("service_date").alias("year"), F.month("service_date").alias("month"), "route_id", "direction_id",
                    F.col("stop_name").alias("from_stop"), F.col("after.stop_name").alias("to_stop"),
                    (F.col("after.stop_departure_sec") - F.col("stop_departure_sec")).alias("seconds")))


def segment_travel_times(master: DataFrame) -> DataFrame:
    """Number, mean, median and 90th percentile of runs per segment and month.

    Equal times are counted first, so a busy segment reaches its last aggregate
    as one row for each distinct time.
    """
    times = segment_runs(master).groupBy(*SEGMENT, "seconds").agg(F.count(F.lit(1)).alias("n"))
    seconds, n = F.col("seconds"), F.col("n")
    return (times.groupBy(*SEGMENT).agg(
        F.sum(n).alias("runs"), (F.sum(seconds * n) / F.sum(n)).alias("avg_seconds"),
        F.percentile(seconds, F.array(F.lit(0.5), F.lit(0.9)), n).alias("q"))
        .select(*SEGMENT, "runs", "avg_seconds", F.col("q")[0].alias("median_seconds"), F.col("q")[1].alias("p90_seconds")))


def with_planned_headway(rows: DataFrame, timetable: DataFrame) -> DataFrame:
    """Add ``planned``, the timetable's gap for the row's route, weekday and band.

    NULL without a timetable row, or where vehicles run on demand.
    """
    plan = timetable.select(*TIMETABLE_KEY, F.col("scheduled_headway_seconds").alias("planned"))
    return rows.join(broadcast_if_small(plan), TIMETABLE_KEY, "left")


def _timetabled(dep: DataFrame) -> DataFrame:
    return dep.select("stop_name", "route_id", weekday_name().alias("weekday"), time_band().alias("time_of_day"),
                      effective_headway().alias("h"))


def _mean_wait(gap: Column) -> Column:
    """Mean wait of passengers who arrive evenly over time: long gaps catch more."""
    return F.sum(gap * gap) / (2 * F.sum(gap))


def excess_wait_time(dep: DataFrame, timetable: DataFrame) -> DataFrame:
    """Mean passenger wait per route and stop, beyond what the timetable promises.

    Only departures with a positive gap and a positive planned gap count.
    """
    used = with_planned_headway(_timetabled(dep).where("h > 0"), timetable).where("planned > 0")
    return used.groupBy("route_id", "stop_name").agg(
        F.count(F.lit(1)).alias("gaps"), _mean_wait(F.col("h")).alias("actual_wait"),
        _mean_wait(F.col("planned").cast("double")).alias("scheduled_wait")
    ).withColumn("excess_wait", F.col("actual_wait") - F.col("scheduled_wait"))


def stop_headway_regularity(dep: DataFrame, timetable: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Shares of each stop's gaps that are regular, bunched or gapped.

    A gap is regular within ``tolerance`` of the expected one: the planned gap
    where there is one above 0, else the median gap of the route, weekday and
    band over all stops.  Below it vehicles bunch, above it they leave a gap.
    Equal gaps are counted once and judged as a whole.
    """
    counted = _timetabled(dep).where("h IS NOT NULL").groupBy(*TIMETABLE_KEY, "stop_name", "h").agg(F.count(F.lit(1)).alias("n"))
    gaps = materialize(with_planned_headway(counted, timetable), "counted-gaps")
    planned = F.coalesce(F.col("planned") > 0, F.lit(False))
    medians = gaps.where(~planned).groupBy(*TIMETABLE_KEY).agg(F.percentile("h", F.lit(0.5), F.col("n")).alias("expected"))
    judged = (gaps.where(planned).withColumn("expected", F.col("planned").cast("double")).withColumn("by_plan", F.lit(True))
              .unionByName(join_null_safe(gaps.where(~planned), medians, TIMETABLE_KEY).withColumn("by_plan", F.lit(False))))
    off = F.col("h") - F.col("expected")
    room = tolerance * F.abs("expected")
    share = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)) / F.sum("n")
    return judged.groupBy("stop_name").agg(
        F.sum("n").alias("headways"), F.coalesce(F.sum(F.when(F.col("by_plan"), F.col("n"))), F.lit(0)).alias("planned"),
        share(F.abs(off) <= room).alias("regular_share"), share(off < -room).alias("bunched_share"), share(off > room).alias("gapped_share"))
