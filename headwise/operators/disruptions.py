"""Stretches of an operating day in which a route's service broke down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.functions.headway import effective_headway, time_band, weekday_name
from headwise.operators.service import with_planned_headway

LINE_DAY = ["service_date", "route_id", "direction_id"]


def long_gaps(master: DataFrame, timetable: DataFrame, factor: float = 2.0) -> DataFrame:
    """Gaps above ``factor`` times the planned one, each with its start and end.

    Departures without a time, a gap or a planned gap above 0 are not judged.
    """
    rows = master.where(F.col("stop_departure_sec").isNotNull()).select(
        *LINE_DAY, "stop_name", F.col("stop_departure_sec").alias("end_sec"), effective_headway().alias("gap"),
        weekday_name().alias("weekday"), time_band().alias("time_of_day"))
    late = with_planned_headway(rows, timetable).where((F.col("planned") > 0) & (F.col("gap") > factor * F.col("planned")))
    return late.select(*LINE_DAY, "stop_name", (F.col("end_sec") - F.col("gap")).alias("gap_start"), "end_sec", "gap")


def service_disruptions(master: DataFrame, timetable: DataFrame, factor: float = 2.0) -> DataFrame:
    """Long gaps of one route, direction and day, joined where they overlap or touch.

    A gap opens a disruption if it starts after all earlier ones have ended.
    Each window holds the long gaps of one route, direction and day.
    """
    in_order = Window.partitionBy(*LINE_DAY).orderBy("gap_start", "end_sec")
    ended = F.max("end_sec").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(ended.isNull() | (F.col("gap_start") > ended), F.col("gap_start"))
    # The latest opening so far names the disruption; gaps that start and end together share it.
    gaps = (long_gaps(master, timetable, factor).withColumn("opens", opens)
            .withColumn("start_sec", F.max("opens").over(in_order)))
    return (gaps.groupBy(*LINE_DAY, "start_sec").agg(
        F.max("end_sec").alias("end_sec"), F.count(F.lit(1)).alias("long_gaps"), F.count_distinct("stop_name").alias("stops"),
        F.max("gap").alias("longest_gap"), F.min(F.struct(-F.col("gap"), "stop_name")).alias("worst"))
        .select(*LINE_DAY, "start_sec", "end_sec", "long_gaps", "stops", "longest_gap", F.col("worst.stop_name").alias("worst_stop")))
