"""Trips made whole again: stops, names and times that the feed lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.operators.lookups import broadcast_if_small

PLACE = ["route_id", "direction_id", "stop_sequence"]


def usual_names(cleaned: DataFrame) -> DataFrame:
    """The most frequent station name at each place of a route and direction.

    Ties go to the lowest name by code point.
    """
    counted = cleaned.where(F.col("stop_name").isNotNull()).groupBy(*PLACE, "stop_name").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*PLACE).agg(F.min(F.struct(-F.col("n"), "stop_name")).alias("top")).select(
        *PLACE, F.col("top.stop_name").alias("usual_name"))


def completed_departures(cleaned: DataFrame) -> DataFrame:
    """Every stop between a trip's first and last delivered one, with name and time.

    ``cleaned`` holds one row per event and a NULL ``stop_name`` where the feed
    named no station.  A lost stop takes route and direction from the stop before
    it.  Missing names become the usual ones of that place; missing times lie on
    the line between the trip's nearest delivered times, and stay NULL before the
    first and after the last of them.  Delivered times never change.
    """
    trip = Window.partitionBy("service_date", "trip_id").orderBy("stop_sequence")
    timed = F.when(F.col("stop_departure_sec").isNotNull(),
                   F.struct(F.col("stop_sequence").alias("seq"), F.col("stop_departure_sec").alias("sec")))
    known = cleaned.select(
        "service_date", "trip_id", "route_id", "direction_id", "stop_name", "stop_departure_sec",
        F.col("stop_sequence").alias("delivered"), F.lead("stop_sequence").over(trip).alias("following"),
        F.last(timed, ignorenulls=True).over(trip.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first(timed, ignorenulls=True).over(trip.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    whole = known.withColumn("stop_sequence", F.explode(F.sequence(
        "delivered", F.coalesce(F.col("following") - 1, F.col("delivered")))))
    is_delivered = F.col("stop_sequence") == F.col("delivered")
    sec = F.when(is_delivered, F.col("stop_departure_sec")).cast("double")
    between = F.col("before.sec") + (F.col("after.sec") - F.col("before.sec")) * (
        F.col("stop_sequence") - F.col("before.seq")) / (F.col("after.seq") - F.col("before.seq"))
    name = F.when(is_delivered, F.col("stop_name"))
    return whole.join(broadcast_if_small(usual_names(cleaned)), PLACE, "left").select(
        "service_date", "trip_id", "stop_sequence", F.coalesce(name, "usual_name").alias("stop_name"), "route_id", "direction_id",
        F.coalesce(sec, between).alias("departure_sec"), (name.isNull() & F.col("usual_name").isNotNull()).alias("name_filled"),
        (sec.isNull() & between.isNotNull()).alias("time_filled"))
