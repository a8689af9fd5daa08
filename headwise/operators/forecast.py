"""Forecast of the gap between vehicles from what earlier days were like."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.functions.headway import effective_headway
from headwise.operators.lookups import broadcast_if_small
from headwise.session import materialize

# What a prediction may know of a departure, from the closest likeness to the loosest.
LIKENESS = [
    ["route_id", "direction_id", "stop_name", "weekend", "hour"],
    ["route_id", "stop_name", "weekend", "hour"],
    ["route_id", "weekend", "hour"],
    ["route_id", "stop_name"],
    ["route_id"],
]
MINIMUM_ROWS = 20


def headway_forecast(master: DataFrame, split: dt.date | str, minimum: int = MINIMUM_ROWS) -> DataFrame:
    """Predicted and actual gap of every departure from ``split`` on.

    The prediction is the median gap of earlier departures that are most alike, by
    route, direction, stop, weekend and hour; where fewer than ``minimum`` are, a
    looser likeness serves, and at last the median of all.  A median has the least
    mean absolute error of all constants.  ``baseline`` is the plain mean of the
    route at the stop, or of all earlier departures.  With nothing to learn from,
    the result is empty.  Gaps from ``split`` on are only reported, never learned.
    """
    rows = master.withColumns({
        "h": effective_headway(), "weekend": F.dayofweek("service_date").isin(1, 7),
        "hour": F.coalesce(F.floor(F.col("stop_departure_sec") / 3600), F.lit(-1)),
    }).where("h IS NOT NULL")
    day = F.col("service_date")
    first_day = F.lit(split).cast("date")
    learned = materialize(rows.where(day < first_day).groupBy(*LIKENESS[0], "h").agg(F.count(F.lit(1)).alias("n")), "learned-gaps")
    median = F.percentile("h", F.lit(0.5), F.col("n"))
    mean = F.sum(F.col("h") * F.col("n")) / F.sum("n")
    overall = learned.agg(median.alias("median"), mean.alias("mean")).first()
    coming = rows.where(day >= first_day)
    if overall["mean"] is None:
        coming = coming.where(F.lit(False))
    for i, keys in enumerate(LIKENESS):
        alike = learned.groupBy(*keys).agg(median.alias(f"median_{i}"), F.sum("n").alias("rows")).where(F.col("rows") >= minimum)
        coming = coming.join(broadcast_if_small(alike.drop("rows")), keys, "left")
    means = learned.groupBy("route_id", "stop_name").agg(mean.alias("usual"))
    return coming.join(broadcast_if_small(means), ["route_id", "stop_name"], "left").select(
        "service_date", "trip_id", "stop_sequence", "stop_name", "route_id", "direction_id", F.col("h").alias("actual"),
        F.coalesce("usual", F.lit(overall["mean"])).alias("baseline"),
        F.coalesce(*[f"median_{i}" for i in range(len(LIKENESS))], F.lit(overall["median"])).alias("predicted"))
