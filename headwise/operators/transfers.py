"""Changing vehicles: waits at shared stations, and journeys across the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.functions.headway import effective_headway
from headwise.operators.service import segment_runs
from headwise.session import materialize

STATION_DAY = ["stop_name", "service_date"]
CHANGE = ["stop_name", "from_route", "from_direction", "to_route", "to_direction"]
LINE = ["route_id", "direction_id"]
NANOSECONDS = 1_000_000_000


def transfer_waits(master: DataFrame) -> DataFrame:
    """Waits of passengers who change to another route at the same station.

    Everyone on a vehicle may change to each line (route and direction) of another
    route that serves the station that day, and takes its next vehicle, one leaving
    in the same second included.  Without a next vehicle the change is missed.
    Vehicles and passengers of a line are sorted together, so no vehicle is paired
    with all later ones.
    """
    # Dealt by station and day once: grouping, join and window all stay within those.
    # A fixed number of partitions: rows multiply in the join, so small ones must not be merged.
    parts = int(master.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    timed = (master.where(F.col("stop_departure_sec").isNotNull())
             .select(*STATION_DAY, *LINE, F.col("stop_departure_sec").alias("sec")).repartition(parts, *STATION_DAY))
    vehicles = timed.groupBy(*timed.columns).agg(F.count(F.lit(1)).alias("n"))
    to_line = vehicles.withColumnsRenamed({"route_id": "to_route", "direction_id": "to_direction"})
    lines = to_line.select(*STATION_DAY, "to_route", "to_direction").distinct()
    passengers = (vehicles.withColumnsRenamed({"route_id": "from_route", "direction_id": "from_direction"})
                  .join(lines, STATION_DAY).where("from_route != to_route"))
    both = passengers.unionByName(to_line.drop("n").withColumn("leaves", F.col("sec")), allowMissingColumns=True)
    from_then_on = Window.partitionBy(*STATION_DAY, "to_route", "to_direction").orderBy(F.desc("sec"))
    waits = (both.withColumn("wait", F.min("leaves").over(from_then_on) - F.col("sec")).where("from_route IS NOT NULL")
             .groupBy(*CHANGE, "wait").agg(F.sum("n").alias("n")))
    wait, n = F.col("wait"), F.col("n")
    caught = F.when(wait.isNotNull(), n)
    return waits.groupBy(*CHANGE).agg(
        F.sum(n).alias("changes"), F.coalesce(F.sum(F.when(wait.isNull(), n)), F.lit(0)).alias("missed"),
        (F.sum(wait * n) / F.sum(caught)).alias("avg_wait"), F.percentile(wait, F.array(F.lit(0.5), F.lit(0.9)), n).alias("q")
    ).select(*CHANGE, "changes", "missed", "avg_wait", F.col("q")[0].alias("median_wait"), F.col("q")[1].alias("p90_wait"))


def _shortest(paths: DataFrame, by: list[str]) -> DataFrame:
    """The least ``cost`` for each ``origin`` and ``destination`` within ``by``."""
    return paths.where("origin != destination").groupBy(*by, "origin", "destination").agg(F.min("cost").alias("cost"))


def _extended(paths: DataFrame, steps: DataFrame, by: list[str]) -> DataFrame:
    """Every path followed by every step that starts where it ends."""
    onward = steps.select(*by, F.col("origin").alias("destination"), F.col("destination").alias("end"), F.col("cost").alias("more"))
    total = F.struct(*[(F.col(f"cost.{c}") + F.col(f"more.{c}")).alias(c) for c in ("total", "boardings", "wait")])
    return paths.join(onward, [*by, "destination"]).select(*by, "origin", F.col("end").alias("destination"), total.alias("cost"))


def quickest_paths(steps: DataFrame, by: list[str], doubling: bool) -> DataFrame:
    """Least total cost between all places that ``steps`` connect, within ``by``.

    Costs are structs of whole numbers, compared field by field, so sums are exact
    and equal paths tie.  Each pass lengthens all paths, by themselves when
    ``doubling`` (for few, long lines) or by one step (for many places, few steps
    apart), and ends when none got better.  Tables hold one row per pair of places.
    """
    def state(paths: DataFrame) -> tuple:
        return tuple(paths.agg(F.count(F.lit(1)), *[F.sum(F.col(f"cost.{c}").cast("decimal(38,0)"))
                                                    for c in ("total", "boardings", "wait")]).first())

    steps = materialize(_shortest(steps, by), "steps")
    best, before, now = steps, None, state(steps)
    while now != before:
        best = materialize(_shortest(best.unionByName(_extended(best, best if doubling else steps, by)), by), "paths")
        before, now = now, state(best)
    return best


def journey_time_matrix(master: DataFrame) -> DataFrame:
    """The quickest journey between every two connected stations.

    Riding to the next station takes the mean of all runs above 0 seconds; boarding
    a route and direction takes its mean gap above 0 there, and nobody boards where
    it has none.  Passengers may change at any station by boarding again.  Ties go
    to fewer boardings, then to less waiting.
    """
    def nanoseconds(seconds):
        return F.round(seconds * NANOSECONDS).cast("long")

    none = F.lit(0).cast("long")
    rides = (segment_runs(master).where("seconds > 0").groupBy(*LINE, F.col("from_stop").alias("origin"), F.col("to_stop").alias("destination"))
             .agg(F.struct(nanoseconds(F.avg("seconds")).alias("total"), none.alias("boardings"), none.alias("wait")).alias("cost")))
    boarding = (master.withColumn("gap", effective_headway()).where("gap > 0").groupBy(*LINE, F.col("stop_name").alias("origin"))
                .agg(nanoseconds(F.avg("gap")).alias("gap")))
    aboard = quickest_paths(rides, LINE, doubling=True).join(boarding, [*LINE, "origin"])
    legs = aboard.select("origin", "destination", F.struct(
        (F.col("cost.total") + F.col("gap")).alias("total"), F.lit(1).cast("long").alias("boardings"), F.col("gap").alias("wait")).alias("cost"))
    return quickest_paths(legs, [], doubling=False).select(
        "origin", "destination", (F.col("cost.total") / NANOSECONDS).alias("total_seconds"),
        (F.col("cost.wait") / NANOSECONDS).alias("wait_seconds"), F.col("cost.boardings").cast("int").alias("boardings"))
