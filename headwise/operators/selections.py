"""Many dashboard selections at once, as Spark joins instead of a loop.

A selection is a place (the whole network, a stop, a route, a route prefix
or a corridor) plus an optional weekday, time band and month.  Every
departure belongs to several places at once.  The departures are first added
up into cells (stop, route, weekday, band, month); each cell is joined to the
places it belongs to and expanded into the up to eight (day, band, month) choices
that keep it, and the statistics are then finished per selection and stop.
Quantiles need single headways, but only those near them: counts per range of
headways, expanded in the same way, tell which.  So what is shuffled is bounded by
the network and its selections, not by the number of departures.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwise.functions.headway import time_band, weekday_name
from headwise.functions.params import (
    band_ignored_col,
    month_invalid_col,
    month_value_col,
    supplied_col,
)
from headwise.operators.joins import join_null_safe
from headwise.operators.lookups import broadcast_if_small
from headwise.operators.stats import (
    headway_sums,
    quantile_ranges,
    ranged_quantiles,
    sum_measures,
    value_range,
    with_headway,
    with_peak_period,
)
from headwise.schema import BANDS, STAT_COLUMNS, WEEKDAYS
from headwise.session import materialize

CELL_KEYS = ["stop_name", "route_id", "weekday", "band", "month"]
PLACE = ["place_kind", "place_value"]
CHOICE = ["day", "time_of_day", "month"]
SELECTION = PLACE + CHOICE
QUANTILES = {"median_wait": 0.5, "p90_wait": 0.9}
# Ranges holding quantiles that are broadcast to every task, in rows of four numbers.
RANGE_ROW_LIMIT = 1_000_000


def selection_departures(dep: DataFrame) -> DataFrame:
    """Departures with their cell's keys, effective headway and peak flags.

    ``dep`` holds the analysis columns; rows with a NULL departure second
    have band NULL and belong to no band.
    """
    return with_peak_period(with_headway(dep)).select(
        "stop_name", "route_id", weekday_name().alias("weekday"),
        time_band().alias("band"), F.month("service_date").alias("month"),
        "stop_lat", "stop_lon", "h", "is_peak", "is_offpeak")


def selection_cells(dep: DataFrame) -> DataFrame:
    """``selection_departures`` added up by stop, route, weekday, band and month."""
    return headway_sums(dep, CELL_KEYS)


def line_places(line_options: DataFrame) -> DataFrame:
    """The place each line choice selects: line, place_kind, place_value."""
    kind = F.col("match_kind")
    place_kind = (F.when(kind == "all", "all").when(kind == "corridor", "corridor")
                  .when(kind == "prefix", "prefix").when(kind == "exact", "route"))
    return line_options.select(
        "line", place_kind.alias("place_kind"),
        F.when(kind != "all", F.col("match_value")).alias("place_value"))


def place_memberships(pairs: DataFrame, line_options: DataFrame,
                      corridor_stops: DataFrame,
                      kinds: tuple[str, ...] = ("all", "stop", "route", "corridor", "prefix")
                      ) -> DataFrame:
    """Places each (stop_name, route_id) pair belongs to.

    all: every pair.  stop: its exact, non-NULL name.  route: its route id.
    corridor: every corridor listing its stop name.  prefix: every prefix
    line choice its route id starts with; the route id's prefixes are
    expanded so the match is an equi-join.
    """
    parts = []
    if "all" in kinds:
        parts.append(pairs.select("stop_name", "route_id", F.lit("all").alias("place_kind"),
                                  F.lit(None).cast("string").alias("place_value")))
    if "stop" in kinds:
        parts.append(pairs.where(F.col("stop_name").isNotNull()).select(
            "stop_name", "route_id", F.lit("stop").alias("place_kind"),
            F.col("stop_name").alias("place_value")))
    if "route" in kinds:
        parts.append(pairs.select("stop_name", "route_id", F.lit("route").alias("place_kind"),
                                  F.col("route_id").alias("place_value")))
    if "corridor" in kinds:
        listed = corridor_stops.select("corridor", "stop_name").distinct()
        parts.append(pairs.join(listed, "stop_name").select(
            "stop_name", "route_id", F.lit("corridor").alias("place_kind"),
            F.col("corridor").alias("place_value")))
    if "prefix" in kinds:
        prefixes = (line_options.where(F.col("match_kind") == "prefix")
                    .select(F.col("match_value").alias("prefix")).distinct())
        expanded = pairs.select(
            "stop_name", "route_id",
            F.explode(F.expr("transform(sequence(1, greatest(length(route_id), 1)), "
                             "i -> substring(route_id, 1, i))")).alias("prefix"))
        parts.append(expanded.join(prefixes, "prefix").select(
            "stop_name", "route_id", F.lit("prefix").alias("place_kind"),
            F.col("prefix").alias("place_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


#: Whether a choice names a day, a band and a month.
ALL_SHAPES = tuple(product((False, True), repeat=3))


def _choice_structs(shapes: Iterable[tuple[bool, bool, bool]]) -> Column:
    def choice(names_day: bool, names_band: bool, names_month: bool) -> Column:
        pick = lambda named, name, kind: (F.col(name) if named else F.lit(None).cast(kind))
        return F.struct(pick(names_day, "weekday", "string").alias("day"),
                        pick(names_band, "band", "string").alias("time_of_day"),
                        pick(names_month, "month", "int").alias("choice_month"))

    structs = {shape: choice(*shape) for shape in shapes}
    # Without a band only the choices with band 'all' keep the cell.
    kind = "array<struct<day:string,time_of_day:string,choice_month:int>>"
    band_all = F.array(*[s for shape, s in structs.items() if not shape[1]]).cast(kind)
    return F.when(F.col("band").isNull(), band_all).otherwise(F.array(*structs.values()).cast(kind))


def choice_shapes(wanted: DataFrame) -> list[tuple[bool, bool, bool]]:
    """The shapes, at most eight, that a table of selections asks for."""
    return [tuple(row) for row in wanted.select(*[F.col(c).isNotNull().alias(c) for c in CHOICE]).distinct().collect()]


def explode_choices(df: DataFrame, shapes: Iterable[tuple[bool, bool, bool]] = ALL_SHAPES) -> DataFrame:
    """Replace weekday/band/month by every (day, time_of_day, month) choice of some shapes."""
    keep = [c for c in df.columns if c not in ("weekday", "band", "month")]
    return (df.select(*keep, F.inline(_choice_structs(shapes)))
            .withColumnRenamed("choice_month", "month"))


def route_pools(memberships: DataFrame, place: list[str]) -> DataFrame:
    """The sets of routes that places pool at a stop.

    One row per stop and set, numbered by ``pool``, with its ``routes`` and
    ``places``.  Places that keep the same routes of a stop, such as the whole
    network, a corridor and the stop itself, share their statistics there.
    """
    kept = memberships.groupBy("stop_name", *place).agg(
        F.sort_array(F.collect_set(F.struct("route_id"))).alias("routes"))
    return (kept.groupBy("stop_name", "routes").agg(F.collect_list(F.struct(*place)).alias("places"))
            .withColumn("pool", F.monotonically_increasing_id()))


def _choice_parts(day: str, band: str, month: str) -> list[Column]:
    """Whole numbers for a day, band and month, 0 for NULL, whose sum names the choice."""
    def position(names: list[str], column: str) -> Column:
        return F.coalesce(F.array_position(F.array(*[F.lit(n) for n in names]), F.col(column)), F.lit(0))

    return [position(list(WEEKDAYS), day) * 13 * (len(BANDS) + 1), position(list(BANDS), band) * 13,
            F.coalesce(F.col(month), F.lit(0)).cast("long")]


def _pool_choice(number: Column) -> Column:
    return F.col("pool") * (13 * (len(BANDS) + 1) * (len(WEEKDAYS) + 1)) + number


def _choice_quantiles(dep: DataFrame, pools: DataFrame, shapes: Iterable[tuple[bool, bool, bool]]) -> DataFrame:
    """Median and 90th percentile per pool and choice, keyed by one number, ``pool_choice``.

    Departures are counted per range of headways first.  Then only headways in the
    ranges that hold a quantile of their choice are counted one by one.
    """
    shapes = list(shapes)
    timed = dep.where(F.col("h").isNotNull()).withColumn("range", value_range(F.col("h")))
    parts = [p.alias(f"_part{i}") for i, p in enumerate(_choice_parts("weekday", "band", "month"))]

    def numbers(shapes: list[tuple[bool, bool, bool]]) -> Column:
        return F.array(*[_pool_choice(sum((F.col(f"_part{i}") for i in range(3) if shape[i]), F.lit(0).cast("long")))
                         for shape in shapes]).cast("array<bigint>")

    # Without a band only the choices with band 'all' keep the departure.
    choices = F.when(F.col("band").isNull(), numbers([s for s in shapes if not s[1]])).otherwise(numbers(shapes))

    def expanded(rows: DataFrame, values: list[str]) -> DataFrame:
        pooled = join_null_safe(rows.select("stop_name", "route_id", "band", *values, *parts), pools, ["stop_name", "route_id"])
        return pooled.select(*values, F.explode(choices).alias("pool_choice"))

    ranges = timed.groupBy(*CELL_KEYS, "range").agg(F.count(F.lit(1)).alias("n"))
    counted = expanded(ranges, ["range", "n"]).groupBy("pool_choice", "range").agg(F.sum("n").alias("n"))
    near = materialize(quantile_ranges(counted, ["pool_choice"], QUANTILES), "quantile-ranges")
    values = (expanded(timed, ["range", "h"]).join(broadcast_if_small(near, RANGE_ROW_LIMIT), ["pool_choice", "range"])
              .groupBy("pool_choice", "below", "total", "h").agg(F.count(F.lit(1)).alias("n")))
    return ranged_quantiles(values, ["pool_choice"], QUANTILES)


def selection_stats(dep: DataFrame, cells: DataFrame, memberships: DataFrame, keys: list[str],
                    wanted: DataFrame | None = None, quantiles: bool = True) -> DataFrame:
    """Statistics per selection key and stop from departures, their cells and memberships.

    ``dep`` is read for the quantiles only.  ``memberships`` maps (stop_name,
    route_id) to the selection's place columns; ``keys`` are the output selection
    columns.  When ``wanted`` lists selections (by ``keys``), only those are returned.
    """
    place = [k for k in keys if k not in CHOICE]
    # Pools are bounded by the network, not by the data.  Broadcasting them keeps
    # the large side partitioned, so the expansion runs in every task.
    shared = materialize(route_pools(memberships, place), "route-pools")
    pools = broadcast_if_small(shared.select("stop_name", "pool", F.inline("routes")))
    shapes = ALL_SHAPES if wanted is None else choice_shapes(wanted)
    if not shapes:
        dep, cells, shapes = dep.where(F.lit(False)), cells.where(F.lit(False)), ALL_SHAPES
    rows = explode_choices(join_null_safe(cells, pools, ["stop_name", "route_id"]), shapes)
    stats = rows.groupBy("pool", *CHOICE).agg(*sum_measures())
    if quantiles:
        stats = stats.withColumn("pool_choice", _pool_choice(sum(_choice_parts(*CHOICE), F.lit(0).cast("long"))))
        stats = stats.join(_choice_quantiles(dep, pools, shapes), "pool_choice", "left")
    else:
        stats = stats.withColumns({c: F.lit(None).cast("double") for c in QUANTILES})
    stats = stats.join(broadcast_if_small(shared.select("stop_name", "pool", F.inline("places"))), "pool")
    if wanted is not None:
        stats = join_null_safe(stats, wanted.select(*keys).distinct(), keys, "left_semi")
    return stats.select(*keys, "stop_name", *STAT_COLUMNS, "headways")


def request_selection_columns(requests: DataFrame, line_options: DataFrame) -> DataFrame:
    """Resolve raw request arguments into selection keys.

    Adds valid, place_kind, place_value, day (supplied or NULL), time_of_day
    (one of the four bands or NULL: other values are ignored) and month_num
    (parsed month or NULL).  A supplied stop overrides the line; a line not
    among the choices is an exact route id.
    """
    places = line_places(line_options).select(
        F.col("line").alias("_opt_line"), F.col("place_kind").alias("_opt_kind"),
        F.col("place_value").alias("_opt_value"))
    df = requests.join(places, requests["line"] == places["_opt_line"], "left")
    stop_given = supplied_col(F.col("stop"))
    line_given = supplied_col(F.col("line"))
    kind = (F.when(stop_given, "stop")
            .when(line_given & F.col("_opt_line").isNotNull(), F.col("_opt_kind"))
            .when(line_given, "route").otherwise("all"))
    value = (F.when(stop_given, F.col("stop"))
             .when(line_given & F.col("_opt_line").isNotNull(), F.col("_opt_value"))
             .when(line_given, F.col("line")))
    return (df.withColumns({
        "valid": ~month_invalid_col(F.col("month")),
        "place_kind": kind,
        "place_value": value,
        "sel_day": F.when(supplied_col(F.col("day")), F.col("day")),
        "sel_time_of_day": F.when(~band_ignored_col(F.col("time_of_day"))
                                  & supplied_col(F.col("time_of_day")), F.col("time_of_day")),
        # A valid month too large for an int can match no month: -1.
        "sel_month": F.when(supplied_col(F.col("month")) & ~month_invalid_col(F.col("month")),
                            F.coalesce(month_value_col(F.col("month")), F.lit(-1))),
    }).drop("_opt_line", "_opt_kind", "_opt_value"))
