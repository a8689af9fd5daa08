"""The dashboard's filters as DataFrame predicates.

Each filter keeps every column and every repeated row.  Comparisons are
exact: case, white space and Unicode form all count.  The predicates are
plain column expressions, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwise.functions.headway import band_predicate, weekday_name
from headwise.functions.params import Selection, is_supplied
from headwise.operators.lookups import corridor_stop_names, line_option


def filter_stop(dep: DataFrame, stop: str) -> DataFrame:
    """Departures at one stop, on every route serving it."""
    return dep.where(F.col("stop_name") == stop)


def corridor_predicate(dep: DataFrame, corridor_stops: DataFrame,
                       corridor: str) -> tuple[Column | None, DataFrame]:
    """Predicate (or semi-joined frame) keeping a corridor's stops.

    A stop list of bounded size becomes an IN-list that reaches the scan;
    a longer list is applied as a left-semi join instead.
    """
    names = corridor_stop_names(corridor_stops, corridor)
    if names is not None:
        return F.col("stop_name").isin(names) if names else F.lit(False), dep
    stops = (corridor_stops.where(F.col("corridor") == corridor)
             .select("stop_name").distinct())
    return None, dep.join(stops, "stop_name", "left_semi")


def filter_corridor(dep: DataFrame, corridor_stops: DataFrame,
                    corridor: str) -> DataFrame:
    """Departures at the stops of a corridor, whatever their route."""
    pred, dep = corridor_predicate(dep, corridor_stops, corridor)
    return dep if pred is None else dep.where(pred)


def filter_route_family(dep: DataFrame, prefix: str) -> DataFrame:
    """Departures on every branch of a line, by case-sensitive route prefix."""
    return dep.where(F.col("route_id").startswith(prefix))


def filter_route(dep: DataFrame, route: str) -> DataFrame:
    """Departures on one route, matched exactly."""
    return dep.where(F.col("route_id") == route)


def filter_weekday(dep: DataFrame, day: str) -> DataFrame:
    """Departures whose operating day has this full English weekday name.

    The weekday is the operating day's even for seconds past 86400.
    """
    return dep.where(weekday_name() == day)


def filter_month(dep: DataFrame, month: int) -> DataFrame:
    """Departures in one month of the year, all years pooled; none outside 1..12."""
    return dep.where(month_predicate(int(month)))


def month_predicate(month: int) -> Column:
    """Whether the operating day is in this month; false for any number outside 1..12."""
    return F.month("service_date") == month if 1 <= month <= 12 else F.lit(False)


def filter_time_of_day(dep: DataFrame, band: str | None) -> DataFrame:
    """Departures in a time band; an unknown band keeps every row."""
    pred = band_predicate(band) if band is not None else None
    return dep if pred is None else dep.where(pred)


def line_predicate(dep: DataFrame, line: str, line_options: DataFrame,
                   corridor_stops: DataFrame) -> tuple[Column | None, DataFrame]:
    """Predicate of a supplied line argument, dispatched on its line choice.

    A listed line decides by its match kind: all, corridor stop list, route
    prefix or exact route.  Any other line is an exact route id.
    """
    option = line_option(line_options, line)
    if option is None:
        return F.col("route_id") == line, dep
    kind, value = option
    if kind == "all":
        return None, dep
    if kind == "corridor":
        return corridor_predicate(dep, corridor_stops, value)
    if kind == "prefix":
        return F.col("route_id").startswith(value), dep
    if kind == "exact":
        return F.col("route_id") == value, dep
    raise ValueError(f"unknown match kind {kind!r} for line {line!r}")


def filter_combined(dep: DataFrame, selection: Selection,
                    line_options: DataFrame, corridor_stops: DataFrame) -> DataFrame:
    """AND of the supplied filters, with the endpoint's precedence.

    A supplied stop overrides the line.  The month must be an integer or
    InvalidRequest is raised before any data is read.  An unknown band is
    ignored.
    """
    month = selection.month_number()
    preds: list[Column] = []
    if is_supplied(selection.stop):
        preds.append(F.col("stop_name") == selection.stop)
    elif is_supplied(selection.line):
        pred, dep = line_predicate(dep, selection.line, line_options,
                                   corridor_stops)
        if pred is not None:
            preds.append(pred)
    if is_supplied(selection.day):
        preds.append(weekday_name() == selection.day)
    if month is not None:
        preds.append(month_predicate(month))
    band = selection.band()
    if band is not None:
        preds.append(band_predicate(band))
    return dep.where(reduce(and_, preds)) if preds else dep


__all__ = [
    "filter_stop", "filter_corridor", "filter_route_family", "filter_route",
    "filter_weekday", "filter_month", "filter_time_of_day", "filter_combined",
    "line_predicate",
]
