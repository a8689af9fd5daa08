"""The cleaned departures table: current events, one spelling per station and
no impossible values.  A row without a station has a NULL ``stop_name``, so it
can be set aside and still be replaced by a later version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.operators.feed import canonical_name_udf, clean_headways, latest_versions
from headwise.operators.lookups import broadcast_if_small
from headwise.schema import DEPARTURE_COLUMNS
from headwise.session import materialize

HEADWAYS = ["headway_branch_seconds", "headway_trunk_seconds"]
POSITION = ["stop_lat", "stop_lon"]


def respelled_names(dep: DataFrame) -> DataFrame:
    """``stop_name`` and ``canonical`` of every name not in its canonical form.

    The canonical form is NULL for a name that holds nothing but white space.
    """
    names = dep.where(F.col("stop_name").isNotNull()).select("stop_name").distinct()
    spelled = names.withColumn("canonical", F.nullif(canonical_name_udf("stop_name"), F.lit("")))
    return spelled.where(~F.col("canonical").eqNullSafe(F.col("stop_name")))


def _clean_rows(rows: DataFrame, respelled: DataFrame, columns: list[str]) -> DataFrame:
    names = broadcast_if_small(materialize(respelled, "respelled-names")).withColumn("respelled", F.lit(True))
    nowhere = F.coalesce((F.col("stop_lat") == 0) & (F.col("stop_lon") == 0), F.lit(False))
    known = rows.join(names, "stop_name", "left").withColumn(
        "stop_name", F.when(F.col("respelled"), F.col("canonical")).otherwise(F.col("stop_name")))
    return known.withColumns({
        **{c: F.when(F.col(c) >= 0, F.col(c)) for c in HEADWAYS if c in rows.columns},
        **{c: F.when(~nowhere, F.col(c)) for c in POSITION if c in rows.columns},
    }).select(*columns)


def clean_departures(dep: DataFrame, columns: list[str] = DEPARTURE_COLUMNS) -> DataFrame:
    """The latest version of every event, cleaned row by row.

    Names get their canonical form, negative headways become NULL, and so do
    positions at exactly 0, 0.  Everything else stays: zero headways, long gaps,
    late rows and missing times.  Cleaning the result again changes nothing, nor
    does the order or repetition of deliveries.  Only ``columns``, among them
    ``stop_name`` and the event's key, are read and returned.
    """
    needed = list(dict.fromkeys([*columns, *(POSITION if set(POSITION) & set(columns) else [])]))
    return _clean_rows(latest_versions(dep, needed), respelled_names(dep), columns)


def clean_versions(dep: DataFrame) -> DataFrame:
    """Every delivered row cleaned as in ``clean_departures``, for tables that pick the latest version themselves."""
    return _clean_rows(clean_headways(dep), respelled_names(dep), DEPARTURE_COLUMNS)


def at_station(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows that statistics read."""
    return cleaned.where(F.col("stop_name").isNotNull())
