"""Per-stop statistics kept up to date delivery by delivery.

A store is a folder with two tables, both partitioned by operating day:
``departures``, the cleaned current events, and ``cells``, their counted
headways.  A delivery replaces only the days it touches in both; the statistics
are finished from the cells, never from departures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators.cleaning import at_station, clean_versions
from headwise.operators.stats import finish_stats, headway_cells
from headwise.operators.upsert import PARTITION, create_event_table, read_event_table, upsert_events
from headwise.schema import ANALYSIS_COLUMNS, STOP_STATS_COLUMNS


def _write_cells(days: DataFrame, store: str) -> None:
    # Rows without a station keep a cell, so no day that once had rows loses its partition.
    # Nearly every departure has a cell of its own, so rows are dealt by day before they are counted.
    cells = headway_cells(days.select(*ANALYSIS_COLUMNS).repartition(PARTITION), [PARTITION, "stop_name"])
    (cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(f"{store}/cells"))


def create_store(dep: DataFrame, store: str) -> None:
    """A new store over all departures delivered so far."""
    create_event_table(clean_versions(dep), f"{store}/departures")
    _write_cells(read_event_table(dep.sparkSession, f"{store}/departures"), store)


def add_delivery(spark: SparkSession, store: str, delivery: DataFrame, staging: str) -> None:
    """Bring a store up to date with newly delivered departures.

    Deliveries may come in any order, in parts or again: the latest version of
    an event wins, also when it moves the event to another station or to none.
    ``staging`` belongs to this delivery alone.
    """
    days = upsert_events(spark, f"{store}/departures", clean_versions(delivery), staging)
    _write_cells(days, store)


def stored_departures(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned departures table of a store."""
    return at_station(read_event_table(spark, f"{store}/departures"))


def quarantined_departures(spark: SparkSession, store: str) -> DataFrame:
    """Current rows of a store that name no station."""
    return read_event_table(spark, f"{store}/departures").where(F.col("stop_name").isNull())


def stored_stop_stats(spark: SparkSession, store: str) -> DataFrame:
    """Per-stop statistics over a store's departures, from its cells."""
    cells = spark.read.parquet(f"{store}/cells").where(F.col("stop_name").isNotNull())
    return finish_stats(cells, ["stop_name"]).select(*STOP_STATS_COLUMNS)
