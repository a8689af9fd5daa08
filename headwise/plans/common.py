"""Shared table loading for the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headwise.sources.tables import (
    read_corridor_stops,
    read_departures,
    read_line_options,
    read_requests,
    read_scheduled_headways,
    table_path,
)


@dataclass
class Tables:
    """Lazily read tables of one folder."""

    spark: SparkSession
    folder: str

    @property
    def departures(self) -> DataFrame:
        return read_departures(self.spark, table_path(self.folder, "departures"))

    @property
    def requests(self) -> DataFrame:
        return read_requests(self.spark, table_path(self.folder, "dashboard_requests"))

    @property
    def line_options(self) -> DataFrame:
        return read_line_options(self.spark, table_path(self.folder, "line_options"))

    @property
    def corridor_stops(self) -> DataFrame:
        return read_corridor_stops(self.spark, table_path(self.folder, "corridor_stops"))

    @property
    def scheduled_headways(self) -> DataFrame:
        return read_scheduled_headways(self.spark, table_path(self.folder, "scheduled_headways"))

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
