"""Sinks: JSON Lines records and Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_record_col(df: DataFrame) -> Column:
    """One JSON object per row: every column in schema order, NULL as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def export_json_records(df: DataFrame) -> DataFrame:
    """A single ``json`` column holding each row as a JSON object."""
    return df.select(json_record_col(df).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines files, one object per line, keeping NULL keys."""
    export_json_records(df).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table to a new path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
