"""Table readers with declared schemas.

Every reader names its column types instead of inferring them, so a file
whose types drift fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwise.functions.headway import null_nan
from headwise.schema import (
    ANALYSIS_COLUMNS,
    CORRIDOR_STOPS_SCHEMA,
    DEPARTURES_SCHEMA,
    LINE_OPTIONS_SCHEMA,
    REQUESTS_SCHEMA,
    SCHEDULED_HEADWAYS_SCHEMA,
)
from headwise.session import path_status


# Files that one micro-batch reads at most, so a backlog is worked off in parts.
FILES_PER_TRIGGER = 1000


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_departures(spark: SparkSession, path: str) -> DataFrame:
    """The raw departures feed, all 13 columns, with declared types."""
    return spark.read.schema(DEPARTURES_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard request log with declared types."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def read_line_options(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's line choices."""
    return spark.read.schema(LINE_OPTIONS_SCHEMA).parquet(path)


def read_corridor_stops(spark: SparkSession, path: str) -> DataFrame:
    """Stop lists of the corridor line choices."""
    return spark.read.schema(CORRIDOR_STOPS_SCHEMA).parquet(path)


def read_scheduled_headways(spark: SparkSession, path: str) -> DataFrame:
    """The timetable's gaps per route, weekday and band."""
    return spark.read.schema(SCHEDULED_HEADWAYS_SCHEMA).parquet(path)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column; nothing else changes."""
    return df.select([
        null_nan(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def scan_departures(departures: DataFrame) -> DataFrame:
    """The eight analysis columns of the feed, NaN turned into NULL.

    Every row is kept, repeated rows included.  Column pruning reaches the
    Parquet scan, so only these eight columns are read.
    """
    return clean_doubles(departures.select(*ANALYSIS_COLUMNS))


def stream_source_options(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Folder and options for streaming a table that may be a single file.

    A file stream source watches a folder.  A table stored as one file is
    streamed from its parent folder, limited to that file name.
    """
    base = path.rstrip("/")
    if path_status(spark, base) == "folder":
        return base, {}
    parent, _, name = base.rpartition("/")
    return parent or ".", {"pathGlobFilter": name}


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a table."""
    folder, options = stream_source_options(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_departures(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The departures feed as a stream, in delivery order, declared types."""
    return stream_table(spark, path, DEPARTURES_SCHEMA, **kw)


def stream_requests(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The dashboard request log as a stream, declared types."""
    return stream_table(spark, path, REQUESTS_SCHEMA, **kw)
