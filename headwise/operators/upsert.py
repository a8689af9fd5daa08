"""Event-keyed upserts into a Parquet table partitioned by operating day.

Rows are dealt by operating day, reduced to the latest version per event and
written by the same tasks, so they are shuffled once and each day becomes one
file.

A merge rewrites only the partitions (operating days) the batch touches:
their current rows and the batch are reduced to the latest version per
event, staged in a new folder and swapped in with dynamic partition
overwrite.  Latest-wins is order-independent and idempotent, so replaying a
batch after a failure, or merging it twice, leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators.feed import latest_versions
from headwise.schema import DEPARTURE_COLUMNS, DEPARTURES_SCHEMA
from headwise.session import path_status

PARTITION = "service_date"


def create_event_table(df: DataFrame, path: str) -> None:
    """Write the latest version of every event as a new table."""
    latest_versions(df, together=[PARTITION]).write.mode("errorifexists").partitionBy(PARTITION).parquet(path)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEPARTURES_SCHEMA).parquet(path).select(*DEPARTURE_COLUMNS)


def upsert_events(spark: SparkSession, path: str, batch: DataFrame, staging: str) -> DataFrame:
    """Merge ``batch`` into the event table at ``path``, latest version wins.

    Returns all rows of the days it replaced.

    ``staging`` belongs to this batch alone.  If an earlier attempt finished
    it, the attempt may have died while replacing days of the table, so the
    staged days are published again instead of merging with what is left.
    """
    if path_status(spark, f"{staging}/_SUCCESS") is None:
        days = [row[0] for row in batch.select(PARTITION).distinct().collect()]  # calendar days
        current = read_event_table(spark, path).where(F.col(PARTITION).isin(days))
        merged = latest_versions(current.unionByName(batch.select(*DEPARTURE_COLUMNS)), together=[PARTITION])
        merged.write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
    staged = spark.read.schema(DEPARTURES_SCHEMA).parquet(staging).select(*DEPARTURE_COLUMNS)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))
    return staged
