"""Operators over the raw departures feed: data quality, delivery delays,
repeated and corrected deliveries, stop-name variants and the current
version of every departure event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwise.functions.headway import departure_epoch_seconds, effective_headway, null_nan
from headwise.functions.vectorized import canonical_names
from headwise.schema import DEPARTURE_COLUMNS, EVENT_KEY

PADDED = r"^\s|\s$"


def departure_quality_report(dep: DataFrame) -> DataFrame:
    """Counts of missing, malformed and suspicious values per route and month.

    Exact repeats are found by grouping on all columns first; each distinct
    row carries its copy count into the per-route totals.  Rows are dealt by trip
    before that, so no task holds the distinct rows of a whole file in memory.
    """
    distinct = dep.repartition("service_date", "trip_id").groupBy(*DEPARTURE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    h = effective_headway()
    c = F.col("_c")

    def total(flag: Column) -> Column:
        return F.coalesce(F.sum(F.when(flag, c)), F.lit(0)).cast("long")

    return (distinct.groupBy("route_id",
                             F.year("service_date").alias("year"),
                             F.month("service_date").alias("month"))
            .agg(F.sum(c).alias("rows"),
                 total(F.col("stop_name").isNull()).alias("null_stop"),
                 total(F.col("stop_name").rlike(PADDED)).alias("padded_stop"),
                 total(F.col("stop_departure_sec").isNull()).alias("null_time"),
                 total(h.isNull()).alias("no_headway"),
                 total(F.isnan("headway_branch_seconds") | F.isnan("headway_trunk_seconds"))
                 .alias("nan_headway"),
                 total(h == 0).alias("zero_headway"),
                 total(h < 0).alias("negative_headway"),
                 total(h > 3600).alias("long_gap"),
                 total(F.col("stop_lat").isNull() | F.col("stop_lon").isNull())
                 .alias("no_position"),
                 total((F.col("stop_lat") == 0) & (F.col("stop_lon") == 0)).alias("zero_position"),
                 F.count(F.lit(1)).alias("_distinct"))
            .withColumn("repeated_rows", F.col("rows") - F.col("_distinct"))
            .drop("_distinct"))


def delivery_delay_seconds() -> Column:
    """recorded_at minus the departure instant, whole seconds rounded down."""
    diff = F.unix_micros(F.col("recorded_at")) - departure_epoch_seconds() * 1_000_000
    return (diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)


def late_arrival_report(dep: DataFrame, threshold: int = 3600) -> DataFrame:
    """Per operating day: rows, timed rows, rows later than the threshold and
    the largest delay."""
    delay = delivery_delay_seconds().cast("long")
    return (dep.withColumn("_delay", delay).groupBy("service_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("stop_departure_sec").alias("timed_rows"),
        F.count(F.when(F.col("_delay") > F.lit(threshold), 1)).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds")))


def _differs(c: str) -> Column:
    """Versions of an event disagree on column c (NULL = NULL, NaN = NaN)."""
    n_val = F.count(c)
    return (~F.min(c).eqNullSafe(F.max(c))) | ((n_val > 0) & (n_val < F.count(F.lit(1))))


def event_version_report(dep: DataFrame) -> DataFrame:
    """Per operating day: rows, events, versions, repeats, re-sent events and
    re-sent events whose time or headways changed."""
    versions = dep.groupBy(*EVENT_KEY, "recorded_at").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("stop_departure_sec").alias("stop_departure_sec"),
        F.first("headway_branch_seconds").alias("headway_branch_seconds"),
        F.first("headway_trunk_seconds").alias("headway_trunk_seconds"))
    events = versions.groupBy(*EVENT_KEY).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        (_differs("stop_departure_sec") | _differs("headway_branch_seconds")
         | _differs("headway_trunk_seconds")).alias("_changed"))
    return events.groupBy("service_date").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum("_versions").alias("versions"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated_rows"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("resent_events"),
        F.count(F.when((F.col("_versions") >= 2) & F.col("_changed"), 1)).alias("changed_events"))


canonical_name_udf = F.pandas_udf(canonical_names, T.StringType())


def stop_name_variants(dep: DataFrame) -> DataFrame:
    """Stop names that differ only by white space or Unicode composition.

    Names are counted first, so the canonical form (NFC, outer white space
    removed, inner runs made one space) is computed once per distinct name.
    """
    names = (dep.where(F.col("stop_name").isNotNull())
             .groupBy("stop_name").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("canonical", canonical_name_udf(F.col("stop_name"))))
    variants = names.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
    return (names.join(variants, "canonical")
            .select("stop_name", "canonical", "rows", "variants",
                    (F.col("stop_name") == F.col("canonical")).alias("is_canonical")))


def clean_headways(df: DataFrame) -> DataFrame:
    """NaN headways become NULL; nothing else changes."""
    return df.withColumns({c: null_nan(F.col(c)) for c in
                           ("headway_branch_seconds", "headway_trunk_seconds") if c in df.columns})


def latest_versions(dep: DataFrame, columns: list[str] = DEPARTURE_COLUMNS,
                    together: list[str] = EVENT_KEY[:2]) -> DataFrame:
    """One row per event (service_date, trip_id, stop_sequence): the version
    with the greatest recorded_at, NaN headways as NULL.

    Versions sharing an event and recorded_at are identical copies, so the
    result does not depend on row order, and applying it again changes
    nothing.  Only ``columns`` are read and returned.  Rows are dealt by trip
    before they are grouped: they are sorted once, in small partitions, and later
    steps over whole trips need no further shuffle.  ``together`` names other parts
    of the event's key to deal by, such as the operating day.
    """
    values = [c for c in columns if c not in EVENT_KEY]
    dealt = dep.select(*dict.fromkeys([*EVENT_KEY, "recorded_at", *values])).repartition(*together)
    latest = dealt.groupBy(*EVENT_KEY).agg(F.max_by(F.struct(*values), "recorded_at").alias("_v"))
    return clean_headways(latest.select(
        *[F.col(c) if c in EVENT_KEY else F.col(f"_v.{c}").alias(c) for c in columns]))
