"""Operators over the dashboard request log: validation, popular selections,
sessions and daily usage.  Re-delivered requests are identical copies of one
request_id and count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.functions.headway import utc_date
from headwise.functions.params import (
    band_ignored_col,
    month_invalid_col,
    month_value_col,
    normalized_col,
    supplied_col,
)
from headwise.operators.joins import join_null_safe
from headwise.schema import REQUEST_ARGUMENTS

# Relative standard deviation of the HyperLogLog++ session estimate; a 5%
# error bound is then more than four standard deviations away.
SESSIONS_RSD = 0.01


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (re-deliveries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def request_log_validation(requests: DataFrame, line_options: DataFrame) -> DataFrame:
    """Each request checked against the endpoint's rules."""
    kinds = line_options.select(F.col("line").alias("_line"), F.col("match_kind").alias("_kind"))
    df = distinct_requests(requests)
    df = df.join(kinds, df["line"] == kinds["_line"], "left")
    invalid = month_invalid_col(F.col("month"))
    mode = (F.when(supplied_col(F.col("stop")), "stop")
            .when(supplied_col(F.col("line")), F.coalesce(F.col("_kind"), F.lit("exact")))
            .otherwise("none"))
    return df.select(
        "request_id", "requested_at",
        (~invalid).alias("valid"),
        F.when(invalid, "month_not_integer").alias("reason"),
        month_value_col(F.col("month")).alias("month_value"),
        band_ignored_col(F.col("time_of_day")).alias("band_ignored"),
        mode.alias("line_mode"))


def popular_selections(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k normalised argument tuples requested most often.

    Ordered by requests descending, then the five arguments ascending with
    NULL first; ``orderBy().limit()`` runs as a per-partition top-k.
    """
    norm = distinct_requests(requests).select(
        "request_id", *[normalized_col(F.col(a)).alias(a) for a in REQUEST_ARGUMENTS])
    counts = norm.groupBy(*REQUEST_ARGUMENTS).agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc()] + [F.col(a).asc_nulls_first() for a in REQUEST_ARGUMENTS]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *REQUEST_ARGUMENTS, "requests")


def session_activity(requests: DataFrame) -> DataFrame:
    """Per session: requests, time span, distinct selections, invalid requests."""
    df = distinct_requests(requests)
    tuple_col = F.struct(*[normalized_col(F.col(a)).alias(a) for a in REQUEST_ARGUMENTS])
    return df.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count_distinct(tuple_col).alias("selections"),
        F.count(F.when(month_invalid_col(F.col("month")), 1)).alias("invalid_requests"))


def approx_daily_sessions(requests: DataFrame, rsd: float = SESSIONS_RSD) -> DataFrame:
    """Per UTC day: exact distinct requests, approximate distinct sessions."""
    df = requests.withColumn("request_date", utc_date("requested_at"))
    # Counted apart: together, Spark would keep a session sketch for every request.
    counts = df.select("request_date", "request_id").distinct().groupBy("request_date").agg(F.count("request_id").alias("requests"))
    sessions = df.groupBy("request_date").agg(F.approx_count_distinct("session_id", rsd).alias("sessions_approx"))
    return join_null_safe(counts, sessions, ["request_date"])
