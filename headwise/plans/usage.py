"""Jobs over the dashboard request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.operators.usage import (
    approx_daily_sessions,
    popular_selections,
    request_log_validation,
    session_activity,
)
from headwise.plans.common import Tables
from headwise.session import new_run_dir


def run_request_log_validation(spark: SparkSession, tables_dir: str,
                               quarantine: str | None = None) -> DataFrame:
    """Validate every request; invalid ones are written to a quarantine table."""
    t = Tables(spark, tables_dir)
    checked = request_log_validation(t.requests, t.line_options)
    path = quarantine or f"{new_run_dir(spark, 'request_log_validation')}/quarantine"
    checked.where(~F.col("valid")).select("request_id", "requested_at", "reason") \
        .write.parquet(path)
    return checked


def run_popular_selections(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most requested selections."""
    return popular_selections(Tables(spark, tables_dir).requests, k)


def run_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session request summary."""
    return session_activity(Tables(spark, tables_dir).requests)


def run_approx_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests and approximate distinct sessions."""
    return approx_daily_sessions(Tables(spark, tables_dir).requests)


# Reference SQL.

_SUPPLIED = "({c} IS NOT NULL AND {c} <> '')"
_INVALID = f"({_SUPPLIED.format(c='month')} AND NOT regexp_full_match(month, '\\s*[+-]?[0-9]+\\s*'))"
_DISTINCT = "(SELECT DISTINCT * FROM dashboard_requests)"
REQUEST_LOG_VALIDATION_SQL = f"""
SELECT r.request_id, r.requested_at, NOT {_INVALID} AS valid,
       CASE WHEN {_INVALID} THEN 'month_not_integer' END AS reason,
       CASE WHEN {_SUPPLIED.format(c='month')} AND NOT {_INVALID}
            THEN TRY_CAST(trim(month, ' \t\n\r\f' || chr(11)) AS INTEGER) END AS month_value,
       {_SUPPLIED.format(c='time_of_day')}
         AND time_of_day NOT IN ('morning', 'midday', 'evening', 'night') AS band_ignored,
       CASE WHEN {_SUPPLIED.format(c='stop')} THEN 'stop'
            WHEN {_SUPPLIED.format(c='r.line')} THEN COALESCE(l.match_kind, 'exact')
            ELSE 'none' END AS line_mode
FROM {_DISTINCT} r LEFT JOIN line_options l ON r.line = l.line"""
_NORM = ", ".join(f"CASE WHEN {_SUPPLIED.format(c=a)} THEN {a} END AS {a}"
                  for a in ("line", "stop", "day", "time_of_day", "month"))
POPULAR_SELECTIONS_SQL = f"""
WITH n AS (SELECT request_id, {_NORM} FROM {_DISTINCT}),
c AS (SELECT line, stop, day, time_of_day, month, count(*) AS requests FROM n GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, line ASC NULLS FIRST, stop ASC NULLS FIRST,
       day ASC NULLS FIRST, time_of_day ASC NULLS FIRST, month ASC NULLS FIRST) AS INTEGER)
       AS position, line, stop, day, time_of_day, month, requests
FROM c ORDER BY position LIMIT 20"""
SESSION_ACTIVITY_SQL = f"""
WITH n AS (SELECT request_id, session_id, requested_at, {_INVALID} AS invalid,
                  {_NORM} FROM {_DISTINCT})
SELECT session_id, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(DISTINCT (line, stop, day, time_of_day, month)) AS selections,
       count(*) FILTER (WHERE invalid) AS invalid_requests
FROM n GROUP BY 1"""
