"""Small lookup tables: line choices and corridor stop lists.

Lookups are broadcast only after their size has been checked; beyond the
limit the plain DataFrame is returned and Spark picks a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task, in rows.
BROADCAST_ROW_LIMIT = 100_000
# Largest corridor stop list turned into an IN-list pushed to the Parquet scan.
INLIST_LIMIT = 10_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup proven to hold at most ``limit`` rows."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def line_option(line_options: DataFrame, line: str) -> tuple[str, str | None] | None:
    """(match_kind, match_value) of the line choice named exactly ``line``.

    Line names are unique in the lookup, so at most one row is fetched.
    """
    rows = (line_options.where(F.col("line") == line)
            .select("match_kind", "match_value").limit(2).collect())
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError(f"line choice {line!r} is defined twice")
    return rows[0]["match_kind"], rows[0]["match_value"]


def corridor_stop_names(corridor_stops: DataFrame, corridor: str,
                        limit: int = INLIST_LIMIT) -> list[str] | None:
    """Stop names of a corridor, or None when the list is over ``limit``."""
    rows = (corridor_stops.where(F.col("corridor") == corridor)
            .select("stop_name").distinct().limit(limit + 1).collect())
    if len(rows) > limit:
        return None
    return [r["stop_name"] for r in rows]
