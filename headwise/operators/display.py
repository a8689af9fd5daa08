"""Per-stop display rules of the dashboard page as columns.

The page colours stops by reliability, fades data deserts, sizes markers by
deviation, keeps one focus stop prominent, shows minute figures in popups and
places stops on a mean-against-deviation scatter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwise.schema import (
    DEFAULT_FOCUS_STOP,
    SPARSE_MINIMUM_RECORDS,
    UNRELIABLE_LIMIT_SECONDS,
)

# Scatter axes end at this multiple of the largest value.
EXTENT_MARGIN = 1.05


def reliability_col(limit: float = UNRELIABLE_LIMIT_SECONDS) -> Column:
    """'unreliable' when the mean headway is strictly above the limit.

    The class depends on the mean alone, not on the deviation.
    """
    return F.when(F.col("avg_wait") > F.lit(float(limit)), "unreliable").otherwise("reliable")


def classify_reliability(stats: DataFrame, limit: float = UNRELIABLE_LIMIT_SECONDS) -> DataFrame:
    return stats.withColumn("reliability", reliability_col(limit))


def sparse_col(minimum: int = SPARSE_MINIMUM_RECORDS) -> Column:
    """Data desert: strictly fewer records than the minimum."""
    return F.col("record_count") < F.lit(minimum)


def flag_sparse(stats: DataFrame, minimum: int = SPARSE_MINIMUM_RECORDS) -> DataFrame:
    return stats.withColumn("is_sparse", sparse_col(minimum))


def variability_score_col() -> Column:
    """Marker size: 4, plus 0.3 per minute of standard deviation."""
    return F.lit(4.0) + F.lit(0.3) * F.col("std_dev") / F.lit(60.0)


def variability_score(stats: DataFrame) -> DataFrame:
    return stats.withColumn("variability_score", variability_score_col())


def focus_col(focus: str = DEFAULT_FOCUS_STOP) -> Column:
    """Exact match with the focus stop; a NULL name is never the focus."""
    return F.coalesce(F.col("stop_name") == F.lit(focus), F.lit(False))


def emphasis_col(focus: str = DEFAULT_FOCUS_STOP,
                 minimum: int = SPARSE_MINIMUM_RECORDS) -> Column:
    """1.0 for the focus stop even when sparse, else 0.3 if sparse, else 0.8."""
    return (F.when(focus_col(focus), 1.0)
            .when(sparse_col(minimum), 0.3).otherwise(0.8))


def flag_focus_stop(stats: DataFrame, focus: str = DEFAULT_FOCUS_STOP,
                    minimum: int = SPARSE_MINIMUM_RECORDS) -> DataFrame:
    return (stats.withColumn("is_focus", focus_col(focus))
            .withColumn("emphasis", emphasis_col(focus, minimum)))


def minutes_col(seconds: str) -> Column:
    """Seconds as minutes to one decimal, halves rounded upward."""
    return F.floor(F.col(seconds) / F.lit(6.0) + F.lit(0.5)) / F.lit(10.0)


def wait_summary_minutes(stats: DataFrame) -> DataFrame:
    """Add avg_min, median_min and std_min."""
    return stats.withColumns({
        "avg_min": minutes_col("avg_wait"),
        "median_min": minutes_col("median_wait"),
        "std_min": minutes_col("std_dev"),
    })


def _fraction(value: str, top: Column) -> Column:
    return F.try_divide(F.col(value), F.lit(EXTENT_MARGIN) * top)


def largest_metrics() -> list[Column]:
    """The maxima that ``metric_extents`` needs, to aggregate or to observe."""
    return [F.max("avg_wait").alias("avg_wait"), F.max("std_dev").alias("std_dev")]


def metric_extents(stats: DataFrame, by: list[str] = (), tops: dict | None = None) -> DataFrame:
    """x_frac, y_frac: avg_wait and std_dev over 1.05 times their maximum.

    Without ``by`` the two maxima are literals: ``tops``, if they were observed
    while ``stats`` was written, else a one-row aggregate.  With ``by`` they are
    aggregated per group and joined back.  NULL when a maximum is 0.
    """
    by = list(by)
    if not by:
        row = tops or stats.agg(*largest_metrics()).first()
        top_a = F.lit(row["avg_wait"]).cast("double")
        top_s = F.lit(row["std_dev"]).cast("double")
        return stats.withColumns({"x_frac": _fraction("avg_wait", top_a),
                                  "y_frac": _fraction("std_dev", top_s)})
    tops = stats.groupBy(*by).agg(F.max("avg_wait").alias("_top_a"),
                                  F.max("std_dev").alias("_top_s"))
    return (stats.join(tops, by, "left")
            .withColumns({"x_frac": _fraction("avg_wait", F.col("_top_a")),
                          "y_frac": _fraction("std_dev", F.col("_top_s"))})
            .drop("_top_a", "_top_s"))
