"""The dashboard's data endpoint and page data for one selection.

filter -> per-stop statistics -> ratio and CV -> gate -> complete cases ->
cap at the 0.92 quantile -> standardise -> k-means -> cluster mean wait.
The per-stop table is checkpointed once, so the later one-row aggregates and
the k-means iterations never rescan the departures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.functions.params import Selection
from headwise.operators.clustering import (
    attach_cluster_tier,
    kmeans_labels,
    with_cluster_avg_wait,
)
from headwise.operators.display import (
    emphasis_col,
    metric_extents,
    minutes_col,
    reliability_col,
    sparse_col,
    variability_score_col,
)
from headwise.operators.features import (
    FeaturePlan,
    plan_features,
    winsorize_features,
    z_col,
)
from headwise.operators.filters import filter_combined
from headwise.operators.stats import (
    drop_undefined_stats,
    stop_wait_stats,
    with_ratio_and_cv,
)
from headwise.schema import (
    DEFAULT_FOCUS_STOP,
    FILTERED_STATS_COLUMNS,
    MAX_CLUSTERS,
    REPORT_COLUMNS,
)
from headwise.session import materialize
from headwise.sources.tables import scan_departures

DASHBOARD_COLUMNS = REPORT_COLUMNS + [
    "reliability", "is_sparse", "variability_score", "emphasis", "cluster_rank",
    "tier", "x_frac", "y_frac", "avg_min", "median_min", "std_min",
]


def filtered_stop_stats(departures: DataFrame, selection: Selection,
                        line_options: DataFrame, corridor_stops: DataFrame) -> DataFrame:
    """Per-stop statistics of one selection, stops under two headways dropped,
    with peak/off-peak ratio and coefficient of variation."""
    kept = filter_combined(scan_departures(departures), selection,
                           line_options, corridor_stops)
    stats = drop_undefined_stats(stop_wait_stats(kept))
    return with_ratio_and_cv(stats).select(*FILTERED_STATS_COLUMNS)


def with_z(capped: DataFrame, plan: FeaturePlan) -> tuple[DataFrame, list[str]]:
    zcols = [f"z_{f}" for f in plan.kept]
    return capped.withColumns({
        f"z_{f}": z_col(f, plan.means[f], plan.stds[f]) for f in plan.kept}), zcols


def cluster_stats(stats: DataFrame, plan: FeaturePlan,
                  max_clusters: int = MAX_CLUSTERS) -> DataFrame:
    """Report rows from materialised per-stop statistics and their plan."""
    if not plan.clustered:
        return stats.select(*FILTERED_STATS_COLUMNS,
                            F.lit(None).cast("int").alias("cluster"),
                            F.lit(None).cast("double").alias("cluster_avg_wait"))
    capped = winsorize_features(stats, plan)
    if plan.complete == 0:
        return capped.where(F.lit(False)).select(
            *FILTERED_STATS_COLUMNS, F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("cluster_avg_wait"))
    points, zcols = with_z(capped, plan)
    k = min(max_clusters, plan.complete)
    labeled = kmeans_labels(points, zcols, k)
    return with_cluster_avg_wait(labeled).select(*REPORT_COLUMNS)


def stop_reliability_report(departures: DataFrame, selection: Selection,
                            line_options: DataFrame, corridor_stops: DataFrame,
                            max_clusters: int = MAX_CLUSTERS) -> DataFrame:
    """The dashboard's data endpoint for one selection.

    Fewer than 3 stops: the statistics unchanged with NULL cluster columns.
    Otherwise only complete stops remain, their features capped in place (so
    cv may differ from std_dev / avg_wait), each in one of at most four
    k-means clusters with the cluster's mean capped wait.
    """
    stats = materialize(filtered_stop_stats(departures, selection,
                                            line_options, corridor_stops), "stop-stats")
    return cluster_stats(stats, plan_features(stats), max_clusters)


def dashboard_columns(report: DataFrame, focus: str = DEFAULT_FOCUS_STOP,
                      by: list[str] = ()) -> DataFrame:
    """The page's per-stop figures from report rows (capped values)."""
    by = list(by)
    df = report.withColumns({
        "reliability": reliability_col(),
        "is_sparse": sparse_col(),
        "variability_score": variability_score_col(),
        "emphasis": emphasis_col(focus),
    })
    df = attach_cluster_tier(df, by)
    df = metric_extents(df, by)
    return df.withColumns({
        "avg_min": minutes_col("avg_wait"),
        "median_min": minutes_col("median_wait"),
        "std_min": minutes_col("std_dev"),
    })


def dashboard_stop_view(departures: DataFrame, selection: Selection,
                        line_options: DataFrame, corridor_stops: DataFrame,
                        focus: str = DEFAULT_FOCUS_STOP) -> DataFrame:
    """Report rows with reliability class, sparse flag, marker size,
    emphasis, cluster tier, scatter position and minute figures."""
    report = materialize(stop_reliability_report(departures, selection,
                                                 line_options, corridor_stops), "report")
    return dashboard_columns(report, focus).select(*DASHBOARD_COLUMNS)
