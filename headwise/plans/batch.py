"""Precomputed reports for many selections at once: every request-log
argument tuple, every line choice, every month, and the tiers of any
selection against one network-wide fit.

The whole pipeline of the data endpoint runs per selection inside Spark:
statistics per selection and stop from shared cells, feature presence and
the 3-stop gate per selection, caps as per-selection quantiles, z-scores from
per-selection moments, and one small k-means fit per selection, many to a
pandas batch.  Every join is on a selection id, so nothing loops on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.functions.params import Selection
from headwise.operators.clustering import (
    attach_cluster_tier,
    grouped_kmeans,
    kmeans_labels,
    tier_col,
    with_cluster_avg_wait,
)
from headwise.operators.display import reliability_col, sparse_col
from headwise.operators.features import (
    CONSTANT_RELATIVE_TOLERANCE,
    plan_features,
    winsorize_features,
)
from headwise.operators.joins import join_null_safe
from headwise.operators.selections import (
    PLACE,
    SELECTION,
    line_places,
    place_memberships,
    request_selection_columns,
    selection_cells,
    selection_departures,
    selection_stats,
)
from headwise.operators.stats import drop_undefined_stats, with_ratio_and_cv
from headwise.plans.common import Tables
from headwise.plans.feed import DEFAULT_CUTOFF, delivered_before
from headwise.plans.report import filtered_stop_stats, with_z
from headwise.schema import (
    CAP_QUANTILE,
    FEATURES,
    FILTERED_STATS_COLUMNS,
    MAX_CLUSTERS,
    MIN_STOPS_TO_CLUSTER,
    REPORT_COLUMNS,
    REQUEST_ARGUMENTS,
)
from headwise.session import materialize, new_run_dir
from headwise.sources.tables import scan_departures

SEL_ID = "sel_id"


def selection_id(cols: list[str] = SELECTION) -> Column:
    """A non-NULL string naming a selection, for plain equi-joins."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def _feature_cap(f: str) -> Column:
    return F.when(F.col(f) > F.col(f"cap_{f}"), F.col(f"cap_{f}")).otherwise(F.col(f))


def _feature_z(f: str) -> Column:
    m, s = F.col(f"m_{f}"), F.col(f"s_{f}")
    constant = s <= F.lit(CONSTANT_RELATIVE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(m))
    return F.when(~F.col(f"k_{f}"), F.lit(None).cast("double")).when(constant, 0.0) \
        .otherwise((F.col(f) - m) / s)


def cluster_selections(stats: DataFrame, max_clusters: int = MAX_CLUSTERS) -> DataFrame:
    """The endpoint's gate, complete cases, caps, z-scores and k-means,
    applied per selection.  ``stats`` holds sel_id and filtered statistics;
    the result adds cluster and cluster_avg_wait (NULL below the gate)."""
    presence = stats.groupBy(SEL_ID).agg(
        F.count(F.lit(1)).alias("_stops"),
        *[(F.count(f) > 0).alias(f"k_{f}") for f in FEATURES])
    df = stats.join(presence, SEL_ID)
    gated = F.col("_stops") >= MIN_STOPS_TO_CLUSTER
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & (~F.col(f"k_{f}") | F.col(f).isNotNull())
    small = df.where(~gated).select(
        SEL_ID, *FILTERED_STATS_COLUMNS, F.lit(None).cast("int").alias("cluster"),
        F.lit(None).cast("double").alias("cluster_avg_wait"))
    big = df.where(gated & complete)
    caps = big.groupBy(SEL_ID).agg(
        F.count(F.lit(1)).alias("_complete"),
        *[F.percentile(f, CAP_QUANTILE).alias(f"cap_{f}") for f in FEATURES])
    capped = big.join(caps, SEL_ID).withColumns({f: _feature_cap(f) for f in FEATURES})
    moments = capped.groupBy(SEL_ID).agg(
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES])
    zcols = [f"z_{f}" for f in FEATURES]
    points = (capped.join(moments, SEL_ID)
              .withColumns({f"z_{f}": _feature_z(f) for f in FEATURES})
              .withColumn("_k", F.least(F.lit(max_clusters), F.col("_complete")).cast("int"))
              .select(SEL_ID, *FILTERED_STATS_COLUMNS, *zcols, "_k"))
    # Cluster means and tiers read the labels again; the fits run once.
    labeled = materialize(grouped_kmeans(points, [SEL_ID], zcols, k_col="_k"), "selection-clusters")
    clustered = with_cluster_avg_wait(labeled.select(SEL_ID, *FILTERED_STATS_COLUMNS, "cluster"),
                                      [SEL_ID])
    return small.unionByName(clustered.select(SEL_ID, *REPORT_COLUMNS))


def selection_reports(departures: DataFrame, line_options: DataFrame,
                      corridor_stops: DataFrame, selections: DataFrame) -> DataFrame:
    """Report rows (sel_id + report columns) for each distinct selection.

    ``selections`` holds the selection columns (place_kind, place_value,
    day, time_of_day, month) and sel_id.
    """
    wanted = selections.select(SEL_ID, *SELECTION).distinct()
    dep = selection_departures(scan_departures(departures))
    cells = materialize(selection_cells(dep), "selection-cells")
    pairs = cells.select("stop_name", "route_id").distinct()
    members = place_memberships(pairs, line_options, corridor_stops)
    members = join_null_safe(members, wanted.select(*PLACE).distinct(), PLACE, "left_semi")
    stats = selection_stats(dep, cells, members, SELECTION, wanted=wanted)
    stats = with_ratio_and_cv(drop_undefined_stats(stats))
    stats = join_null_safe(stats, wanted, SELECTION).select(SEL_ID, *FILTERED_STATS_COLUMNS)
    return cluster_selections(materialize(stats, "selection-stats"))


def _line_selections(line_options: DataFrame) -> DataFrame:
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    places = line_places(line_options).select(
        "line", "place_kind", "place_value", null_s.alias("day"),
        null_s.alias("time_of_day"), null_i.alias("month"))
    return places.withColumn(SEL_ID, selection_id())


def _tiers(report: DataFrame) -> DataFrame:
    df = report.withColumns({"reliability": reliability_col(), "is_sparse": sparse_col()})
    return attach_cluster_tier(df, [SEL_ID])


def requested_selections(requests: DataFrame, line_options: DataFrame
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tuples, selections, quarantine): every distinct valid argument tuple
    with the sel_id it asks for, the selections themselves, and the
    request_ids of invalid requests."""
    resolved = request_selection_columns(requests, line_options)
    quarantine = resolved.where(~F.col("valid")).select(
        "request_id", F.lit("month_not_integer").alias("reason")).distinct()
    selection = F.struct("place_kind", "place_value", F.col("sel_day").alias("day"),
                         F.col("sel_time_of_day").alias("time_of_day"),
                         F.col("sel_month").alias("month"))
    tuples = (resolved.where(F.col("valid"))
              .select(*REQUEST_ARGUMENTS, selection.alias("selection")).distinct()
              .withColumn(SEL_ID, F.to_json("selection")))
    return (tuples.select(*REQUEST_ARGUMENTS, SEL_ID),
            tuples.select(SEL_ID, "selection.*").distinct(), quarantine)


def request_selection_reports(departures: DataFrame, requests: DataFrame,
                              line_options: DataFrame, corridor_stops: DataFrame
                              ) -> tuple[DataFrame, DataFrame]:
    """(reports, quarantine): the report of every distinct valid argument
    tuple, tagged with its raw values, and the request_ids of invalid ones."""
    tuples, sels, quarantine = requested_selections(requests, line_options)
    reports = selection_reports(departures, line_options, corridor_stops, sels)
    return tuples.join(reports, SEL_ID).select(*REQUEST_ARGUMENTS, *REPORT_COLUMNS), quarantine


def selection_report_changes(earlier: DataFrame, later: DataFrame, requests: DataFrame,
                             line_options: DataFrame, corridor_stops: DataFrame) -> DataFrame:
    """The reports of all requested selections over two states of the
    departures, stop by stop.

    Tiers are compared, not cluster labels, so renumbered clusters change
    nothing.  A stop that one state lacks has no mean and no tier there, which
    counts as a change.  The comparison is made once per selection and then
    given to every argument tuple that asks for it.
    """
    tuples, sels, _ = requested_selections(requests, line_options)
    sels = materialize(sels, "selections")
    values = ("avg_wait", "tier")
    runs = []
    for state, when in ((earlier, "before"), (later, "after")):
        report = attach_cluster_tier(selection_reports(state, line_options, corridor_stops, sels), [SEL_ID])
        runs.append(report.select(SEL_ID, "stop_name", *[F.col(v).alias(f"{v}_{when}") for v in values]))
    columns = [f"{v}_{when}" for v in values for when in ("before", "after")]
    # Each run has a selection's stop once, so max only lays the two rows together.
    both = (runs[0].unionByName(runs[1], allowMissingColumns=True)
            .groupBy(SEL_ID, "stop_name").agg(*[F.max(c).alias(c) for c in columns])
            .withColumn("changed", ~F.col("tier_before").eqNullSafe(F.col("tier_after"))))
    return tuples.join(both, SEL_ID).select(*REQUEST_ARGUMENTS, "stop_name", *columns, "changed")


def line_option_reports(departures: DataFrame, line_options: DataFrame,
                        corridor_stops: DataFrame) -> DataFrame:
    """The dashboard page's rows and tiers for every line choice."""
    sels = _line_selections(line_options)
    reports = selection_reports(departures, line_options, corridor_stops, sels)
    out = _tiers(reports).join(sels.select(SEL_ID, "line"), SEL_ID)
    return out.select("line", "stop_name", "record_count", "avg_wait", "std_dev",
                      "median_wait", "p90_wait", "reliability", "is_sparse", "cluster",
                      "cluster_rank", "tier")


def monthly_service_tiers(departures: DataFrame, line_options: DataFrame,
                          corridor_stops: DataFrame) -> DataFrame:
    """Service tiers of the network's stops fitted separately per month."""
    spark = departures.sparkSession
    null_s = F.lit(None).cast("string")
    sels = (spark.range(1, 13).select(
        F.lit("all").alias("place_kind"), null_s.alias("place_value"), null_s.alias("day"),
        null_s.alias("time_of_day"), F.col("id").cast("int").alias("month"))
        .withColumn(SEL_ID, selection_id()))
    reports = selection_reports(departures, line_options, corridor_stops, sels)
    out = _tiers(reports).join(sels.select(SEL_ID, "month"), SEL_ID)
    return out.select("month", "stop_name", "record_count", "avg_wait", "reliability",
                      "is_sparse", "cluster_rank", "tier")


def tier_stability_across_months(tiers: DataFrame) -> DataFrame:
    """For each month and the next: stops present in both, how many changed
    tier, and the share that changed."""
    a = tiers.select("month", "stop_name", F.col("tier").alias("tier_a"))
    b = tiers.select((F.col("month") - 1).alias("month"), "stop_name",
                     F.col("tier").alias("tier_b"))
    pairs = join_null_safe(a, b, ["month", "stop_name"])
    return (pairs.groupBy("month").agg(
        F.count(F.lit(1)).alias("stops_compared"),
        F.count(F.when(F.col("tier_a") != F.col("tier_b"), 1)).alias("tier_changes"))
        .withColumns({"next_month": F.col("month") + 1,
                      "change_share": F.col("tier_changes") / F.col("stops_compared")})
        .select("month", "next_month", "stops_compared", "tier_changes", "change_share"))


def fitted_tier_assignment(departures: DataFrame, line_options: DataFrame,
                           corridor_stops: DataFrame, selection: Selection = Selection()
                           ) -> DataFrame:
    """Tiers of a selection's stops against one fit on the whole network.

    The fit keeps the network report's features, caps, means, deviations
    and one centre per cluster (the mean of its standardised points), ranked
    by cluster mean wait.  Each stop of the selection gets the rank of its
    nearest centre; ties go to the lower rank.
    """
    net = materialize(filtered_stop_stats(departures, Selection(), line_options,
                                          corridor_stops), "fit-stats")
    plan = plan_features(net)
    stats = filtered_stop_stats(departures, selection, line_options, corridor_stops)
    if not plan.clustered or plan.complete == 0:
        return stats.select("stop_name", "avg_wait", F.lit(None).cast("int").alias("cluster_rank"),
                            F.lit("unclustered").alias("tier"))
    points, zcols = with_z(winsorize_features(net, plan), plan)
    labeled = kmeans_labels(points, zcols, min(MAX_CLUSTERS, plan.complete))
    fit = with_cluster_avg_wait(labeled)
    centres = fit.groupBy("cluster").agg(F.first("cluster_avg_wait").alias("w"),
                                         *[F.avg(z).alias(z) for z in zcols]).collect()
    ranked = sorted(centres, key=lambda r: (r["w"], r["cluster"]))
    kept = stats
    for f in plan.kept:
        kept = kept.where(F.col(f).isNotNull())
    kept = kept.withColumns({f: F.when(F.col(f) > F.lit(plan.caps[f]), F.lit(plan.caps[f]))
                             .otherwise(F.col(f)) for f in plan.kept})
    kept, _ = with_z(kept, plan)
    cands = []
    for rank, r in enumerate(ranked):
        d = sum(((F.col(z) - F.lit(float(r[z]))) ** 2 for z in zcols), F.lit(0.0))
        cands.append(F.struct(d.alias("d"), F.lit(rank).alias("rank")))
    nearest = (F.least(*cands) if len(cands) > 1 else cands[0])["rank"].cast("int")
    return kept.select("stop_name", "avg_wait", nearest.alias("cluster_rank")).withColumn(
        "tier", tier_col(F.col("cluster_rank")))


# Jobs.

def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_request_selection_reports(spark: SparkSession, tables_dir: str,
                                  output: str | None = None) -> DataFrame:
    """Report of every distinct request argument tuple; invalid months are
    quarantined in a table beside the result."""
    t = Tables(spark, tables_dir)
    reports, quarantine = request_selection_reports(t.departures, t.requests,
                                                    t.line_options, t.corridor_stops)
    run = output or new_run_dir(spark, "request_selection_reports")
    quarantine.write.parquet(f"{run}/quarantine")
    return _write(spark, reports, f"{run}/reports")


def run_selection_report_changes(spark: SparkSession, tables_dir: str,
                                 cutoff: dt.datetime | str = DEFAULT_CUTOFF,
                                 output: str | None = None) -> DataFrame:
    """What deliveries from ``cutoff`` on changed in the requested reports.

    All rows are written to ``comparison`` under ``output``, those with a
    changed tier also to ``changed``.
    """
    t = Tables(spark, tables_dir)
    changes = selection_report_changes(t.departures.where(delivered_before(cutoff)), t.departures,
                                       t.requests, t.line_options, t.corridor_stops)
    run = output or new_run_dir(spark, "selection_report_changes")
    changes = _write(spark, changes, f"{run}/comparison")
    changes.where("changed").write.parquet(f"{run}/changed")
    return changes


def run_line_option_reports(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Report and tiers of every line choice, written as one table."""
    t = Tables(spark, tables_dir)
    df = line_option_reports(t.departures, t.line_options, t.corridor_stops)
    return _write(spark, df, output or new_run_dir(spark, "line_option_reports"))


def run_monthly_service_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service tiers per month of the year."""
    t = Tables(spark, tables_dir)
    df = monthly_service_tiers(t.departures, t.line_options, t.corridor_stops)
    return _write(spark, df, new_run_dir(spark, "monthly_service_tiers"))


def run_tier_stability_across_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often stops change tier from one month to the next."""
    return tier_stability_across_months(run_monthly_service_tiers(spark, tables_dir))


def run_fitted_tier_assignment(spark: SparkSession, tables_dir: str, line=None, stop=None,
                               day=None, time_of_day=None, month=None) -> DataFrame:
    """Tiers of a selection's stops against the network-wide fit."""
    t = Tables(spark, tables_dir)
    sel = Selection(line=line, stop=stop, day=day, time_of_day=time_of_day, month=month)
    return fitted_tier_assignment(t.departures, t.line_options, t.corridor_stops, sel)
