"""k-means results are converged groupings, on built rows and real tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from headwise.functions.vectorized import lloyd
from headwise.operators.clustering import grouped_kmeans, kmeans_labels
from headwise.plans import batch, dashboard
from headwise.schema import FEATURES, REPORT_COLUMNS
from tests.frames import data_dir

ZCOLS = ["z_a", "z_b"]


def converged(points: np.ndarray, labels: np.ndarray) -> bool:
    """Every point is at least as near its own cluster's mean as any other's."""
    means = {c: points[labels == c].mean(axis=0) for c in np.unique(labels)}
    for p, c in zip(points, labels):
        own = ((p - means[c]) ** 2).sum()
        if any(((p - m) ** 2).sum() < own - 1e-9 for m in means.values()):
            return False
    return True


def test_lloyd_converges_on_random_points():
    rng = np.random.default_rng(7)
    for n in (1, 2, 3, 5, 40, 200):
        x = rng.normal(size=(n, 3))
        labels = lloyd(x, min(4, n), seed=42)
        assert len(np.unique(labels)) <= min(4, n)
        assert converged(x, labels)


def test_lloyd_separates_pairs():
    x = np.array([[0, 0], [0, 0], [10, 0], [10, 0], [0, 10], [0, 10], [10, 10], [10, 10]], float)
    labels = lloyd(x, 4)
    assert len(set(labels)) == 4
    assert all(labels[i] == labels[i + 1] for i in range(0, 8, 2))


def test_many_selections_are_fitted_in_one_batch(spark):
    rng = np.random.default_rng(3)
    rows = [(g, None if i == 4 else f"s{i:02}", float(rng.normal()), None if g == 1 else float(rng.normal()), 1 + g % 4)
            for g in range(12) for i in rng.permutation(9)]
    points = spark.createDataFrame(rows, "g int, stop_name string, z_a double, z_b double, k int")
    labeled = grouped_kmeans(points, ["g"], ZCOLS)
    assert "FlatMapGroupsInPandas" not in labeled._jdf.queryExecution().executedPlan().toString()
    found = {(r.g, r.stop_name): r.cluster for r in labeled.collect()}
    for g in range(12):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: r[1] or "")
        want = lloyd(np.array([[r[2], r[3] or 0.0] for r in mine]), 1 + g % 4)
        assert [found[g, r[1]] for r in mine] == list(want)


def test_lloyd_with_coinciding_points():
    x = np.zeros((5, 2))
    assert set(lloyd(x, 4)) == {0}


@pytest.mark.parametrize("seed", [1, 42, 77])
def test_fit_separates_pairs_for_any_seed(spark, seed):
    rows = [(f"s{i}", float(a), float(b)) for i, (a, b) in enumerate(
        [(0, 0), (0, 0), (10, 0), (10, 0), (0, 10), (0, 10), (10, 10), (10, 10)])]
    pts = spark.createDataFrame(rows, "stop_name string, z_a double, z_b double")
    got = {r["stop_name"]: r["cluster"] for r in kmeans_labels(pts, ZCOLS, 4, seed=seed).collect()}
    assert len(set(got.values())) == 4
    assert all(got[f"s{i}"] == got[f"s{i + 1}"] for i in range(0, 8, 2))


def _report_converged(report, stats_z):
    pdf = report.toPandas()
    assert len(pdf) > 0
    z = stats_z.toPandas().set_index("stop_name")
    zc = [c for c in z.columns if z[c].notna().all()]
    pts = z.loc[pdf["stop_name"], zc].to_numpy()
    assert converged(pts, pdf["cluster"].to_numpy())
    assert pdf["cluster"].nunique() <= 4


def test_report_is_converged_and_consistent(spark):
    folder = data_dir("sf0.01")
    report = dashboard.run_stop_reliability_report(spark, folder)
    assert report.columns == REPORT_COLUMNS
    z = dashboard.run_standardize_features(spark, folder)
    _report_converged(report, z)
    pdf = report.toPandas()
    means = pdf.groupby("cluster")["avg_wait"].mean()
    assert np.allclose(pdf["cluster_avg_wait"], pdf["cluster"].map(means))
    capped = dashboard.run_winsorize_features(spark, folder).toPandas().set_index("stop_name")
    assert np.allclose(pdf.set_index("stop_name")["avg_wait"], capped.loc[pdf["stop_name"], "avg_wait"])


def test_small_selections_are_not_clustered(spark):
    folder = data_dir("sf0.01")
    report = dashboard.run_stop_reliability_report(spark, folder, stop="Kestrel Exchange")
    rows = report.collect()
    assert len(rows) == 1 and rows[0]["cluster"] is None and rows[0]["cluster_avg_wait"] is None
    view = dashboard.run_dashboard_stop_view(spark, folder, stop="Kestrel Exchange").first()
    assert view["tier"] == "unclustered" and view["cluster_rank"] is None


def test_night_drops_stops_without_ratio(spark):
    folder = data_dir("sf0.01")
    feats = {r["feature"]: r for r in dashboard.run_available_features(
        spark, folder, time_of_day="midday").collect()}
    assert feats["peak_offpeak_ratio"]["present_count"] == 0 and not feats["peak_offpeak_ratio"]["kept"]
    night = {r["feature"]: r["kept"] for r in dashboard.run_available_features(
        spark, folder, time_of_day="night").collect()}
    report = dashboard.run_stop_reliability_report(spark, folder, time_of_day="night")
    missing = report.where(F.col("peak_offpeak_ratio").isNull()).count()
    assert missing == (0 if night["peak_offpeak_ratio"] else report.count())


def test_line_option_reports_agree_with_single_selection(spark):
    folder = data_dir("sf0.01")
    batch_rows = (batch.run_line_option_reports(spark, folder).where(F.col("line") == "Red")
                  .toPandas().set_index("stop_name").sort_index())
    single = (dashboard.run_dashboard_stop_view(spark, folder, line="Red")
              .toPandas().set_index("stop_name").sort_index())
    assert list(batch_rows.index) == list(single.index)
    for c in ("record_count", "avg_wait", "std_dev", "median_wait", "p90_wait", "reliability",
              "is_sparse"):
        assert (batch_rows[c] == single[c]).all() or np.allclose(batch_rows[c], single[c])
    z = dashboard.run_standardize_features(spark, folder, line="Red").toPandas().set_index("stop_name")
    zc = [c for c in z.columns if z[c].notna().all()]
    assert converged(z.loc[batch_rows.index, zc].to_numpy(), batch_rows["cluster"].to_numpy())


def test_request_selection_reports_quarantine_and_match(spark):
    folder = data_dir("sf0.001")
    out = batch.run_request_selection_reports(spark, folder)
    assert out.columns[:5] == ["line", "stop", "day", "time_of_day", "month"]
    red = out.where((F.col("line") == "Red") & F.col("stop").isNull() & F.col("day").isNull()
                    & F.col("time_of_day").isNull() & F.col("month").isNull())
    if red.count():
        single = dashboard.run_filtered_stop_stats(spark, folder, line="Red")
        assert red.count() <= single.count()
    invalid = (F.col("month") != "") & ~F.col("month").rlike(r"^\s*[+-]?[0-9]+\s*$")
    assert out.where(invalid).count() == 0


def test_fitted_tiers_cover_complete_stops(spark):
    folder = data_dir("sf0.01")
    fitted = batch.run_fitted_tier_assignment(spark, folder).toPandas()
    report = dashboard.run_stop_reliability_report(spark, folder).toPandas()
    assert set(fitted["stop_name"]) == set(report["stop_name"])
    assert fitted["tier"].str.startswith("tier_").all()
    assert set(fitted["cluster_rank"]) <= {0, 1, 2, 3}
