"""Hand-worked cases for the dashboard's rules, on rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headwise.functions.params import InvalidRequest, Selection, parse_month
from headwise.operators import display, features, filters
from headwise.operators.clustering import (
    attach_cluster_tier,
    rank_clusters,
    with_cluster_avg_wait,
)
from headwise.operators.stats import drop_undefined_stats, stop_wait_stats, with_ratio_and_cv
from headwise.schema import DEPARTURES_SCHEMA, LINE_OPTIONS_SCHEMA, CORRIDOR_STOPS_SCHEMA
from headwise.sources.tables import scan_departures

D = dt.date(2024, 1, 1)  # a Monday


def departures(spark, rows):
    """Rows as (stop, route, date, second, branch, trunk); other columns filled."""
    full = []
    for i, (stop, route, date, sec, branch, trunk) in enumerate(rows):
        full.append((stop, route, date, sec, 42.0, -71.0, branch, trunk, str(i), 0, 1, None,
                     dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(full, DEPARTURES_SCHEMA)


@pytest.mark.parametrize("sec,band,peak,offpeak", [
    (None, None, False, False), (0, "night", False, True), (21599, "night", False, True),
    (21600, "morning", False, True), (25199, "morning", False, True),
    (25200, "morning", True, False), (32400, "morning", True, False),
    (32401, "morning", False, False), (35999, "morning", False, False),
    (36000, "midday", False, False), (53999, "midday", False, False),
    (54000, "evening", False, False), (57599, "evening", False, False),
    (57600, "evening", True, False), (68399, "evening", True, False),
    (68400, "night", True, False), (68401, "night", False, True), (90000, "night", False, True),
])
def test_band_and_period_edges(spark, sec, band, peak, offpeak):
    from headwise.functions.headway import is_offpeak, is_peak, time_band
    df = departures(spark, [("A", "Red", D, sec, 1.0, None)])
    row = df.select(time_band().alias("b"), is_peak().alias("p"), is_offpeak().alias("o")).first()
    assert (row["b"], row["p"], row["o"]) == (band, peak, offpeak)
    for name in ("morning", "midday", "evening", "night"):
        kept = filters.filter_time_of_day(df, name).count()
        assert kept == (1 if name == band else 0)


def test_stop_statistics_hand_worked(spark):
    rows = [
        ("A", "Red", D, 28800, 300.0, 100.0), ("A", "Red", D, 61200, None, 500.0),
        ("A", "Red", D, 43200, None, 400.0), ("A", "Red", D, 75600, 800.0, None),
        ("A", "Red", D, 75600, None, None),
        ("B", "Red", D, 28800, None, 600.0), ("B", "Red", D, 75600, 0.0, 900.0),
        ("C", "Red", D, 28800, 300.0, None), ("C", "Red", D, 43200, None, None),
        ("D", "Red", D, 28800, None, None), ("D", "Red", D, 43200, None, None),
    ]
    stats = with_ratio_and_cv(drop_undefined_stats(stop_wait_stats(
        scan_departures(departures(spark, rows)))))
    got = {r["stop_name"]: r for r in stats.collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a["record_count"], a["avg_wait"], a["median_wait"]) == (5, 500.0, 450.0)
    assert a["std_dev"] == pytest.approx(216.0247, abs=1e-4)
    assert a["p90_wait"] == pytest.approx(710.0)
    assert (a["peak_wait"], a["offpeak_wait"], a["peak_offpeak_ratio"]) == (400.0, 800.0, 0.5)
    assert a["cv"] == pytest.approx(0.4320, abs=1e-4)
    assert (b["record_count"], b["avg_wait"], b["median_wait"], b["p90_wait"]) == (2, 300.0, 300.0, 540.0)
    assert b["std_dev"] == pytest.approx(424.2641, abs=1e-4)
    assert b["offpeak_wait"] == 0.0 and b["peak_offpeak_ratio"] is None
    assert b["cv"] == pytest.approx(1.4142, abs=1e-4)


def test_nan_headway_counts_as_missing(spark):
    rows = [("A", "Red", D, 100, float("nan"), 50.0), ("A", "Red", D, 200, 70.0, None)]
    stats = stop_wait_stats(scan_departures(departures(spark, rows))).first()
    assert stats["avg_wait"] == 60.0 and stats["record_count"] == 2


def _lookups(spark):
    # Made-up line choices and corridor for the test.
    options = spark.createDataFrame([
        ("", "All", "all", None), ("Harbour", "Harbour", "corridor", "Harbour"),
        ("Green", "Green", "prefix", "Green"), ("Red", "Red", "exact", "Red")],
        LINE_OPTIONS_SCHEMA)
    corridor = spark.createDataFrame([("Harbour", 1, "Park"), ("Harbour", 2, "Quay")],
                                     CORRIDOR_STOPS_SCHEMA)
    return options, corridor


def test_filter_precedence_and_kinds(spark):
    options, corridor = _lookups(spark)
    dep = departures(spark, [
        ("Park", "Red", D, 100, 1.0, 1.0), ("Park", "Green-E", D, 100, 1.0, 1.0),
        ("Elm", "Green-E", D, 100, 1.0, 1.0), ("Elm", "green-b", D, 100, 1.0, 1.0),
        ("Elm", "Green-B", D, 100, 1.0, 1.0), ("Quay", "Blue", D, 100, 1.0, 1.0),
        ("A", "Red", D, 100, 1.0, 1.0)])

    def kept(**kw):
        out = filters.filter_combined(dep, Selection(**kw), options, corridor)
        return sorted((r["stop_name"], r["route_id"]) for r in out.collect())

    assert len(kept()) == 7
    assert kept(time_of_day="late") == kept()
    assert kept(stop="A", line="Green") == [("A", "Red")]
    assert kept(line="Green") == [("Elm", "Green-B"), ("Elm", "Green-E"), ("Park", "Green-E")]
    assert kept(line="Green-B") == [("Elm", "Green-B")]
    assert kept(line="Harbour") == [("Park", "Green-E"), ("Park", "Red"), ("Quay", "Blue")]
    assert kept(line="Purple") == []
    assert kept(stop="", line="Red") == [("A", "Red"), ("Park", "Red")]


def test_weekday_and_month(spark):
    dep = departures(spark, [("A", "Red", dt.date(2024, 1, 1), 90000, 1.0, None),
                             ("A", "Red", dt.date(2024, 1, 2), 100, 1.0, None),
                             ("A", "Red", dt.date(2023, 1, 9), 100, 1.0, None)])
    assert filters.filter_weekday(dep, "Monday").count() == 2
    assert filters.filter_weekday(dep, "Mon").count() == 0
    assert filters.filter_month(dep, 1).count() == 3
    assert filters.filter_month(dep, 13).count() == 0
    options, corridor = _lookups(spark)
    assert filters.filter_combined(dep, Selection(month=" 1"), options, corridor).count() == 3
    assert filters.filter_combined(dep, Selection(month="0"), options, corridor).count() == 0
    with pytest.raises(InvalidRequest):
        filters.filter_combined(dep, Selection(month="Jan"), options, corridor)


@pytest.mark.parametrize("text,value", [(None, None), ("", None), ("7", 7), (" 7", 7),
                                        ("07", 7), ("+3", 3), ("-1", -1), (0, 0)])
def test_parse_month(text, value):
    assert parse_month(text) == value


@pytest.mark.parametrize("text", ["Jan", "3.0", "1_0", "x1"])
def test_parse_month_rejects(text):
    with pytest.raises(InvalidRequest):
        parse_month(text)


def _stats(spark, values, col="avg_wait"):
    rows = [(f"s{i}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"stop_name string, {col} double")


def test_cap_and_standardise(spark):
    df = spark.createDataFrame(
        [(f"s{i}", float(v), 1.0, None, 2.0) for i, v in enumerate([100, 200, 300, 400, 1000])],
        "stop_name string, avg_wait double, std_dev double, peak_offpeak_ratio double, cv double")
    plan = features.plan_features(df)
    assert plan.kept == ["avg_wait", "std_dev", "cv"]
    assert plan.caps["avg_wait"] == pytest.approx(808.0)
    capped = {r["stop_name"]: r["avg_wait"] for r in features.winsorize_features(df, plan).collect()}
    assert capped == {"s0": 100.0, "s1": 200.0, "s2": 300.0, "s3": 400.0, "s4": pytest.approx(808.0)}
    z = {r["stop_name"]: r for r in features.standardize_features(df, plan).collect()}
    want = [-1.0696, -0.6607, -0.2519, 0.1570, 1.8252]
    for i, w in enumerate(want):
        assert z[f"s{i}"]["z_avg_wait"] == pytest.approx(w, abs=1e-4)
        assert z[f"s{i}"]["z_std_dev"] == 0.0
        assert z[f"s{i}"]["z_peak_offpeak_ratio"] is None


def test_gate_and_complete_cases(spark):
    two = spark.createDataFrame([("a", 1.0, 1.0, None, 1.0), ("b", 2.0, 1.0, None, 1.0)],
                                "stop_name string, avg_wait double, std_dev double, "
                                "peak_offpeak_ratio double, cv double")
    plan = features.plan_features(two)
    assert not plan.clustered
    assert features.complete_cases(two, plan).count() == 2
    three = spark.createDataFrame([("a", 1.0, 1.0, 0.5, 1.0), ("b", 2.0, 1.0, None, 1.0),
                                   ("c", 3.0, 1.0, None, 1.0)],
                                  "stop_name string, avg_wait double, std_dev double, "
                                  "peak_offpeak_ratio double, cv double")
    plan = features.plan_features(three)
    assert plan.clustered and plan.complete == 1
    assert [r["stop_name"] for r in features.complete_cases(three, plan).collect()] == ["a"]


def test_cluster_mean_rank_and_tier(spark):
    df = spark.createDataFrame([("a", 100.0, 0), ("b", 300.0, 0), ("c", 500.0, 1), ("d", 5.0, None)],
                               "stop_name string, avg_wait double, cluster int")
    got = {r["stop_name"]: r["cluster_avg_wait"] for r in with_cluster_avg_wait(df).collect()}
    assert got == {"a": 200.0, "b": 200.0, "c": 500.0, "d": None}
    summary = spark.createDataFrame([(0, 500.0), (1, 200.0), (2, 500.0), (3, 900.0)],
                                    "cluster int, cluster_avg_wait double")
    ranks = {r["cluster"]: r["cluster_rank"] for r in rank_clusters(summary).collect()}
    assert ranks == {0: 1, 1: 0, 2: 2, 3: 3}
    tiers = {r["stop_name"]: r["tier"] for r in attach_cluster_tier(df).collect()}
    assert tiers == {"a": "tier_0", "b": "tier_0", "c": "tier_1", "d": "unclustered"}


def test_display_rules(spark):
    df = spark.createDataFrame([
        ("Focus", 600.0, 200.0, 450.0, 3), ("x", 600.5, 0.0, 500.0, 14), ("y", 210.0, 9.0, 9.0, 15),
        ("z", 1000.0, 20.0, 1.0, 100)],
        "stop_name string, avg_wait double, std_dev double, median_wait double, record_count bigint")
    out = display.metric_extents(display.wait_summary_minutes(display.flag_focus_stop(
        display.variability_score(display.flag_sparse(display.classify_reliability(df))),
        focus="Focus")))
    r = {row["stop_name"]: row for row in out.collect()}
    assert r["Focus"]["reliability"] == "reliable" and r["x"]["reliability"] == "unreliable"
    assert r["x"]["is_sparse"] and not r["y"]["is_sparse"]
    assert r["Focus"]["variability_score"] == pytest.approx(5.0)
    assert (r["Focus"]["emphasis"], r["x"]["emphasis"], r["z"]["emphasis"]) == (1.0, 0.3, 0.8)
    assert (r["Focus"]["median_min"], r["x"]["median_min"], r["y"]["median_min"]) == (7.5, 8.3, 0.2)
    assert r["y"]["x_frac"] == pytest.approx(0.2) and r["z"]["x_frac"] == pytest.approx(0.9524, abs=1e-4)


def test_extents_null_when_maximum_is_zero(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 0.0)],
                               "stop_name string, avg_wait double, std_dev double")
    assert all(r["x_frac"] is None and r["y_frac"] is None
               for r in display.metric_extents(df).collect())
