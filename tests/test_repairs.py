"""Edge cases of selections, deviations and the report's JSON Lines."""

import json

import pytest
from pyspark.sql import functions as F

from headwise.operators.features import plan_features, standardize_features
from headwise.operators.stats import stop_wait_stats
from headwise.plans import dashboard
from headwise.schema import FILTERED_STATS_COLUMNS
from tests.frames import data_dir


@pytest.mark.parametrize("month", ["0", "13", "99999999999999999999"])
def test_month_out_of_range_keeps_nothing(spark, month):
    assert dashboard.run_filter_combined(spark, data_dir("sf0.001"), month=month).isEmpty()


def test_equal_fractional_headways_have_no_deviation(spark):
    rows = dashboard.run_scan_departures(spark, data_dir("sf0.001")).where("stop_name IS NOT NULL").limit(30)
    equal = rows.withColumns({"headway_branch_seconds": F.lit(420.7), "stop_name": F.lit("A")})
    assert stop_wait_stats(equal).first()["std_dev"] == 0.0


def test_no_complete_stop_gives_no_z_scores(spark):
    stats = spark.createDataFrame([(name,) for name in "abcd"], "stop_name string").select("stop_name", *[
        F.when(F.col("stop_name") == "abcd"[i % 4], F.lit(1.0)).alias(c)
        for i, c in enumerate(FILTERED_STATS_COLUMNS) if c != "stop_name"])
    plan = plan_features(stats)
    assert plan.complete == 0
    assert standardize_features(stats, plan).isEmpty()


def test_report_writes_its_rows_as_json_lines(spark, tmp_path):
    report = dashboard.run_stop_reliability_report(spark, data_dir("sf0.001"), output=str(tmp_path / "rows"))
    lines = [json.loads(row["value"]) for row in spark.read.text(str(tmp_path / "rows")).collect()]
    key = lambda row: str(row["stop_name"])
    assert sorted(lines, key=key) == sorted((row.asDict() for row in report.collect()), key=key)
    assert any(value is None for line in lines for value in line.values()) == any(
        value is None for row in report.collect() for value in row)
