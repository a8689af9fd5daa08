"""Approximate quantiles and distinct counts stay inside their stated error."""

import numpy as np
from pyspark.sql import functions as F

from headwise.operators.stats import with_headway
from headwise.plans import network, usage
from headwise.plans.common import Tables
from headwise.sources.tables import scan_departures
from tests.frames import data_dir


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    n = len(values)
    s = np.sort(values)
    lo = np.searchsorted(s, v, "left") + 1
    hi = np.searchsorted(s, v, "right")
    if hi < lo:
        return False
    # Some 1-based rank r of a value equal to v satisfies |r - q n| <= 0.01 n + 1.
    target = q * n
    r = min(max(target, lo), hi)
    return abs(r - target) <= 0.01 * n + 1


def test_approx_stop_percentiles_rank_error(spark):
    folder = data_dir("odd")
    approx = network.run_approx_stop_percentiles(spark, folder).toPandas()
    h = (with_headway(scan_departures(Tables(spark, folder).departures))
         .where(F.col("h").isNotNull()).select("stop_name", "h").toPandas())
    groups = {k: g["h"].to_numpy() for k, g in h.groupby("stop_name", dropna=False)}
    for row in approx.itertuples():
        key = row.stop_name if isinstance(row.stop_name, str) else np.nan
        vals = groups[key] if isinstance(key, str) else h[h["stop_name"].isna()]["h"].to_numpy()
        assert row.headways == len(vals)
        assert _rank_ok(vals, row.median_wait_approx, 0.5)
        assert _rank_ok(vals, row.p90_wait_approx, 0.9)


def test_approx_daily_sessions_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = usage.run_approx_daily_sessions(spark, folder)
    req = Tables(spark, folder).requests
    exact = req.groupBy(F.to_date("requested_at").alias("request_date")).agg(
        F.count_distinct("session_id").alias("exact"),
        F.count_distinct("request_id").alias("requests_exact"))
    rows = got.join(exact, "request_date").collect()
    assert len(rows) == got.count()
    for r in rows:
        assert r["requests"] == r["requests_exact"]
        assert abs(r["sessions_approx"] - r["exact"]) <= 0.05 * r["exact"]
