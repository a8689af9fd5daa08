"""Headway statistics per group: position, counts, moments and exact quantiles.

The statistics are computed in two aggregation levels.  The first groups the
departures by the output keys plus the headway value and peak flags, so the
map-side partial aggregate collapses the raw rows before any shuffle.  The
second merges those cells per output key: counts and sums add up, and the
exact quantiles come from ``percentile`` weighted by the cell counts.  A hot
stop holding a third of all rows therefore never meets one task as raw rows:
its final group holds one entry per distinct headway value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwise.functions.headway import effective_headway, is_offpeak, is_peak
from headwise.schema import STAT_COLUMNS, STOP_STATS_COLUMNS

CELL_VALUE_COLUMNS = ["h", "is_peak", "is_offpeak"]


def with_headway(dep: DataFrame) -> DataFrame:
    """Add h, the effective headway (branch, else trunk, NaN as missing)."""
    return dep.withColumn("h", effective_headway())


def with_peak_period(dep: DataFrame) -> DataFrame:
    """Add is_peak and is_offpeak, booleans never NULL."""
    return dep.withColumn("is_peak", is_peak()).withColumn("is_offpeak", is_offpeak())


def headway_cells(dep: DataFrame, keys: list[str | Column]) -> DataFrame:
    """First aggregation level: rows per (keys, h, is_peak, is_offpeak).

    ``dep`` holds the analysis columns.  Each cell carries its row count and
    the sums and counts behind the mean position.
    """
    df = with_peak_period(with_headway(dep))
    return (df.groupBy(*keys, *CELL_VALUE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("stop_lat").alias("lat_s"),
                 F.count("stop_lat").alias("lat_n"),
                 F.sum("stop_lon").alias("lon_s"),
                 F.count("stop_lon").alias("lon_n")))


def _weighted_mean(flag: Column | None) -> Column:
    h = F.col("h")
    cond = h.isNotNull() if flag is None else (flag & h.isNotNull())
    return F.try_divide(F.sum(F.when(cond, F.col("n") * h)),
                        F.sum(F.when(cond, F.col("n"))))


def cell_measures(quantiles: bool = True) -> list[Column]:
    """Second-level aggregate expressions over headway cells.

    The sample deviation uses the sum of squares of the cell values; for
    whole-second headways every sum is exact, and equal headways have a
    deviation of exactly 0.  Deviation is NULL below two headways; quantiles interpolate linearly at position q*(n-1).
    """
    h, n = F.col("h"), F.col("n")
    hn = F.sum(F.when(h.isNotNull(), n))
    hs = F.sum(n * h)
    hss = F.sum(n * h * h)
    var = (hss - hs * hs / hn) / (hn - 1)
    out = [
        F.try_divide(F.sum("lat_s"), F.sum("lat_n")).alias("lat"),
        F.try_divide(F.sum("lon_s"), F.sum("lon_n")).alias("lon"),
        F.sum(n).alias("record_count"),
        F.try_divide(hs, hn).alias("avg_wait"),
        F.when(hn >= 2, F.when(F.min(h) == F.max(h), 0.0).otherwise(
            F.sqrt(F.greatest(F.lit(0.0), var)))).alias("std_dev"),
        F.coalesce(hn, F.lit(0)).alias("headways"),
    ]
    if quantiles:
        out.append(F.percentile(h, F.array(F.lit(0.5), F.lit(0.9)), n).alias("_q"))
    out += [
        _weighted_mean(F.col("is_peak")).alias("peak_wait"),
        _weighted_mean(F.col("is_offpeak")).alias("offpeak_wait"),
    ]
    return out


def headway_sums(dep: DataFrame, keys: list[str]) -> DataFrame:
    """Departures added up per key: one row with all that ``sum_measures`` needs.

    ``dep`` holds h, is_peak and is_offpeak.  Sums are small beside the departures,
    so only few rows are shuffled.
    """
    h = F.col("h")
    periods = {"pk": F.col("is_peak"), "op": F.col("is_offpeak")}
    return dep.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[f(f"stop_{c}").alias(f"{c}_{s}") for c in ("lat", "lon") for f, s in ((F.sum, "s"), (F.count, "n"))],
        F.count(h).alias("hn"), F.sum(h).alias("hs"), F.sum(h * h).alias("hss"),
        *[F.count(F.when(flag, h)).alias(f"{p}_n") for p, flag in periods.items()],
        *[F.sum(F.when(flag, h)).alias(f"{p}_s") for p, flag in periods.items()],
        F.min(h).alias("h_min"), F.max(h).alias("h_max"))


def sum_measures() -> list[Column]:
    """Aggregate expressions over rows of ``headway_sums``: every statistic but the
    quantiles, defined as in ``cell_measures``."""
    hn, hs, hss = F.sum("hn"), F.sum("hs"), F.sum("hss")
    return [
        F.try_divide(F.sum("lat_s"), F.sum("lat_n")).alias("lat"),
        F.try_divide(F.sum("lon_s"), F.sum("lon_n")).alias("lon"),
        F.sum("n").alias("record_count"),
        F.try_divide(hs, hn).alias("avg_wait"),
        F.when(hn >= 2, F.when(F.min("h_min") == F.max("h_max"), 0.0).otherwise(
            F.sqrt(F.greatest(F.lit(0.0), (hss - hs * hs / hn) / (hn - 1))))).alias("std_dev"),
        F.try_divide(F.sum("pk_s"), F.sum("pk_n")).alias("peak_wait"),
        F.try_divide(F.sum("op_s"), F.sum("op_n")).alias("offpeak_wait"),
        F.coalesce(hn, F.lit(0)).alias("headways"),
    ]


def _with_ranks(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add the ranks that each row's ``n`` values take, ``_from`` up to before ``_to``, and ``_all``, the key's count."""
    ordered = Window.partitionBy(*keys).orderBy(value)
    running = F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select(
        *keys, value, (running - F.col("n")).alias("_from"), running.alias("_to"),
        F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"))


def _position(q: float) -> Column:
    return (F.col("_all") - 1) * F.lit(q)


def _holds(index: Column) -> Column:
    return (F.col("_from") <= index) & (index < F.col("_to"))


def _read_quantiles(rows: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Interpolated quantiles from values with their ranks."""
    found = []
    for name, q in quantiles.items():
        position = _position(q)
        found += [F.max(F.when(_holds(F.floor(position)), F.col("h"))).alias(f"_low_{name}"),
                  F.max(F.when(_holds(F.ceil(position)), F.col("h"))).alias(f"_high_{name}"),
                  F.max(position - F.floor(position)).alias(f"_part_{name}")]
    ends = rows.groupBy(*keys).agg(*found)
    return ends.select(*keys, *[
        F.when(F.col(f"_low_{c}") == F.col(f"_high_{c}"), F.col(f"_low_{c}")).otherwise(
            (1 - F.col(f"_part_{c}")) * F.col(f"_low_{c}") + F.col(f"_part_{c}") * F.col(f"_high_{c}")).alias(c)
        for c in quantiles])


def counted_quantiles(counted: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles per key, one column for each name in ``quantiles``.

    ``counted`` holds each value ``h`` of a key in one row, with its count ``n``.
    Quantiles interpolate as in ``percentile``, but are read off sorted running
    counts, which spill to disk, instead of a map of all values per key.
    """
    return _read_quantiles(_with_ranks(counted, keys, "h"), keys, quantiles)


def value_range(h: Column) -> Column:
    """Number of the range that a headway lies in; each is about 6% wide and greater headways never have smaller numbers."""
    return F.floor(F.signum(h) * F.log1p(F.abs(h)) * 16)


def quantile_ranges(counted: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """The ranges that hold a value next to a quantile of their key.

    ``counted`` holds each ``range`` of a key in one row, with its count ``n``.
    ``below`` counts the key's values in lower ranges, ``total`` all of them.
    """
    near = F.lit(False)
    for q in quantiles.values():
        near = near | _holds(F.floor(_position(q))) | _holds(F.ceil(_position(q)))
    return _with_ranks(counted, keys, "range").where(near).select(
        *keys, "range", F.col("_from").alias("below"), F.col("_all").alias("total"))


def ranged_quantiles(counted: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Quantiles as in ``counted_quantiles`` from the values in ``quantile_ranges`` alone, each with its range's ``below`` and ``total``."""
    ranks = _with_ranks(counted, [*keys, "below", "total"], "h")
    return _read_quantiles(ranks.select(*keys, "h", *[(F.col(c) + F.col("below")).alias(c) for c in ("_from", "_to")],
                                        F.col("total").alias("_all")), keys, quantiles)


def finish_stats(cells: DataFrame, keys: list[str], quantiles: bool = True) -> DataFrame:
    """Second aggregation level: the statistics columns per key, plus
    ``headways``, the number of rows with an effective headway."""
    out = cells.groupBy(*keys).agg(*cell_measures(quantiles))
    cols = [F.col(k) for k in keys]
    for c in STAT_COLUMNS:
        if c == "median_wait":
            cols.append((F.col("_q")[0] if quantiles else F.lit(None).cast("double")).alias(c))
        elif c == "p90_wait":
            cols.append((F.col("_q")[1] if quantiles else F.lit(None).cast("double")).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols, "headways")


def headway_stats(dep: DataFrame, keys: list[str], quantiles: bool = True) -> DataFrame:
    """Statistics of stop_wait_stats for any grouping keys.

    lat, lon: mean position over rows with one; record_count: all rows;
    avg_wait, std_dev (sample), median_wait, p90_wait: of the effective
    headway; peak_wait, offpeak_wait: mean headway in each period.
    """
    return finish_stats(headway_cells(dep, keys), keys, quantiles)


def stop_wait_stats(dep: DataFrame) -> DataFrame:
    """One row per exact stop name (NULL its own row), all routes pooled."""
    return headway_stats(dep, ["stop_name"]).select(*STOP_STATS_COLUMNS)


def drop_undefined_stats(stats: DataFrame) -> DataFrame:
    """Drop stops lacking a mean, deviation or median: under two headways."""
    return stats.dropna(subset=["avg_wait", "std_dev", "median_wait"])


def peak_offpeak_ratio_col() -> Column:
    """Peak over off-peak mean; NULL if either is NULL or off-peak is 0."""
    return F.try_divide(F.col("peak_wait"), F.col("offpeak_wait"))


def wait_cv_col() -> Column:
    """Coefficient of variation; NULL if a part is NULL or the mean is 0."""
    return F.try_divide(F.col("std_dev"), F.col("avg_wait"))


def with_ratio_and_cv(stats: DataFrame) -> DataFrame:
    """Add peak_offpeak_ratio and cv from the uncapped statistics."""
    return (stats.withColumn("peak_offpeak_ratio", peak_offpeak_ratio_col())
            .withColumn("cv", wait_cv_col()))
