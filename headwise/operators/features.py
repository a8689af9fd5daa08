"""Feature preparation for clustering stops: presence, gate, complete
cases, capping at a quantile and standardisation.

The steps run in this order, which affects the result: the gate counts stops
before incomplete ones are dropped, the caps are quantiles over the complete
stops, and the z-scores use the capped values.  Only one-row aggregates
(counts, caps, means, deviations) reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwise.schema import CAP_QUANTILE, FEATURES, MIN_STOPS_TO_CLUSTER

# A deviation this small relative to the mean is rounding noise: the feature
# is treated as constant and standardises to 0.
CONSTANT_RELATIVE_TOLERANCE = 1e-12


def available_features(stats: DataFrame) -> DataFrame:
    """One row per clustering feature: present_count and kept (> 0)."""
    counts = stats.agg(*[F.count(f).alias(f) for f in FEATURES])
    pairs = ", ".join(f"'{f}', `{f}`" for f in FEATURES)
    return (counts.select(F.expr(f"stack({len(FEATURES)}, {pairs})")
                          .alias("feature", "present_count"))
            .withColumn("kept", F.col("present_count") > 0))


def cluster_gate(stats: DataFrame, minimum: int = MIN_STOPS_TO_CLUSTER) -> DataFrame:
    """One row: the number of stops and whether they can be clustered."""
    return (stats.agg(F.count(F.lit(1)).alias("stops"))
            .withColumn("clustered", F.col("stops") >= minimum))


def complete_predicate(kept: list[str]) -> Column:
    """Row has every kept feature."""
    pred = F.lit(True)
    for f in kept:
        pred = pred & F.col(f).isNotNull()
    return pred


def cap_col(f: str, cap: float | None) -> Column:
    """The feature capped from above; values at or below the cap untouched."""
    if cap is None:
        return F.col(f)
    return F.when(F.col(f) > F.lit(cap), F.lit(cap)).otherwise(F.col(f))


def z_col(f: str, mean: float, std: float) -> Column:
    """Population z-score of a capped feature; a constant feature gives 0."""
    if std is None or std <= CONSTANT_RELATIVE_TOLERANCE * max(1.0, abs(mean)):
        return F.lit(0.0)
    return (F.col(f) - F.lit(mean)) / F.lit(std)


@dataclass
class FeaturePlan:
    """What the data decided for one selection's clustering."""

    stops: int
    kept: list[str]
    complete: int = 0
    caps: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @property
    def clustered(self) -> bool:
        return self.stops >= MIN_STOPS_TO_CLUSTER


def plan_features(stats: DataFrame, q: float = CAP_QUANTILE) -> FeaturePlan:
    """Decide features, caps and moments with three one-row aggregates."""
    row = stats.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(f).alias(f) for f in FEATURES]).first()
    plan = FeaturePlan(stops=row["_n"], kept=[f for f in FEATURES if row[f] > 0])
    if not plan.clustered:
        return plan
    complete = stats.where(complete_predicate(plan.kept))
    row = complete.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.percentile(f, q).alias(f) for f in plan.kept]).first()
    plan.complete = row["_n"]
    if plan.complete == 0:
        return plan
    plan.caps = {f: row[f] for f in plan.kept}
    capped = complete.select(*[cap_col(f, plan.caps[f]).alias(f) for f in plan.kept])
    row = capped.agg(*[F.avg(f).alias(f"m_{f}") for f in plan.kept],
                     *[F.stddev_pop(f).alias(f"s_{f}") for f in plan.kept]).first()
    plan.means = {f: row[f"m_{f}"] for f in plan.kept}
    plan.stds = {f: row[f"s_{f}"] for f in plan.kept}
    return plan


def complete_cases(stats: DataFrame, plan: FeaturePlan) -> DataFrame:
    """Stops having every kept feature; all stops when below the gate."""
    if not plan.clustered:
        return stats
    return stats.where(complete_predicate(plan.kept))


def winsorize_features(stats: DataFrame, plan: FeaturePlan) -> DataFrame:
    """Complete stops with each kept feature capped at its quantile."""
    df = complete_cases(stats, plan)
    if not plan.clustered:
        return df
    return df.withColumns({f: cap_col(f, plan.caps.get(f)) for f in plan.kept})


def standardize_features(stats: DataFrame, plan: FeaturePlan) -> DataFrame:
    """z_<feature> columns of the capped features; NULL for features not kept.

    No rows when the selection is below the gate or no stop is complete.
    """
    capped = winsorize_features(stats, plan)
    if not plan.clustered or plan.complete == 0:
        return capped.where(F.lit(False)).select(
            "stop_name", *[F.lit(None).cast("double").alias(f"z_{f}") for f in FEATURES])
    return capped.select("stop_name", *[
        (z_col(f, plan.means[f], plan.stds[f]) if f in plan.kept
         else F.lit(None).cast("double")).alias(f"z_{f}") for f in FEATURES])
