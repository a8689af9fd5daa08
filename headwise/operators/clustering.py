"""Service clusters: k-means over standardised stop features, cluster mean
waits, ranks and tier names.

``kmeans_labels`` fits Spark ML's KMeans for one selection.  Labels are
arbitrary, so users read ``cluster_rank`` / ``tier``: clusters ordered by
their mean wait.  ``grouped_kmeans`` fits many small selections at once, many
to a pandas batch, for the batch reports.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwise.functions.vectorized import kmeans_fitter
from headwise.schema import KMEANS_MAX_ITER, KMEANS_SEED
from headwise.session import materialize

# Fixed partitioning of the points before fitting, so one seed gives one
# clustering whatever the upstream partitioning was.
FIT_PARTITIONS = 8
# Rounds of k-means|| seeding; more than the default keep clear groups apart.
SEEDING_STEPS = 5


def _nearest_label(zcols: list[str], centers: dict[int, list[float]],
                   current: Column | None = None) -> Column:
    """Label of the nearest centre; ties keep the current label, then the
    lower label."""
    cands = []
    for label, c in sorted(centers.items()):
        d = sum(((F.col(z) - F.lit(float(v))) ** 2 for z, v in zip(zcols, c)),
                F.lit(0.0))
        keep = F.lit(1) if current is None else F.when(current == label, 0).otherwise(1)
        cands.append(F.struct(d.alias("d"), keep.alias("k"), F.lit(label).alias("l")))
    return (F.least(*cands) if len(cands) > 1 else cands[0])["l"].cast("int")


def _centers(labeled: DataFrame, zcols: list[str]) -> dict[int, list[float]]:
    rows = labeled.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in zcols]).collect()
    return {r["cluster"]: [r[z] for z in zcols] for r in rows}


def settle_labels(labeled: DataFrame, zcols: list[str]) -> DataFrame:
    """Lloyd passes until every point is nearest to its own cluster's mean.

    A fit stopped by an iteration limit or tolerance can leave a boundary
    point nearer another cluster's mean; these passes reach the fixed point.
    Each pass that moves a point lowers the total distance, so they end.
    """
    while True:
        centers = _centers(labeled, zcols)
        moved = labeled.withColumn("_new", _nearest_label(zcols, centers, F.col("cluster")))
        if moved.where(F.col("_new") != F.col("cluster")).limit(1).count() == 0:
            return labeled
        labeled = materialize(moved.withColumn("cluster", F.col("_new")).drop("_new"),
                              "kmeans-settle")


def kmeans_labels(points: DataFrame, zcols: list[str], k: int,
                  seed: int = KMEANS_SEED, max_iter: int = KMEANS_MAX_ITER) -> DataFrame:
    """Points with a cluster label (int 0..k-1) for one selection.

    k = 1 labels every point 0.  Spark ML KMeans (k-means|| seeding, tolerance
    0) is followed by ``settle_labels``, so the grouping is converged; fewer
    than k labels appear when points coincide.
    """
    if k <= 1 or not zcols:
        return points.withColumn("cluster", F.lit(0))
    ordered = (points.repartition(FIT_PARTITIONS, "stop_name")
               .sortWithinPartitions("stop_name"))
    vec = VectorAssembler(inputCols=zcols, outputCol="_features").transform(ordered)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initSteps=SEEDING_STEPS,
                   featuresCol="_features", predictionCol="cluster").fit(vec)
    labeled = (model.transform(vec).drop("_features")
               .withColumn("cluster", F.col("cluster").cast("int")))
    return settle_labels(materialize(labeled, "kmeans-labels"), zcols)


# Cluster means, ranks and tiers.

def stand_in_cluster(stats: DataFrame) -> DataFrame:
    """Fixed labels for exercising the cluster steps without a fit.

    NULL for a NULL name or a name with stray outer white space, else the
    smaller of 3 and floor(median_wait / 200).
    """
    bad = F.col("stop_name").isNull() | F.col("stop_name").rlike(r"^\s|\s$")
    label = F.least(F.lit(3), F.floor(F.col("median_wait") / 200)).cast("int")
    return stats.withColumn("cluster", F.when(~bad, label))


def cluster_summary(df: DataFrame, by: list[str] = ()) -> DataFrame:
    """Distinct non-NULL clusters with the plain mean of avg_wait."""
    by = list(by)
    return (df.where(F.col("cluster").isNotNull())
            .groupBy(*by, "cluster")
            .agg(F.avg("avg_wait").alias("cluster_avg_wait")))


def with_cluster_avg_wait(df: DataFrame, by: list[str] = ()) -> DataFrame:
    """Each row's cluster mean wait, unweighted by record counts."""
    by = list(by)
    summary = cluster_summary(df, by)
    return df.join(summary, [*by, "cluster"], "left")


def rank_clusters(summary: DataFrame, by: list[str] = ()) -> DataFrame:
    """Zero-based rank by mean wait ascending; ties go to the lower cluster.

    The window holds the clusters of one selection: at most a handful rows.
    """
    w = Window.partitionBy(*by).orderBy(F.col("cluster_avg_wait"), F.col("cluster"))
    return summary.withColumn("cluster_rank", (F.row_number().over(w) - 1).cast("int"))


def tier_col(rank: Column) -> Column:
    """'tier_<rank>' (tier_0 has the shortest waits), else 'unclustered'."""
    return F.when(rank.isNotNull(), F.concat(F.lit("tier_"), rank.cast("string"))
                  ).otherwise(F.lit("unclustered"))


def attach_cluster_tier(df: DataFrame, by: list[str] = ()) -> DataFrame:
    """Add cluster_rank and tier from the ranked clusters of the rows."""
    by = list(by)
    ranks = rank_clusters(cluster_summary(df, by), by).select(*by, "cluster", "cluster_rank")
    out = df.join(F.broadcast(ranks), [*by, "cluster"], "left") if not by else \
        df.join(ranks, [*by, "cluster"], "left")
    return out.withColumn("tier", tier_col(F.col("cluster_rank")))


# Many small fits at once.
def grouped_kmeans(points: DataFrame, by: list[str], zcols: list[str],
                   k_col: str = "k", seed: int = KMEANS_SEED) -> DataFrame:
    """Every column of ``points`` plus cluster, fitting each group apart.

    Each group is one selection's points, one per stop, so its size is
    bounded by the network's stop count, not by data volume.  It becomes one row
    with arrays, so a pandas batch fits many groups.  NULL z values (features a
    selection does not keep) count as 0 for every point, so they do not affect
    distances.
    """
    others = [c for c in points.columns if c not in (*by, "stop_name")]
    # Points are ordered by stop name, so a seed gives one result whatever order the rows come in.
    groups = points.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("stop_name", *others))).alias("points"))
    features = F.flatten(F.transform("points", lambda p: F.array(*[F.coalesce(p[z], F.lit(0.0)) for z in zcols])))
    fit = F.pandas_udf(kmeans_fitter(len(zcols), seed), T.ArrayType(T.IntegerType()))
    labeled = groups.withColumn("clusters", fit(features, F.col("points")[0][k_col]))
    return (labeled.select(*by, F.inline(F.arrays_zip("points", "clusters")))
            .select(*[c if c in by else F.col(f"points.{c}").alias(c) for c in points.columns],
                    F.col("clusters").alias("cluster")))
