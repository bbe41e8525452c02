"""Cluster SKUs by seasonal profile so that similar ones can share a supply plan.

MLlib's k-means provides the initial fit. It may leave a cluster empty or stop before converging,
so the result is validated and refined if necessary: planners need every cluster to be non-empty,
each centroid to be the mean of its SKUs, and every SKU to be assigned to its nearest centroid.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.models.splits import SEED, repartition_deterministically
from ordertide.operators.totals import filter_sold
from ordertide.sources.scratch import checkpoint_frame

Centroid = tuple[float, ...]

SHARE_COLUMNS = [f"share_{month}" for month in range(1, 13)]

# Centroids converge once they move less than the tolerance; profiles within epsilon are equal.
CONVERGENCE_TOLERANCE = 0.0004
PROFILE_EPSILON = 1e-12
MAX_ITERATIONS = 300

# Placeholder centroid for input with no SKUs.
_ZERO_CENTROID = (0.0,) * len(SHARE_COLUMNS)


def seasonal_clusters(
    lines: DataFrame, clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each SKU's total units, peak month, cluster and distance to the cluster centroid."""
    profiles = checkpoint_frame(seasonal_profiles(lines))
    initial_centroids = _fit_centres(profiles, clusters, seed)
    centroids, means = (
        run_kmeans(profiles, initial_centroids, clusters)
        if initial_centroids
        else ([_ZERO_CENTROID], [_ZERO_CENTROID])
    )
    return profiles.withColumn("cluster_id", _nearest_centre_index(centroids)).select(
        "sku_id",
        "total_units",
        "peak_month",
        "cluster_id",
        F.get(_distances_to_centres(means), F.col("cluster_id").cast("int")).alias(
            "distance"
        ),
    )


def seasonal_profiles(lines: DataFrame) -> DataFrame:
    """Compute each SKU's share of units sold per calendar month, as ``SHARE_COLUMNS``."""
    monthly_units = [
        F.expr(f"sum(if(order_month = {month}, quantity, 0))") for month in range(1, 13)
    ]
    sku_totals = (
        filter_sold(lines)
        .groupBy("sku_id")
        .agg(
            F.sum("quantity").alias("total_units"),
            F.array(*monthly_units).alias("units"),
        )
    )
    return sku_totals.selectExpr(
        "sku_id",
        "total_units",
        "array_position(units, array_max(units)) AS peak_month",
        *[
            f"units[{index}] / total_units AS {name}"
            for index, name in enumerate(SHARE_COLUMNS)
        ],
    )


def run_kmeans(
    profiles: DataFrame, centroids: list[Centroid], clusters: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Run Lloyd's algorithm and return the centroids used for assignment and the cluster means.

    An empty cluster is reseeded with the profile farthest from its nearest centroid. If the initial
    centroids have already converged, this takes a single pass.
    """
    for _ in range(MAX_ITERATIONS):
        means_df = profiles.groupBy(
            _nearest_centre_index(centroids).alias("cluster_id")
        ).avg(*SHARE_COLUMNS)
        means = [tuple(mean) for _, *mean in sorted(means_df.collect())]
        reseeded = (
            _find_farthest_profile(profiles, means) if len(means) < clusters else []
        )
        all_non_empty = len(means) == len(centroids) and not reseeded
        if (
            all_non_empty
            and max(map(math.dist, means, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            return centroids, means
        centroids = means + reseeded
    raise RuntimeError(f"clusters did not settle in {MAX_ITERATIONS} iterations")


def _fit_centres(profiles: DataFrame, clusters: int, seed: int) -> list[Centroid]:
    """Fit centroids with MLlib, or return the distinct profiles if there are at most ``clusters``.

    MLlib fails if it samples fewer distinct initial centroids than clusters. Fitting on
    deduplicated profiles, weighted by SKU count, prevents this.
    """
    distinct_profiles = checkpoint_frame(profiles.groupBy(SHARE_COLUMNS).count())
    count = distinct_profiles.count()
    if count <= clusters:
        return sorted(map(tuple, distinct_profiles.select(SHARE_COLUMNS).collect()))
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    model = KMeans(
        k=clusters,
        initMode="random",
        weightCol="count",
        seed=seed,
        tol=CONVERGENCE_TOLERANCE / 2,
        maxIter=MAX_ITERATIONS,
    ).fit(
        assembler.transform(
            repartition_deterministically(distinct_profiles, SHARE_COLUMNS, count)
        )
    )
    return sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())


def _find_farthest_profile(
    profiles: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return the profile farthest from its nearest centroid, or ``[]`` if all match a centroid."""
    min_distance = F.array_min(_distances_to_centres(centroids))
    candidates = profiles.withColumn("gap", min_distance).filter(
        f"gap > {PROFILE_EPSILON}"
    )
    return [
        tuple(row)
        for row in candidates.orderBy(F.desc("gap"), "sku_id")
        .select(SHARE_COLUMNS)
        .take(1)
    ]


def _distances_to_centres(centroids: list[Centroid]) -> Column:
    """Return the Euclidean distance from the row's profile to each centroid."""

    def distance_to(centroid: Centroid) -> Column:
        squared_diffs = [
            f"pow({name} - {share!r}D, 2)"
            for name, share in zip(SHARE_COLUMNS, centroid)
        ]
        return F.expr(f"sqrt({' + '.join(squared_diffs)})")

    return F.array(*map(distance_to, centroids))


def _nearest_centre_index(centroids: list[Centroid]) -> Column:
    distances = _distances_to_centres(centroids)
    return F.array_position(distances, F.array_min(distances)) - 1
