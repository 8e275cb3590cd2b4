"""K-means over a ``features`` column. Inputs are scanned many times and should be materialized first.

MLlib does the fitting. This module adds support for custom initial centres and for reseeding empty clusters.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import SEED
from patronage.functions.vectors import distance, to_matrix
from patronage.learning.layout import VECTOR_COLUMN, repartition_for_fit
from patronage.session import concurrent_map
from patronage.sources.workspace import cached, collect_at_most

MAX_ITERATIONS = 100
# A fit converges once no centre moves farther than this, in standard deviations.
_TOLERANCE = 1e-3
_MAX_COLLECTED_COORDINATES = 1_000_000
# Distances use Spark codegen up to this many total coordinates; larger sets of centres use NumPy.
_MAX_INLINE_COORDINATES = 64
# Above this many centres, distance computation dominates the runtime and a fit benefits from more tasks.
_FEW_CENTRES = 6
# Each running fit holds its own copy of the points, so cap the total row count across concurrent fits.
_MAX_ROWS_SIDE_BY_SIDE = 1_000_000


class ClusterStats(NamedTuple):
    """Labels, sizes, means and within-cluster sums of squares of the non-empty clusters, ordered by label."""

    labels: list[int]
    sizes: np.ndarray
    means: np.ndarray
    squares: np.ndarray


def compute_cluster_stats(points: DataFrame, cluster: Column) -> ClusterStats:
    """Compute per-cluster statistics in a single scan. ``cluster`` must not be null."""
    axis_stats = (
        points.select(cluster.alias("label"), "features")
        .select("label", F.posexplode("features").alias("axis", "x"))
        .groupBy("label", "axis")
        # Identical points must give an exact mean and zero variance, which floating-point sums do not guarantee.
        .agg(
            F.expr(
                "struct(count(*), IF(min(x) = max(x), min(x), avg(x)), IF(min(x) = max(x), 0, var_pop(x)))"
            )
        )
    )
    rows = sorted(
        collect_at_most(
            axis_stats, _MAX_COLLECTED_COORDINATES, "coordinates of cluster centres"
        )
    )
    if not rows:
        return ClusterStats([], np.empty(0, int), np.empty((0, 0)), np.empty(0))
    labels = sorted({row.label for row in rows})
    counts, means, variances = np.array([row[2] for row in rows]).T.reshape(
        3, len(labels), -1
    )
    return ClusterStats(
        labels, counts[:, 0].astype(int), means, (counts * variances).sum(axis=1)
    )


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct with the ``squared_distance`` and index (``cluster``) of the centre nearest to ``features``.

    Ties resolve to the lowest index.
    """
    if centres.size <= _MAX_INLINE_COORDINATES:
        distance_exprs = map(_squared_distance_sql, centres.tolist())
        candidates = (
            f"struct({expr} AS squared_distance, {i} AS cluster)"
            for i, expr in enumerate(distance_exprs)
        )
        return F.array_min(F.array(*map(F.expr, candidates)))

    @F.arrow_udf("squared_distance double, cluster int")
    def find_nearest(features: pa.Array) -> pa.Array:
        axes = np.ascontiguousarray(to_matrix(features).T)
        sq_distances = np.array(
            [
                sum((axis - x) ** 2 for axis, x in zip(axes, centre))
                for centre in centres
            ]
        )
        fields = {
            "squared_distance": sq_distances.min(axis=0),
            "cluster": sq_distances.argmin(axis=0).astype(np.int32),
        }
        return pa.record_batch(fields).to_struct_array()

    return find_nearest("features")


def _squared_distance_sql(centre: list[float]) -> str:
    # A row-dependent index prevents the coordinates from being inlined in the generated code. Every iteration then
    # reuses the same compiled code, which halves its runtime.
    coordinates = f"array({', '.join(f'{x!r}D' for x in centre)})"
    num_dims = len(centre)
    diffs = (
        f"get(features, {axis}) - get({coordinates}, size(features) - {num_dims - axis})"
        for axis in range(num_dims)
    )
    return " + ".join(f"pow({diff}, 2)" for diff in diffs)


def nearest_cluster(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to ``features``. Ties resolve to the lowest index."""
    return nearest_centre(centres)["cluster"]


def distance_to_centre(
    cluster: Column, centres: np.ndarray, labels: Sequence[int] | None = None
) -> Column:
    """Return the distance from ``features`` to the row's cluster centre. ``labels`` defaults to zero-based indices."""
    entries = ", ".join(
        f"{label}, array({', '.join(f'{x!r}D' for x in centre)})"
        for label, centre in zip(labels or range(len(centres)), centres.tolist())
    )
    return distance("features", F.expr(f"map({entries})")[cluster])


def collect_distinct_points(points: DataFrame, limit: int) -> np.ndarray | None:
    """Collect the distinct points in sorted order, or return ``None`` if there are more than ``limit``."""
    vectors = points.select("features")
    # The first rows nearly always show that the limit is exceeded, which avoids a shuffle.
    if len({tuple(row.features) for row in vectors.take(10 * limit + 100)}) > limit:
        return None
    distinct_rows = vectors.distinct().take(limit + 1)
    return (
        np.array(sorted(row.features for row in distinct_rows))
        if len(distinct_rows) <= limit
        else None
    )


def fit_centres(
    points: DataFrame,
    key: str,
    k: int,
    seed: int = SEED,
    iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Fit ``k`` centres with no empty clusters, returning fewer only if there are fewer than ``k`` distinct points."""
    distinct_points = collect_distinct_points(points, k)
    return (
        fit_centres_for_each_k(points, key, [k], seed, iterations)[0]
        if distinct_points is None
        else distinct_points
    )


def fit_centres_for_each_k(
    points: DataFrame,
    key: str,
    k_values: Sequence[int],
    seed: int = SEED,
    iterations: int = MAX_ITERATIONS,
) -> list[np.ndarray]:
    """Fit centres on all points for each k in ``k_values``. The number of distinct points must exceed every k."""
    spark = points.sparkSession
    num_rows = points.count()

    def fit(k: int) -> np.ndarray:
        # Given the cached DataFrame itself, MLlib decodes and validates every vector in each iteration, which costs far
        # more than the iteration. Given a projection, it does so once and caches the result until the fit ends.
        vectors = training_df.select(VECTOR_COLUMN)
        model = KMeans(
            featuresCol=VECTOR_COLUMN,
            k=k,
            seed=seed,
            maxIter=iterations,
            tol=_TOLERANCE,
        ).fit(vectors)
        return np.array(model.clusterCenters())

    def ensure_non_empty_clusters(k: int) -> np.ndarray:
        if non_empty_counts[str(k)] == k:
            return centres_by_k[k]
        return refine_centres(
            points,
            _reseed_empty_clusters(points, centres_by_k[k], k),
            iterations,
            keep_all_used=True,
        )

    cost_factor = max(*k_values, _FEW_CENTRES) / _FEW_CENTRES
    centres_by_k = {}
    with cached(
        repartition_for_fit(
            points.select(key, "features"), key, rows=num_rows, effort=cost_factor
        )
    ) as training_df:
        for k_batch in batched(k_values, max(_MAX_ROWS_SIDE_BY_SIDE // num_rows, 1)):
            centres_by_k |= concurrent_map(spark, fit, k_batch)
    assignments = points.select(
        *(nearest_cluster(centres).alias(str(k)) for k, centres in centres_by_k.items())
    )
    non_empty_counts = assignments.agg(
        *(F.size(F.collect_set(name)).alias(name) for name in assignments.columns)
    ).first()
    return list(concurrent_map(spark, ensure_non_empty_clusters, k_values).values())


def _reseed_empty_clusters(
    points: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """Reseed empty clusters at the points farthest from their nearest centre until ``k`` clusters are non-empty."""
    while (
        len(
            non_empty_labels := compute_cluster_stats(
                points, nearest_cluster(centres)
            ).labels
        )
        < k
    ):
        centres = centres[non_empty_labels]
        sq_distance = nearest_centre(centres)["squared_distance"]
        candidates = (
            points.select("features")
            .distinct()
            .withColumn("remoteness", sq_distance)
            .filter("remoteness > 0")
        )
        if not (
            farthest := candidates.orderBy(F.desc("remoteness"), "features").take(
                k - len(non_empty_labels)
            )
        ):
            break
        centres = np.vstack([centres, *(row.features for row in farthest)])
    return centres


def refine_centres(
    points: DataFrame, centres: np.ndarray, iterations: int, keep_all_used: bool = False
) -> np.ndarray:
    """Run Lloyd's algorithm from the given centres until convergence or the iteration limit.

    The centre of an empty cluster is left unchanged, or reseeded if ``keep_all_used`` is set.
    """
    with cached(points.select("features")) as vectors:
        for _ in range(iterations):
            stats = compute_cluster_stats(vectors, nearest_cluster(centres))
            new_centres = centres.copy()
            new_centres[stats.labels] = stats.means
            if np.array_equal(new_centres, centres):
                break
            centres = (
                _reseed_empty_clusters(vectors, new_centres, len(new_centres))
                if keep_all_used
                else new_centres
            )
    return centres


def with_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each point's nearest centre as ``cluster``, and its ``distance`` to the mean of that cluster's points."""
    if not len(centres):
        return points.limit(0).selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )
    assigned_df = points.withColumn("cluster", nearest_cluster(centres))
    stats = compute_cluster_stats(assigned_df, F.col("cluster"))
    return assigned_df.withColumn(
        "distance", distance_to_centre(F.col("cluster"), stats.means, stats.labels)
    )
