"""Model selection for the number of k-means clusters."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import SEED
from patronage.learning.kmeans import (
    collect_distinct_points,
    fit_centres_for_each_k,
    nearest_centre,
)
from patronage.learning.validity import SILHOUETTE_SAMPLE_SIZE, compute_mean_silhouettes
from patronage.session import run_concurrently

CLUSTER_COUNTS = (2, 3, 4, 5, 6)


class Candidate(NamedTuple):
    """A k-means fit for one value of k, with its inertia (for the elbow method) and silhouette score."""

    k: int
    centres: np.ndarray
    inertia: float
    silhouette: float


def evaluate_cluster_counts(
    points: DataFrame,
    key: str,
    k_values: Sequence[int] = CLUSTER_COUNTS,
    seed: int = SEED,
    probes: int = SILHOUETTE_SAMPLE_SIZE,
) -> list[Candidate]:
    """Fit each k below the number of distinct points, and score all fits on one sample of about ``probes`` points."""
    distinct_points = collect_distinct_points(points, max(k_values))
    valid_k_values = [
        k for k in k_values if distinct_points is None or k < len(distinct_points)
    ]
    if not valid_k_values:
        return []
    centres_per_k = fit_centres_for_each_k(points, key, valid_k_values, seed)
    assignments = points.select(
        key, "features", F.array(*map(nearest_centre, centres_per_k)).alias("nearest")
    )
    inertia_exprs = [
        F.sum(F.get("nearest", i)["squared_distance"])
        for i in range(len(centres_per_k))
    ]
    inertias, silhouettes = run_concurrently(
        points.sparkSession,
        lambda: assignments.agg(*inertia_exprs).first(),
        lambda: compute_mean_silhouettes(
            assignments.withColumn("clusters", F.col("nearest.cluster")),
            key,
            seed,
            probes,
        ),
    )
    return list(map(Candidate, valid_k_values, centres_per_k, inertias, silhouettes))


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate | None:
    """Return the candidate with the highest silhouette score, breaking ties by smallest k."""
    return max(
        candidates,
        key=lambda candidate: (candidate.silhouette, -candidate.k),
        default=None,
    )
