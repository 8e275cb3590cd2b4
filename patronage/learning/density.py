"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996) without enumerating point pairs in dense regions.

Whether a point is *core* depends only on its k nearest neighbours, and a non-core point has only a few neighbours
within the radius. The neighbour search covers both cases; ``linkage`` then connects the core points.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.learning.linkage import cluster_within_radius
from patronage.learning.neighbours import (
    search,
    with_search_radius,
    without_surplus_copies,
)
from patronage.learning.regions import Regions
from patronage.operators.joins import lookup_join, disable_broadcast, small_lookup_join
from patronage.sources.workspace import materialize

NOISE = -1


def run_dbscan(
    df: DataFrame, key: str, radius: float = 0.5, min_points: int = 10
) -> DataFrame:
    """Return each row's key with its ``role`` (core, border or noise), ``cluster`` and ``cluster_size``.

    A row is core if at least ``min_points`` rows, including itself, have ``features`` within ``radius`` of its own. A
    cluster's id is the smallest key of its core rows; a border row gets the smallest cluster id among its core
    neighbours. The input is scanned several times.
    """
    features_df = df.select(F.col(key).alias("id"), "features")
    points = without_surplus_copies(features_df, min_points)
    non_core_points = materialize(_find_non_core_points(points, radius, min_points))
    core_points = points.filter("copy_no = 1").join(
        disable_broadcast(non_core_points), "id", "left_anti"
    )
    core_clusters = materialize(cluster_within_radius(core_points, radius))

    labels = core_clusters.select(
        "features", F.lit("core").alias("role"), "cluster"
    ).unionByName(_label_non_core_points(non_core_points, core_clusters))
    joined_df = lookup_join(disable_broadcast(features_df), labels, "features")
    labelled_df = materialize(
        joined_df.select(F.col("id").alias(key), "role", "cluster")
    )
    cluster_sizes = labelled_df.groupBy("cluster").agg(
        F.count("*").alias("cluster_size")
    )
    return small_lookup_join(
        disable_broadcast(labelled_df), cluster_sizes, "cluster"
    ).select(key, "role", "cluster", "cluster_size")


def _find_non_core_points(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Return the distinct non-core points, each with its full neighbour list (shorter than ``min_points``)."""
    regions = Regions.fit(points)
    candidates = (
        with_search_radius(points, regions, min_points)
        .filter("copy_no = 1")
        .filter(F.col("radius") > radius)
    )
    neighbours = search(
        points,
        regions,
        candidates.withColumn("radius", F.lit(float(radius))),
        min_points,
    )
    return neighbours.filter(F.size("nearest") < min_points)


def _label_non_core_points(
    non_core_points: DataFrame, core_clusters: DataFrame
) -> DataFrame:
    """Label each non-core point as border or noise, returning its ``features``, ``role`` and ``cluster``."""
    return (
        non_core_points.select("features", F.explode("nearest.id").alias("id"))
        .join(disable_broadcast(core_clusters.select("id", "cluster")), "id", "left")
        .groupBy("features")
        .agg(
            F.when(F.count("cluster") > 0, "border").otherwise("noise").alias("role"),
            F.coalesce(F.min("cluster"), F.lit(NOISE)).alias("cluster"),
        )
    )
