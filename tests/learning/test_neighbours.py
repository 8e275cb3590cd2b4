"""Tests for neighbour search, DBSCAN and connected components against brute-force and known results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.learning import density, linkage
from patronage.learning.components import EDGE_BATCH_SIZE, connected_components
from patronage.learning.density import NOISE, run_dbscan
from patronage.sources.workspace import materialize
from tests.support import (
    brute_force_dbscan,
    get_physical_plan,
    create_points_table,
    rows,
    settings,
    create_dataframe,
)


def make_edge_case_points(dimensions: int, count: int = 2_400) -> np.ndarray:
    """Generate duplicates of one point (a third of the rows), a grid with ties, a Gaussian blob and a few outliers."""
    rng = np.random.default_rng(dimensions)
    parts = [
        np.full((count // 3, dimensions), 0.25),
        rng.integers(-3, 4, (count // 6, dimensions)) / 2,
        rng.normal(size=(count // 2, dimensions)),
        rng.normal(size=(4, dimensions)) * 1_000,
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    ("matrix", "radius", "min_points"),
    [
        pytest.param(make_edge_case_points(2), 0.1, 6, id="many small clusters"),
        pytest.param(make_edge_case_points(4), 0.5, 5, id="ties at exactly the radius"),
        pytest.param(
            np.arange(600.0)[:, None] * [0.3, 0.3], 0.5, 3, id="one long chain"
        ),
        pytest.param(np.arange(20.0)[:, None], 0.5, 2, id="only noise"),
    ],
)
def test_dbscan_matches_brute_force(spark, monkeypatch, matrix, radius, min_points):
    monkeypatch.setattr(linkage, "_POINTS_PER_CHUNK", 2)
    actual = rows(
        run_dbscan(create_points_table(spark, matrix), "id", radius, min_points)
    )
    assert actual == brute_force_dbscan(
        matrix, np.arange(len(matrix)), radius, min_points
    )


def test_points_are_not_broadcast_based_on_size_estimates(spark, monkeypatch):
    plans = []
    matrix = make_edge_case_points(2, count=600)
    for module in (density, linkage):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(get_physical_plan(df)) or materialize(df),
        )
    actual = rows(run_dbscan(create_points_table(spark, matrix), "id", 0.2, 4))
    assert actual == brute_force_dbscan(matrix, np.arange(len(matrix)), 0.2, 4)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_duplicate_points_count_as_neighbours(spark):
    labelled_df = run_dbscan(
        create_points_table(spark, np.repeat([[0.0], [9.0]], [10, 9], axis=0)), "id"
    )
    assert rows(labelled_df.drop("id").distinct()) == [
        ("core", 0, 10),
        ("noise", NOISE, 9),
    ]


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("edges_at_once", [EDGE_BATCH_SIZE, 3])
def test_connected_components_of_shuffled_chain_and_star_graph(spark, edges_at_once):
    chain_nodes = np.random.default_rng(2).permutation(60)
    leaf_nodes = np.arange(101, 140)
    edges_df = create_dataframe(
        spark,
        a=[*chain_nodes[:-1], *leaf_nodes],
        b=[*chain_nodes[1:], *np.full_like(leaf_nodes, 500)],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        node_roots_df = connected_components(edges_df, edges_at_once)
    components_df = node_roots_df.groupBy("root").agg(
        F.count("*"), F.count_distinct("node")
    )
    assert rows(components_df, "root") == [(0, 59, 59), (101, 39, 39)]
