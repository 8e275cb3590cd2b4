"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from patronage.llm.embeddings import find_near_duplicate_vectors
from patronage.sources.workspace import create_small_table
from tests.llm.corpora import find_component_ids

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("tile_vectors", [2_048, 60, 4])
def test_near_duplicates_match_brute_force_for_single_tile_grid_and_cells(
    spark, tile_vectors
):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((100, 48)))
    vectors += [
        3 * make_vector_at_cosine(vector, rng.choice([0.9299, 0.9301, 0.96]), rng)
        for vector in vectors
    ]
    vectors += [make_vector_at_cosine(vectors[0], 0.97, rng) for _ in range(12)] + [
        vectors[0]
    ] * 30
    for _ in range(12):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.94, rng))
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    component_ids = find_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, match_count - 1, component_id, vec_id == component_id)
        for vec_id, match_count, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]
    df = create_small_table(
        spark, zip(ids, map(list, vectors), labels.tolist()), SCHEMA
    )
    assert sorted(
        map(tuple, find_near_duplicate_vectors(df, tile_vectors=tile_vectors).collect())
    ) == sorted(expected)


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    expected_unmatched = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (22, 0, 22, True)
    ]
    rows += [
        (22, [1.0, 1.0, 0.0], 1),
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1e-200], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(40, [1.0, 0.0], 1)] * 2
    expected_matched = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (None, 2, 30, False),
        *[(40, 1, 40, True)] * 2,
    ]
    df = create_small_table(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS vector", "0 AS kept"
    )
    assert Counter(map(tuple, find_near_duplicate_vectors(df).collect())) == Counter(
        expected_unmatched + expected_matched
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
