"""Tests for packing and factorizing the hashes exchanged between blocks and shards."""

import numpy as np
import pytest

from patronage.llm.blocks import factorize_hashes, pack, unpack


@pytest.mark.parametrize("count", [0, 1, 2, 1_024, 5_000])
@pytest.mark.parametrize(
    "lowest", [0, 2**64 - 100], ids=["spread out", "alike but for the lowest bits"]
)
def test_factorize_hashes_matches_numpy_unique(count, lowest):
    rng = np.random.default_rng(count)
    hashes = rng.choice(rng.integers(lowest, 2**64, 2_000, np.uint64), count)
    for actual, expected in zip(
        factorize_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize(
    "values",
    [
        np.zeros((1, 0), np.uint64),
        np.zeros((2, 0)),
        np.array([[7]]),
        np.array([[0, 255, 256], [70_000, 1, 2]]),
        np.array([[0, 2**64 - 1]], np.uint64),
        np.array([[0.1, -3.0], [1e300, 0.0]]),
    ],
)
def test_pack_unpack_round_trip(values):
    assert unpack(pack(values)).tolist() == values.tolist()
