"""Tests for Hilbert curve indexing, sharding invariants, and file skipping with range filters."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.sharding import hilbert_index, read_shards, with_shards, write_shards
from patronage.sources.workspace import create_small_table
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents, make_random_text


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_contiguous_and_balanced_on_skewed_data(spark):
    docs = [
        Doc(n, make_random_text(n, n), ["en", "de", None][n % 3], f"source{n % 7}")
        for n in range(100)
    ]
    docs += [Doc(1, "the same row")] * 150 + EDGE_CASE_DOCS
    sharded_df = with_shards(
        documents(spark, docs, clashing=True), ["lang", "source", "doc_id"], 16
    )
    rows = sharded_df.orderBy("shard", "slot").collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert Counter((*row[:4], row["_row"]) for row in rows) == Counter(
        (*doc, "extra") for doc in docs
    )
    assert [(row.shard, row.slot) for row in rows] == [
        (n, slot) for n in range(16) for slot in range(shard_sizes[n])
    ]
    assert (
        max(shard_sizes.values()) - min(shard_sizes.values()) == 1
        and len(shard_sizes) == 16
    )
    assert [row.curve for row in rows] == sorted(row.curve for row in rows)


def test_balances_shards_by_size_column(spark):
    df = create_small_table(
        spark, [(n, n % 50 or None) for n in range(500)], "doc_id int, size int"
    )
    shard_totals = (
        with_shards(df, ["size"], 8, balance=F.col("size"))
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert len(shard_totals) == 8 and all(
        abs(total - 12_250 / 8) < 49 for _, total in shard_totals
    )


def test_range_filter_on_either_dimension_reads_a_quarter_of_the_files(spark, tmp_path):
    grid_df = create_small_table(
        spark,
        [(x**3, f"{y:02}") for x, y in product(range(32), repeat=2)],
        "x int, y string",
    )
    write_shards(
        with_shards(grid_df, ["x", "y"], 16, ties=[]), ["x", "y"], str(tmp_path)
    )
    for ranges in ({"x": (0, 7**3)}, {"y": ("16", "23")}):
        files = [
            row[0]
            for row in read_shards(spark, str(tmp_path), ranges)
            .select("_metadata.file_path")
            .collect()
        ]
        assert (len(files), len(set(files))) == (256, 4)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = with_shards(
        documents(spark, [Doc(None, None, None)] * count), ["lang"], 16
    ).collect()
    assert [row.slot for row in rows] == [0] * count and len(
        {row.shard for row in rows}
    ) == count
