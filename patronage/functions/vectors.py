"""Feature vector utilities for Spark ``array<double>`` columns and the NumPy matrices used within tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one vector per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * num_cols, pa.int32()), matrix.ravel()
    )


def split_by_first_column(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group a batch by its first column and yield one batch per group."""
    indexed_keys = pa.table({"key": batch[0], "row": np.arange(len(batch))})
    for row_indices in indexed_keys.group_by("key", use_threads=False).aggregate(
        [("row", "list")]
    )["row_list"]:
        yield batch.take(row_indices.values)
