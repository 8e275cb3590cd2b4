"""Word tokenization and helpers for processing text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.rows import with_struct_fields

WHITESPACE = " \t\n\x0b\x0c\r"

# Maps a batch of values to one array per output column.
Kernel = Callable[[pa.Array], list[pa.Array]]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def slices(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield slices of up to roughly ``slice_bytes`` bytes over a string or binary array, never splitting a value."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy().astype(np.int64) + 1)
    if len(end_offsets):
        target_offsets = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // slice_bytes) + 1
        )
        boundaries = np.unique(
            np.searchsorted(end_offsets, target_offsets, side="right")
        ).tolist()
        yield from map(slice, boundaries, boundaries[1:])


def with_kernel_columns(
    df: DataFrame,
    values: Column,
    kernel_factory: Callable[[], Kernel],
    schema_ddl: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply a kernel to ``values``, which must be non-null, and add the output columns declared in ``schema_ddl``.

    Each task calls ``kernel_factory`` to create its kernel. Only ``values`` is serialized to Python, and the kernel
    processes about ``slice_bytes`` bytes at a time.
    """
    schema = StructType.fromDDL(schema_ddl)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for batch_slice in slices(batch, slice_bytes):
                yield pa.StructArray.from_arrays(
                    kernel(batch[batch_slice]), schema.names
                )

    # Kernels are deterministic, but marking the UDF nondeterministic stops Catalyst from re-evaluating it for filters
    # on its output.
    return with_struct_fields(
        df, F.arrow_udf(apply_kernel, schema).asNondeterministic()(values)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
