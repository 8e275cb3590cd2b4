"""Storage for intermediate results: large ones in the shared directory, small ones in memory after a size check."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from patronage.session import (
    WIDE_TABLE_SETTINGS,
    is_single_machine,
    shuffle_partitions,
    unless_set,
)
from patronage.sources.files import new_folder, qualify_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SMALL_TABLE_ROWS_SETTING = "spark.patronage.smallTableRows"
DEFAULT_SMALL_TABLE_ROWS = 50_000

# Clean up shuffle files as soon as a result is staged, without waiting for garbage collection.
_STAGING_SETTINGS = WIDE_TABLE_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shared_dir_lock = threading.Lock()
_scratch_dir = ContextVar("scratch_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which is accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or not current_dir.startswith(
                qualify_path(spark, configured_dir).rstrip("/") + "/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_single_machine(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="patronage-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    with unless_set(df.sparkSession, WIDE_TABLE_SETTINGS):
        return df.checkpoint()


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that later scans can prune columns and joins have accurate size statistics.

    Inside a ``scratch_space`` block, the staged table is deleted when the block exits.
    """
    path = f"{_scratch_dir.get() or get_shared_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    with unless_set(df.sparkSession, WIDE_TABLE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """A staging area for one operation's intermediate tables. Create one with ``scratch_space``."""

    def __init__(self, directory: str) -> None:
        self._folder = directory

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed only once."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with unless_set(df.sparkSession, _STAGING_SETTINGS):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def stage_by(self, df: DataFrame, key: str) -> DataFrame:
        """Stage ``df`` bucketed by ``key``, so that later joins and aggregations on that key do not shuffle it."""
        spark = df.sparkSession
        table_name = f"staged_{uuid.uuid4().hex}"
        with unless_set(spark, _STAGING_SETTINGS):
            writer = df.write.bucketBy(shuffle_partitions(spark), key)
            writer.saveAsTable(
                table_name, "parquet", path=f"{self._folder}/{table_name}"
            )
        try:
            return spark.table(table_name).select("*")
        finally:
            # The plan has already captured the bucket spec. Dropping an external table leaves its files in place.
            spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a staging area that is deleted on exit. Use ``materialize`` for results that must outlive the block."""
    with new_folder(spark, get_shared_dir(spark)) as directory:
        token = _scratch_dir.set(directory)
        try:
            yield ScratchSpace(directory)
        finally:
            _scratch_dir.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for iterative use and unpersist it on exit. Partitions on a lost executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _get_small_table_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_ROWS_SETTING, str(DEFAULT_SMALL_TABLE_ROWS)))


def is_small(df: DataFrame) -> bool:
    """Return whether a stored table has at most ``smallTableRows`` rows. Only the count is sent to the driver."""
    return df.count() <= _get_small_table_threshold(df.sparkSession)


def materialize_if_small(df: DataFrame) -> DataFrame | None:
    """Materialize ``df`` as a local relation, or return ``None`` if it has more than ``smallTableRows`` rows."""
    spark = df.sparkSession
    limit = _get_small_table_threshold(spark)
    arrow_table = df.limit(limit + 1).toArrow()
    return (
        spark.createDataFrame(arrow_table, df.schema)
        if arrow_table.num_rows <= limit
        else None
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    with unless_set(df.sparkSession, WIDE_TABLE_SETTINGS):
        rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, columns, strict=True))), schema.toNullable()
    )
