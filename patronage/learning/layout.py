"""Partitioning for compute-bound workloads, where data size underestimates the cost per row."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from patronage.sources.workspace import materialize

VECTOR_COLUMN = "_vector"

# Task startup takes about as long as one model pass over this many rows.
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_SCORING_TASK = 250_000

ROWS_PER_TASK_SETTING = "spark.patronage.rowsPerFitTask"
DEFAULT_ROWS_PER_TASK = 10_000

# MLlib caches each partition as one block, using up to 500 bytes per row for a random forest.
MAX_ROWS_PER_FIT_TASK = 1_000_000


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for one compute-bound pass, based on the row count and the ``rowsPerFitTask`` setting.

    Cluster size is deliberately ignored: seeded results must not change when executors are added or removed.
    """
    return max(
        math.ceil(
            rows
            / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
        ),
        1,
    )


def get_fit_task_count(
    spark: SparkSession, rows: int, concurrent_fits: int = 1, effort: float = 1
) -> int:
    """Return the task count for an iterative fit that makes hundreds of passes over the data.

    Each task has a fixed overhead per pass: scheduling, shuffling a full set of statistics and returning its result.
    The square root balances that overhead against the rows processed per task. Concurrent fits share the cores and the
    scheduler, so each gets fewer tasks. ``effort`` is the per-row cost relative to training one tree level; higher
    values give more tasks.
    """
    single_pass_tasks = get_task_count(spark, rows)
    balanced_tasks = min(
        math.sqrt(single_pass_tasks * effort / concurrent_fits), single_pass_tasks
    )
    return max(math.ceil(balanced_tasks), math.ceil(rows / MAX_ROWS_PER_FIT_TASK))


def with_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` array as an MLlib vector in ``VECTOR_COLUMN``."""
    return df.withColumn(VECTOR_COLUMN, array_to_vector("features"))


def repartition_for_fit(
    df: DataFrame,
    *keys: str,
    rows: int | None = None,
    concurrent_fits: int = 1,
    effort: float = 1,
) -> DataFrame:
    """Materialize rows as MLlib vectors, deterministically partitioned and sorted by their unique keys.

    MLlib sampling depends on partition and row position, so this makes a seeded fit reproducible. Pass ``rows`` to
    avoid a count; see ``get_fit_task_count`` for the other options.
    """
    num_tasks = get_fit_task_count(
        df.sparkSession, df.count() if rows is None else rows, concurrent_fits, effort
    )
    return materialize(
        with_vector(df.repartition(num_tasks, *keys).sortWithinPartitions(*keys)).drop(
            "features"
        )
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores for one compute-bound pass. The input is scanned twice.

    Each task loads the model and rebuilds its tree lookup tables, so another wave is added only once tasks are full.
    """
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = max(
        get_task_count(df.sparkSession, num_rows), num_rows // _MIN_ROWS_PER_TASK
    )
    num_waves = max(math.ceil(num_rows / (num_cores * _MAX_ROWS_PER_SCORING_TASK)), 1)
    return df.repartition(min(max_tasks, num_waves * num_cores), key)
