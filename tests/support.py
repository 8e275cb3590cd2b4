"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

import csv
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.plans.sql import CUSTOMERS_CTE
from patronage.sources.schemas import TABLES, Schema
from patronage.sources.tables import table_path
from patronage.sources.workspace import create_small_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``, treating NaN and infinite inputs as null."""
    with duckdb.connect() as connection:
        for name, schema in TABLES.items():
            path = Path(table_path(data_dir, name))
            if name in sql and path.exists():
                columns = ", ".join(
                    (
                        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
                        if dtype == "double"
                        else column
                    )
                    for column, dtype in schema.items()
                )
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT {columns} FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles use a tolerance for accumulated rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    double_columns = [name for name, dtype in schemas[0] if dtype == "double"]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    order = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            raise AssertionError(
                f"{name} differs: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
            )
    for name in double_columns:
        assert pc.is_null(actual[name]).equals(
            pc.is_null(expected[name])
        ), f"{name} has other nulls"
        left, right = (
            pc.fill_null(table[name], 0.0).to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            left, right, rtol=1e-9, atol=1e-7, equal_nan=False, err_msg=name
        )


def rows(df: DataFrame, *order: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the given columns (all columns by default)."""
    return [
        tuple(row) for row in df.orderBy(*map(named, order or df.columns)).collect()
    ]


def collect_columns(df: DataFrame) -> dict[str, list]:
    """Collect a DataFrame as a mapping of column name to values, preserving row order."""
    return df.toArrow().to_pydict()


def create_dataframe(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from the given columns, converting NaN to null."""
    return spark.createDataFrame(
        pa.table(
            {
                name: pa.array(values, from_pandas=True)
                for name, values in columns.items()
            }
        )
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    dtype: str = "string",
) -> dict:
    """Apply a column function and return a mapping of each input to its result."""
    df = create_small_table(spark, zip(inputs), f"input {dtype}").repartition(1)
    return dict(df.select("input", function(F.col("input"))).collect())


def write_rows(path: Path | str, schema: Schema, records: Sequence[Mapping]) -> str:
    """Write records to a single Parquet file, filling missing fields with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(records), arrow_schema), path)
    return str(path)


def write_tables(data_dir: Path | str, **tables: Sequence[Mapping]) -> str:
    """Write records to the named CRM tables in ``data_dir``."""
    for name, records in tables.items():
        write_rows(table_path(str(data_dir), name), TABLES[name], records)
    return str(data_dir)


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table from ``data_dir`` into a pandas DataFrame."""
    return run_sql(f"SELECT * FROM {table_name}", data_dir).to_pandas()


def read_first_customer_records(data_dir: str, condition: str = "true") -> pa.Table:
    """Read each customer's first record, then filter by a SQL condition and sort by customer ID."""
    return run_sql(
        f"WITH {CUSTOMERS_CTE} SELECT * FROM customers WHERE {condition} ORDER BY customer_id",
        data_dir,
    )


def to_sorted_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().sort_by([(name, "ascending") for name in order]).to_pandas()


def read_csv_folder(csv_dir: Path) -> list[dict[str, str]]:
    """Read all CSV files in a directory with Python's ``csv`` module."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def create_points_table(
    spark: SparkSession, matrix: np.ndarray, ids: Sequence[int] | None = None
) -> DataFrame:
    """Convert a matrix to a DataFrame with ``id`` and ``features`` columns. IDs default to row indices."""
    ids = range(len(matrix)) if ids is None else map(int, ids)
    return create_small_table(
        spark, zip(ids, matrix.tolist()), "id bigint, features array<double>"
    )


def compute_pairwise_distances(
    matrix: np.ndarray, other: np.ndarray | None = None
) -> np.ndarray:
    """Compute Euclidean distances between the rows of ``matrix`` and ``other``, which defaults to ``matrix``."""
    other = matrix if other is None else other
    return np.sqrt(sum(np.subtract.outer(a, b) ** 2 for a, b in zip(matrix.T, other.T)))


def brute_force_silhouettes(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient by brute force."""
    unique_labels, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    membership = labels[:, None] == unique_labels
    mean_distances = (
        compute_pairwise_distances(matrix)
        @ membership
        / np.maximum(sizes - membership, 1)
    )
    a = mean_distances[membership]
    b = np.where(membership, np.inf, mean_distances).min(axis=1)
    return np.where(
        sizes[cluster_indices] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )


def brute_force_dbscan(
    matrix: np.ndarray, ids: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    """Run brute-force DBSCAN and return ``(id, role, cluster, cluster_size)`` tuples. ``ids`` must be ascending."""
    adjacency = compute_pairwise_distances(matrix) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(ids), -1)
    visited = np.zeros(len(ids), bool)
    for start in np.flatnonzero(is_core):
        frontier = (np.arange(len(ids)) == start) & ~visited
        while frontier.any():
            labels[frontier], visited[frontier] = ids[start], True
            frontier = adjacency[frontier & is_core].any(axis=0) & ~visited
    roles = np.select([is_core, visited], ["core", "border"], "noise")
    sizes = Counter(labels.tolist())
    return list(
        zip(
            ids.tolist(),
            roles.tolist(),
            labels.tolist(),
            map(sizes.get, labels.tolist()),
        )
    )


def brute_force_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute the area under the ROC curve by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def impute_and_standardize(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Median-impute and standardize the columns with pandas, and return them as a matrix."""
    values = table.select(list(columns)).to_pandas().astype(float)
    values = values.fillna(values.median())
    return (
        ((values - values.mean()) / values.std(ddof=0).where(values.nunique() > 1))
        .fillna(0)
        .to_numpy()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all shuffle outputs and removing all cached blocks."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        shuffle_statuses.next().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
