"""Helpers for reading file streams and running streaming queries into tables."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronage.operators.columns import coerce_columns
from patronage.session import is_single_machine, unless_set
from patronage.sources.files import escape_glob, is_file
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.schemas import Schema, ddl

# State grows with the data, so store it on disk instead of the executor heap. Explicit session config takes precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, source: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the given schema."""
    if is_file(spark, source):
        # The file source accepts only directories and globs, so match a single file with a glob.
        directory, _, filename = source.rpartition("/")
        source = f"{escape_glob(directory or '.')}/{{{escape_glob(filename)}}}"
    reader = spark.readStream.schema(ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return coerce_columns(reader.parquet(source), schema)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows no matter how late they arrive. Rows with the same keys must be identical.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key, so
    each task deduplicates its own rows before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(list(keys))


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state config. Each shuffle partition has its own stores, so the default 200 overloads one machine."""
    if not is_single_machine(spark):
        return _STATE_SETTINGS
    return _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None = None
) -> None:
    """Process all available data and return, or run indefinitely given a trigger interval such as ``"5 minutes"``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # The query copies the session config on start, so the original values can be restored right after.
    with unless_set(spark, _get_state_settings(spark)):
        query = (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_upsert_writer(
    stream_df: DataFrame,
    table: KeyedTable,
    batch_handler: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch as one table version, exactly once.

    ``batch_handler`` receives a micro-batch and its version. By default, the micro-batch is upserted unchanged.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # This batch was committed before a restart, but it must still be computed for the stream to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            (batch_handler or table.upsert)(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
