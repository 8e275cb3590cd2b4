"""Many-to-one joins for tables with skewed join keys."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.names import quoted
from patronage.session import shuffle_partitions
from patronage.sources.workspace import materialize_if_small

JoinType = Literal["inner", "left"]

HOT_KEY_ROWS_SETTING = "spark.patronage.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Limits the broadcast size. Any key beyond this limit has under 1/10,000 of the rows and uses the regular join.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def build_hot_key_filter(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching keys (including null) with too many rows for one task, or ``None`` if there are none.

    A key is hot if its row count reaches both the ``hotKeyRows`` setting and the average shuffle partition size. Counts
    are estimated from a sample, which affects only the query plan, never the result.
    """
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    # Hash the keys because they may be long strings or vectors.
    key_hash = f"xxhash64({quoted(key)})"
    sample = df.selectExpr(f"{key_hash} AS hash").sample(fraction, seed=0)
    key_counts = sample.rollup("hash").agg((F.count("*") / fraction).alias("rows"))
    top_counts = dict(
        key_counts.filter(F.col("rows") >= hot_key_threshold)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS + 1)
    )
    rows_per_partition = top_counts.pop(None, 0) / shuffle_partitions(df.sparkSession)
    hot_hashes = [
        f"{digest}L"
        for digest, row_count in top_counts.items()
        if row_count >= rows_per_partition
    ]
    return F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, regardless of Spark's size estimate.

    A materialized DataFrame retains the estimate derived from a few columns of compressed files, often far too low.
    """
    return df.hint("merge")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join a lookup table of any size with one row per key. The join key must have the same type on both sides.

    Hot keys use a broadcast join, so their rows are never shuffled. Adaptive query execution is not enough here,
    because it does not split a skewed join whose other side comes directly from an aggregate.
    """
    if len(key_types := {dict(side.dtypes)[key] for side in (rows, lookup)}) > 1:
        raise TypeError(
            f"{key} must have one type, not {' and '.join(sorted(key_types))}"
        )
    is_hot = build_hot_key_filter(rows, key)
    if is_hot is None:
        return rows.join(lookup, key, how)
    non_skewed = rows.filter(~is_hot).join(lookup, key, how)
    return non_skewed.unionByName(
        rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key, how)
    )


def small_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Broadcast join a narrow, usually small lookup table, falling back to ``lookup_join`` if it is too large."""
    small_lookup = materialize_if_small(lookup)
    return (
        lookup_join(rows, lookup, key, how)
        if small_lookup is None
        else rows.join(F.broadcast(small_lookup), key, how)
    )
