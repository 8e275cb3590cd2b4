"""Mix sources to target weights, interleaving them evenly throughout the training order.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split into fixed-size
blocks. The training order is a sequence of *slots*, one per block. Slot ``i`` gets the point ``i / φ`` modulo 1, which
is mapped to a source by cumulative weight; a source's n-th slot holds its n-th block. The golden-ratio sequence has low
discrepancy, so any contiguous range of slots keeps each source within a few blocks of its weighted share.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import gcd, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.draws import SEED, random_bits
from patronage.llm.rows import replicate_rows, with_offsets
from patronage.llm.texts import sanitize_text, words
from patronage.sources.workspace import collect_at_most, materialize, create_small_table

BLOCK_WORDS = 2_048
MAX_EPOCHS = 3

# Targets are computed on the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 500_000

Source = str | None


@dataclass(frozen=True)
class CorpusSizes:
    """Word counts for a corpus: each row's ``key`` and ``size``, and the total per source."""

    rows: DataFrame
    sources: dict[Source, int]


@dataclass(frozen=True)
class TrainingMix:
    """A training mix.

    ``spans`` describes the content, to be read in ``(slot, place)`` order. Each span covers ``n_words`` words starting
    at offset ``first_word`` in a document and offset ``place`` in the slot's block. ``documents`` has one row per input
    row, with its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``, including repeats.
    """

    spans: DataFrame
    documents: DataFrame


def measure_sources(docs: DataFrame, max_sources: int = MAX_SOURCES) -> CorpusSizes:
    """Count words per document and per source. Null text has zero words, and a null source is its own group."""
    rows = materialize(
        docs.select(
            _row_key().alias("key"),
            F.size(words(sanitize_text())).cast("bigint").alias("size"),
        )
    )
    sizes = collect_at_most(
        rows.groupBy("key.source").sum("size"), max_sources, "sources"
    )
    return CorpusSizes(
        rows, dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))
    )


def allocate_word_budgets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int = MAX_EPOCHS,
) -> dict[Source, float]:
    """Allocate ``total`` words by weight, capping each source at ``max_epochs`` epochs and redistributing the excess.

    Sources without a weight get zero. If every weighted source hits its cap, the targets may sum to less than ``total``.
    """
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    words_left = Fraction(total)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            words_left * active_weights[source] / weight_left,
            max_epochs * sizes[source],
        )
        targets[source], words_left, weight_left = (
            float(target),
            words_left - target,
            weight_left - active_weights[source],
        )
    return targets


def mix_sources(
    sizes: CorpusSizes,
    weights: Mapping[Source, float],
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> TrainingMix:
    """Build a training mix sized to ``fraction`` of the corpus's word count.

    Each source meets its target to the nearest word, so its last block may be partial. The shuffle is deterministic: it
    hashes the seed with each row's id, source and text. Duplicate rows are treated as separate documents, documents
    with no words are never sampled, and an empty corpus produces an empty mix.
    """
    spark = sizes.rows.sparkSession
    targets = allocate_word_budgets(
        sizes.sources, weights, fraction * sum(sizes.sources.values()), max_epochs
    )
    budgets = create_small_table(
        spark,
        [
            (i, source, sizes.sources[source], target, round(target))
            for i, (source, target) in enumerate(targets.items())
        ],
        "source_no int, source string, source_size bigint, target double, quota bigint",
    )
    joined = sizes.rows.join(
        F.broadcast(budgets), F.col("key.source").eqNullSafe(F.col("source"))
    )
    shuffle_order = [random_bits("key", "mix", seed), "key"]
    doc_offsets = materialize(
        with_offsets(
            joined, shuffle_order, {"offset": F.col("size")}, within=["source_no"]
        )
    )

    schedule = _interleave_blocks(
        spark, [-(-round(target) // block_words) for target in targets.values()]
    )
    spans = _split_into_blocks(doc_offsets, max_epochs, block_words).join(
        schedule, ["source_no", "block"]
    )
    sampled_counts = spans.groupBy("source_no", "offset", "size").agg(
        F.sum("n_words").alias("taken")
    )
    documents = doc_offsets.join(
        sampled_counts, ["source_no", "offset", "size"], "left"
    ).fillna({"taken": 0})
    return TrainingMix(
        spans.select(
            "slot", "place", "source", "key.doc_id", "pass", "first_word", "n_words"
        ),
        documents.select(
            "key", "key.doc_id", "source", "size", "source_size", "target", "taken"
        ),
    )


def resample_documents(docs: DataFrame, mix: TrainingMix) -> DataFrame:
    """Emit each row of ``docs`` once per use in the mix. A partial use counts if it covers at least half the words."""
    n_copies = F.round(F.try_divide("taken", "size")).cast("bigint")
    return replicate_rows(
        docs, _row_key(), mix.documents.groupBy("key").agg(F.sum(n_copies))
    )


def _row_key() -> Column:
    return F.struct(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("digest"),
    )


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents at block boundaries into one row per document, epoch and block, up to each source's quota."""
    start = F.col("pass") * F.col("source_size") + F.col("offset")
    epochs = doc_offsets.withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    epochs = epochs.withColumns(
        {"start": start, "end": F.least(start + F.col("size"), "quota")}
    ).filter("start < end")
    block_ids = F.expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    blocks = epochs.withColumn("block", F.explode(block_ids))
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    return blocks.withColumns(
        {
            "place": span_start - block_start,
            "first_word": span_start - F.col("start"),
            "n_words": F.least("end", block_start + block_words) - span_start,
        }
    )


def _interleave_blocks(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Return the ``(slot, source_no, block)`` schedule for the given number of blocks per source.

    Each slot maps to the point ``slot * stride % n_slots``. This mapping is a permutation, so each source gets exactly
    as many slots as it has blocks.
    """
    n_slots = sum(block_counts)
    # Equal-width bins turn the range join on cumulative weights into an equi-join, averaging at most two rows per source.
    width = n_slots // max(len(block_counts), 1) + 1
    ranges = [
        (cell, source_no, end - count, end)
        for source_no, (count, end) in enumerate(
            zip(block_counts, accumulate(block_counts))
        )
        for cell in range((end - count) // width, (end - 1) // width + 1)
    ]
    source_ranges = create_small_table(
        spark, ranges, "cell bigint, source_no int, low bigint, high bigint"
    )
    point = (
        F.col("slot").cast("decimal(18, 0)")
        * golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    ).cast("bigint")
    points = (
        spark.range(n_slots)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", F.expr(f"point div {width}"))
    )
    assigned = points.join(F.broadcast(source_ranges), "cell").filter(
        "low <= point AND point < high"
    )
    return with_offsets(
        assigned.select("slot", "source_no"),
        ["slot"],
        {"block": F.lit(1)},
        within=["source_no"],
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / φ`` that is coprime with ``n_slots``, so it visits every slot.

    The discrepancy of its multiples is bounded by the sum of the continued fraction terms of ``stride / n_slots``,
    so the nearby candidate with the smallest sum is chosen.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * (sqrt(5) - 1) / 2)
    candidates = (
        stride
        for stride in range(max(ideal - 100, 1), ideal + 100)
        if gcd(stride, n_slots) == 1
    )
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )
