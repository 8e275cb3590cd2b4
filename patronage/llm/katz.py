"""Text scoring with a Katz backoff n-gram model (Katz, 1987) trained on the corpus itself.

Each text is tokenized into words, with A-Z lowercased, plus an end token that is also the history of its first word.
A token seen after its history in training gets its Good-Turing discounted relative frequency. Any other token backs
off to a history one word shorter, scaled by a weight that makes the history's probabilities sum to one.

The model is two Parquet tables, sharded by order and the 64-bit hash of the n-gram. Nothing is pruned, broadcast or
collected:

- ``counts``: the frequency of each n-gram, which is also its frequency as a history;
- ``histories``: for each history, the count mass freed by discounting, and the lower-order probability mass covered
  by its observed tokens. Its backoff weight is ``freed_mass / count / (1 - covered_mass)``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.names import named
from patronage.llm.blocks import (
    PACKETS,
    Block,
    Corpus,
    sum_by_key,
    factorize_hashes,
    lookup_by_key,
    mix64,
    build_corpus,
    unpack,
)
from patronage.llm.texts import positions_within_runs, lengths_to_offsets
from patronage.sources.workspace import (
    ScratchSpace,
    materialize,
    new_scratch_path,
    scratch_space,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"

_END_TOKEN = np.uint64(1)


@dataclass(frozen=True)
class DiscountStats:
    """Count-of-counts statistics for Good-Turing discounting.

    ``kinds[order - 1, r]`` is the number of distinct n-grams seen ``r`` times; the last column includes higher counts.
    """

    kinds: np.ndarray
    train_tokens: int

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.kinds)

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens."""
        return int(self.kinds[0].sum())

    def ratios(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the Good-Turing discount ratio of each count, or 1 where the data is too sparse to estimate it."""
        count_of_counts = self.kinds[order - 1]
        cutoff = MAX_DISCOUNTED_COUNT
        r = np.arange(1, cutoff + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = (cutoff + 1) * count_of_counts[cutoff + 1] / count_of_counts[1]
            ratios = (
                (r + 1) * count_of_counts[r + 1] / (r * count_of_counts[r]) - correction
            ) / (1 - correction)
        valid_ratios = np.where((ratios > 0) & (ratios < 1), ratios, 1.0)
        return np.concatenate([[1.0], valid_ratios, [1.0]])[
            np.minimum(counts, cutoff + 1)
        ]

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. Unseen words share the freed mass; their number is Chao's (1984) estimate."""
        count_of_counts = self.kinds[0].astype(float)
        r = np.arange(len(count_of_counts))
        mass, total = _reserve_backoff_mass(
            (count_of_counts * r * (1 - self.ratios(1, r))).sum(), self.train_tokens
        )
        n_unseen = 1 + count_of_counts[1] * (count_of_counts[1] - 1) / (
            2 * (count_of_counts[2] + 1)
        )
        return (
            np.where(counts > 0, counts * self.ratios(1, counts), mass / n_unseen)
            / total
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model's stored tables, shard count and discounting statistics."""

    counts: DataFrame
    histories: DataFrame
    shards: int
    discounting: DiscountStats


def fit_and_score(
    docs: DataFrame,
    is_train: Column,
    order: int = 2,
    carried: Sequence[str] = ("doc_id",),
    path: str | None = None,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the documents where ``is_train`` is true, and score every document with it.

    The model is stored in a new directory under ``path``, by default in the shared scratch directory. See ``score`` for
    the output columns. With no training data, every token maps to a single unknown word and every score is 0.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    store = ScratchSpace(path or new_scratch_path(docs.sparkSession, "katz"))
    is_model_row = F.col("block").isNull()
    with scratch_space(docs.sparkSession) as scratch:
        corpus = _build_model_corpus(docs, carried, is_train, scratch)
        totals = store.stage(
            sum_by_key(
                corpus.map(partial(_count_ngrams, order=order), PACKETS),
                with_table=True,
            )
        )
        counts, lookups, histories = (
            totals.filter(is_model_row),
            totals.filter(~is_model_row),
            totals.limit(0),
        )
        discounting = _fit_discounting(counts, order)
        # Each order's backoff weights are normalised against the already fitted order below it.
        for n in range(2, order + 1):
            masses = corpus.map(
                partial(
                    _compute_backoff_contributions, discounting=discounting, order=n
                ),
                PACKETS,
                lookups,
            )
            stats = store.stage(sum_by_key(masses, with_table=True))
            histories, lookups = histories.union(
                stats.filter(is_model_row)
            ), lookups.union(stats.filter(~is_model_row))
        return KatzModel(counts, histories, corpus.shards, discounting), _score_corpus(
            corpus, discounting, lookups
        )


def score(
    docs: DataFrame, model: KatzModel, carried: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score every row, including duplicates, treating null text as empty. Return the ``carried`` columns plus:

    - ``n_tokens``, the token count, and ``n_known``, the number of those tokens seen in training;
    - ``score``, the log10 probability of the whole text;
    - ``base_score``, the same under a baseline unigram model with add-0.5 smoothing.
    """
    order = model.discounting.order
    with scratch_space(docs.sparkSession) as scratch:
        corpus = replace(
            _build_model_corpus(docs, carried, F.lit(False), scratch),
            shards=model.shards,
        )
        requests = scratch.stage(
            corpus.map(partial(_count_ngrams, order=order), PACKETS)
        )
        history_requests = requests.filter(F.col("topic") < order).withColumn(
            "topic", -F.col("topic")
        )
        lookups = lookup_by_key(requests, model.counts, 1).union(
            lookup_by_key(history_requests, model.histories, 2)
        )
        return _score_corpus(corpus, model.discounting, lookups)


def _build_model_corpus(
    docs: DataFrame, carried: Sequence[str], is_train: Column, scratch: ScratchSpace
) -> Corpus:
    passthrough = [
        named(name)
        for name in carried
        if name not in StructType.fromDDL(SCORES_SCHEMA).names
    ]
    return build_corpus(
        docs,
        [
            F.struct(*passthrough).alias("kept"),
            is_train.eqNullSafe(True).alias("learn"),
        ],
        scratch,
    )


def _score_corpus(
    corpus: Corpus, discounting: DiscountStats, lookups: DataFrame
) -> DataFrame:
    schema = StructType([corpus.row_type["kept"], *StructType.fromDDL(SCORES_SCHEMA)])
    scored = corpus.map(partial(_score_block, discounting=discounting), schema, lookups)
    return materialize(scored.select("kept.*", *schema.names[1:]))


def _fit_discounting(counts: DataFrame, order: int) -> DiscountStats:
    n_bins = MAX_DISCOUNTED_COUNT + 3

    def bin_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                freqs = unpack(shard["values"])[0].astype(np.int64)
                bins = np.minimum(freqs, n_bins - 1)
                hist = np.bincount(bins, minlength=n_bins)
                tokens = np.bincount(bins, freqs, n_bins).astype(np.int64)
                orders = [shard["topic"]] * n_bins
                yield pa.record_batch(
                    {"n": orders, "r": range(n_bins), "kinds": hist, "tokens": tokens}
                )

    binned = counts.select("topic", "values").mapInArrow(
        bin_counts, "n bigint, r bigint, kinds bigint, tokens bigint"
    )
    count_of_counts, tokens = np.zeros((2, order, n_bins), np.int64)
    for n, r, *sums in binned.groupBy("n", "r").sum("kinds", "tokens").collect():
        count_of_counts[n - 1, r], tokens[n - 1, r] = sums
    return DiscountStats(count_of_counts, int(tokens[0].sum()))


def _reserve_backoff_mass(
    freed_mass: np.ndarray, total: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of one where discounting freed no mass, so that no token has zero probability."""
    return freed_mass + (freed_mass == 0), total + (freed_mass == 0)


class _NGrams:
    """A block's n-gram index. Per order, ``keys`` holds distinct n-grams and ``places`` maps their end tokens to them.

    In the block's packets, topic n holds the counts of order n, and topic -n the statistics of n-word histories.
    """

    def __init__(self, block: Block, order: int) -> None:
        self.block, self.sizes = block, block.lengths + 1
        self.history_length = np.minimum(
            positions_within_runs(self.sizes) + 1, order
        ).astype(np.uint8)
        self.learned = np.repeat(block.rows["learn"].to_numpy(), self.sizes)
        tokens = ngrams = np.insert(block.words(), np.cumsum(block.lengths), _END_TOKEN)
        self.keys, self.places = {}, {}
        for n in range(1, order + 1):
            self.keys[n], self.places[n] = factorize_hashes(
                ngrams if n > 1 else mix64(tokens)
            )
            # np.roll wraps around, so the block's last end token precedes its first word.
            ngrams = mix64(mix64(np.roll(ngrams, 1)) + tokens)

    def complete(self, order: int) -> np.ndarray:
        """Return a mask of the tokens with enough history in their own document to end an n-gram of this order."""
        return self.history_length >= order - 1

    def histories(self, order: int) -> np.ndarray:
        """Return the index of each token's history in the keys of the next lower order."""
        return np.roll(self.places[order - 1], 1)

    def counts(self, order: int) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each token."""
        return self.block.answer(order)[0][self.places[order]]

    def probabilities(self, order: int, discounting: DiscountStats) -> np.ndarray:
        """Return the probability of each token given up to ``order - 1`` preceding tokens."""
        counts = self.counts(order)
        if order == 1:
            return discounting.word_probabilities(counts)
        lower_order_probs = self.probabilities(order - 1, discounting)
        history_ids = self.histories(order)
        freed_mass, covered_mass = self.block.answer(1 - order)
        freed_mass, total = _reserve_backoff_mass(
            freed_mass, self.block.answer(order - 1)[0].astype(np.int64)
        )
        backoff_weights = (
            freed_mass / total / np.maximum(1 - covered_mass, np.finfo(float).eps)
        )
        discounted = counts * discounting.ratios(order, counts)
        probs = np.where(
            counts > 0,
            discounted / total[history_ids],
            backoff_weights[history_ids] * lower_order_probs,
        )
        return np.where(self.complete(order), probs, lower_order_probs)


def _count_ngrams(block: Block, order: int) -> pa.Table:
    ngrams, packets = _NGrams(block, order), []
    for n, keys in ngrams.keys.items():
        train_ngram_ids = ngrams.places[n][ngrams.learned & ngrams.complete(n)]
        packets.append(
            block.packets(n, keys, np.bincount(train_ngram_ids, minlength=len(keys)))
        )
    return pa.concat_tables(packets)


def _compute_backoff_contributions(
    block: Block, discounting: DiscountStats, order: int
) -> pa.Table:
    """Compute the block's partial sums of freed and covered mass for each history.

    Each of an n-gram's ``c`` occurrences contributes ``1 / c`` of its mass, which avoids shuffling all tokens that
    follow a frequent history to a single task.
    """
    ngrams = _NGrams(block, order)
    mask = ngrams.learned & ngrams.complete(order)
    counts = ngrams.counts(order)[mask]
    history = ngrams.histories(order)[mask]
    keys = ngrams.keys[order - 1]
    masses = (
        1 - discounting.ratios(order, counts),
        ngrams.probabilities(order - 1, discounting)[mask] / counts,
    )
    return block.packets(
        1 - order,
        keys,
        np.array([np.bincount(history, mass, len(keys)) for mass in masses], float),
    )


def _score_block(block: Block, discounting: DiscountStats) -> pa.Table:
    ngrams = _NGrams(block, discounting.order)
    counts = ngrams.counts(1)
    offsets = lengths_to_offsets(ngrams.sizes)[:-1]
    baseline_probs = (counts + 0.5) / (
        discounting.train_tokens + 0.5 * (discounting.vocabulary_size + 1)
    )
    return pa.table(
        {
            "kept": block.rows["kept"],
            "n_tokens": ngrams.sizes,
            "n_known": np.add.reduceat(counts > 0, offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(baseline_probs), offsets),
            "score": np.add.reduceat(
                np.log10(ngrams.probabilities(discounting.order, discounting)), offsets
            ),
        }
    )
