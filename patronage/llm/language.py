"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.llm.rows import unique_column_names
from patronage.llm.texts import (
    slices,
    lengths_to_offsets,
    sanitize_text,
    with_kernel_columns,
)
from patronage.sources.workspace import collect_at_most

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
SMOOTHING = 0.1
MIN_SCORE = 0.65

# With 2^17 buckets, this caps the broadcast matrix at 105 MB regardless of corpus size.
MAX_LANGUAGES = 200

_SPACE = ord(" ")
_SLICE_BYTES = 1 << 17
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log likelihoods by language (rows) and n-gram hash bucket (columns)."""

    languages: list[str]
    priors: np.ndarray
    likelihoods: np.ndarray


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit on the full ``text`` of rows with a non-null ``lang``. Raise if there are more than ``max_languages`` labels.

    N-gram counts are pre-aggregated in each task, so only counts are shuffled. Rows are not deduplicated.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    doc_counts = dict(
        sorted(
            collect_at_most(
                labelled.groupBy("lang").count(), max_languages, "languages"
            )
        )
    )
    fold_table_bc = docs.sparkSession.sparkContext.broadcast(_build_case_fold_table())
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, list(doc_counts), fold_table_bc.value),
        "cell bigint, count bigint",
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((len(doc_counts), 1 << BUCKET_BITS))
    counts.reshape(-1)[flat_indices.to_numpy()] = totals.to_numpy()
    is_seen = counts.any(axis=0)
    likelihoods = np.log(
        (counts + SMOOTHING)
        / (counts.sum(axis=1, keepdims=True) + SMOOTHING * (is_seen.sum() + 1))
    )
    priors = np.log(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    # Ignore n-grams unseen in training; they would bias predictions toward the language with the least data.
    return LanguageModel(
        list(doc_counts), priors, np.where(is_seen, likelihoods, 0).astype(np.float32)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Only the text is read. Ties go to the first language in code point order. The result is ``und`` and 0 if the text
    is null or has no letters, or if the model has no languages.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        (_build_case_fold_table(), model.likelihoods)
    )
    classify = partial(_classify, model.languages, model.priors)
    schema = "lang_pred string, score double"
    return with_kernel_columns(
        docs,
        sanitize_text(),
        lambda: partial(classify, *tables.value),
        schema,
        _SLICE_BYTES,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    (row_col,) = unique_column_names(docs, "row")
    scored = with_language(
        docs.select(F.struct(*map(named, docs.columns)).alias(row_col), "text"), model
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select(f"{row_col}.*")


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters],
        np.uint32,
    )


def _case_fold_texts(
    texts: pa.Array, folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points and each text's start offset. Space padding stops n-grams from spanning texts."""
    padded = [f" {text}{' ' * MAX_NGRAM_LENGTH}" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return folding.take(code_points), lengths_to_offsets(list(map(len, padded)))[:-1]


def _hash_ngrams(points: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the bucket of the n-gram ending at each character. Those without letters get bucket 0."""
    hashes = np.zeros(len(points), np.uint32)
    has_letter = np.zeros(len(points), bool)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + points) * _HASH_FACTOR
        has_letter = np.roll(has_letter, 1) | (points != _SPACE)
        yield (np.maximum(hashes >> (32 - BUCKET_BITS), 1) * has_letter).astype(np.intp)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], folding: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slices(texts, _SLICE_BYTES):
                for buckets in _hash_ngrams(_case_fold_texts(texts[chunk], folding)[0]):
                    np.add.at(counts[languages.index(language.as_py())], buckets, 1)
    for language_index, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[1:]) + 1
        yield pa.record_batch(
            {
                "cell": (language_index << BUCKET_BITS) + buckets,
                "count": bucket_counts[buckets],
            }
        )


def _classify(
    languages: list[str],
    priors: np.ndarray,
    folding: np.ndarray,
    likelihoods: np.ndarray,
    texts: pa.Array,
) -> list[pa.Array]:
    """Predict each text's language and posterior, computing the sparse count-likelihood product by gather and sum."""
    if not languages:
        return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
    code_points, offsets = _case_fold_texts(texts, folding)
    ngrams = list(_hash_ngrams(code_points))
    text_log_likelihoods = [
        np.add.reduceat(sum(map(row.take, ngrams)), offsets, dtype=float)
        for row in likelihoods
    ]
    # N-grams of every length cover the same characters, so their log likelihoods are averaged rather than summed.
    log_joint = priors[:, None] + np.array(text_log_likelihoods) / MAX_NGRAM_LENGTH
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = np.logical_or.reduceat(code_points != _SPACE, offsets)
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letter, log_joint.argmax(axis=0), len(languages))
    )
    return [labels, pa.array(posterior * has_letter)]
