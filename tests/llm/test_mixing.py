"""Tests for source mixing: hand-computed word budgets and invariants of the resulting mix."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from patronage.llm.mixing import (
    golden_ratio_stride,
    measure_sources,
    mix_sources,
    resample_documents,
    allocate_word_budgets,
)
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents, make_random_text, tokenize

DOCS = [
    Doc(
        n,
        make_random_text(n, 20 + 7 * n % 200),
        "en",
        ["books", "web", "web", None, "Zines"][n % 5],
    )
    for n in range(200)
]
DOCS += [
    Doc(300, "a tiny source", "en", "tiny"),
    Doc(301, "", "en", "void"),
    *EDGE_CASE_DOCS,
]
SOURCE_WEIGHTS = {"books": 3, "web": 1, None: 2, "Zines": 0.25, "tiny": 1, "void": 1}
BLOCK_SIZE = 64


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        measure_sources(documents(spark, DOCS, clashing=True)),
        SOURCE_WEIGHTS,
        block_words=BLOCK_SIZE,
    )


@pytest.fixture(scope="module")
def taken(mix):
    return mix.documents.collect()


@pytest.fixture(scope="module")
def spans(mix):
    return mix.spans.orderBy("slot", "place").collect()


def test_redistributes_budget_exceeding_source_capacity():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 3, "b": 1, "c": 2, "d": 1}
    assert allocate_word_budgets(sizes, weights, 1_000) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert allocate_word_budgets(sizes, {"a": 1}, 1_000) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_each_source_meets_its_budget_and_samples_documents_evenly(taken):
    assert Counter((row.doc_id, row.size) for row in taken) == Counter(
        (d.doc_id, len(tokenize(d.text))) for d in DOCS
    )
    assert sum({row.source: row.target for row in taken}.values()) == pytest.approx(
        sum(row.size for row in taken)
    )
    for source in SOURCE_WEIGHTS:
        source_rows = [row for row in taken if row.source == source]
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_blocks_are_full_and_sources_are_interleaved_by_weight(spans):
    words_by_slot = Counter()
    slots_by_source = defaultdict(set)
    for span in spans:
        assert span.place == words_by_slot[span.slot]
        words_by_slot[span.slot] += span.n_words
        slots_by_source[span.source].add(span.slot)
    assert list(words_by_slot) == list(range(len(words_by_slot))) and sum(
        map(len, slots_by_source.values())
    ) == len(words_by_slot)
    for slots in slots_by_source.values():
        assert {words_by_slot[slot] for slot in slots - {max(slots)}} <= {BLOCK_SIZE}
        deviation = np.cumsum(
            [
                (slot in slots) - len(slots) / len(words_by_slot)
                for slot in words_by_slot
            ]
        )
        assert np.abs(deviation).max() < 4


def test_order_is_deterministic_across_partitionings(spark, spans):
    measured = measure_sources(documents(spark, DOCS[::-1]).repartition(5))
    assert list(measured.sources) == ["Zines", "books", "tiny", "void", "web", None]
    assert (
        mix_sources(measured, SOURCE_WEIGHTS, block_words=BLOCK_SIZE)
        .spans.orderBy("slot", "place")
        .collect()
        == spans
    )


def test_resampling_repeats_documents_by_rounded_epoch_count(spark, mix, taken):
    docs_df = documents(spark, DOCS, clashing=True)
    expected = Counter()
    for row in taken:
        expected[row.doc_id, row.size] += int(row.taken / max(row.size, 1) + 0.5)
    resampled_df = resample_documents(docs_df, mix)
    assert resampled_df.columns == docs_df.columns
    assert (
        Counter((row.doc_id, len(tokenize(row.text))) for row in resampled_df.collect())
        == expected
    )


def test_empty_corpus_returns_empty_mix(spark):
    mix = mix_sources(measure_sources(documents(spark, [])), {})
    assert mix.documents.collect() == mix.spans.collect() == []


def test_golden_ratio_stride_visits_every_slot():
    assert golden_ratio_stride(987) == 610
    assert all(
        len({slot * golden_ratio_stride(n_slots) % n_slots for slot in range(n_slots)})
        == n_slots
        for n_slots in range(1, 60)
    )
