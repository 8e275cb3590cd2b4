"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest

from patronage.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from patronage.llm.segments import Sets, Signatures
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    make_random_text,
    find_component_ids,
    tokenize,
)


def brute_force_jaccard_clusters(docs: list[Doc]) -> list[tuple]:
    doc_tokens = [tokenize(doc.text, lower=True) for doc in docs]
    shingle_sets = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in doc_tokens
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    ids = [doc.doc_id for doc in docs]
    degrees = Counter(chain.from_iterable(edges))
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            find_component_ids(ids, edges),
            (degrees[i] for i in range(len(docs))),
        )
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"new{rng.random()}"]
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[Doc]:
    """Near-duplicates above and below the threshold, a transitive chain, shared boilerplate, and edge cases."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([5, 6, 9, 14, 25, 40, 60, 100, 150, 400, 1_500]):
        texts += [
            apply_random_edits(
                make_random_text(seed, length), rng.randint(0, length // 40 + 1), rng
            )
            for _ in range(8)
        ]
    texts += [
        apply_random_edits(make_random_text(20, 120), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    texts += [
        " ".join(make_random_text(21, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        f"{make_random_text(22, 70)}\n{make_random_text(100 + n, rng.randint(1, 60))}"
        for n in range(80)
    ]
    texts += [
        make_random_text(23, 104),
        make_random_text(23, 84),
        make_random_text(24, 104),
        make_random_text(24, 83),
        "Two Words",
        "two\nwords",
        "two",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)] + EDGE_CASE_DOCS


@pytest.mark.parametrize("tile_shingles", [400_000, 4_000])
def test_groups_match_brute_force_for_any_tile_size(spark, corpus, tile_shingles):
    groups_df = near_duplicate_groups(
        documents(spark, corpus, clashing=True), tile_shingles=tile_shingles
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        row[:3] for row in brute_force_jaccard_clusters(corpus)
    )


def test_link_counts_match_brute_force_when_groups_span_many_tiles(spark, corpus):
    joined_df = similarity_join(
        documents(spark, corpus, clashing=True), tile_shingles=4_000
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        brute_force_jaccard_clusters(corpus)
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = make_random_text(1, 200)
    duplicates = [
        Doc(None, text),
        Doc(5, text),
        Doc(3, text + " more"),
        Doc(4, text.upper()),
        Doc(9002, ""),
    ]
    docs_df = documents(spark, duplicates + EDGE_CASE_DOCS, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:4] for row in deduped_df.collect()) == Counter(
        [duplicates[2], duplicates[4], *set(EDGE_CASE_DOCS)]
    )


@pytest.mark.parametrize("join", [near_duplicate_groups, similarity_join])
def test_empty_input_returns_no_groups(spark, join):
    assert join(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)]
)
def test_pair_at_threshold_shares_a_posting_list_regardless_of_costs(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(2, 130), 500, 3_000]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = int(union_size * (1 - threshold))
        offset = int(rng.integers(0, n_differing + 1))
        pair = [
            np.sort(elements[offset:]),
            np.sort(elements[: union_size - n_differing + offset]),
        ]
        signatures = Signatures(
            Sets(np.concatenate(pair), np.array([len(hashes) for hashes in pair])),
            threshold,
        )
        extra_counts = rng.integers(0, 50, (2, len(signatures.keys)))
        list_keys, set_ids, is_probe = signatures.entries(
            signatures.tallies() + np.vstack([extra_counts, extra_counts.sum(axis=0)])
        )
        assert any(
            set(list_keys[is_probe & (set_ids == n)])
            & set(list_keys[~is_probe & (set_ids != n)])
            for n in (0, 1)
        ), union_size


def test_signature_selection_avoids_boilerplate_segments():
    rng = np.random.default_rng(0)
    boilerplate = rng.integers(0, 2**64, 50, np.uint64)
    sets = [
        np.sort(np.concatenate([boilerplate, rng.integers(0, 2**64, 100, np.uint64)]))
        for _ in range(500)
    ]
    signatures = Signatures(
        Sets(np.concatenate(sets), np.full(500, 150)), Fraction(4, 5)
    )
    _, _, is_probe = signatures.entries(signatures.tallies())
    assert len(is_probe) > 500 and not is_probe.any()
