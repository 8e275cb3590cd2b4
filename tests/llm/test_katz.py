"""Tests for Katz backoff scores against a pure-Python reference model, which is itself checked to sum to one."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest
from pyspark.sql import functions as F

from patronage.llm import blocks
from patronage.llm.katz import fit_and_score, score
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents, tokenize

END = " "


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        self.kinds = Counter(
            (len(history), n)
            for history, counts in self.followers.items()
            for n in counts.values()
        )
        self.unseen_words = 1 + self.kinds[0, 1] * (self.kinds[0, 1] - 1) / (
            2 * self.kinds[0, 2] + 2
        )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def events(self, text: str | None) -> list[tuple]:
        tokens = (END, *tokenize(text, lower=True), END)
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def ratio(self, history_length: int, r: int) -> float:
        n = [self.kinds[history_length, count] for count in range(7)]
        if r > 5 or not n[1] or n[1] == 6 * n[6]:
            return 1
        discount = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return discount if 0 < discount < 1 else 1

    def _seen(self, history: tuple) -> dict[str, float]:
        counts = self.followers[history]
        discounted = {
            token: n * self.ratio(len(history), n) for token, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {token: n / total for token, n in discounted.items()}

    def _weight(self, history: tuple) -> float:
        seen_probs = self.seen(history)
        normalizer = (
            1 - sum(self.probability(history[1:], token) for token in seen_probs)
            if history
            else self.unseen_words
        )
        return (1 - sum(seen_probs.values())) / normalizer

    def probability(self, history: tuple, token: str) -> float:
        if token in self.seen(history):
            return self.seen(history)[token]
        return self.weight(history) * (
            self.probability(history[1:], token) if history else 1
        )

    def row(self, doc: Doc) -> tuple:
        ngrams = self.events(doc.text)
        unigram_counts = self.followers[()]
        total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        base_score = sum(
            log10((unigram_counts[token] + 0.5) / total) for _, token in ngrams
        )
        n_in_vocab = sum(token in unigram_counts for _, token in ngrams)
        return (
            doc.doc_id,
            len(ngrams),
            n_in_vocab,
            base_score,
            sum(log10(self.probability(*ngram)) for ngram in ngrams),
        )


def make_markov_text(seed: int, length: int) -> str:
    """Generate text with Zipf-like word frequencies, where about half the words are determined by the previous word."""
    rng, word_ids = random.Random(seed), [1]
    while len(word_ids) < length:
        word_ids.append(
            word_ids[-1] * 7 % 50 if rng.random() < 0.5 else int(rng.paretovariate(0.5))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def assert_scores(scored_df, reference: ReferenceKatzModel, docs: list[Doc]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: str(row[:3]))
        for rows in (scored_df.collect(), map(reference.row, docs))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [x for row in actual for x in row[3:]] == pytest.approx(
        [x for row in expected for x in row[3:]], rel=1e-8
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model_on_corpus_and_unseen_texts(
    spark, monkeypatch, order
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 9_000)
    monkeypatch.setattr(blocks, "WORDS_PER_SHARD", 9_000)
    docs = [
        Doc(doc_id, make_markov_text(doc_id, 5 + doc_id)) for doc_id in range(150)
    ] + EDGE_CASE_DOCS
    reference = ReferenceKatzModel(
        [doc.text for doc in docs if doc.doc_id is not None and doc.doc_id % 4], order
    )
    model, scored_df = fit_and_score(
        documents(spark, docs, clashing=True), F.col("doc_id") % 4 != 0, order
    )
    assert model.shards > 3 and 0 < reference.ratio(order - 1, 1) < 1
    assert model.discounting.train_tokens == reference.followers[()].total()
    assert_scores(scored_df, reference, docs)

    held_out = [row for row in scored_df.collect() if row.doc_id in range(0, 150, 4)]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )

    unseen_docs = [
        Doc(1, make_markov_text(1_000, 300)),
        Doc(2, "never seen w1 before"),
        Doc(3, None),
    ]
    assert_scores(score(documents(spark, unseen_docs), model), reference, unseen_docs)


def test_reference_probabilities_sum_to_one_for_any_history():
    model = ReferenceKatzModel(
        [make_markov_text(seed, 100) for seed in range(50)] + ["only this"] * 9, 3
    )
    for history in [
        (),
        (END,),
        ("w1",),
        ("w1", "w7"),
        (END, "w1"),
        ("only",),
        (END, "only"),
        ("no", "such"),
    ]:
        in_vocab_mass = sum(
            model.probability(history, token) for token in model.followers[()]
        )
        assert in_vocab_mass < 1
        assert in_vocab_mass + model.unseen_words * model.probability(
            history, "unknown"
        ) == pytest.approx(1)


@pytest.mark.parametrize("docs", [[], [Doc(1, "nothing to learn from")]])
def test_scores_are_zero_without_training_data(spark, docs):
    _, scored_df = fit_and_score(documents(spark, docs), F.lit(False))
    assert list(map(tuple, scored_df.collect())) == [(1, 5, 0, 0.0, 0.0)] * len(docs)
