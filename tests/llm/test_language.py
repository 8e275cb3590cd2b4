"""Tests for language identification, using synthetic languages with different alphabets."""

from collections import Counter
from math import exp, log

import pytest

from patronage.llm.language import (
    SMOOTHING,
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents, make_random_text

LETTERS_BY_LANGUAGE = {"en": "etaoinshr", "fr": "eéaèinsur", "ru": "оеаинтсрв"}


def make_sample_docs(doc_ids: range) -> list[Doc]:
    return [
        Doc(n, make_random_text(n, 30, letters), lang)
        for n in doc_ids
        for lang, letters in LETTERS_BY_LANGUAGE.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, make_sample_docs(range(40)) + EDGE_CASE_DOCS, clashing=True)
    )


def test_predicts_language_of_held_out_texts_regardless_of_case(spark, model):
    docs = [
        doc._replace(text=doc.text.upper()) if doc.doc_id % 2 else doc
        for doc in make_sample_docs(range(100, 160))
    ]
    predictions = with_language(documents(spark, docs), model).collect()
    assert len(predictions) == len(docs)
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_doc = Doc(
        1,
        f"{make_random_text(1, 2_000)} {make_random_text(2, 30_000, LETTERS_BY_LANGUAGE['ru'])}",
    )
    docs = [mixed_doc, Doc(2, "12 + 34 = 46 \U0001f600"), *EDGE_CASE_DOCS]
    predictions = with_language(documents(spark, docs, clashing=True), model).collect()
    assert Counter(row[:4] for row in predictions) == Counter(docs)
    assert [row.lang_pred for row in predictions if row.doc_id == 1] == ["ru"]
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in LETTERS_BY_LANGUAGE
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_score_matches_naive_bayes_posterior(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f"  {text}  "
        ngrams = (
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        return Counter(filter(str.strip, ngrams))

    train_docs = [Doc(1, "abc abd", "x"), Doc(2, "bcd", "y"), Doc(3, "dab", "y")]
    text = "ab cdz"
    counts = {
        "x": count_ngrams("abc abd"),
        "y": count_ngrams("bcd") + count_ngrams("dab"),
    }
    vocab = counts["x"] + counts["y"]
    log_joint = {"x": log(1 / 3), "y": log(2 / 3)}
    for lang, lang_counts in counts.items():
        for ngram in filter(vocab.get, count_ngrams(text).elements()):
            log_joint[lang] += (
                log(
                    (lang_counts[ngram] + SMOOTHING)
                    / (lang_counts.total() + SMOOTHING * (len(vocab) + 1))
                )
                / 3
            )
    (row,) = with_language(
        documents(spark, [Doc(4, text)]),
        fit_language_model(documents(spark, train_docs)),
    ).collect()
    assert row.lang_pred == max(log_joint, key=log_joint.get)
    assert row.score == pytest.approx(
        exp(log_joint[row.lang_pred]) / sum(map(exp, log_joint.values())), rel=1e-5
    )


def test_ties_break_alphabetically_and_are_filtered_out(spark):
    docs_df = documents(spark, [Doc(1, "same", "b"), Doc(2, "same", "a")])
    model = fit_language_model(docs_df)
    assert {
        (row.lang_pred, row.score) for row in with_language(docs_df, model).collect()
    } == {("a", 0.5)}
    assert filter_by_language_score(docs_df, model).collect() == []


def test_filter_preserves_columns(spark, model):
    docs_df = documents(
        spark, [*make_sample_docs(range(2)), Doc(7, None), Doc(8, "...")], clashing=True
    )
    assert Counter(filter_by_language_score(docs_df, model).collect()) == Counter(
        docs_df.filter("doc_id < 2").collect()
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [Doc(1, "text"), Doc(2, "42"), Doc(3, None)])
    assert {row.lang_pred for row in with_language(docs_df, model).collect()} == {"und"}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ] == [1]
