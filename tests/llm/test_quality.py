"""Tests for quality metrics against a pure-Python reference, and for per-language and per-source thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import sketches
from patronage.llm.quality import (
    filter_by_quality,
    with_quality_metrics,
    apply_quality_rules,
)
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents, make_random_text, tokenize
from tests.support import get_physical_plan, create_dataframe


def plain_counts(doc: Doc) -> tuple:
    words, text = tokenize(doc.text), doc.text or ""
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return doc.doc_id, *metrics, len(words) < 50 or 2 * n_repeated > len(words)


def make_tabular_text(seed: int) -> str:
    return make_random_text(seed, 80).replace(" ", " | ")


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "A",
        "#é",
        "<\U0001f600>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    docs = [
        Doc(n, "".join(rng.choices(fragments, k=n))) for n in range(400)
    ] + EDGE_CASE_DOCS
    docs += [
        Doc(500, "again and " * 20_000),
        *(Doc(500 + n, f"{make_random_text(1, 30)} {'x ' * n}") for n in (30, 31)),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics_df = with_quality_metrics(documents(spark, docs, clashing=True)).select(
        columns
    )
    assert Counter(map(tuple, metrics_df.collect())) == Counter(map(plain_counts, docs))


def test_thresholds_adapt_to_each_source(spark):
    docs = [
        Doc(n, make_random_text(n, 80 + n), "en", "web" if n % 2 else None)
        for n in range(200)
    ]
    docs += [Doc(200 + n, make_tabular_text(n), "en", "tables") for n in range(40)]
    outliers = {
        Doc(300, make_tabular_text(50), "en", "web"): ["symbols"],
        Doc(301, make_tabular_text(51), "en", None): ["symbols"],
        Doc(
            302,
            make_tabular_text(52),
            "en",
            "a source too small for its own thresholds",
        ): ["symbols"],
        Doc(
            303,
            make_tabular_text(53),
            None,
            "a language too small for its own thresholds",
        ): ["symbols"],
        Doc(304, " ".join(word * 4 for word in make_random_text(54, 80).split())): [
            "word_length"
        ],
        Doc(
            305, "\nmenu\n".join(make_random_text(n, 9) for n in range(9)) + "\nend" * 9
        ): ["repeated_lines"],
    }
    result_df = apply_quality_rules(
        with_quality_metrics(documents(spark, [*docs, *outliers, Doc(306, "short")]))
    )
    failures = {
        row.doc_id: row.failed_rules for row in result_df.collect() if not row.kept
    }
    assert failures == {doc.doc_id: rules for doc, rules in outliers.items()} | {
        306: []
    }
    assert "Python" not in get_physical_plan(result_df) + get_physical_plan(
        with_quality_metrics(documents(spark, docs))
    )


@pytest.mark.usefixtures("large_table_plans")
def test_filter_preserves_duplicate_rows_and_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS, clashing=True)
    expected = [row for row in docs_df.collect() if len(tokenize(row.text)) >= 50]
    assert Counter(filter_by_quality(docs_df).collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 1_700)]
    )
    df = create_dataframe(spark, all=[0] * 2_000, part=np.arange(2_000) % 7, x=values)
    partial_sketches = sketches.build_quantile_sketch(df, ["all", "part"], F.col("x"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = sketches.quantiles(
        sketches.merge(partial_sketches, ["all"]), ["all"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert [estimates[name] for name in probabilities] == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )
