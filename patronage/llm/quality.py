"""Quality rules with thresholds fitted per language and source. Everything runs in the JVM.

A fixed threshold tuned for prose would reject entire sources of code or tables. Instead, a document fails a rule only
if it is an extreme outlier relative to the quartiles of its language and source, so clean groups lose no documents.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.llm import sketches
from patronage.llm.rows import let, unique_column_names, with_struct_fields
from patronage.llm.texts import WHITESPACE, sanitize_text, words
from patronage.operators.joins import lookup_join
from patronage.sources.workspace import is_small, materialize, stage_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Thresholds are this many interquartile ranges (IQRs) beyond the quartiles: Tukey's fences for extreme outliers.
IQR_MULTIPLIER = 3.0

# Smaller groups fall back to language-level quartiles, then to corpus-level quartiles if the language is also too small.
MIN_GROUP_SIZE = 30

# Rule name -> (numerator column, denominator column, minimum IQR). Without a minimum IQR, a group in which most
# documents score 0 would reject a document for a single symbol or repeated line.
RULES = {
    "word_length": ("word_chars", "n_words", 0.75),
    "symbols": ("n_symbols", "n_words", 0.04),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.17),
    "repeated_words": ("n_repeat_words", "n_words", 0.14),
}


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full text. All counts are 0 for null or empty text.

    Adds ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters in ``#*$%&|<>``); ``n_lines``
    (non-blank lines); ``n_dup_lines`` (those duplicating an earlier line); ``n_repeat_words`` (words covered by a
    repeated trigram); and ``base_failed`` (fewer than 50 words, or more than half of them repeated).
    """
    text = sanitize_text()
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
    )

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    metrics = with_struct_fields(
        docs,
        let(F.struct(words(text).alias("words"), lines.alias("lines")), compute_counts),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def fit_thresholds(
    metrics: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Fit ``(lang, source, rule, low, high)`` thresholds on all documents that are not ``base_failed``.

    A null language or source is its own group.
    """
    ratios = F.create_map(
        *(column for rule in RULES for column in (F.lit(rule), _rule_ratio(rule)))
    )
    values = metrics.filter(~F.col("base_failed")).select(
        "lang", "source", F.explode(ratios).alias("rule", "value")
    )
    group_sketches = materialize(
        sketches.build_quantile_sketch(
            values, ["lang", "source", "rule"], F.col("value")
        )
    )
    # Sketch aggregation levels in fallback order: group, language, corpus.
    scopes = F.array(
        *(
            F.struct(
                F.lit(level).alias("width"), lang.alias("lang"), source.alias("source")
            )
            for level, (lang, source) in enumerate(
                [
                    (F.col("lang"), F.col("source")),
                    (F.col("lang"), F.lit(None)),
                    (F.lit(None), F.lit(None)),
                ]
            )
        )
    )
    scoped = group_sketches.withColumn("scope", F.explode(scopes))
    merged = sketches.merge(scoped, ["scope", "rule"])
    quartiles = sketches.quantiles(merged, ["scope", "rule"], {"q1": 0.25, "q3": 0.75})
    eligible = quartiles.filter(
        (F.col("count") >= min_group_size) | (F.col("scope.width") == 2)
    )
    candidates = (
        scoped.select("lang", "source", "rule", "scope")
        .distinct()
        .join(eligible, ["scope", "rule"])
    )
    selected = candidates.groupBy("lang", "source", "rule").agg(
        *(F.min_by(q, "scope.width").alias(q) for q in ("q1", "q3"))
    )
    min_iqrs = F.create_map(
        *(
            F.lit(value)
            for rule, (*_, min_iqr) in RULES.items()
            for value in (rule, min_iqr)
        )
    )
    margin = IQR_MULTIPLIER * F.greatest(
        F.col("q3") - F.col("q1"), min_iqrs[F.col("rule")]
    )
    return selected.withColumns(
        {"low": F.col("q1") - margin, "high": F.col("q3") + margin}
    ).drop("q1", "q3")


def apply_quality_rules(
    metrics: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Add ``failed_rules``, the names of the rules whose thresholds a document violates, and the ``kept`` flag.

    A document is kept if it fails no rule and is not ``base_failed``. Thresholds are inclusive. If omitted, they are
    fitted on the input, including duplicate rows. Groups without thresholds are subject only to ``base_failed``.
    """
    if thresholds is None:
        metrics = stage_table(metrics)
        thresholds = fit_thresholds(metrics)
    join_key, limits_col = unique_column_names(metrics, "group", "limits")
    by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    by_group = materialize(
        thresholds.groupBy(F.struct("lang", "source").alias(join_key)).agg(
            by_rule.alias(limits_col)
        )
    )
    keyed = metrics.withColumn(join_key, F.struct("lang", "source"))
    if is_small(by_group):
        joined = keyed.join(F.broadcast(by_group), join_key, "left")
    else:
        joined = lookup_join(keyed, by_group, join_key, "left")
    failures = [
        F.when(
            ~_rule_ratio(rule).between(
                F.col(limits_col)[rule].low, F.col(limits_col)[rule].high
            ),
            rule,
        )
        for rule in RULES
    ]
    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).drop(join_key, limits_col)
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Fit thresholds on ``docs`` and return the rows that pass the quality checks, unchanged."""
    row = F.struct(*(named(name) for name in docs.columns if name != "text")).alias(
        "row"
    )
    passed = apply_quality_rules(
        with_quality_metrics(docs.select(row, "text", "lang", "source"))
    ).filter("kept")
    return passed.select("row.*", "text").select(*map(named, docs.columns))


def _rule_ratio(rule: str) -> Column:
    numerator, denominator, _ = RULES[rule]
    return F.try_divide(F.col(numerator), F.col(denominator))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting finds duplicates in O(n log n), even for very long texts.

    Integers sort much faster than strings, so each n-gram is first hashed, with its position packed into the low bits.
    Only n-grams with equal hashes are then compared by text.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [
            all_words[pos],
            *(all_words[pos + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def pack_ngram(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(pos)), 32) + pos

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("text"), pos.alias("place")
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.slice(
        all_words, 1, F.greatest(F.size(all_words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _find_duplicates_by_key(
        F.transform(starts, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )
    return let(F.sort_array(repeated.place), count_covered_words)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values whose key occurs more than once. ``key`` must extract the values' leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
