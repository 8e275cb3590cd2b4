"""Detect license texts and notices by Dice similarity to templates. Matching runs per row, entirely in the JVM."""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.license_templates import TEMPLATE_PREFIXES, TEMPLATES
from patronage.llm.rows import let, unique_column_names
from patronage.llm.texts import sanitize_text

MIN_DICE = 0.8

# Text that varies between copies of the same license: URLs and copyright statements.
_VARIABLE_PARTS_PATTERN = (
    r"https?://\S+|copyright (?:\(c\) |© )?\d{4}.*?(?=all rights reserved|\. |(?m:$))"
)
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"[.!?]\s"

_LOOKAHEAD_SCHEMA = "array<struct<bigram: bigint, reach: int>>"
_SPANS_SCHEMA = "array<struct<first: int, last: int, until: int, match: struct<license: string, dice: double, shared: int>>>"


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Match each text against ``(license, text)`` templates and add ``matches``, ``license`` and ``dice`` columns.

    Every span of consecutive lines or sentences is compared as a set of word bigrams, after lowercasing and removing
    punctuation, comment markers, URLs and copyright statements. A span matches its best template if their Dice
    coefficient is at least ``min_dice``. Each match is ``(license, dice, shared, first_line, last_line)``, with 1-based
    line numbers. Overlaps are resolved by the highest ``dice * shared``, then the shortest span, so a license text is
    counted once and its sections are not reported as other licenses. A generic notice prefix that does not name a
    license never matches.

    ``license`` and ``dice`` come from the match with the most ``shared`` bigrams. Ties are broken by the higher
    coefficient, then by license name. If nothing matches, as with null or empty text, ``matches`` is empty and the
    other two columns are null. Each row is processed independently, regardless of its other columns.
    """
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "there must be a template, and the least coefficient must lie in (0, 1]"
        )
    matcher = _TemplateMatcher(docs.sparkSession, templates, min_dice)
    (temp_col,) = unique_column_names(docs, "matches")
    ranked = F.transform(
        temp_col,
        lambda match: F.struct(
            -match.shared, -match.dice, match.license, match.alias("match")
        ),
    )
    best = F.array_min(ranked).match
    scanned = docs.withColumn(
        temp_col, let(_normalize_text(sanitize_text()), matcher.matches)
    )
    return scanned.withColumns(
        {"matches": F.col(temp_col), "license": best.license, "dice": best.dice}
    ).drop(temp_col)


def _normalize_text(text: Column) -> Column:
    return F.regexp_replace(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        _VARIABLE_PARTS_PATTERN,
        "",
    )


def _extract_words(normalized: Column) -> Column:
    return F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0)


def _hash_bigrams(words: Column) -> Column:
    """Return the 64-bit hash of each word bigram."""
    leading = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(leading, lambda word, i: F.xxhash64(word, words[i + 1]))


def _dice_coefficient(shared: Column, size: Column, template: Column) -> Column:
    return F.try_divide(2 * shared, size + F.size(template.bigrams))


def _split_sentences(normalized: Column) -> Column:
    """Return the ``words`` and ``line`` of each sentence with at least one word. Line breaks also end sentences."""

    def split_line(line: Column, i: Column) -> Column:
        texts = F.split(line, _SENTENCE_END_PATTERN)
        return F.transform(
            texts,
            lambda text: F.struct(
                _extract_words(text).alias("words"), (i + 1).alias("line")
            ),
        )

    sentences = F.flatten(F.transform(F.split(normalized, "\n"), split_line))
    return F.filter(sentences, lambda sentence: F.size(sentence.words) > 0)


def _build_bigram_lookahead(sentences: Column, first: Column, tail: Column) -> Column:
    """Return the distinct bigrams from sentence ``first`` onward, in order, as ``(bigram, reach)`` structs.

    ``reach`` is the sentence a span must extend to in order to include the bigram. ``tail`` is the lookahead for the
    next sentence. The bigrams of any span starting at ``first`` are a prefix of the result.
    """
    words = sentences[first].words

    def prepend(inner: Column) -> Column:
        def with_reach(bigram: Column) -> Column:
            reach = F.when(F.array_contains(inner, bigram), first).otherwise(first + 1)
            return F.struct(bigram.alias("bigram"), reach.alias("reach"))

        def merge_tail(head: Column) -> Column:
            return F.concat(
                F.transform(head, with_reach),
                F.filter(tail, lambda x: ~F.array_contains(head, x.bigram)),
            )

        boundary = F.array(
            F.xxhash64(F.element_at(words, -1), sentences[first + 1].words[0])
        )
        return let(
            F.when(
                first + 1 < F.size(sentences), F.array_union(inner, boundary)
            ).otherwise(inner),
            merge_tail,
        )

    return let(F.array_distinct(_hash_bigrams(words)), prepend)


def _drop_overlapping_spans(spans: Column) -> Column:
    """Greedily select spans by descending score, skipping any that overlap an already selected span."""

    def with_sort_key(span: Column) -> Column:
        weight = -span.match.dice * span.match.shared
        length = span.last - span.first
        return F.struct(
            weight.alias("weight"), length.alias("length"), span.alias("run")
        )

    def add_if_disjoint(selected: Column, span: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other.first <= span.last) & (span.first <= other.last),
        )
        return F.when(overlaps, selected).otherwise(F.concat(selected, F.array(span)))

    return F.sort_array(
        F.aggregate(
            F.sort_array(F.transform(spans, with_sort_key)).run,
            F.array().cast(_SPANS_SCHEMA),
            add_if_disjoint,
        )
    )


def _locate_matches(spans: Column, sentences: Column) -> Column:
    """Return the matches of sorted spans with line numbers. Sentences with no new bigram extend the preceding span."""

    def locate(sorted_spans: Column) -> Column:
        def with_lines(span: Column, i: Column) -> Column:
            last = sentences[F.least(span.until, F.get(sorted_spans, i + 1).first - 1)]
            return span.match.withField(
                "first_line", sentences[span.first].line
            ).withField("last_line", last.line)

        return F.transform(sorted_spans, with_lines)

    return let(spans, locate)


def _select_anchor_bigrams(
    templates: list[list[str]], min_dice: float
) -> list[tuple[str, str]]:
    """Select prefilter bigrams, longest first, so that any text matching a template must contain at least one."""
    anchors = set()
    for words in sorted(templates, key=len):
        bigrams = set(pairwise(words))
        for bigram in sorted(
            bigrams, key=lambda bigram: (-len("".join(bigram)), bigram)
        ):
            n_non_anchors = len(bigrams - anchors)
            if 2 * n_non_anchors / (n_non_anchors + len(bigrams)) < min_dice:
                break
            anchors.add(bigram)
    return sorted(anchors)


def _struct_array_literal(records: list[dict], fields: str) -> Column:
    """Build an array of structs that Catalyst constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>")


class _TemplateMatcher:
    """Matches text spans against templates embedded in the query plan as literals."""

    def __init__(
        self, spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
    ) -> None:
        rows = [{"license": name, "text": text} for name, text in templates]
        rows += [{"license": None, "text": text} for text in TEMPLATE_PREFIXES]
        table = spark.range(1, numPartitions=1).select(
            F.inline(_struct_array_literal(rows, "license string, text string"))
        )
        tokenized = table.select(
            "license", _extract_words(_normalize_text(F.col("text"))).alias("words")
        )
        hashed = tokenized.withColumn(
            "bigrams", _hash_bigrams(F.col("words"))
        ).collect()
        records = hashed[: len(templates)]
        prefixes = hashed[len(templates) :]
        template_rows = [
            {"license": record.license, "bigrams": sorted(set(record.bigrams))}
            for record in records
        ]
        hashes = {
            pair: bigram
            for record in records
            for pair, bigram in zip(pairwise(record.words), record.bigrams)
        }
        anchors = [
            {"word": max(reversed(pair), key=len), "bigram": hashes[pair]}
            for pair in _select_anchor_bigrams(
                [record.words for record in records], min_dice
            )
        ]
        self._templates = _struct_array_literal(
            template_rows, "license string, bigrams array<bigint>"
        )
        self._anchors = _struct_array_literal(anchors, "word string, bigram bigint")
        prefix_bigrams = sorted(
            {bigram for record in prefixes for bigram in record.bigrams}
        )
        self._nameless = _struct_array_literal(
            [{"bigram": bigram} for bigram in prefix_bigrams], "bigram bigint"
        ).bigram
        self._least_dice = min_dice

    def matches(self, normalized: Column) -> Column:
        """Return matches in document order. The text is split into sentences only if it has candidate templates."""

        def match_candidates(templates: Column) -> Column:
            def match_sentences(sentences: Column) -> Column:
                return _locate_matches(
                    _drop_overlapping_spans(self._matching_runs(sentences, templates)),
                    sentences,
                )

            return F.when(
                F.size(templates) > 0,
                let(_split_sentences(normalized), match_sentences),
            ).otherwise(F.array())

        def find_candidates(words: Column) -> Column:
            has_anchor = F.arrays_overlap(words, F.array_distinct(self._anchors.word))
            return F.when(
                has_anchor,
                let(
                    _hash_bigrams(words),
                    lambda bigrams: self._possible(bigrams, self._templates),
                ),
            )

        return let(let(_extract_words(normalized), find_candidates), match_candidates)

    def _possible(self, bigrams: Column, templates: Column) -> Column:
        """Return the templates that a subset of ``bigrams`` could match, or null if no anchor bigram is present."""

        def filter_templates(known_bigrams: Column) -> Column:
            def can_meet_threshold(template: Column) -> Column:
                shared = F.size(F.array_intersect(known_bigrams, template.bigrams))
                return let(
                    shared,
                    lambda n: _dice_coefficient(n, n, template) >= self._least_dice,
                )

            return F.filter(templates, can_meet_threshold)

        known_bigrams = F.array_intersect(bigrams, F.flatten(templates.bigrams))
        return F.when(
            F.arrays_overlap(bigrams, self._anchors.bigram),
            let(known_bigrams, filter_templates),
        )

    def _matching_runs(self, sentences: Column, templates: Column) -> Column:
        """Return ``(first, last, until, match)`` for each matching span.

        Sentences after ``last``, up to ``until``, add no new bigrams. A single backward pass maintains a lookahead of
        distinct bigrams, capped just above the most that a match with the largest template can contain. This bounds the
        work per sentence, however long or repetitive the text is.
        """

        def scan(max_lookahead: Column) -> Column:
            def step(state: Column, first: Column) -> Column:
                def update_state(lookahead: Column) -> Column:
                    def append_spans(candidates: Column) -> Column:
                        extended = F.concat(
                            state.runs,
                            self._runs_from(
                                first, F.size(sentences), lookahead, candidates
                            ),
                        )
                        return F.when(F.size(candidates) > 0, extended).otherwise(
                            state.runs
                        )

                    spans = let(
                        self._possible(lookahead.bigram, templates), append_spans
                    )
                    return F.struct(lookahead.alias("ahead"), spans.alias("runs"))

                return let(
                    F.slice(
                        _build_bigram_lookahead(sentences, first, state.ahead),
                        1,
                        max_lookahead,
                    ),
                    update_state,
                )

            initial = F.struct(
                F.array().cast(_LOOKAHEAD_SCHEMA).alias("ahead"),
                F.array().cast(_SPANS_SCHEMA).alias("runs"),
            )
            return F.aggregate(
                F.sequence(F.size(sentences) - 1, F.lit(0)), initial, step
            ).runs

        max_template_size = F.array_max(
            F.transform(templates, lambda template: F.size(template.bigrams))
        )
        return let(
            (F.ceil(max_template_size * (2 / self._least_dice - 1)) + 1).cast("int"),
            scan,
        )

    def _runs_from(
        self, first: Column, end: Column, lookahead: Column, templates: Column
    ) -> Column:
        def build_span(entry: Column, i: Column) -> Column:
            until = F.coalesce(F.get(lookahead, i + 1).reach, end) - 1
            best = let(
                F.slice(lookahead.bigram, 1, i + 1),
                lambda bigrams: self._best_template(bigrams, templates),
            )
            match = F.when(until >= entry.reach, best).alias("match")
            return F.struct(
                first.alias("first"),
                entry.reach.alias("last"),
                until.alias("until"),
                match,
            )

        return F.filter(
            F.transform(lookahead, build_span), lambda span: span.match.isNotNull()
        )

    def _best_template(self, bigrams: Column, templates: Column) -> Column:
        def within_size_bounds(template: Column) -> Column:
            """Prune by size: the intersection cannot be larger than the smaller set."""
            max_shared = F.least(F.size(bigrams), F.size(template.bigrams))
            return (
                _dice_coefficient(max_shared, F.size(bigrams), template)
                >= self._least_dice
            )

        def score_template(template: Column) -> Column:
            def build_ranked_match(shared: Column) -> Column:
                score = _dice_coefficient(shared, F.size(bigrams), template)
                match = F.struct(
                    template.license.alias("license"),
                    score.alias("dice"),
                    shared.alias("shared"),
                )
                return F.when(
                    score >= self._least_dice,
                    F.struct((-score).alias("rank"), match.alias("match")),
                )

            return let(
                F.size(F.array_intersect(template.bigrams, bigrams)), build_ranked_match
            )

        best = F.array_min(
            F.transform(F.filter(templates, within_size_bounds), score_template)
        ).match
        return F.when(F.size(F.array_except(bigrams, self._nameless)) > 0, best)
