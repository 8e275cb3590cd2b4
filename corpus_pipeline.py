"""Build a tokenized training mix from raw documents: filter, remove near duplicates, mix sources, and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
input rows with every column unchanged, including extra columns. Any column may be null; empty input gives empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import jaccard, language, mixing, pieces, quality
from patronage.llm.queries import assign_cyclic_weights, load_documents
from patronage.sources.workspace import materialize, scratch_space


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are not confidently classified by a model trained on ``lang``."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive, or outliers for their language and source."""
    return quality.filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each group of exact or near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents, or upsample them up to three times, to match each source's target share of words."""
    source_stats = mixing.measure_sources(docs)
    return mixing.resample_documents(
        docs,
        mixing.mix_sources(source_stats, assign_cyclic_weights(source_stats.sources)),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row with its packed token ``ids`` and whether they decode to the original text."""
    encoded_df = pieces.round_trip(docs, pieces.load_vocabulary())
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted, so copies of
    the corpus do not accumulate in the shared directory.
    """

    def run_stages(
        num_stages: int, write: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not num_stages:
            return load_documents(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        with scratch_space(spark) as scratch:
            return write(
                stage(spark, run_stages(num_stages - 1, scratch.stage), sf_dir)
            )

    return run_stages(len(STAGES), materialize)
