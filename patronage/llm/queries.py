"""Report queries that run the corpus operators on a data directory's full ``documents`` and ``embeddings`` tables."""

from collections.abc import Iterable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    embeddings,
    jaccard,
    katz,
    language,
    licenses,
    mixing,
    pieces,
    quality,
    sharding,
)
from patronage.sources.tables import table_path

NUM_SHARDS = 16


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a document is in ``fold``, assigned by the CRC-32 of its id as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def assign_cyclic_weights(sources: Iterable[mixing.Source]) -> dict[mixing.Source, int]:
    """Assign the default mixing weights, cycling through 1, 2, 3 in the given source order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix using ``assign_cyclic_weights``."""
    sizes = mixing.measure_sources(load_documents(spark, data_dir))
    mix = mixing.mix_sources(sizes, assign_cyclic_weights(sizes.sources))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of equal row count, clustered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("bigint") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    metadata = load_documents(spark, data_dir).select(
        "doc_id", "lang", "source", size, checksum
    )
    sharded = sharding.with_shards(
        metadata,
        ["lang", "source", "size"],
        NUM_SHARDS,
        ties=["size", "text_crc32", "doc_id"],
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "curve"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at cosine similarity >= 0.93."""
    return embeddings.find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and failed adaptive rules."""
    evaluated = quality.apply_quality_rules(
        quality.with_quality_metrics(load_documents(spark, data_dir)).drop("text")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (one of four)."""
    docs = load_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its ids and decoded text."""
    tokenized = pieces.round_trip(
        load_documents(spark, data_dir), pieces.load_vocabulary()
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return tokenized.select("doc_id", "n_tokens", *digests)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, its Dice coefficient and all detected licenses."""
    scanned = licenses.with_licenses(load_documents(spark, data_dir))
    detected = F.array_join(
        F.sort_array(F.array_distinct("matches.license")), ","
    ).alias("licenses")
    return scanned.select(
        "doc_id", "license", "dice", detected, F.size("matches").alias("n_matches")
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained without the ``held_out`` fifth."""
    docs = load_documents(spark, data_dir).withColumn("held_out", in_fold(1, 5))
    model, scores = katz.fit_and_score(
        docs, ~F.col("held_out"), carried=["doc_id", "held_out"]
    )
    train_tokens = (
        F.lit(model.discounting.train_tokens).cast("bigint").alias("train_tokens")
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard.near_duplicate_groups(load_documents(spark, data_dir))
