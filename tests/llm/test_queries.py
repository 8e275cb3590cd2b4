"""Tests for the corpus queries on the sample tables."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from patronage.llm import queries, sql
from tests.support import assert_same_rows, to_sorted_pandas, simulate_executor_loss


def run_sql(sql_text: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "labels"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return conn.sql(sql_text).to_arrow_table()


@pytest.fixture(scope="module")
def labelled(small_data):
    return run_sql(
        "SELECT * FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id",
        small_data,
    ).to_pandas()


@pytest.mark.parametrize(
    ("query", "text"),
    [
        (queries.jaccard_groups, sql.JACCARD_GROUPS),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES),
    ],
    ids=["jaccard_groups", "embedding_duplicates"],
)
def test_query_matches_reference_sql(spark, small_data, query, text):
    assert_same_rows(query(spark, small_data), run_sql(text, small_data))


def test_language_accuracy_on_held_out_documents(spark, small_data, labelled):
    predictions = to_sorted_pandas(
        queries.language_predictions(spark, small_data), "doc_id"
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labelled.doc_id
    ]
    assert (predictions.lang_pred == labelled.lang)[predictions.held_out].mean() > 0.98


def test_quality_verdicts_match_labels(spark, small_data, labelled):
    verdicts = to_sorted_pandas(queries.quality_verdicts(spark, small_data), "doc_id")
    eval_mask = labelled.quality.notna() & ~verdicts.base_failed
    assert (verdicts.kept == (labelled.quality == 1))[
        eval_mask
    ].all() and not verdicts.kept[eval_mask].all()


def test_shards_report_size_and_checksum_of_each_text(spark, small_data, labelled):
    sharded = to_sorted_pandas(queries.hilbert_shards(spark, small_data), "doc_id")
    encoded = labelled.text.str.encode("utf-8")
    assert list(sharded["size"]) == list(encoded.map(len) + 1)
    assert list(sharded.text_crc32) == list(encoded.map(zlib.crc32))
    assert set(sharded.shard.value_counts()) == {62, 63}


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.hilbert_shards, queries.jaccard_groups]
)
def test_results_are_unchanged_after_executor_loss(spark, tiny_data, query):
    result_df = query(spark, tiny_data)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
