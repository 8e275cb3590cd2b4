"""Tests for table reads and writes, keyed table upserts, and the shared working directory."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.operators.columns import MissingColumnsError
from patronage.session import unless_set
from patronage.sources.files import FINISHED_MARKER, REPLACED_FOLDER, exists
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.tables import (
    MULTI_LINE_SETTING,
    UnclosedQuoteError,
    load,
    read_csv,
    read_table,
    write_csv,
    write_table,
)
from patronage.sources.workspace import (
    CHECKPOINT_DIR_SETTING,
    collect_at_most,
    materialize,
    scratch_space,
    get_shared_dir,
    create_small_table,
    stage_table,
)
from tests.support import (
    get_physical_plan,
    read_csv_folder,
    rows,
    settings,
    create_dataframe,
)

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*',"\\\r\n\t #\0\ufeffa😀', "null", "\\N"]), max_size=6
).map("".join)
CELLS = st.tuples(
    st.none() | EDGE_CASE_TEXT,
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)),
    st.none() | EDGE_CASE_TEXT,
)


@given(st.lists(CELLS, min_size=60, max_size=100), st.booleans())
def test_csv_round_trips_all_values_except_empty_strings(
    spark, tmp_path_factory, records, byte_order_mark
):
    df = create_small_table(
        spark, records, "first string, number double, moment timestamp_ntz, last string"
    )
    written = write_csv(df, str(tmp_path_factory.mktemp("csv")), byte_order_mark)
    expected_df = df.replace("", None)
    assert written.rows == len(records)
    assert (
        written.table.exceptAll(expected_df)
        .unionAll(expected_df.exceptAll(written.table))
        .toArrow()
        .to_pylist()
        == []
    )


@pytest.mark.parametrize(
    ("byte_order_mark", "start"),
    [(True, b"\xef\xbb\xbfid,note\n"), (False, b"id,note\n")],
)
def test_write_csv_adds_header_to_each_file_and_overwrites_on_rerun(
    spark, tmp_path, byte_order_mark, start
):
    output_dir = tmp_path / "new" / "folder"
    write_csv(spark.range(50).selectExpr("id", "'old' AS note"), str(output_dir))
    write_csv(
        create_dataframe(spark, id=[1, 2], note=['a,"b"', None]),
        str(output_dir),
        byte_order_mark,
    )
    assert all(path.read_bytes().startswith(start) for path in output_dir.glob("*.csv"))
    assert read_csv_folder(output_dir) == [
        {"id": "1", "note": 'a,"b"'},
        {"id": "2", "note": ""},
    ]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writing_empty_table_preserves_columns(spark, tmp_path, write):
    assert write(spark.range(5).limit(0), str(tmp_path)).shape == {
        "rows": 0,
        "columns": 1,
    }
    assert (
        read_table(spark, str(tmp_path), {"id": "bigint"}, required=["id"]).count() == 0
    )


@pytest.mark.parametrize(
    "target", ["", "export.csv"], ids=["its folder", "the file itself"]
)
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "export.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), str(tmp_path / target))
    assert (tmp_path / "export.csv").read_text() == "id\n1\n"


def test_overwrite_backs_up_previous_table_even_when_it_is_the_input(spark, tmp_path):
    original_df = write_table(spark.range(3), str(tmp_path / "table")).table
    updated_df = write_table(
        original_df.selectExpr("id + 10 AS id"), str(tmp_path / "table")
    ).table
    (backup_dir,) = (tmp_path / REPLACED_FOLDER).iterdir()
    assert rows(updated_df) == [(10,), (11,), (12,)]
    assert rows(spark.read.parquet(str(backup_dir))) == [(0,), (1,), (2,)]


def test_failed_overwrite_preserves_previous_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(Exception, match="stopped halfway"):
        write_table(
            spark.range(9).filter("assert_true(id < 8, 'stopped halfway') IS NULL"),
            str(tmp_path / "table"),
        )
    assert rows(spark.read.parquet(str(tmp_path / "table"))) == [(0,), (1,), (2,)]


def test_csv_input_is_conformed_to_schema_and_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_bytes(b"CustomerID, Unit Price \r\n3,n/a\r\n")
    (tmp_path / "a.csv").write_text(
        "CustomerID, Unit Price \n9.0,1e2\nC-1,NaN\n", encoding="utf-8-sig"
    )
    schema = {"row_no": "bigint", "customer_id": "bigint", "unit_price": "double"}
    df = read_table(spark, str(tmp_path), schema, required=schema)
    assert rows(df.select(*schema)) == [(1, 9, 100.0), (2, None, None), (3, 3, None)]
    with pytest.raises(MissingColumnsError, match="quantity"):
        read_table(spark, str(tmp_path), schema, required=["quantity"])


@pytest.mark.parametrize(
    ("note", "is_split"), [("one, line", True), ("two\nlines", False)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, note, is_split
):
    (tmp_path / "large.csv").write_text(
        "id,note\n" + "".join(f'{i},"{note}"\n' for i in range(1, 2_000))
    )
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 5_000, MULTI_LINE_SETTING: not is_split},
    ):
        inferred_df = read_csv(spark, str(tmp_path), infer_types=True)
        assert (inferred_df.dtypes, inferred_df.rdd.getNumPartitions() > 1) == (
            [("id", "int"), ("note", "string")],
            is_split,
        )
        numbered_df = read_table(
            spark, str(tmp_path), {"id": "bigint"}, required=["row_no"]
        )
    assert rows(numbered_df) == [(i, note, i) for i in range(1, 2_000)]


@pytest.mark.parametrize("multi_line", [False, True])
def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path, multi_line):
    # The malformed file is synthetic test data.
    (tmp_path / "sound.csv").write_text('id,note\n1,"a ""b"", c"\n')
    (tmp_path / "broken.csv").write_text('id,note\n"2","open ""\n3,swallowed\n')
    with pytest.raises(UnclosedQuoteError, match="broken.csv"):
        read_csv(spark, str(tmp_path), multi_line=multi_line)


def test_quote_in_unquoted_field_is_read_literally(spark, tmp_path):
    (tmp_path / "parts.csv").write_text('id,note\n1,5" disk\n2,"a,"\n')
    assert rows(read_csv(spark, str(tmp_path))) == [("1", '5" disk'), ("2", "a,")]


def test_load_reads_csv_table_from_data_dir(spark, tmp_path):
    (tmp_path / "fact_usage_monthly.csv").write_text(
        "Customer_ID,Daily_Active_Users\n7,12\n8,n/a\n"
    )
    assert rows(load(spark, str(tmp_path), "fact_usage_monthly")) == [
        (7, 12, 1),
        (8, None, 2),
    ]


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path),
        {"key": "bigint", "value": "string"},
        ["key"],
        snapshot_every=2,
    )


def test_upsert_inserts_updates_and_deletes_across_snapshots(spark, keyed):
    expected = {}
    assert rows(keyed.read()) == []
    for version, changes in enumerate(
        [{1: "a", 2: "b", 9: "gone"}, {2: None, 3: "c"}, {1: "gone"}, {1: "back"}]
    ):
        keyed.upsert(
            create_small_table(spark, changes.items(), "key int, value string"),
            version,
            F.col("value") == "gone",
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert rows(KeyedTable.open(spark, keyed.path).read()) == sorted(
            expected.items()
        )


def test_upsert_is_idempotent_and_uncommitted_versions_are_ignored(
    spark, keyed, tmp_path
):
    keyed.upsert(create_dataframe(spark, key=[1], value=["first"]), 5)
    keyed.upsert(create_dataframe(spark, key=[1], value=["again"]), 5)
    keyed.upsert(create_dataframe(spark, key=[2], value=["half-written"]), 6)
    (tmp_path / "6.changes" / FINISHED_MARKER).unlink()
    assert rows(keyed.read()) == [(1, "first")]

    keyed.upsert(create_dataframe(spark, key=[3], value=["retried"]), 6)
    assert rows(keyed.read()) == [(1, "first"), (3, "retried")]
    with pytest.raises(ValueError, match="older than"):
        keyed.upsert(create_dataframe(spark, key=[4], value=["late"]), 4)


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession with a YARN master and no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_shared_dir_without_local_fallback():
    assert (
        get_shared_dir(
            make_fake_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(make_fake_cluster_session({}))


def test_checkpoint_dir_config_overrides_previous_dir(spark, tmp_path):
    get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {CHECKPOINT_DIR_SETTING: tmp_path.as_uri()}):
            assert get_shared_dir(spark) == get_shared_dir(spark)
            materialized_df = materialize(spark.range(3))
    assert (len(list(tmp_path.glob("*/rdd-*"))), materialized_df.count()) == (1, 3)


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    existing_df = stage_table(spark.range(3))
    with scratch_space(spark) as scratch:
        staged_dfs = [
            scratch.stage(existing_df),
            stage_table(existing_df),
            scratch.stage_by(existing_df, "id"),
        ]
        files = [path for df in staged_dfs for path in df.inputFiles()]
        materialized_df = materialize(staged_dfs[2])
        assert "Exchange" not in get_physical_plan(staged_dfs[2].groupBy("id").count())
    assert (
        files
        and not any(exists(spark, path) for path in files)
        and not spark.catalog.listTables()
    )
    assert rows(existing_df) == rows(materialized_df) == [(0,), (1,), (2,)]


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "labels")) == 3
    with pytest.raises(ValueError, match="more than 3 labels"):
        collect_at_most(spark.range(4), 3, "labels")


def test_unless_set_respects_existing_config_and_restores_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.files.minPartitionNum"
    with settings(spark, {configured_key: 2}):
        with unless_set(spark, {unset_key: "7", configured_key: "7"}):
            with unless_set(spark, {unset_key: "7"}):
                pass
            assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == (
                "7",
                "2",
            )
        assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
            None,
            "2",
        )
