"""Tests for the export jobs using directories of CSV files. The malformed lines are synthetic test data."""

import json
from pathlib import Path

import pytest
from patronage.plans.exports import sql
from patronage.plans.exports.checks import (
    RejectedFileError,
    load_strict,
    run_bad_row_audit,
)
from patronage.plans.exports.profiles import run_csv_profile
from patronage.plans.exports.scoring import run_export_scoring, run_model_training
from patronage.plans.segments.clusters import kmeans_from_named_segments
from patronage.sources.tables import table_path
from tests.odd_tables import EXPORTS
from tests.support import assert_same_rows, read_csv_folder, rows, run_sql


def write_files(
    folder: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    """Write the CSV exports used in the edge-case tables to a directory whose name needs escaping."""
    return write_files(tmp_path_factory.mktemp("exports") / "a+b [2024] 100%", EXPORTS)


def test_audit_quarantines_bad_lines_and_reports_counts_per_file(
    spark, exports, odd_data, tmp_path
):
    result = run_bad_row_audit(spark, exports, str(tmp_path))
    assert_same_rows(result.table, run_sql(sql.BAD_ROW_AUDIT_JOB, odd_data))
    quarantined = {
        tuple(line.values()) for line in read_csv_folder(tmp_path / "quarantine")
    }
    assert quarantined == {tuple(map(str, line)) for line in rows(result.table)}
    counts = {
        file["file_path"]: (file["good_lines"], file["bad_lines"])
        for file in result.report["files"]["first"]
    }
    assert (counts["usage.csv"], counts["billing/transactions_broken.csv"]) == (
        (3, 1),
        (0, 3),
    )
    assert json.loads((tmp_path / "report.json").read_text()) == result.report


def test_strict_load_returns_all_rows_or_reports_rejected_files(spark, exports):
    schema = {"customer_id": "bigint", "daily_active_users": "double"}
    assert rows(load_strict(spark, exports, schema, "usage").select(*schema)) == [
        (5, 10.0),
        (6, None),
        (7, 8.0),
    ]
    with pytest.raises(
        RejectedFileError,
        match=r"transactions.csv \(malformed\), .*_broken.csv \(bad_header\)",
    ):
        load_strict(spark, exports, schema, "transactions")


def test_csv_profile_matches_hand_computed_statistics(spark, tmp_path):
    files = {
        "a.csv": [
            "id,x,y,Churn,note",
            "9007199254740992,7.0,1,TRUE, a",
            "9007199254740993,7,1,true,a",
            "",
            "1,-0,8",
        ],
        "deep/b.csv": ["x,same", "b,2", '"open', "a,2", "a,2,too many", "b"],
        "header.csv": ["only"],
    }
    files["a.csv"].append("+1,0,8,False,")
    result = run_csv_profile(spark, write_files(tmp_path / "in", files), str(tmp_path))
    profile = {
        (row.file_path, row.column_name): row[3:] for row in result.table.collect()
    }
    null_numeric_stats = [None] * 7
    assert len(profile) == 8 and profile["a.csv", "id"][:4] == ("bigint", 4, 0, 3)
    assert profile["a.csv", "x"] == (
        "double",
        4,
        0,
        2,
        3.5,
        pytest.approx(7 / 3**0.5),
        0,
        0,
        3.5,
        7,
        7,
        None,
        None,
    )
    assert profile["a.csv", "Churn"] == (
        "boolean",
        4,
        1,
        2,
        *null_numeric_stats,
        "true",
        2,
    )
    assert profile["a.csv", "note"] == ("string", 4, 2, 2, *null_numeric_stats, " a", 1)
    assert profile["deep/b.csv", "x"] == (
        "string",
        3,
        0,
        2,
        *null_numeric_stats,
        "b",
        2,
    )
    assert profile["deep/b.csv", "same"] == (
        "bigint",
        3,
        1,
        1,
        2,
        0,
        2,
        2,
        2,
        2,
        2,
        None,
        None,
    )
    assert profile["header.csv", "only"] == (
        "empty",
        0,
        0,
        0,
        *null_numeric_stats,
        None,
        None,
    )

    def get_report_entries(section: str) -> set[tuple]:
        return {tuple(entry.values()) for entry in result.report[section]["first"]}

    def read_output_rows(table_name: str, condition: str, *columns: str) -> list[tuple]:
        df = spark.read.parquet(str(tmp_path / table_name))
        return rows(df.filter(f"file_path = 'a.csv' AND {condition}").select(*columns))

    assert get_report_entries("files") == {
        ("a.csv", 5, 4, 0),
        ("deep/b.csv", 2, 3, 2),
        ("header.csv", 1, 0, 0),
    }
    assert get_report_entries("churn_classes") == {
        ("a.csv", "true", 2, 0.5),
        ("a.csv", "false", 1, 0.25),
        ("a.csv", None, 1, 0.25),
    }
    assert ("a.csv", 5, "1,-0,8") in get_report_entries("first_rows")
    assert read_output_rows("histograms", "column_no = 2", "bin", "row_count") == [
        (n, 2 * (n in (0, 19))) for n in range(20)
    ]
    assert read_output_rows(
        "box_plots", "column_no = 3", "lower_whisker", "median", "upper_whisker"
    ) == [(1, 4.5, 8)]
    assert read_output_rows(
        "correlations", "column_no_a = 2 AND column_no_b = 3", "correlation"
    ) == [(pytest.approx(-1),)]


def test_scoring_preserves_rows_when_training_data_is_empty(
    spark, empty_data, tmp_path
):
    run_model_training(
        spark, table_path(empty_data, "fact_customers"), str(tmp_path / "models")
    )
    input_dir = write_files(tmp_path / "in", {"customers.csv": ["Customer_ID", "7"]})
    scores_df = run_export_scoring(
        spark, str(tmp_path / "models"), input_dir, str(tmp_path / "out")
    ).table
    assert rows(scores_df) == [("customers.csv", 2, 7, 0.5, 0, None, None)]
