"""Tests for the command-line interface."""

import inspect
import json
import pkgutil
import re
from importlib import import_module
from pathlib import Path

import pytest

from patronage import plans, streaming
from patronage.cli import JOBS, OPTIONS, main
from patronage.plans.job import JobResult
from patronage.sources.tables import table_path


def test_every_job_is_registered_with_its_required_options():
    module_iterators = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    modules = [
        import_module(module_info.name)
        for iterator in module_iterators
        for module_info in iterator
    ]
    runners = {
        function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }
    assert set(JOBS.values()) == {
        job for job in runners if inspect.signature(job).return_annotation is JobResult
    }
    for job in JOBS.values():
        _, *parameters = inspect.signature(job).parameters.values()
        assert all(
            parameter.name in OPTIONS
            for parameter in parameters
            if parameter.default is parameter.empty
        )


@pytest.mark.usefixtures("spark")
def test_job_runs_and_prints_report(tiny_data, tmp_path, capsys):
    transactions_path = table_path(tiny_data, "fact_transactions")
    main(
        [
            "revenue-rollup",
            "--transactions",
            transactions_path,
            "--output",
            str(tmp_path),
            "--years",
            "2025",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert report == json.loads((tmp_path / "report.json").read_text())
    assert report["rows"]["quarter_2025"] >= 4


def test_query_output_dir_is_named_after_query(spark, tiny_data, tmp_path, capsys):
    main(["query", "top_customers", "--data-dir", tiny_data, "--output", str(tmp_path)])
    assert json.loads(capsys.readouterr().out) == {
        "top_customers": {"rows": 5, "columns": 4}
    }
    assert spark.read.parquet(str(tmp_path / "top_customers")).count() == 5


def test_unknown_query_error_lists_available_queries(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "best_customers", "--data-dir", "data", "--output", "out"])
    assert "top_customers" in capsys.readouterr().err


def test_missing_path_argument_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["segmentation", "--customers", "somewhere"])
    assert "--scored, --output" in capsys.readouterr().err


@pytest.mark.parametrize("job", [[], ["executive-summaries"], ["revenue-forecast"]])
def test_help_does_not_require_spark_session(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*job, "--help"])
    assert "usage: patronage" in capsys.readouterr().out
