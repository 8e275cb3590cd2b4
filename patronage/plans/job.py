"""The result type and helpers shared by all jobs."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.files import exists, write_text
from patronage.sources.tables import write_csv
from patronage.sources.workspace import scratch_space

REPORT_FILE = "report.json"
_MAX_REPORT_ROWS = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its report of run metrics."""

    table: DataFrame
    report: dict


def report_to_json(report: dict) -> str:
    """Serialize a job report to JSON."""
    return json.dumps(report, indent=2, ensure_ascii=False, default=str)


def finalize_job(table: DataFrame, output: str, **report: object) -> JobResult:
    """Write the report to the job's output directory, log it and return the job result."""
    report_json = report_to_json(report)
    write_text(table.sparkSession, f"{output}/{REPORT_FILE}", report_json)
    log.info("finished %s\n%s", output, report_json)
    return JobResult(table, report)


def write_csv_with_preview(df: DataFrame, path: str) -> dict:
    """Write all rows as CSV and return the row count, path and a preview of the first rows for the job report."""
    write_result = write_csv(df, path)
    preview_rows = (
        write_result.table.orderBy(df.columns[0]).take(_MAX_REPORT_ROWS)
        if write_result.rows
        else []
    )
    return {
        "count": write_result.rows,
        "path": path,
        "first": [row.asDict() for row in preview_rows],
    }


def find_stale_outputs(
    spark: SparkSession, output: str, skipped_tables: Iterable[str]
) -> list[str]:
    """List the tables that this run skipped but that still exist from an earlier run. They are never deleted."""
    return [name for name in skipped_tables if exists(spark, f"{output}/{name}")]


def frees_staged_tables(job: Callable[..., JobResult]) -> Callable[..., JobResult]:
    """Decorate a job to run in a ``scratch_space``. Its result must be a written or materialized table."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> JobResult:
        with scratch_space(spark):
            return job(spark, *args, **kwargs)

    return wrapper
