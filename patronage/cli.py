"""Command-line interface: one subcommand per job, with its parameters as options, plus a ``query`` subcommand."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from patronage import plans, streaming
from patronage.plans.churn import balancing, model, training_table
from patronage.plans.exploration import profiles
from patronage.plans.exports import checks, loads
from patronage.plans.exports.profiles import run_csv_profile
from patronage.plans.exports.scoring import run_export_scoring, run_model_training
from patronage.plans.insights import (
    briefings,
    dashboard,
    end_to_end,
    publishing,
    spreadsheets,
    store,
)
from patronage.plans.job import JobResult, report_to_json
from patronage.plans.preparation import cleaning, encoding
from patronage.plans.revenue import forecasts, incremental, orders, rollups
from patronage.plans.segments import clustering_table, segmentation
from patronage.session import build_session
from patronage.sources.tables import write_table
from patronage.streaming import engagement, revenue, scoring

JOBS = {
    "bad-row-audit": checks.run_bad_row_audit,
    "transactions-ingest": loads.run_transactions_ingest,
    "churn-assembly": loads.run_churn_assembly,
    "segment-extract": loads.run_segment_extract,
    "csv-profile": run_csv_profile,
    "table-overview": profiles.run_table_overview,
    "sparse-column-check": cleaning.run_sparse_column_check,
    "one-hot": encoding.run_one_hot,
    "revenue-rollup": rollups.run_revenue_rollup,
    "incremental-revenue": incremental.run_incremental_revenue,
    "revenue-forecast": forecasts.run_revenue_forecast,
    "next-quarter-model": forecasts.run_next_quarter_model,
    "transaction-features": orders.run_transaction_features,
    "churn-cleaning": training_table.run_churn_cleaning,
    "churn-features": training_table.run_churn_features,
    "churn-balancing": balancing.run_churn_balancing,
    "churn-prediction": model.run_churn_prediction,
    "segment-cleaning": clustering_table.run_segment_cleaning,
    "segment-features": clustering_table.run_segment_features,
    "segmentation": segmentation.run_segmentation,
    "customer-insights": store.run_customer_insights,
    "dashboard-refresh": dashboard.run_dashboard_refresh,
    "executive-summaries": briefings.run_executive_summaries,
    "end-to-end": end_to_end.run_end_to_end,
    "learned-reports": publishing.run_learned_reports,
    "spreadsheet-export": spreadsheets.run_spreadsheet_export,
    "model-training": run_model_training,
    "export-scoring": run_export_scoring,
    "quarter-revenue-stream": revenue.run_quarter_revenue_stream,
    "customer-value-stream": revenue.run_customer_value_stream,
    "engagement-stream": engagement.run_engagement_stream,
    "low-usage-stream": engagement.run_low_usage_stream,
    "churn-scoring-stream": scoring.run_churn_scoring_stream,
}

# Job parameters exposed as command-line options. All other parameters use their defaults.
OPTIONS = {
    "output": {"help": "folder for the job's tables and its report"},
    "data_dir": {
        "help": "folder that holds the CRM tables as <name>.parquet or <name>.csv"
    },
    "exports": {
        "help": "folder tree of CSV exports, or a table of their lines named *.parquet"
    },
    "transactions": {"help": "billing export"},
    "orders": {"help": "dated order lines"},
    "customers": {"help": "customer master records"},
    "usage": {"help": "monthly usage"},
    "events": {"help": "interaction log"},
    "scored": {"help": "any table with the ids of the customers to include"},
    "revenue": {"help": "revenue totals by customer"},
    "predictions": {"help": "churn predictions by customer"},
    "clusters": {"help": "clusters by customer"},
    "insights": {"help": "insights store"},
    "models": {"help": "output folder of model-training"},
    "rollup": {"help": "output folder of revenue-rollup"},
    "forecast": {"help": "output folder of revenue-forecast"},
    "churn": {"help": "output folder of churn-prediction"},
    "segment_cleaning": {"help": "output folder of segment-cleaning"},
    "segment_features": {"help": "output folder of segment-features"},
    "segmentation": {"help": "output folder of segmentation"},
    "probes": {
        "type": int,
        "help": "customers that each silhouette is averaged over (default: %(default)s)",
    },
    "from_rolling_mean": {
        "action": "store_true",
        "help": "learn how revenue departs from its rolling mean",
    },
    "years": {
        "type": int,
        "nargs": "+",
        "help": "planning years (default: %(default)s)",
    },
    "training_year": {"type": int, "help": "year to learn from (default: %(default)s)"},
    "forecast_year": {"type": int, "help": "year to forecast (default: %(default)s)"},
    "files_per_batch": {
        "type": int,
        "help": "most files in one micro-batch (default: all that have arrived)",
    },
    "groups": {
        "type": int,
        "help": "groups of customers in a new stream's state (default: %(default)s)",
    },
    "every": {
        "help": "keep running, and look for new files at an interval such as '5 minutes'"
    },
    "ask": {
        "type": pkgutil.resolve_name,
        "help": "module:function that answers a prompt (default: hosted model)",
    },
    "tasks": {"type": int, "help": "tasks that send requests (default: %(default)s)"},
    "requests_per_task": {
        "type": int,
        "help": "open requests in each task (default: %(default)s)",
    },
    "prompts_per_commit": {
        "type": int,
        "help": "answers that are stored together (default: %(default)s)",
    },
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: public functions that take ``(spark, data_dir)``, excluding jobs and loaders."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith(("_", "run_", "load"))
    }


def write_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> JobResult:
    """Write the result of a query to ``<output>/<name>`` as Parquet."""
    write_result = write_table(
        discover_queries()[name](spark, data_dir), f"{output}/{name}"
    )
    return JobResult(write_result.table, {name: write_result.shape})


def _query_name(name: str) -> str:
    if name not in (queries := discover_queries()):
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(sorted(queries))}")
    return name


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and the ``query`` subcommand, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="patronage", description="Run a CRM analytics job and print its report."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (JOBS | {"query": write_query}).items():
        description = inspect.getdoc(job).replace("``", "'")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
    commands.choices["query"].add_argument(
        "name", type=_query_name, help="a query, such as quarter_trend"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print its report as JSON."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    print(report_to_json(job(spark, **options).report))
