"""Build customer briefing prompts and generate retention advice from them with an LLM."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from time import sleep

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ordering import with_row_number
from patronage.plans.customers import KEY
from patronage.plans.insights.reports import cards
from patronage.plans.insights.store import (
    INSIGHTS_SCHEMA,
    load_staff_insights,
    write_insights,
)
from patronage.plans.job import JobResult, finalize_job
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.language_model import (
    NAME_SETTING,
    URL_SETTING,
    HostedModel,
    RefusedRequestError,
)
from patronage.sources.schemas import ddl
from patronage.sources.tables import read_table
from patronage.sources.workspace import new_scratch_path, scratch_space

CompletionFn = Callable[[str], str]

# Placeholders, in order: customer id, revenue, churn probability, status, segment.
PROMPT_TEMPLATE = (
    "Brief the account manager of customer %s, an account that has brought in %s USD so far. "
    "Its churn probability is %s, its status is %s, and it belongs to the segment %s.\n"
    "Answer in bullet points under three headings: the likely reasons for churn or retention, "
    "the engagement strategies you would use, and the customer's value if retained."
)
NO_MODEL_MESSAGE = (
    f"there is no language model to ask: set {URL_SETTING} and {NAME_SETTING}"
)

_SUMMARIES_SCHEMA = {
    KEY: "bigint",
    "prompt": "string",
    "summary": "string",
    "error": "string",
}


def build_prompts(insights: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Return each customer's status, segment and briefing ``prompt``."""
    probability = F.coalesce("probability_text", F.lit("unknown"))
    prompt = F.format_string(
        template, KEY, "revenue_text", probability, "status", "segment"
    )
    return cards(insights).select(KEY, "status", "segment", prompt.alias("prompt"))


def insight_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a briefing prompt for every paying customer, without calling the LLM."""
    return build_prompts(load_staff_insights(spark, data_dir))


def _complete_with_retries(
    ask: CompletionFn, pauses: Sequence[float], prompt: str
) -> tuple[str | None, str | None]:
    """Call the LLM and return ``(response, None)`` on success or ``(None, error)`` on failure.

    Only ``OSError`` is retried, and only ``RefusedRequestError`` propagates and fails the job.
    """
    last_error = None
    for delay in (0, *pauses):
        sleep(delay)
        try:
            response = ask(prompt)
        except RefusedRequestError:
            raise
        except OSError as error:
            last_error = repr(error)
        except Exception as error:
            return None, repr(error)
        else:
            return (
                (response, None)
                if response and isinstance(response, str)
                else (None, f"the answer was {response!r}")
            )
    return None, last_error


def _with_llm_summaries(
    prompts: DataFrame,
    ask: CompletionFn,
    requests_per_task: int,
    pauses: Sequence[float],
) -> DataFrame:
    """Add the generated ``summary`` for each prompt, or an ``error`` if the request failed."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                results = pool.map(
                    partial(_complete_with_retries, ask, pauses),
                    batch["prompt"].to_pylist(),
                )
                summaries, errors = (
                    pa.array(values, pa.string()) for values in zip(*results)
                )
                yield batch.append_column("summary", summaries).append_column(
                    "error", errors
                )

    return prompts.mapInArrow(summarize_batches, ddl(_SUMMARIES_SCHEMA))


def run_executive_summaries(
    spark: SparkSession,
    insights: str,
    output: str,
    ask: CompletionFn | None = None,
    tasks: int = 8,
    requests_per_task: int = 4,
    retry_seconds: Sequence[float] = (1, 5, 25),
    prompts_per_commit: int = 10_000,
) -> JobResult:
    """Generate retention advice with an LLM for every customer in an insights store, and upsert it into ``summaries``.

    Uses the model configured in the Spark session unless a custom client is passed as ``ask``. That client should raise
    ``OSError`` for retryable failures. Executors make at most ``tasks * requests_per_task`` concurrent requests, so
    set both to fit your quota. To limit API cost, a rerun only processes customers with a changed prompt or no summary,
    and results are committed about every ``prompts_per_commit`` prompts, so an interrupted run loses little work.

    A failed or invalid response is recorded as an error on its own row. The job fails if no model is configured or the
    API key is rejected.
    """
    if not (ask := ask or HostedModel.from_settings(spark)):
        raise ValueError(NO_MODEL_MESSAGE)
    table = KeyedTable(spark, f"{output}/summaries", _SUMMARIES_SCHEMA, [KEY])
    prompts = build_prompts(
        read_table(spark, insights, INSIGHTS_SCHEMA, required=INSIGHTS_SCHEMA)
    ).select(KEY, "prompt")
    pending = prompts.join(
        table.read().filter("summary IS NOT NULL"), [KEY, "prompt"], "left_anti"
    )
    with scratch_space(spark) as scratch:
        staged = scratch.stage(with_row_number(pending, [KEY], "place"))
        for start in range(1, staged.count() + 1, prompts_per_commit):
            batch = staged.filter(
                F.col("place").between(start, start + prompts_per_commit - 1)
            ).drop("place")
            results = _with_llm_summaries(
                batch.repartition(tasks, KEY), ask, requests_per_task, retry_seconds
            )
            table.upsert(results, version=max(table.versions(), default=-1) + 1)
    summaries = table.read().join(prompts, KEY, "left_semi")
    summary_count, error_count = summaries.agg(
        F.count("summary"), F.count("error")
    ).first()
    return finalize_job(summaries, output, summaries=summary_count, failed=error_count)


def executive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_executive_summaries`` and return each paying customer's prompt with its summary or error."""
    output = new_scratch_path(spark, "summaries")
    write_insights(load_staff_insights(spark, data_dir), f"{output}/insights")
    return run_executive_summaries(spark, f"{output}/insights", output).table
