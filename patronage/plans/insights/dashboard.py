"""Dashboard panels, each a small table with ``label`` and ``value`` columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.operators.columns import union_by_name
from patronage.plans.customers import SEGMENT_NAMES
from patronage.plans.insights.store import (
    INSIGHTS_SCHEMA,
    load_staff_insights,
    write_insights,
    segment_name,
)
from patronage.plans.job import JobResult, finalize_job
from patronage.session import concurrent_map
from patronage.sources.tables import read_table, write_table
from patronage.sources.workspace import materialize, new_scratch_path

# The two segments whose revenue is compared, and the assumed breakdown of retained revenue.
COMPARED_SEGMENTS = (SEGMENT_NAMES[0], SEGMENT_NAMES[1])
RETAINED_SHARES = {"Basic Subscription": 0.7, "Add-on Purchases": 0.3}


def segment_totals(insights: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue by segment name. All panels derive from this single scan of the insights."""
    revenue = F.col("revenue_usd")
    prediction = F.col("churn_prediction")
    return insights.groupBy(segment_name()).agg(
        F.count("*").alias("customers"),
        total(revenue).alias("revenue"),
        total(F.when(prediction == 1, revenue)).alias("churned"),
        total(F.when(prediction == 0, revenue)).alias("retained"),
    )


def panels(totals: DataFrame) -> dict[str, DataFrame]:
    """Build all panels from the output of ``segment_totals``, keyed by panel name."""

    def build_segment_panel(df: DataFrame, value: Column) -> DataFrame:
        return df.select(
            F.col("segment").alias("label"), value.cast("double").alias("value")
        )

    def build_overall_panel(metrics: dict[str, Column]) -> DataFrame:
        aggregated = totals.agg(
            *(metric.alias(label) for label, metric in metrics.items())
        )
        return aggregated.unpivot([], None, "label", "value")

    compared = totals.filter(F.col("segment").isin(*COMPARED_SEGMENTS))
    return {
        "segment_sizes": build_segment_panel(totals, F.col("customers")),
        "segment_revenue": build_segment_panel(totals, F.col("revenue")),
        "revenue_share": build_segment_panel(
            compared, F.try_divide("revenue", compared.agg(F.sum("revenue")).scalar())
        ),
        "churn_vs_retained": build_overall_panel(
            {
                "Churned Customers": total("churned"),
                "Retained Customers": total("retained"),
            }
        ),
        "retained_split": build_overall_panel(
            {
                label: share * total("retained")
                for label, share in RETAINED_SHARES.items()
            }
        ),
    }


def run_dashboard_refresh(spark: SparkSession, insights: str, output: str) -> JobResult:
    """Compute all panels from the same insights store for consistency, and write each as a table under ``panels``."""
    panel_dfs = panels(
        materialize(
            segment_totals(
                read_table(spark, insights, INSIGHTS_SCHEMA, required=INSIGHTS_SCHEMA)
            )
        )
    )
    written = concurrent_map(
        spark,
        lambda name: write_table(panel_dfs[name], f"{output}/panels/{name}"),
        panel_dfs,
    )
    all_panels = union_by_name(
        panel.table.select(F.lit(name).alias("panel"), "*")
        for name, panel in written.items()
    )
    return finalize_job(
        all_panels,
        output,
        panel_rows={name: panel.rows for name, panel in written.items()},
    )


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the paying customers' insights and return all panels that ``run_dashboard_refresh`` computes from them."""
    output = new_scratch_path(spark, "dashboard")
    write_insights(load_staff_insights(spark, data_dir), f"{output}/insights")
    return run_dashboard_refresh(spark, f"{output}/insights", output).table
