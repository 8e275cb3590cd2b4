"""Customer-level reports and breakdowns of revenue and churn risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.functions.text import format_fixed
from patronage.operators.distributions import histograms
from patronage.operators.ordering import top_k
from patronage.plans.customers import KEY, load_customers
from patronage.plans.dimensions import with_dimension_attributes
from patronage.plans.insights.store import load_staff_insights, segment_name, status
from patronage.plans.revenue.rollups import customer_quarter_revenue
from patronage.sources.workspace import materialize

PROBABILITY_BINS = 20
TOP_CUSTOMERS = 5
SPOTLIGHTS = {"highest_revenue": "revenue_usd", "most_at_risk": "churn_probability"}


def cards(insights: DataFrame) -> DataFrame:
    """Build a card per customer: raw and formatted revenue and churn probability, status and segment name."""
    return insights.select(
        KEY,
        "revenue_usd",
        "churn_probability",
        status(),
        segment_name(),
        format_fixed(F.col("revenue_usd"), 2).alias("revenue_text"),
        format_fixed(F.col("churn_probability"), 4).alias("probability_text"),
    )


def look_up_card(insights: DataFrame, customer_id: int) -> DataFrame:
    """Return one customer's card, or no rows for an unknown id. The filter is pushed down to the scans."""
    return cards(insights.filter(F.col(KEY) == customer_id))


def probability_histogram(
    insights: DataFrame, bins: int = PROBABILITY_BINS
) -> DataFrame:
    """Count customers per equal-width bin of churn probability."""
    bin_counts = histograms(
        materialize(insights.select("churn_probability")), ["churn_probability"], bins
    )
    return bin_counts.drop("column_name").withColumnRenamed(
        "row_count", "customer_count"
    )


def top_customers_by_revenue(
    insights: DataFrame, count: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``count`` customers ranked by revenue, breaking ties by lowest id."""
    candidates = insights.select(KEY, "revenue_usd", segment_name())
    return top_k(candidates, [F.desc("revenue_usd"), KEY], count, "revenue_rank")


def spotlights(insights: DataFrame) -> DataFrame:
    """Find the top customer for each ``SPOTLIGHTS`` metric in a single pass, breaking ties by lowest id."""
    top_customer_exprs = [
        F.min_by(
            F.struct(
                F.lit(spotlight).alias("spotlight"),
                KEY,
                "revenue_usd",
                "churn_probability",
            ),
            F.when(F.col(metric).isNotNull(), F.struct(-F.col(metric), KEY)),
        )
        for spotlight, metric in SPOTLIGHTS.items()
    ]
    return insights.agg(
        F.array_compact(F.array(*top_customer_exprs)).alias("leaders")
    ).select(F.inline("leaders"))


def customer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a card for every paying customer."""
    return cards(load_staff_insights(spark, data_dir))


def churn_probability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of churn probability for paying customers."""
    return probability_histogram(load_staff_insights(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue, with their segments."""
    return top_customers_by_revenue(load_staff_insights(spark, data_dir))


def spotlight_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest revenue and the one with the highest churn probability."""
    return spotlights(load_staff_insights(spark, data_dir))


def revenue_at_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, churn-flagged revenue and expected loss by region and segment to prioritize retention."""
    revenue = F.col("revenue_usd")
    return (
        with_dimension_attributes(
            load_staff_insights(spark, data_dir, "geo_id"), data_dir, "region"
        )
        .groupBy("region", segment_name())
        .agg(
            F.count("*").alias("customer_count"),
            total(revenue).alias("revenue_usd"),
            total(F.when(F.col("churn_prediction") == 1, revenue)).alias(
                "flagged_revenue_usd"
            ),
            total(revenue * F.col("churn_probability")).alias("expected_loss_usd"),
        )
    )


def segment_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, paying customer count and share of quarterly revenue per segment and quarter."""
    quarter_total = F.sum("revenue_usd").over(Window.partitionBy("fiscal_quarter"))
    return (
        customer_quarter_revenue(spark, data_dir)
        .join(load_customers(spark, data_dir, "segment_code"), KEY)
        .groupBy(segment_name("segment_code"), "fiscal_quarter")
        .agg(
            total("revenue_usd").alias("revenue_usd"),
            F.count("*").alias("customer_count"),
        )
        .withColumn("quarter_share", F.try_divide("revenue_usd", quarter_total))
    )
