"""Customer product mix and purchase frequency metrics, computed from the billing export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.plans.customers import KEY, load_customers
from patronage.plans.revenue.billing import load_categorized_transactions, revenue_by
from patronage.sources.workspace import materialize

ADD_ON_CATEGORY = "Add-on"


def customer_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paying customer's lifetime value, add-on purchase count and average invoices per billed quarter."""
    quarterly_totals = (
        load_categorized_transactions(spark, data_dir)
        .groupBy(KEY, "fiscal_quarter")
        .agg(
            total("revenue_usd").alias("revenue_usd"),
            F.count_if(F.col("category") == ADD_ON_CATEGORY).alias("add_ons"),
            F.count("*").alias("invoices"),
        )
    )
    return quarterly_totals.groupBy(KEY).agg(
        total("revenue_usd").alias("lifetime_value_usd"),
        F.sum("add_ons").alias("add_on_purchases"),
        F.sum("invoices").alias("invoice_count"),
        F.avg("invoices").alias("invoices_per_quarter"),
    )


def retained_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by category for customers not flagged as at risk, to validate the dashboard's assumed split."""
    retained_customers = load_customers(spark, data_dir, "renewal_risk_flag").filter(
        "renewal_risk_flag = 0"
    )
    customer_revenue = revenue_by(
        load_categorized_transactions(spark, data_dir), KEY, "category"
    )
    category_revenue = materialize(
        revenue_by(customer_revenue.join(retained_customers, KEY), "category")
    )
    return category_revenue.withColumn(
        "share",
        F.try_divide(
            "revenue_usd", category_revenue.agg(F.sum("revenue_usd")).scalar()
        ),
    )
