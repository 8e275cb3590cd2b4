"""Customer master data loaders and constants shared by all domains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.keys import first_per_key
from patronage.sources.tables import load

KEY = "customer_id"
LABEL = "churn"

# Maps each segment code to its business name.
SEGMENT_NAMES = {
    0: "High-Value Loyalists",
    1: "At-Risk Customers",
    2: "Price-Sensitive Customers",
    3: "Growth Potential (Upsell)",
}
UNKNOWN_SEGMENT = "Unknown Segment"


def deduplicate_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """Keep each customer's first record in export order, selecting its id and the given columns."""
    records = customers.select(*dict.fromkeys([KEY, "row_no", *columns]))
    return first_per_key(records, [KEY], "row_no").select(KEY, *columns)


def is_labelled() -> Column:
    """Return whether the customer has a valid churn label (0 or 1)."""
    return F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))


def load_customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load customers from ``data_dir``, deduplicated to the first record per customer."""
    return deduplicate_customers(load(spark, data_dir, "fact_customers"), *columns)


def load_labelled_customers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load deduplicated customers with their churn label, dropping unlabelled ones."""
    return load_customers(spark, data_dir, LABEL, *columns).filter(is_labelled())
