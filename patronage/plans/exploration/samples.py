"""Reproducible samples and splits of the CRM tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.engagement import ADOPTION, USERS
from patronage.operators.sampling import sample_rows, sample_share, split_by_class
from patronage.plans.customers import (
    KEY,
    LABEL,
    load_customers,
    load_labelled_customers,
)
from patronage.sources.tables import load


def sample_fraction(
    spark: SparkSession, data_dir: str, share: float = 0.2
) -> DataFrame:
    """Randomly sample an exact fraction of the order lines, 20% by default."""
    orders = load(spark, data_dir, "transaction_history").select(
        "row_no", KEY, "quantity", "unit_price"
    )
    return sample_share(orders, "row_no", share)


def sample_n(spark: SparkSession, data_dir: str, customers: int = 1_000) -> DataFrame:
    """Sample a fixed number of customers uniformly at random, regardless of how many records each has."""
    return sample_rows(
        load_customers(spark, data_dir, "row_no", USERS, ADOPTION), KEY, customers
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers 80/20 into train and test sets, with five training folds, all stratified by label."""
    return split_by_class(load_labelled_customers(spark, data_dir), KEY, LABEL)
