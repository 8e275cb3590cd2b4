"""Distributions of order revenue and product usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.engagement import ADOPTION, USERS
from patronage.operators.columns import restore_column_names, unpivot_columns
from patronage.operators.distributions import (
    box_plots,
    compute_kde_curves,
    histograms,
    compute_joint_histogram,
)
from patronage.operators.joins import lookup_join
from patronage.operators.keys import drop_rows_with_nulls
from patronage.operators.profiling import MAX_SKETCHING_TASKS
from patronage.operators.quantiles import QUARTILES
from patronage.plans.customers import KEY, LABEL, load_customers
from patronage.plans.revenue.orders import load_orders
from patronage.sources.tables import load

REVENUE_BINS = 50
GRID_BINS = 20

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _load_labelled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = drop_rows_with_nulls(load(spark, data_dir, "fact_usage_monthly"), [KEY])
    return lookup_join(usage, load_customers(spark, data_dir, LABEL), KEY)


def _cells(df: DataFrame, columns: list[str]) -> DataFrame:
    return restore_column_names(unpivot_columns(df, columns, "double"), columns)


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order revenue with 50 equal-width bins."""
    return histograms(load_orders(spark, data_dir), ["revenue_usd"], REVENUE_BINS).drop(
        "column_name"
    )


def revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) of order revenue, to overlay on its histogram."""
    return compute_kde_curves(
        _cells(load_orders(spark, data_dir), ["revenue_usd"]), "value", by="column_name"
    )


def usage_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of daily active users and feature adoption, choosing the bin count from the data."""
    return histograms(load(spark, data_dir, "fact_usage_monthly"), [USERS, ADOPTION])


def usage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDE curves of daily active users and feature adoption, to overlay on their histograms."""
    unpivoted = _cells(load(spark, data_dir, "fact_usage_monthly"), [USERS, ADOPTION])
    return compute_kde_curves(unpivoted, "value", by="column_name")


def usage_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily active users and feature adoption, to show the impact of outlier capping."""
    unpivoted = _cells(load(spark, data_dir, "fact_usage_monthly"), [USERS, ADOPTION])
    return box_plots(unpivoted, "value", by="column_name")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDE curves of monthly feature adoption for churned and for retained customers."""
    return compute_kde_curves(_load_labelled_usage(spark, data_dir), ADOPTION, by=LABEL)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of daily active users and feature adoption per churn class, in place of a scatter plot."""
    axes = {"users_bin": USERS, "adoption_bin": ADOPTION}
    return compute_joint_histogram(
        _load_labelled_usage(spark, data_dir), axes, LABEL, GRID_BINS
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of order revenue per fiscal quarter, pooled across years."""
    return box_plots(load_orders(spark, data_dir), "revenue_usd", by="fiscal_quarter")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of order revenue, overall and per region, from mergeable sketches in a single scan."""
    revenue_stats = (
        drop_rows_with_nulls(load_orders(spark, data_dir), ["revenue_usd"])
        .coalesce(MAX_SKETCHING_TASKS)
        .rollup("region")
        .agg(
            F.when(F.grouping("region") == 1, "all").otherwise("region").alias("scope"),
            F.count("*").alias("value_count"),
            F.min("revenue_usd").alias("min_value"),
            F.max("revenue_usd").alias("max_value"),
            F.percentile_approx(
                "revenue_usd", list(QUARTILES.values()), QUANTILE_ACCURACY
            ).alias("quartiles"),
        )
    )
    quartiles = [
        F.get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return revenue_stats.filter("scope = 'all' OR region IS NOT NULL").select(
        "scope", "region", "value_count", "min_value", "max_value", *quartiles
    )
