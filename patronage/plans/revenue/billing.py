"""Parse, validate and deduplicate the raw billing export into revenue transactions.

The export resends rows with new ids and different number formats, so transactions are deduplicated on a composite key:
customer, quarter, amount, FX rate and discount. Shuffling on all five columns also avoids data skew from resellers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.functions.parsing import parse_number
from patronage.functions.periods import (
    is_quarter_label,
    label_quarter,
    label_year,
    truncate_to_month,
)
from patronage.functions.revenue import net_revenue_usd
from patronage.plans.dimensions import with_dimension_attributes
from patronage.sources.tables import load

NUMERIC_COLUMNS = ("transaction_amount_local", "fx_rate_to_usd", "discount_pct")
DEDUP_KEYS = ("customer_id", "fiscal_quarter", *NUMERIC_COLUMNS)

# Predicates that a valid row must satisfy, keyed by rejection reason. The discount is optional.
COMPLETENESS_RULES = {
    "no_customer": "customer_id IS NOT NULL",
    "no_quarter": "fiscal_quarter IS NOT NULL AND fiscal_quarter != ''",
    "no_amount": "transaction_amount_local IS NOT NULL",
    "no_rate": "fx_rate_to_usd IS NOT NULL",
}


def with_parsed_numbers(raw_df: DataFrame) -> DataFrame:
    """Parse the amount, FX rate and discount strings as numbers. Malformed values become null."""
    parsed = F.struct(
        *(parse_number(F.col(name)).alias(name) for name in NUMERIC_COLUMNS)
    )
    # The generator blocks predicate pushdown. With a plain projection, each null check would repeat the parsing.
    return raw_df.select(
        *(name for name in raw_df.columns if name not in NUMERIC_COLUMNS),
        F.inline(F.array(parsed)),
    )


def filter_complete_transactions(raw_df: DataFrame) -> DataFrame:
    """Return parsed rows that pass all completeness rules, including duplicates. Supports streaming DataFrames."""
    return with_parsed_numbers(raw_df).filter(" AND ".join(COMPLETENESS_RULES.values()))


def deduplicate_transactions(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate on ``DEDUP_KEYS``, computing any ``aggregates`` over each group of duplicates."""
    # Nearly all rows are distinct, so Spark's small first-level hash map only adds overhead. A struct key bypasses it.
    keys = [
        "customer_id",
        "fiscal_quarter",
        F.struct(*NUMERIC_COLUMNS).alias("numbers"),
    ]
    deduplicated = (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )
    return deduplicated.select(
        "customer_id", "fiscal_quarter", "numbers.*", *deduplicated.columns[len(keys) :]
    )


def get_valid_transactions(raw_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return complete, deduplicated transactions with ``revenue_usd`` and any ``aggregates`` over their duplicates."""
    return deduplicate_transactions(
        filter_complete_transactions(raw_df), *aggregates
    ).withColumn("revenue_usd", net_revenue_usd())


def get_valid_transactions_with_product(raw_df: DataFrame) -> DataFrame:
    """Return valid transactions, each with the minimum ``product_id`` among its duplicates."""
    return get_valid_transactions(raw_df, F.min("product_id").alias("product_id"))


def revenue_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``revenue_usd`` by the given keys, ignoring null revenue."""
    return df.groupBy(*keys).agg(total("revenue_usd").alias("revenue_usd"))


def with_year_and_quarter(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter`` columns, parsed from the ``fiscal_quarter`` label where possible."""
    label = F.col("fiscal_quarter")
    return df.withColumns({"year": label_year(label), "quarter": label_quarter(label)})


def filter_valid_quarters(df: DataFrame, *years: int) -> DataFrame:
    """Keep rows with a valid label like ``Q1-2023``, limited to ``years`` if given; add ``year`` and ``quarter``."""
    label = F.col("fiscal_quarter")
    # An IN list is pushed down to the Parquet scan, whereas a pattern match is not.
    labels = [f"Q{quarter}-{year:04d}" for year in years for quarter in (1, 2, 3, 4)]
    return with_year_and_quarter(
        df.filter(label.isin(labels) if years else is_quarter_label(label))
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, complete, deduplicated transactions with their net USD revenue."""
    return get_valid_transactions(load(spark, data_dir, "fact_transactions"))


def load_categorized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid transactions from ``data_dir``, enriched with the product ``category``."""
    return with_dimension_attributes(
        get_valid_transactions_with_product(load(spark, data_dir, "fact_transactions")),
        data_dir,
        "category",
    )


def transaction_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by load month and cleaning outcome: kept, or the reason for rejection.

    Every complete row is first counted as a duplicate. Each transaction's earliest occurrence is then reclassified as
    kept with +1/-1 adjustments. This needs only an aggregation; ranking would send all its duplicates to one task.
    """
    raw_df = load(spark, data_dir, "fact_transactions")
    month = truncate_to_month(F.col("loaded_at")).alias("load_month")
    reason = F.coalesce(
        *(F.when(~F.expr(rule), name) for name, rule in COMPLETENESS_RULES.items()),
        F.lit("repeat"),
    )
    outcomes = with_parsed_numbers(raw_df).select(
        month, reason.alias("outcome"), F.lit(1).alias("rows")
    )
    adjustment_expr = F.expr(
        "stack(2, nvl2(discount_pct, 'kept', 'kept_without_discount'), 1, 'repeat', -1) AS (outcome, rows)"
    )
    adjustments = get_valid_transactions(
        raw_df, F.min("loaded_at").alias("loaded_at")
    ).select(month, adjustment_expr)
    counts = (
        outcomes.unionByName(adjustments)
        .groupBy("load_month", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts.filter("row_count > 0")
