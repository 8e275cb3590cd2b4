"""Revenue formulas for billing records and order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.parsing import finite_or_null


def net_revenue_usd(
    amount_col: str = "transaction_amount_local",
    fx_rate_col: str = "fx_rate_to_usd",
    discount_pct_col: str = "discount_pct",
) -> Column:
    """Convert a local-currency amount to USD and apply the discount. A null discount gives null revenue."""
    return finite_or_null(
        F.col(amount_col) * F.col(fx_rate_col) * (1 - F.col(discount_pct_col) / 100)
    )


def order_revenue_usd(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Multiply quantity by unit price. Returned items have negative revenue."""
    return finite_or_null(F.col(quantity_col) * F.col(unit_price_col))
