"""Dimension table lookups for region, sector and product category."""

from pyspark.sql import DataFrame

from patronage.operators.cleaning import UNKNOWN
from patronage.sources.tables import load

# Maps each attribute to its dimension table and join key.
_SOURCES = {
    "region": ("dim_geography", "geo_id"),
    "sector": ("dim_industry", "industry_id"),
    "category": ("dim_product", "product_id"),
}


def with_dimension_attributes(
    df: DataFrame, data_dir: str, *attributes: str
) -> DataFrame:
    """Left join the given dimension attributes, keeping all rows and filling unmatched or null values with ``Unknown``.

    The dimension tables do not grow with data volume, so Spark broadcasts them automatically based on file size.
    """
    for attribute in attributes:
        table, join_key = _SOURCES[attribute]
        df = df.join(
            load(df.sparkSession, data_dir, table).select(join_key, attribute),
            join_key,
            "left",
        )
    return df.fillna(UNKNOWN, list(attributes))
