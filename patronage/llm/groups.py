"""Row grouping by the connected components of a content similarity graph."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.learning.components import connected_components
from patronage.sources.workspace import ScratchSpace


def with_component_minimums(
    rows: DataFrame,
    edges: DataFrame,
    min_columns: Mapping[str, Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a column for each entry in ``min_columns``, holding its minimum over the row's connected component.

    ``rows`` has a ``node`` column shared by rows with identical content, and ``edges`` holds node pairs. A row with a
    null node is its own component. Each lookup side is staged so adaptive query execution can split skewed joins.
    """

    def min_by_key(
        df: DataFrame, key: str, columns: Mapping[str, Column | str]
    ) -> DataFrame:
        return df.groupBy(key).agg(
            *(F.min(column).alias(name) for name, column in columns.items())
        )

    keyed_rows = rows.filter(F.col("node").isNotNull())
    nodes = min_by_key(keyed_rows, "node", min_columns).join(
        connected_components(edges), "node", "left"
    )
    nodes = scratch.stage(nodes.withColumn("root", F.coalesce("root", "node")))
    component_minimums = scratch.stage(
        min_by_key(nodes, "root", {name: name for name in min_columns})
    )
    node_lookup = (
        nodes.select("node", "root").join(component_minimums, "root").drop("root")
    )
    return keyed_rows.join(node_lookup, "node").unionByName(
        rows.filter(F.col("node").isNull()).withColumns(dict(min_columns))
    )
