"""Connected components using only joins and aggregations, so no component must fit in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, greatest, least

from skyledger.sources.scratch import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's minimum node, ``root``.

    Root nodes are omitted. Each iteration reconnects a node's smaller neighbours to the smallest
    one and points the node at that neighbour's parent (pointer jumping), halving path lengths.
    """
    edges_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df = edges_df.filter("node != root")
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        other_edges_df = edges_df.join(parents_df, "node").filter("root != lowest")
        relinked_df = other_edges_df.selectExpr(
            "root AS node", "lowest AS root", "true AS moved"
        ).distinct()
        grandparents_df = parents_df.selectExpr("node AS lowest", "lowest AS next")
        compressed_df = parents_df.join(grandparents_df, "lowest", "left").selectExpr(
            "node", "coalesce(next, lowest) AS root", "next IS NOT NULL AS moved"
        )
        edges_df = materialize(compressed_df.unionByName(relinked_df))
        if edges_df.agg(count_if("moved")).first()[0] == 0:
            return edges_df.drop("moved")


def with_component_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. An isolated node is its own root."""
    return df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
