"""Connected components of a graph with local edges, using hierarchical contraction by region."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from skyledger.sources.scratch import materialize


def connected_components(
    edges: DataFrame, region_key_fns: Sequence[Callable[[Column], Column]]
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` has the long columns ``a`` and ``b``. ``region_key_fns`` map a node to progressively
    coarser regions, and no edge may cross a region boundary at the last level. Each iteration
    contracts the components within a region and keeps only the distinct cross-region edges. The
    number of iterations is therefore bounded regardless of the graph's diameter.
    """
    roots_by_level = []
    for region_key in region_key_fns:
        edges = materialize(edges.filter("a != b").distinct())
        if roots_by_level and edges.isEmpty():
            break
        same_region = region_key(col("a")) == region_key(col("b"))
        roots = materialize(
            _find_roots_by_region(edges.filter(same_region), region_key(col("a")))
        )
        roots_by_level.append(roots)
        edges = _relabel_with_roots(
            _relabel_with_roots(edges.filter(~same_region), "a", roots), "b", roots
        )
    roots = roots_by_level.pop()
    for finer_roots in reversed(roots_by_level):
        roots = _relabel_with_roots(finer_roots, "root", roots).unionByName(roots)
    return roots


def _relabel_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    joined_df = df.join(root_lookup, node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_root", node_col)).drop("_root")


def _find_roots_by_region(edges: DataFrame, region_key: Column) -> DataFrame:
    def union_find(region_edges: pa.Table) -> pa.Table:
        parents: dict[int, int] = {}

        def find(node: int) -> int:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for a, b in zip(region_edges["a"].to_pylist(), region_edges["b"].to_pylist()):
            min_root, max_root = sorted((find(a), find(b)))
            if min_root != max_root:
                parents[max_root] = min_root
        columns = {"node": list(parents), "root": [find(node) for node in parents]}
        return pa.table(
            {name: pa.array(nodes, pa.int64()) for name, nodes in columns.items()}
        )

    edges_by_region = edges.withColumn("_region", region_key).groupBy("_region")
    return edges_by_region.applyInArrow(union_find, "node long, root long")
