"""Connected components for graphs of any size, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import lookup_join
from cohortlens.session import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component. Roots are omitted.

    In each iteration a node takes its smallest neighbour as parent and shortcuts to its grandparent, and
    every edge is contracted onto the parents of its endpoints. The iteration count is logarithmic in the
    longest path length. A node's neighbours are only ever aggregated, so high-degree nodes are safe.
    """
    edges = _orient_edges(edge_list.toDF("one", "other"))
    while True:
        nodes = edges.groupBy("node").agg(
            F.min("root").alias("parent"), F.max("root").alias("largest")
        )
        nodes = checkpoint(nodes)
        parents = nodes.select("node", "parent")
        edges_with_ancestors = lookup_join(
            edges, parents.toDF("root", "above"), ["root"]
        )
        if (
            nodes.filter("largest > parent").isEmpty()
            and edges_with_ancestors.filter("above IS NOT NULL").isEmpty()
        ):
            return parents.toDF("node", "root")
        ancestor = F.coalesce("above", "root").alias("other")
        contracted_edge = F.struct(F.col("parent").alias("one"), ancestor)
        shortcut_edge = F.struct(
            F.when(F.col("root") == F.col("parent"), F.col("node")).alias("one"),
            ancestor,
        )
        edges = _orient_edges(
            lookup_join(edges_with_ancestors, parents, ["node"], "inner").select(
                F.inline(F.array(contracted_edge, shortcut_edge))
            )
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    return checkpoint(oriented.distinct())
